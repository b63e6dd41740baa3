"""Most likely paths through a Markov chain."""

from pyspark.sql import DataFrame

from edgeloom.operators.links import Links
from edgeloom.operators.paths import find_best_routes
from edgeloom.plans.workspace import frees_intermediates, materialize


@frees_intermediates
def most_likely_paths(transitions: DataFrame, starts: DataFrame) -> DataFrame:
    """Return ``(start_id, id, probability, predecessor)`` from each start to other reachable states.

    Probabilities are negated so that the most likely route sorts first. Ties are broken by fewest
    hops, which ensures that following predecessors leads back to the start.
    """
    null_id_expr = f"CAST(NULL AS {dict(starts.dtypes)['id']})"
    initial_route_expr = f"struct(-1D AS negated, 0 AS hops, {null_id_expr} AS before)"
    initial_routes = starts.selectExpr(
        "id AS start_id", "id", f"{initial_route_expr} AS route"
    )
    next_route_expr = "struct(route.negated * value AS negated, route.hops + 1 AS hops, src AS before)"
    links = Links(materialize(transitions.where("src <> dst")))
    routes = find_best_routes(links, initial_routes, next_route_expr, keys=["start_id"])
    return routes.where("id <> start_id").selectExpr(
        "start_id", "id", "-route.negated AS probability", "route.before AS predecessor"
    )
