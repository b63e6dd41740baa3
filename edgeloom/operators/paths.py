"""Directed shortest-path algorithms. Paths may be of any length."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from edgeloom.functions.skew import salted_join
from edgeloom.graph import Graph, GraphError
from edgeloom.operators.edge_lists import directed_pairs
from edgeloom.operators.links import Links
from edgeloom.plans.levels import STEPS_PER_PLAN, iterate_step, union_all
from edgeloom.plans.workspace import (
    frees_intermediates,
    materialize,
    read_saved_tables,
    save,
)

# Within one query plan, a route is extended even if a better one is already known. That is cheap
# for a small frontier; a large frontier is pruned against the known routes more often.
_WIDE_FRONT_ROWS = 1_000_000
_WIDE_FRONT_STEPS = 2
_NO_LIMIT = 2**31 - 1
# Prune vertices with a final route once their count reaches this fraction of the remaining edges.
_SETTLED_SHARE = 0.1

Condition = Column | str


def find_best_routes(
    links: Links,
    start: DataFrame,
    extend_sql: str,
    keys: Sequence[str] = (),
    until: str | None = None,
) -> DataFrame:
    """Return the minimum ``route`` per key and ``id`` using Bellman-Ford.

    A route is a struct that sorts best first and stores its edge count in ``hops``. ``start``
    holds the zero-hop routes, and the SQL expression ``extend_sql`` extends ``route`` by one edge.
    The search stops early once a route meets the SQL condition ``until``, checked after every hop.
    """

    def step(frontier: DataFrame) -> DataFrame:
        return links.send(frontier, f"min({extend_sql}) AS route", keys=keys)

    known_routes = frontier = materialize(start) if links.is_large else start
    max_steps = 1 if until else STEPS_PER_PLAN
    hops, steps, previous = 0, max_steps, None
    while True:
        routes = union_all([known_routes, *iterate_step(step, frontier, steps)])
        hops += steps
        is_frontier = f"route.hops = {hops}"
        best = routes.groupBy(*keys, "id").agg(F.expr("min(route) AS route"))
        table = save(
            best, front=f"count_if({is_frontier})", done=f"bool_or({until or False})"
        )
        if previous:
            previous.release()
        known_routes = table.frame
        frontier_size = table.metrics["front"]
        previous = table
        if table.metrics["done"] or not frontier_size:
            return known_routes
        frontier = table.part(is_frontier, frontier_size)
        steps = (
            min(max_steps, _WIDE_FRONT_STEPS)
            if frontier_size > _WIDE_FRONT_ROWS
            else max_steps
        )


@frees_intermediates
def cheapest_paths(graph: Graph, sources: Condition, cost: str) -> DataFrame:
    """Return ``(id, distance, hops, predecessor)`` for each vertex reachable from a source.

    ``cost`` names an edge attribute, which must not be null or negative. Ties in total cost are
    broken by fewest hops, then by smallest predecessor.
    """
    is_integral = dict(graph.edge_rows.dtypes)[cost].endswith("int")
    cost_type = "BIGINT" if is_integral else "DOUBLE"
    is_valid = f"`{cost}` >= 0 AND NOT isnan(`{cost}`)"
    min_cost = F.expr(f"min(if({is_valid}, CAST(`{cost}` AS {cost_type}), -1)) AS cost")
    pairs = save(
        graph.edges.groupBy("src", "dst").agg(min_cost), unusable="count_if(cost < 0)"
    )
    if pairs.metrics["unusable"]:
        raise GraphError(f"{cost!r} is null, negative or not a number on some edges")

    start = graph.vertices.where(sources).selectExpr(
        "id",
        f"struct(CAST(0 AS {cost_type}) AS distance, 0 AS hops,"
        f" CAST(NULL AS {graph.id_type}) AS predecessor) AS route",
    )
    extend_sql = "struct(route.distance + cost AS distance, route.hops + 1 AS hops, src AS predecessor)"
    return find_best_routes(Links(pairs.frame), start, extend_sql).select(
        "id", "route.*"
    )


@frees_intermediates
def nearest_targets(graph: Graph, targets: Condition) -> DataFrame:
    """Return ``(id, hops, target_id)`` for each vertex that can reach a target.

    Ties are broken by the smallest target id. A vertex's best route is among the first to reach
    it, so visited vertices and their edges are pruned, and late iterations over a few long routes
    scan only the remaining edges.
    """
    pairs = save(directed_pairs(graph.reverse(), loops=False))
    reverse_links = Links(pairs.frame)
    start = graph.vertices.where(targets).selectExpr(
        "id", "struct(0 AS hops, id AS target_id) AS route"
    )

    def step(level: DataFrame) -> DataFrame:
        extend_sql = "struct(route.hops + 1 AS hops, route.target_id AS target_id)"
        return reverse_links.send(level, f"min({extend_sql}) AS route")

    frontier = materialize(start) if reverse_links.is_large else start
    known_routes = [frontier]
    settled = []
    previous = None
    hops = 0
    while True:
        steps = (
            _WIDE_FRONT_STEPS
            if reverse_links.is_large and not previous
            else STEPS_PER_PLAN
        )
        hops += steps
        routes = union_all([*known_routes, *iterate_step(step, frontier, steps)])
        best = routes.groupBy("id").agg(F.expr("min(route) AS route"))
        table = save(best, front=f"count_if(route.hops = {hops})")
        if previous:
            previous.release()
        if not table.metrics["front"]:
            return read_saved_tables([*settled, table]).select("id", "route.*")
        frontier = table.part(f"route.hops = {hops}", table.metrics["front"])
        known_routes, previous = [table.frame], table
        if table.rows >= _SETTLED_SHARE * pairs.rows:
            pairs = save(
                reverse_links.hubs.join(
                    pairs.frame, table.frame.select("id"), "dst", "anti"
                )
            )
            reverse_links, known_routes, previous = Links(pairs.frame), [], None
            settled.append(table)


@frees_intermediates
def shortest_paths(
    graph: Graph, sources: Condition, targets: Condition, max_hops: int | None = None
) -> DataFrame:
    """Return ``(hops, path, edges)`` for all minimum-length paths from a source to a target.

    The minimum is global, not per source-target pair. ``path`` lists the ids and ``edges`` the edge
    rows, so parallel edges produce separate rows. All edge attributes are read, so select only
    those needed beforehand with ``Graph.select_edges``.
    """
    return _shortest_paths(graph, sources, targets, max_hops)[1]


@frees_intermediates
def bfs(
    graph: Graph, sources: Condition, targets: Condition, max_hops: int | None = None
) -> DataFrame:
    """Return the shortest paths as the struct columns ``from, e0, v1, e1, ..., to``."""
    hops, paths = _shortest_paths(graph, sources, targets, max_hops)
    vertex_positions = [
        ("from", 0),
        *((f"v{pos}", pos) for pos in range(1, hops)),
        ("to", hops),
    ]
    columns = []
    for name, pos in vertex_positions:
        vertices = graph.vertices.selectExpr("id AS _id", f"struct(*) AS `{name}`")
        paths = paths.withColumn("_id", F.expr(f"path[{pos}]")).join(vertices, "_id")
        columns += (
            [f"`{name}`", f"edges[{pos}] AS e{pos}"] if pos < hops else [f"`{name}`"]
        )
    return paths.selectExpr(*columns)


def explode_paths(graph: Graph, paths: DataFrame) -> DataFrame:
    """Explode ``shortest_paths`` into one ``(path, hops, position, vertex, edge)`` row per vertex.

    ``edge`` is the path's incoming edge at ``vertex``, and is null at position 0.
    """
    steps = paths.selectExpr(
        "path", "hops", "edges", "posexplode(path) AS (position, id)"
    )
    steps = steps.selectExpr(
        "path", "hops", "position", "id", "get(edges, position - 1) AS edge"
    )
    vertices = graph.vertices.selectExpr("id", "struct(*) AS vertex")
    enriched = salted_join(materialize(steps), vertices, "id")
    return enriched.select("path", "hops", "position", "vertex", "edge")


def _shortest_paths(
    graph: Graph, sources: Condition, targets: Condition, max_hops: int | None
) -> tuple[int, DataFrame]:
    """Compute depths with a forward BFS, then reconstruct paths backwards to avoid dead ends."""
    target_ids = graph.vertices.where(targets).selectExpr("id", "true AS at_goal")
    pairs = graph.hubs.join(
        directed_pairs(graph, loops=False), target_ids, "dst", "left"
    )
    start = graph.vertices.where(sources).select("id").join(target_ids, "id", "left")
    hop_limit = _NO_LIMIT if max_hops is None else max_hops
    depths = find_best_routes(
        Links(materialize(pairs), graph.hubs),
        start.selectExpr("id", "struct(0 AS hops, at_goal) AS route"),
        "struct(route.hops + 1 AS hops, at_goal)",
        until=f"route.at_goal OR route.hops >= {hop_limit}",
    ).select("id", "route.*")
    reached = depths.where(f"at_goal AND hops <= {hop_limit}")
    # If no path exists, no target has depth 0 either, so the result is empty with the right schema.
    hops = reached.agg(F.min("hops")).first()[0] or 0

    edges = graph.edge_rows.selectExpr("src", "dst", "struct(*) AS edge")
    forward_edges = graph.hubs.join_ends(edges, depths.where(f"hops <= {hops}"), "hops")
    forward_edges = forward_edges.where("dst_hops = src_hops + 1")
    reverse_links = Links(
        materialize(forward_edges.selectExpr("dst AS src", "src AS dst", "edge"))
    )

    empty_edges = (
        F.array().cast(ArrayType(edges.schema["edge"].dataType)).alias("edges")
    )
    paths = reached.where(f"hops = {hops}").select(
        "id", F.array("id").alias("path"), empty_edges
    )
    for hop in range(1, hops + 1):
        paths = reverse_links.leaving(paths, keys=["path"]).selectExpr(
            "dst AS id",
            "concat(array(dst), path) AS path",
            "concat(array(edge), edges) AS edges",
        )
        if hop % STEPS_PER_PLAN == 0:
            paths = materialize(paths)
    return hops, paths.selectExpr(f"{hops} AS hops", "path", "edges")
