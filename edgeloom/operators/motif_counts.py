"""Chain and cycle counts, computed without enumerating every match."""

import copy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph
from edgeloom.operators.links import Links
from edgeloom.operators.motifs import cycle, find
from edgeloom.plans.levels import Levels
from edgeloom.plans.workspace import materialize


class WalkCounter:
    """Counts walks per vertex. Parallel edges are merged once and weighted by multiplicity."""

    def __init__(self, graph: Graph) -> None:
        self._links = Links(materialize(graph.pairs), graph.hubs)
        self._merged = Graph(
            graph.vertices.select("id"), self._links.frame, checked=True
        )

    def chains(self, max_edges: int) -> DataFrame:
        """Return ``(id, length, matches)``: walk counts by end vertex, for 1 to ``max_edges`` edges."""
        links = self._links
        by_dst = links.frame.groupBy(F.expr("dst AS id"))
        first_level = by_dst.agg(F.expr("1 AS length"), F.expr("sum(edges) AS matches"))
        # Store length directly so that filters on it can skip the files of other lengths.
        aggregates = ("max(length) + 1 AS length", "sum(matches * edges) AS matches")
        levels = Levels(
            first_level, lambda walks: links.send(walks, *aggregates), max_edges - 1
        )
        return levels.rows().drop("level")

    def cyclic_part(self, chains: DataFrame) -> "WalkCounter":
        """Return a pruned counter with the same cycles, given the ``chains`` rows for one length.

        A vertex on a cycle is the endpoint of chains of every length, so vertices missing from
        ``chains`` can be dropped.
        """
        vertices = materialize(self._merged.vertices.join(chains, "id", "semi"))
        pruned = copy.copy(self)
        pruned._links = self._links.narrowed(vertices)
        pruned._merged = Graph(vertices, pruned._links.frame, checked=True)
        return pruned

    def cycles(self, edges: int) -> DataFrame:
        """Return ``(id, matches)``: the number of closed walks of length ``edges`` per vertex."""
        pattern = cycle(edges)
        product_sql = " * ".join(f"`{term.edge}`.edges" for term in pattern)
        matches = find(self._merged, pattern)
        return matches.groupBy(F.expr("a.id AS id")).agg(
            F.expr(f"sum({product_sql}) AS matches")
        )
