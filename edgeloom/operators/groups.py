"""Aggregate statistics for vertex groups, such as components, communities or departments.

``members`` has one row per vertex of the graph, with its ``id`` and a group column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph


def group_sizes(members: DataFrame, group_col: str) -> DataFrame:
    """Return each group with its vertex count as ``size``."""
    return members.groupBy(group_col).agg(F.expr("count(1) AS size"))


def aggregate_group_edges(
    graph: Graph, members: DataFrame, group_col: str, *measures: str
) -> DataFrame:
    """Contract each group to one vertex and return ``(src_<group_col>, dst_<group_col>, edges)``.

    ``measures`` are additional SQL aggregates over the edges from one group to the other.
    """
    edges = graph.hubs.join_ends(graph.edge_rows, members, group_col)
    aggregates = map(F.expr, ("count(1) AS edges", *measures))
    return edges.groupBy(f"src_{group_col}", f"dst_{group_col}").agg(*aggregates)


def group_profiles(graph: Graph, members: DataFrame, group_col: str) -> DataFrame:
    """Return each group's ``size``, intra-group ``inner_edges`` and cross-group ``outer_edges``."""
    src = f"`src_{group_col}`"
    dst = f"`dst_{group_col}`"
    edge_counts = (
        graph.hubs.join_ends(graph.edge_rows, members, group_col)
        .selectExpr(src, dst, f"if({src} <=> {dst}, 1, 0) AS inside")
        .selectExpr(f"stack(2, {src}, 0, inside, 1 - inside, {dst}, 0, 0, 1 - inside)")
    )
    vertex_counts = members.selectExpr(
        f"`{group_col}`", "1 AS size", "0 AS inner_edges", "0 AS outer_edges"
    )
    sums = [
        F.expr(f"sum({name}) AS {name}")
        for name in ("size", "inner_edges", "outer_edges")
    ]
    return vertex_counts.union(edge_counts).groupBy(group_col).agg(*sums)
