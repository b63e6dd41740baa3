"""Simplified edge lists used for visualization and by most algorithms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph


def self_loops(edges: DataFrame) -> DataFrame:
    """Return the edges whose source and destination are the same vertex."""
    return edges.where("src = dst")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst)`` in both directions for each edge row."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def directed_pairs(graph: Graph, loops: bool = True) -> DataFrame:
    """Return the distinct directed edges as ``(src, dst)``."""
    return (graph.pairs if loops else graph.pairs.where("src <> dst")).select(
        "src", "dst"
    )


def undirected_pairs(graph: Graph, loops: bool = True) -> DataFrame:
    """Return the distinct undirected edges, with the smaller id as ``src``."""
    endpoints = ("least(src, dst) AS src", "greatest(src, dst) AS dst")
    return _select_edges(graph, loops).selectExpr(*endpoints).distinct()


def weighted_pairs(
    graph: Graph, label_col: str, weight_col: str = "weight"
) -> DataFrame:
    """Return ``(src, dst, weight, src_name, dst_name)`` for each ordered pair.

    ``weight_col`` is the edge attribute to sum, and ``label_col`` the vertex attribute to display.
    """
    pairs = graph.edge_rows.groupBy("src", "dst").agg(F.sum(weight_col).alias("weight"))
    names = graph.vertices.select("id", F.col(label_col).alias("name"))
    labelled = graph.hubs.join_ends(pairs, names, "name")
    return labelled.selectExpr("src", "dst", "weight", "src_name", "dst_name")


def _select_edges(graph: Graph, loops: bool) -> DataFrame:
    return graph.edges if loops else graph.edges.where("src <> dst")
