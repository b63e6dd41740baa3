"""Exact betweenness centrality using the two passes of Brandes (2001), for all sources at once.

The cost is proportional to the reachable pairs and their edges, not to the number of paths. Pairs
are only materialized or shuffled for subgraphs that are too large for a single task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.skew import chain_join
from edgeloom.graph import Graph
from edgeloom.operators.edge_lists import directed_pairs
from edgeloom.operators.links import Links
from edgeloom.operators.piece_search import SubgraphBatch
from edgeloom.operators.pieces import MAX_SUBGRAPH_EDGES, split_by_paths
from edgeloom.operators.reachability import closure_by_joins
from edgeloom.plans.levels import sum_levels
from edgeloom.plans.workspace import frees_intermediates, materialize, save


@frees_intermediates
def betweenness(graph: Graph, max_piece_edges: int = MAX_SUBGRAPH_EDGES) -> DataFrame:
    """Return ``(id, betweenness)`` for every vertex.

    The score sums, over all pairs of other vertices, the fraction of their shortest paths that pass
    through the vertex. Self-loops and parallel edges are ignored.
    """
    subgraphs = split_by_paths(
        save(directed_pairs(graph, loops=False)), max_piece_edges
    )
    scores = subgraphs.finish_small(
        _betweenness_in_subgraphs, f"id {graph.id_type}, betweenness DOUBLE"
    )
    if subgraphs.large:
        scores = scores.union(
            _betweenness_by_joins(subgraphs.large.frame.select("src", "dst"))
        )
    all_scores = scores.union(graph.vertices.selectExpr("id", "0D"))
    return all_scores.groupBy("id").agg(F.expr("sum(betweenness) AS betweenness"))


def _betweenness_in_subgraphs(edges: pa.Table) -> pa.Table:
    """Compute betweenness for small subgraphs; the NumPy version of ``_betweenness_by_joins``."""
    graph = SubgraphBatch(edges)
    scores = np.zeros(graph.size)
    for reach in graph.search(graph.src, graph.src, graph.dst):
        dag_edges = np.stack([reach.tail, reach.head])
        dag_edges = dag_edges[:, reach.hops[reach.head] > reach.hops[reach.tail]]
        levels = np.split(
            dag_edges, np.flatnonzero(np.diff(reach.hops[dag_edges[0]])) + 1, axis=1
        )
        path_counts = (reach.hops == 0).astype(float)
        dependency_per_path = np.zeros(len(reach.hops))
        for tail, head in levels:
            np.add.at(path_counts, head, path_counts[tail])
        for tail, head in reversed(levels[1:]):
            np.add.at(
                dependency_per_path,
                tail,
                1 / path_counts[head] + dependency_per_path[head],
            )
        np.add.at(scores, reach.vertex, path_counts * dependency_per_path)
    return pa.table({"id": graph.ids, "betweenness": scores}).filter(scores != 0)


def _betweenness_by_joins(pairs: DataFrame) -> DataFrame:
    """Return one ``(id, betweenness)`` row per source with shortest paths through the vertex."""
    distances, _ = closure_by_joins(pairs)
    dag_edges = materialize(_shortest_path_edges(pairs, distances))
    forward_links = Links(dag_edges)
    backward_links = Links(dag_edges.selectExpr("dst AS src", "src AS dst"))

    def accumulate(links: Links, initial: DataFrame) -> DataFrame:
        return sum_levels(
            initial, lambda level: links.send(level, "sum(n) AS n"), ["n"]
        )

    first_hop = distances.where("hops = 1").selectExpr(
        f"{_source_vertex_expr('dst')} AS id", "1D AS n"
    )
    path_counts = accumulate(forward_links, first_hop)
    # Each path from a node to a descendant completes one of the descendant's n shortest paths.
    contributions = backward_links.send(path_counts, "sum(1 / n) AS n")
    dependency_per_path = accumulate(
        backward_links, materialize(contributions)
    ).withColumnRenamed("n", "share")
    return path_counts.join(dependency_per_path, "id").selectExpr(
        "id.vertex AS id", "n * share AS betweenness"
    )


def _shortest_path_edges(pairs: DataFrame, distances: DataFrame) -> DataFrame:
    """Return the edges of each source's shortest-path DAG, with ``(source, vertex)`` node ids."""
    extended = chain_join(
        distances.selectExpr("src", "dst AS via", "hops + 1 AS hops"),
        pairs.toDF("via", "dst"),
    )
    shortest = extended.join(distances, ["src", "dst", "hops"], "semi")
    return shortest.selectExpr(
        f"{_source_vertex_expr('via')} AS src", f"{_source_vertex_expr('dst')} AS dst"
    )


def _source_vertex_expr(vertex_col: str) -> str:
    return f"struct(src AS source, {vertex_col} AS vertex)"
