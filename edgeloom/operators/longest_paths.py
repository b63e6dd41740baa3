"""Longest paths, computed by tracking the endpoints of walks of increasing length.

The set of vertices that end an n-edge walk shrinks as n grows, and a vertex's longest path length
is the largest n for which it is in the set. Once the set converges, the remaining vertices are on
or downstream of a cycle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.arrow import encode_endpoints
from edgeloom.graph import Graph
from edgeloom.operators.edge_lists import directed_pairs
from edgeloom.operators.links import Links
from edgeloom.operators.pieces import MAX_SUBGRAPH_EDGES, split_by_component
from edgeloom.operators.walks import Walks
from edgeloom.plans.levels import union_all
from edgeloom.plans.workspace import frees_intermediates, materialize, save

_MIN_PREDECESSOR_EXPR = "min(src) AS predecessor"


@frees_intermediates
def longest_paths(graph: Graph, max_piece_edges: int = MAX_SUBGRAPH_EDGES) -> DataFrame:
    """Return ``(id, blocked, length, predecessor)`` for the longest path ending at each vertex.

    A vertex on or downstream of a cycle is ``blocked`` and has a null length. Ties are broken by
    the smallest predecessor.
    """
    links = Links(materialize(directed_pairs(graph)))
    initial = _build_walks(links)
    subgraphs = split_by_component(
        save(links.leaving(initial.last.select("id"))), max_piece_edges
    )

    schema = (
        f"id {graph.id_type}, length INT, predecessor {graph.id_type}, blocked BOOLEAN"
    )
    subgraph_paths = subgraphs.finish_small(_final_walks_in_subgraphs, schema)
    if subgraphs.large:
        walks = _build_walks(Links(subgraphs.large.frame))
        while 0 < walks.sizes[-1] < walks.sizes[-2]:
            walks.advance()
        subgraph_paths = subgraph_paths.union(
            _ends(walks, blocked=f"level = {walks.depth}")
        )

    candidates = [
        _ends(initial, blocked="false"),
        subgraph_paths.withColumn("length", F.expr(f"length + {initial.depth + 1}")),
        graph.vertices.selectExpr(
            "id", "0 AS length", "NULL AS predecessor", "false AS blocked"
        ),
    ]
    return (
        union_all(candidates)
        .groupBy("id")
        .agg(
            F.expr("bool_or(blocked) AS blocked"),
            F.expr("if(bool_or(blocked), NULL, max(length)) AS length"),
            F.expr(
                "if(bool_or(blocked), NULL, max_by(predecessor, length)) AS predecessor"
            ),
        )
    )


def _build_walks(links: Links) -> Walks:
    def step(edges: Links, level: DataFrame) -> DataFrame:
        # Reference every column, or column pruning gives each step its own copy of all prior steps.
        return edges.send(level.where("predecessor IS NOT NULL"), _MIN_PREDECESSOR_EXPR)

    first_level = links.frame.groupBy(F.expr("dst AS id")).agg(
        F.expr(_MIN_PREDECESSOR_EXPR)
    )
    return Walks(links, first_level, step)


def _ends(walks: Walks, blocked: str) -> DataFrame:
    columns = ("id", "level + 1 AS length", "predecessor", f"{blocked} AS blocked")
    return walks.rows().selectExpr(*columns)


def _final_walks_in_subgraphs(edges: pa.Table) -> pa.Table:
    """Extend the walks in small subgraphs until the set of endpoints stops shrinking."""
    ids, src, dst = encode_endpoints(edges)
    length = np.zeros(len(ids), dtype=np.int32)
    predecessor = np.zeros(len(ids), dtype=src.dtype)
    while True:
        is_endpoint = np.zeros(len(ids), dtype=bool)
        is_endpoint[dst] = True
        length[dst] += 1
        predecessor[dst] = src
        np.minimum.at(predecessor, dst, src)
        if (is_active := is_endpoint[src]).all():
            columns = [ids, length, ids.take(predecessor), is_endpoint]
            return pa.table(columns, ["id", "length", "predecessor", "blocked"]).filter(
                length > 0
            )
        src, dst = src[is_active], dst[is_active]
