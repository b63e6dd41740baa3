"""Critical-path scheduling: the earliest and latest term of each vertex leading to a target."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.skew import chain_join, salted_join
from edgeloom.graph import Graph
from edgeloom.operators.edge_lists import directed_pairs
from edgeloom.operators.links import Links
from edgeloom.operators.longest_paths import longest_paths
from edgeloom.operators.piece_search import SubgraphBatch, propagate_until_stable
from edgeloom.operators.pieces import MAX_SUBGRAPH_EDGES, split_by_paths
from edgeloom.operators.strong_components import (
    smallest_on_cycle,
    strongly_connected_components,
)
from edgeloom.plans.concurrency import run_concurrently
from edgeloom.plans.levels import Levels
from edgeloom.plans.workspace import frees_intermediates, materialize, save


@frees_intermediates
def schedules(
    graph: Graph, targets: Column | str, max_piece_edges: int = MAX_SUBGRAPH_EDGES
) -> DataFrame:
    """Return ``(target_id, id, earliest, latest)`` for each target and all of its ancestors.

    Terms are numbered from 1. Every edge points to a later term, except that vertices on a cycle
    share the same term. ``latest`` is the last term that does not delay the target.
    """
    target_vertices = graph.vertices.where(targets).selectExpr(
        "id", "true AS at_target"
    )
    flagged_pairs = graph.hubs.join(
        directed_pairs(graph, loops=False), target_vertices, "dst", "left"
    )
    pairs = save(flagged_pairs.fillna(False, ["at_target"]))
    subgraphs = split_by_paths(pairs, max_piece_edges)
    schema = f"target_id {graph.id_type}, id {graph.id_type}, earliest INT, latest INT"
    schedules_df = subgraphs.finish_small(_schedules_in_subgraphs, schema)
    if subgraphs.large:
        schedules_df = schedules_df.union(_schedules_by_joins(subgraphs.large.frame))
    non_root_targets = pairs.frame.where("at_target").selectExpr("dst AS id").distinct()
    root_schedules = target_vertices.join(non_root_targets, "id", "anti").selectExpr(
        "id AS target_id", "id", "1", "1"
    )
    return materialize(schedules_df.union(root_schedules))


def _schedules_in_subgraphs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Schedule small subgraphs by longest path, giving edges within a cycle zero weight."""
    edges = pa.Table.from_batches(batches)
    graph = SubgraphBatch(edges)
    component = smallest_on_cycle(graph.src, graph.dst, graph.size)
    weights = (component[graph.src] != component[graph.dst]).astype(np.int32)
    earliest = np.ones(graph.size, dtype=np.int32)
    propagate_until_stable(
        earliest, earliest > 0, (graph.src, graph.dst, weights), np.add, np.maximum
    )
    targets = graph.dst[edges["at_target"].to_numpy()]
    for reach in graph.search(targets, graph.dst, graph.src):
        is_target = reach.hops == 0
        steps = (reach.tail, reach.head, weights[reach.edge])
        remaining_terms = propagate_until_stable(
            is_target.astype(np.int32) - 1, is_target, steps, np.add, np.maximum
        )
        ids = graph.ids.take(reach.origin), graph.ids.take(reach.vertex)
        columns = [
            *ids,
            earliest[reach.vertex],
            earliest[reach.origin] - remaining_terms,
        ]
        yield pa.record_batch(columns, ["target_id", "id", "earliest", "latest"])


def _schedules_by_joins(edges: DataFrame) -> DataFrame:
    vertices = edges.selectExpr(
        "stack(2, src, false, dst, at_target) AS (id, is_target)"
    )
    vertices = materialize(
        vertices.groupBy("id").agg(F.expr("bool_or(is_target) AS is_target"))
    )
    graph = Graph(
        vertices, edges.select("src", "dst"), checked=True
    ).with_stored_pairs()
    membership = materialize(strongly_connected_components(graph))
    component_edges = graph.hubs.join_ends(graph.pairs, membership, "component")
    component_edges = component_edges.selectExpr(
        "src_component AS src", "dst_component AS dst"
    ).where("src <> dst")
    component_ids = membership.where("id = component").select("id")
    dag = Graph(component_ids, materialize(component_edges.distinct()), checked=True)
    targets = membership.join(vertices.where("is_target"), "id", "semi").toDF(
        "target_id", "id"
    )

    depths, remaining_terms = run_concurrently(
        membership.sparkSession,
        lambda: materialize(
            longest_paths(dag).selectExpr("id", "length + 1 AS earliest")
        ),
        lambda: _longest_paths_to(targets, dag),
    )
    deadlines = salted_join(targets, depths, "id").selectExpr(
        "target_id", "earliest AS deadline"
    )
    component_schedules = salted_join(
        salted_join(remaining_terms, depths, "id"), deadlines, "target_id"
    ).selectExpr(
        "target_id AS src", "id AS via", "earliest", "deadline - terms AS latest"
    )
    schedules_df = chain_join(
        materialize(component_schedules), membership.toDF("dst", "via")
    )
    return schedules_df.selectExpr(
        "src AS target_id", "dst AS id", "earliest", "latest"
    )


def _longest_paths_to(targets: DataFrame, dag: Graph) -> DataFrame:
    """Return ``(target_id, id, terms)``: the longest path length from each vertex to a target."""
    reverse_links = Links(dag.reverse().edges)

    def step(level: DataFrame) -> DataFrame:
        return reverse_links.send(level, "max(terms) + 1 AS terms", keys=["target_id"])

    levels = Levels(targets.selectExpr("*", "0 AS terms"), step)
    while levels.sizes[-1]:
        levels.advance()
    return materialize(
        levels.rows().groupBy("target_id", "id").agg(F.expr("max(terms) AS terms"))
    )
