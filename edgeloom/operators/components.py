"""Weakly connected components by iterative graph contraction.

Each pass range-partitions the edges, which also spreads a hub's edges across tasks, and every task
merges the vertices that are connected within its partition. Vertices that appear in several
partitions link the merged groups, and these links form the next, smaller graph. The number of
passes grows logarithmically with graph size and does not depend on path length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.arrow import encode_endpoints, map_partition_chunks
from edgeloom.functions.skew import HotKeys, salted_join
from edgeloom.graph import Graph
from edgeloom.operators.edge_lists import symmetrize_edges, directed_pairs
from edgeloom.plans.sizing import MAX_TASK_ROWS, task_count
from edgeloom.plans.workspace import Saved, frees_intermediates, materialize, save


@frees_intermediates
def connected_components(graph: Graph) -> DataFrame:
    """Return ``(id, component)`` for every vertex, labelling each component by its smallest id."""
    return fill_missing_labels(
        graph.vertices, label_weak_components(save(directed_pairs(graph, loops=False)))
    )


def find_isolated_vertices(graph: Graph) -> DataFrame:
    """Return ``(id, has_loop)`` for vertices that form a singleton weakly connected component.

    A vertex is isolated exactly when it has no edge to or from another, so no labelling is needed.
    """
    endpoints = graph.edges.selectExpr(
        "explode(array(src, dst)) AS id", "src = dst AS is_loop"
    )
    return (
        endpoints.union(graph.vertices.selectExpr("id", "NULL"))
        .groupBy("id")
        .agg(F.expr("bool_and(is_loop) AS only_loops"))
        .where("only_loops IS NOT FALSE")
        .selectExpr("id", "only_loops IS TRUE AS has_loop")
    )


def fill_missing_labels(vertices: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for every vertex, defaulting a missing label to the vertex id."""
    labelled = vertices.select("id").join(labels, "id", "left")
    return labelled.selectExpr("id", "coalesce(component, id) AS component")


def relabel_by_min_id(labels: DataFrame) -> DataFrame:
    """Replace arbitrary ``(id, component)`` labels with each component's smallest id."""
    labels = materialize(labels)
    min_ids = labels.groupBy("component").agg(F.expr("min(id) AS name"))
    return salted_join(labels, min_ids, "component").selectExpr(
        "id", "name AS component"
    )


def label_weak_components(pairs: Saved, depth: int = 0) -> DataFrame:
    """Return ``(id, component)`` for the endpoints of saved, distinct ``(src, dst)`` pairs."""
    num_tasks = task_count(pairs.frame.sparkSession, pairs.rows)
    # Merging into the smallest id avoids relabelling, but contracts a path of ascending ids very
    # slowly. Intermediate passes therefore merge into pseudo-random vertices.
    randomize = depth > 0 and num_tasks > 1
    merged = save(
        _merge_within_tasks(pairs.frame, num_tasks, seed=depth if randomize else None)
    )
    if num_tasks == 1:
        return merged.frame

    labels = merged.frame.groupBy("id").agg(F.expr("min(component) AS component"))
    contracted_edges = save(
        merged.frame.withColumnRenamed("component", "dst")
        .join(labels, "id")
        .where("component <> dst")
        .selectExpr("component AS src", "dst")
        .distinct()
    )
    if contracted_edges.rows:
        outer_labels = label_weak_components(contracted_edges, depth + 1).toDF(
            "component", "outer_component"
        )
        hot_keys = HotKeys(merged.frame, "component")
        labels = salted_join(
            labels, outer_labels, "component", "left", hot=hot_keys
        ).selectExpr("id", "coalesce(outer_component, component) AS component")
    contracted_edges.release()
    return relabel_by_min_id(labels) if randomize and depth == 1 else labels


def _merge_within_tasks(
    pairs: DataFrame, num_tasks: int, seed: int | None
) -> DataFrame:
    arcs = symmetrize_edges(pairs)
    arcs = (
        arcs.repartitionByRange(num_tasks, "src", "dst")
        if num_tasks > 1
        else arcs.coalesce(1)
    )
    if seed is not None:
        hash_exprs = [
            f"xxhash64({seed}, {endpoint}) AS {endpoint}_draw"
            for endpoint in ("src", "dst")
        ]
        arcs = arcs.selectExpr("*", *hash_exprs)
    id_type = dict(pairs.dtypes)["src"]
    # Range bounds are sampled. Any split of the arcs is valid, so oversized partitions are chunked.
    schema = f"id {id_type}, component {id_type}"
    return map_partition_chunks(arcs, _merge_arcs, schema, cut_after=2 * MAX_TASK_ROWS)


def _merge_arcs(arcs: pa.Table) -> pa.Table:
    """Label each vertex in one task's arcs with the lowest-ranked vertex in its local component."""
    ids, src, dst = encode_endpoints(arcs)
    order = np.arange(len(ids))
    if "src_draw" in arcs.column_names:
        hashes = np.empty(len(ids), dtype=np.int64)
        hashes[src], hashes[dst] = (
            arcs["src_draw"].to_numpy(),
            arcs["dst_draw"].to_numpy(),
        )
        order = np.argsort(hashes, kind="stable")
    rank = np.argsort(order)
    roots = order[find_component_roots(rank[src], rank[dst], len(ids))[rank]]

    # Each edge also appears reversed elsewhere, so only one direction needs to emit both endpoints.
    emit_mask = np.zeros(len(ids), dtype=bool)
    emit_mask[src] = True
    emit_mask[dst[src < dst]] = True
    return pa.table(
        {"id": ids.filter(emit_mask), "component": ids.take(roots[emit_mask])}
    )


def find_component_roots(
    endpoint: np.ndarray, other: np.ndarray, size: int
) -> np.ndarray:
    """Return the smallest vertex in the component of each of ``size`` vertices.

    Edge ``i`` connects ``endpoint[i]`` and ``other[i]``. Uses vectorized union-find: link each root
    to a smaller one, then compress paths.
    """
    parent = np.arange(size)
    while len(endpoint):
        np.minimum.at(parent, np.maximum(endpoint, other), np.minimum(endpoint, other))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[endpoint] != parent[other]
        endpoint = parent[endpoint[unmerged]]
        other = parent[other[unmerged]]
    return parent
