"""Reachability operators: transitive closure, redundant edges and reachability diffs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.skew import HotKeys, Hubs, chain_join, salted_join
from edgeloom.graph import Graph
from edgeloom.operators.edge_lists import directed_pairs
from edgeloom.operators.piece_search import SubgraphBatch, propagate_until_stable
from edgeloom.operators.pieces import MAX_SUBGRAPH_EDGES, split_by_paths
from edgeloom.operators.strong_components import cycle_labels, smallest_on_cycle
from edgeloom.plans.concurrency import run_concurrently
from edgeloom.plans.sizing import shuffle_partitions
from edgeloom.plans.workspace import (
    Saved,
    frees_intermediates,
    materialize,
    read_saved_tables,
    save,
)

# Below this frontier-to-edge row ratio, known pairs are pre-filtered to the frontier's sources.
_NARROW_FRONTIER_RATIO = 0.1

# Bit flags indicating which of the two compared graphs contain an edge or path.
_BEFORE, _AFTER, _BOTH = 1, 2, 3
_CHANGE_FLAGS = {"kept": _BOTH, "gained": _AFTER, "lost": _BEFORE}


@frees_intermediates
def transitive_closure(
    graph: Graph, max_piece_edges: int = MAX_SUBGRAPH_EDGES
) -> DataFrame:
    """Return ``(src, dst, hops)`` for each pair of distinct vertices connected by a path."""
    subgraphs = split_by_paths(
        save(directed_pairs(graph, loops=False)), max_piece_edges
    )
    schema = f"src {graph.id_type}, dst {graph.id_type}, hops INT"
    closure = subgraphs.finish_small(_closure_in_subgraphs, schema)
    return (
        closure.union(closure_by_joins(subgraphs.large.frame)[0])
        if subgraphs.large
        else closure
    )


@frees_intermediates
def redundant_edges(
    graph: Graph, max_piece_edges: int = MAX_SUBGRAPH_EDGES
) -> DataFrame:
    """Return ``(src, dst, via)`` for edges whose endpoints are also connected by a longer path.

    ``via`` is the smallest vertex on such a path that shares a cycle with neither endpoint, so all
    returned edges can be removed together. The search runs on the graph of strongly connected
    components, each labeled by its minimum id, to avoid quadratic work on large cycles.
    """
    subgraphs = split_by_paths(
        save(directed_pairs(graph, loops=False)), max_piece_edges
    )
    schema = ", ".join(f"{name} {graph.id_type}" for name in ("src", "dst", "via"))
    redundant = subgraphs.finish_small(_redundant_edges_in_subgraphs, schema)
    return (
        redundant.union(_redundant_edges_by_joins(subgraphs.large))
        if subgraphs.large
        else redundant
    )


def _redundant_edges_in_subgraphs(edges: pa.Table) -> pa.Table:
    """Find redundant edges by propagating the minimum intermediate component id along all paths."""
    graph = SubgraphBatch(edges)
    component = smallest_on_cycle(graph.src, graph.dst, graph.size)
    crosses_components = component[graph.src] != component[graph.dst]
    src = component[graph.src[crosses_components]]
    dst = component[graph.dst[crosses_components]]
    sentinel = graph.size
    via = np.full(len(src), sentinel)
    for reach in graph.search(src, src, dst):
        is_origin = reach.hops == 0
        is_direct = is_origin[reach.tail]
        steps = (
            reach.tail,
            reach.head,
            np.where(is_direct, sentinel, reach.vertex[reach.tail]),
        )
        unreached = np.full(len(is_origin), sentinel + 1)
        min_via = propagate_until_stable(
            unreached, is_origin, steps, np.minimum, np.minimum
        )
        via[reach.edge[is_direct]] = min_via[reach.head[is_direct]]
    redundant = (
        edges.select(["src", "dst"]).filter(crosses_components).filter(via < sentinel)
    )
    return redundant.append_column("via", graph.ids.take(via[via < sentinel]))


def _redundant_edges_by_joins(pairs: Saved) -> DataFrame:
    component_edges = (
        Hubs(pairs.frame)
        .join_ends(pairs.frame, cycle_labels(pairs), "component", "left")
        .selectExpr(
            "src AS edge_src",
            "dst AS edge_dst",
            "coalesce(src_component, src) AS src",
            "coalesce(dst_component, dst) AS dst",
        )
        .where("src <> dst")
    )
    closure, redundant = closure_by_joins(
        component_edges.select("src", "dst").distinct()
    )
    via_vertices = materialize(_find_min_intermediate_vertex(redundant, closure))
    return component_edges.join(via_vertices, ["src", "dst"]).selectExpr(
        "edge_src AS src", "edge_dst AS dst", "via"
    )


@frees_intermediates
def compare_reach(
    before: Graph, after: Graph, max_piece_edges: int = MAX_SUBGRAPH_EDGES
) -> DataFrame:
    """Compare each vertex's ancestors between two graphs with the same vertices.

    Returns ``(id, kept, gained, lost, on_cycle_before, on_cycle_after)``. The counts are the
    number of other vertices that reach it in both graphs, only in ``after`` and only in ``before``.
    """
    before_edges = before.edge_rows.selectExpr("src", "dst", f"{_BEFORE} AS mark")
    after_edges = after.edge_rows.selectExpr("src", "dst", f"{_AFTER} AS mark")
    # Merge first so endpoints are validated once per pair, in joins outside the merge tasks.
    hot_pairs = HotKeys(before_edges.union(after_edges), "src", "dst", spread_by=())
    merged = materialize(
        _merge_flags(before_edges, after_edges, shuffle_first=not hot_pairs.salts)
    )
    # An explicit partition count stops Spark from coalescing the join into a few tasks that spill.
    ids = before.vertices.select("id").repartition(
        shuffle_partitions(merged.sparkSession), "id"
    )
    merged_graph = Graph(ids, merged, checked=before.checked and after.checked)
    subgraphs = split_by_paths(
        save(merged_graph.edges.where("src <> dst")), max_piece_edges
    )
    schema = f"id {before.id_type}, kept BIGINT, gained BIGINT, lost BIGINT, cycles INT"
    changes = subgraphs.finish_small(_changes_in_subgraphs, schema)
    if subgraphs.large:
        changes = changes.union(_changes_by_joins(subgraphs.large.frame))
    # Self-loops have null counts, so the final filter drops those on unknown vertex ids.
    self_loops = merged.where("src = dst").selectExpr(
        "src", "NULL", "NULL", "NULL", "marks"
    )
    all_changes = changes.union(self_loops).union(
        before.vertices.selectExpr("id", "0L", "0L", "0L", "0")
    )
    totals = all_changes.groupBy("id").agg(
        *[F.expr(f"sum({name}) AS {name}") for name in _CHANGE_FLAGS],
        F.expr(f"(bit_or(cycles) & {_BEFORE}) > 0 AS on_cycle_before"),
        F.expr(f"(bit_or(cycles) & {_AFTER}) > 0 AS on_cycle_after"),
    )
    return totals.where("kept IS NOT NULL")


def closure_by_joins(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the transitive closure and the input pairs for which the search found a longer path.

    The frontier (the longest known shortest paths) is extended until it yields no new pairs. A
    large frontier advances by one edge. Once it has fewer rows than the edge table, it is joined
    to all known paths, which doubles the path length covered in each iteration.
    """
    edges = save(pairs.selectExpr("src", "dst", "1 AS hops"))
    closure = edges.frame
    frontier = edges.frame
    frontier_size = edges.rows
    max_hops = 1
    deltas = []
    while True:
        use_doubling = frontier_size < edges.rows
        extensions = closure if use_doubling else edges.frame
        if frontier_size < _NARROW_FRONTIER_RATIO * edges.rows:
            closure = salted_join(
                closure, frontier.select("src").distinct(), "src", "semi"
            )
        extended_paths = chain_join(
            frontier.selectExpr("src", "dst AS via"),
            extensions.selectExpr("src AS via", "dst", f"hops + {max_hops} AS hops"),
        )
        delta = (
            closure.unionByName(extended_paths.drop("via").where("src <> dst"))
            .groupBy("src", "dst")
            .agg(F.expr("min(hops) AS hops"), F.expr("max(hops) AS longest"))
            .where(f"hops > {max_hops} OR (hops = 1 AND longest > 1)")
        )
        max_hops += max_hops if use_doubling else 1
        deltas.append(save(delta.drop("longest"), front=f"count_if(hops = {max_hops})"))
        discovered = read_saved_tables(deltas)
        frontier_size = deltas[-1].metrics["front"]
        closure = edges.frame.union(discovered.where("hops > 1"))
        if not frontier_size:
            return closure, discovered.where("hops = 1").select("src", "dst").distinct()
        frontier = deltas[-1].part(f"hops = {max_hops}", frontier_size)


def _find_min_intermediate_vertex(pairs: DataFrame, closure: DataFrame) -> DataFrame:
    """For each pair, find the smallest vertex between src and dst in an acyclic closure.

    Candidates come from the smaller of src's descendants and dst's ancestors, and are then checked
    against the other set.
    """
    hubs = Hubs(closure)
    descendants = closure.selectExpr("src", "dst AS via")
    ancestors = closure.selectExpr("dst", "src AS via")
    for endpoint in ("src", "dst"):
        degrees = closure.groupBy(F.expr(f"{endpoint} AS id")).agg(
            F.expr(f"count(1) AS {endpoint}_list")
        )
        pairs = hubs.join(pairs, degrees, endpoint)
    pairs = materialize(
        pairs.selectExpr("src", "dst", "src_list <= dst_list AS from_src")
    )

    src_candidates = salted_join(
        descendants, pairs.where("from_src"), "src", hot=hubs.at["src"]
    )
    dst_candidates = salted_join(
        ancestors, pairs.where("NOT from_src"), "dst", hot=hubs.at["dst"]
    )
    candidates = src_candidates.selectExpr(
        "src", "dst", "via", "via AS leg_src", "dst AS leg_dst"
    ).union(dst_candidates.selectExpr("src", "dst", "via", "src", "via"))
    subpaths = closure.selectExpr("src AS leg_src", "dst AS leg_dst")
    matched = candidates.join(subpaths, ["leg_src", "leg_dst"])
    return matched.groupBy("src", "dst").agg(F.expr("min(via) AS via"))


def _closure_in_subgraphs(edges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the closure of small subgraphs in batches, as it can be far larger than the input."""
    graph = SubgraphBatch(pa.Table.from_batches(edges))
    for reach in graph.search(graph.src, graph.src, graph.dst):
        columns = [
            graph.ids.take(reach.origin),
            graph.ids.take(reach.vertex),
            reach.hops,
        ]
        yield pa.record_batch(columns, ["src", "dst", "hops"]).filter(reach.hops > 0)


def _merge_flags(
    before_df: DataFrame, after_df: DataFrame, shuffle_first: bool = False
) -> DataFrame:
    """Combine the flags of each ``(src, dst)`` pair with a bitwise OR.

    ``shuffle_first`` avoids a map-side aggregation table holding all of each scan task's rows. Use
    it only when no pair is a hot key.
    """
    combined = before_df.union(after_df)
    if shuffle_first:
        combined = combined.repartition(
            shuffle_partitions(combined.sparkSession), "src", "dst"
        )
    return combined.groupBy("src", "dst").agg(F.expr("bit_or(mark) AS marks"))


def _changes_by_joins(edges: DataFrame) -> DataFrame:
    """Return ``(id, kept, gained, lost, cycles)`` for each reachable pair in either graph."""

    def build_flagged_closure(flag: int) -> DataFrame:
        """Return one graph's flagged closure, with self-pairs only for vertices on a cycle."""
        pairs = edges.where(f"(marks & {flag}) > 0").select("src", "dst")
        closure = closure_by_joins(pairs)[0].drop("hops")
        cycle_edges = pairs.join(closure.toDF("dst", "src"), ["src", "dst"], "semi")
        self_pairs = cycle_edges.selectExpr("src", "src AS dst")
        return closure.union(self_pairs).selectExpr("*", f"{flag} AS mark")

    before_df, after_df = run_concurrently(
        edges.sparkSession,
        lambda: build_flagged_closure(_BEFORE),
        lambda: build_flagged_closure(_AFTER),
    )
    count_exprs = [
        f"bigint(src <> dst AND marks = {flag}) AS {name}"
        for name, flag in _CHANGE_FLAGS.items()
    ]
    cycles_expr = "if(src = dst, marks, 0) AS cycles"
    return _merge_flags(before_df, after_df).selectExpr(
        "dst AS id", *count_exprs, cycles_expr
    )


def _changes_in_subgraphs(edges: pa.Table) -> pa.Table:
    """Traverse both graphs at once. A path's flags are the bitwise AND of its edges' flags."""
    graph = SubgraphBatch(edges)
    edge_flags = edges["marks"].to_numpy()
    counts = np.zeros((_BOTH + 1, graph.size), dtype=np.int64)
    cycle_flags = np.zeros(graph.size, dtype=edge_flags.dtype)
    for reach in graph.search(graph.src, graph.src, graph.dst):
        is_origin = reach.hops == 0
        step_flags = edge_flags[reach.edge]
        path_flags = np.where(is_origin, _BOTH, 0).astype(edge_flags.dtype)
        propagate_until_stable(
            path_flags,
            is_origin,
            (reach.tail, reach.head, step_flags),
            np.bitwise_and,
            np.bitwise_or,
        )
        np.add.at(counts, (path_flags[~is_origin], reach.vertex[~is_origin]), 1)
        closes_cycle = is_origin[reach.head]
        closing_flags = path_flags[reach.tail[closes_cycle]] & step_flags[closes_cycle]
        np.bitwise_or.at(
            cycle_flags, reach.vertex[reach.head[closes_cycle]], closing_flags
        )
    changes = {name: counts[flag] for name, flag in _CHANGE_FLAGS.items()}
    return pa.table({"id": graph.ids, **changes, "cycles": cycle_flags}).filter(
        counts.any(axis=0)
    )
