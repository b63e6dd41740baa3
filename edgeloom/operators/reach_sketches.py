"""Approximate reachability counts, computed without enumerating vertex pairs.

Each vertex keeps a HyperLogLog sketch of its reachable set and propagates it to its predecessors
(Boldi, Rosa and Vigna, 2011). A sketch has a fixed maximum size and counts small sets exactly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph
from edgeloom.operators.edge_lists import directed_pairs
from edgeloom.operators.links import Links
from edgeloom.operators.walks import OPENING_STEPS, Walks
from edgeloom.plans.levels import STEPS_PER_PLAN, iterate_step, union_all, union_levels
from edgeloom.plans.workspace import frees_intermediates, materialize, save

# 2 ** 13 registers give a standard error of 1.2%.
SKETCH_BITS = 13


@frees_intermediates
def estimate_reach(graph: Graph, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Return ``(id, reach)``: the approximate number of other vertices reachable from each vertex.

    Level n sketches the endpoints of a vertex's walks of n + 1 edges. Iteration stops when the last
    level grows no sketch, since no later level can change one either. Levels are merged as they are
    computed, and cumulative sketches are stored only for vertices whose walks are still active.
    """
    reverse_links = Links(materialize(directed_pairs(graph.reverse(), loops=False)))
    successor_sketch = F.expr(f"hll_sketch_agg(xxhash64(src), {sketch_bits}) AS sketch")
    seen = frontier = reverse_links.frame.groupBy(F.expr("dst AS id")).agg(
        successor_sketch
    )

    def step(level: DataFrame) -> DataFrame:
        return reverse_links.send(level, "hll_union_agg(sketch) AS sketch")

    finished, num_senders = [], None
    while True:
        merged = _merge_sketch_levels(
            [seen, *iterate_step(step, frontier, STEPS_PER_PLAN)], sketch_bits
        )
        table = save(merged, grown="count_if(grown)", active="count(last)")
        if not table.metrics["grown"]:
            break
        finished.append(table.frame.where("last IS NULL"))
        active = table.part("last IS NOT NULL", table.metrics["active"])
        seen, frontier = (
            active.selectExpr("id", f"{name} AS sketch") for name in ("seen", "last")
        )
        num_senders = num_senders or table.rows
        if 2 * table.metrics["active"] <= num_senders:
            reverse_links, num_senders = (
                reverse_links.narrowed(frontier),
                table.metrics["active"],
            )
    counts = union_all([*finished, table.frame]).select("id", "reach")
    return graph.vertices.select("id").join(counts, "id", "left").fillna(0, ["reach"])


@frees_intermediates
def estimate_pairs_within(
    graph: Graph, max_hops: int, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return ``(hops, pairs)``: estimated counts of ordered pairs within 1 to ``max_hops`` hops."""
    if max_hops < 1:
        raise ValueError("max_hops must be at least 1")
    window = "OVER (PARTITION BY id ORDER BY level)"
    deltas = (
        _build_sketch_levels(graph, sketch_bits, max_hops - 1)
        .rows()
        .selectExpr(
            "id",
            "level",
            f"hll_sketch_estimate(hll_union_agg(sketch) {window}) AS size",
        )
        .selectExpr("level", f"size - lag(size, 1, 1) {window} AS gain")
    )
    level_sums = [
        f"greatest(sum(gain) FILTER (WHERE level = {n}), 0L)" for n in range(max_hops)
    ]
    return (
        deltas.selectExpr(f"array({', '.join(level_sums)}) AS added")
        .selectExpr(f"explode(sequence(1, {max_hops})) AS hops", "added")
        .selectExpr(
            "hops", "aggregate(slice(added, 1, hops), 0L, (sum, n) -> sum + n) AS pairs"
        )
    )


def _build_sketch_levels(graph: Graph, bits: int, steps: int) -> Walks:
    """Build per-vertex sketches where level n covers n-edge walk endpoints and their successors."""
    reverse_links = Links(materialize(directed_pairs(graph.reverse(), loops=False)))
    members = reverse_links.frame.selectExpr(
        "dst AS id", "explode(array(src, dst)) AS member"
    )
    initial = members.groupBy("id").agg(
        F.expr(f"hll_sketch_agg(xxhash64(member), {bits}) AS sketch")
    )
    union_sql = "hll_union_agg(sketch) AS sketch"
    return Walks(
        reverse_links, initial, lambda links, level: links.send(level, union_sql), steps
    )


def _merge_sketch_levels(levels: list[DataFrame], bits: int) -> DataFrame:
    """Return ``(id, reach, grown, seen, last)``, with sketches only for the last level's ids."""
    is_last = f"level = {len(levels) - 1}"
    # Union each sketch with itself so that its estimate does not depend on update order.
    before, after = (
        f"hll_sketch_estimate(hll_union({s}, {s}))" for s in ("before", "after")
    )
    return (
        union_levels(levels)
        .repartition("id")
        .groupBy("id")
        .agg(
            F.expr(f"hll_union_agg(sketch) FILTER (WHERE NOT {is_last}) AS before"),
            F.expr("hll_union_agg(sketch) AS after"),
            F.expr(f"max(sketch) FILTER (WHERE {is_last}) AS last"),
            F.expr(f"hll_sketch_agg(xxhash64(id), {bits}) AS itself"),
        )
        .selectExpr(
            "id",
            "hll_sketch_estimate(hll_union(after, itself)) - 1 AS reach",
            f"last IS NOT NULL AND {before} <> {after} AS grown",
            "if(last IS NULL, NULL, after) AS seen",
            "last",
        )
    )
