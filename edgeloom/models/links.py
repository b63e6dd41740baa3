"""Link prediction: suggest likely missing incoming edges for each vertex."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.grouping import top_n_per_group
from edgeloom.functions.numbering import explode_range, with_row_number
from edgeloom.functions.skew import salted_join
from edgeloom.graph import Graph
from edgeloom.operators.degrees import degrees
from edgeloom.operators.edge_lists import directed_pairs
from edgeloom.plans.concurrency import run_concurrently
from edgeloom.plans.levels import union_all
from edgeloom.plans.sizing import fits_broadcast, partition_count
from edgeloom.plans.workspace import Saved, materialize, save

_RELATIONS = ("upstream", "alongside")

# A vertex's adjacency list is stored as one array up to this depth, and as numbered rows beyond it.
_MAX_ARRAY_DEPTH = 2_000


class LinkPredictor:
    """Suggests up to ``limit`` new sources per vertex, as ``(src, dst, score, position)``.

    The score estimates the probability of an edge from two features. One is the source's
    popularity: its out-degree divided by the vertex count. The other is its relation to the vertex:
    *upstream* if it points to one of the vertex's sources, and *alongside* if both point to a third
    vertex. The edge rate of each relation is estimated from the graph.

    Within one adjacency list, a less popular source scores lower, and a vertex excludes only itself
    and its existing sources. Its top suggestions therefore lie within the first
    ``limit + 1 + in_degree`` entries of each list, so truncating there is lossless. The relation
    rates are estimated from these same truncated lists, not from all related pairs.
    """

    def __init__(self, graph: Graph, limit: int) -> None:
        self._limit = limit
        self.known_pairs = materialize(directed_pairs(graph, loops=False))
        self._graph = simple_graph = Graph(
            graph.vertices, self.known_pairs, checked=True
        )
        saved_degrees = save(
            degrees(simple_graph, isolated=True),
            deepest=f"max(in_degree) + {limit + 1}",
        )
        vertices = saved_degrees.frame.selectExpr(
            "id",
            f"out_degree / {max(saved_degrees.rows, 1)} AS popularity",
            f"in_degree + {limit + 1} AS depth",
        )
        deepest = saved_degrees.metrics["deepest"] or 0
        self._popular, related = run_concurrently(
            vertices.sparkSession,
            lambda: _get_popular_candidates(simple_graph, vertices, deepest),
            lambda: _get_related_candidates(simple_graph, vertices, deepest, limit),
        )
        self._related = related.frame
        self.rates = {
            relation: rate or 0.0 for relation, rate in related.metrics.items()
        }

    def suggest(self) -> DataFrame:
        """Rank candidates by popularity and relation."""
        rates = ", ".join(
            f"if({name}, {rate!r}D, 0)" for name, rate in self.rates.items()
        )
        score = f"1 - (1 - popularity) * (1 - greatest({rates}))"
        related = self._related.where("NOT known").selectExpr(
            "src", "dst", f"{score} AS score"
        )
        return self._best(self._popular.union(related))

    def suggest_baseline(self, targets: DataFrame) -> DataFrame:
        """Rank candidates by popularity alone, for the ``dst`` vertices in ``targets``."""
        return self._best(
            self._popular.join(targets.select("dst").distinct(), "dst", "semi")
        )

    def _best(self, candidates: DataFrame) -> DataFrame:
        def rank_candidates(rows: DataFrame) -> DataFrame:
            max_score = F.expr("if(bool_or(score IS NULL), NULL, max(score)) AS score")
            eligible = (
                rows.groupBy("src", "dst").agg(max_score).where("score IS NOT NULL")
            )
            return top_n_per_group(
                eligible, ["dst"], [F.desc("score"), "src"], self._limit
            )

        return _apply_per_destination(
            self._graph, candidates.where("src <> dst"), rank_candidates
        )


def _apply_per_destination(
    graph: Graph, rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, whose grouping keys include ``dst``, after one shuffle by ``dst``.

    Hub rows skip the repartition, so the shuffles in ``transform`` spread them across all tasks.
    """
    is_hub = graph.hubs.anywhere.salt_count("dst") > 1
    partitioned = rows.where(~is_hub).repartition(partition_count(graph.edges), "dst")
    return transform(partitioned).union(transform(rows.where(is_hub)))


def _get_popular_candidates(
    graph: Graph, vertices: DataFrame, deepest: int
) -> DataFrame:
    """Return the ``depth`` most popular sources as candidates for each vertex.

    Existing edges from these sources are also included, with a null score.
    """
    ranking = with_row_number(
        vertices.drop("depth"), [F.desc("popularity"), "id"], "slot"
    )
    top_sources = materialize(ranking.where(f"slot < {deepest}"))
    existing_edges = graph.hubs.join(
        graph.edges, top_sources.select("id"), "src", "semi"
    )
    # Spark assumes exploded rows are no larger than their input and might broadcast that side.
    top_sources = top_sources.hint(
        "broadcast" if fits_broadcast(top_sources) else "merge"
    )
    targets = vertices.selectExpr("id AS dst", "depth")
    lookups = explode_range(targets, "0L", "depth - 1", "slot", deepest)
    candidates = salted_join(lookups, top_sources, "slot").selectExpr(
        "id AS src", "dst", "popularity AS score"
    )
    return candidates.unionByName(existing_edges, allowMissingColumns=True)


def _get_related_candidates(
    graph: Graph, vertices: DataFrame, deepest: int, limit: int
) -> Saved:
    """Find the most popular sources of each vertex's neighbours and estimate the relation rates."""
    if deepest <= _MAX_ARRAY_DEPTH:
        candidates = _read_short_adjacency_lists(graph, graph.edges, vertices, limit)
    else:
        high_degree = materialize(
            vertices.where(f"depth > {_MAX_ARRAY_DEPTH}").select("id", "depth")
        )
        short_list_edges = graph.hubs.join(graph.edges, high_degree, "dst", "anti")
        long_list_edges = materialize(graph.hubs.join(graph.edges, high_degree, "dst"))
        candidates = _read_short_adjacency_lists(
            graph, short_list_edges, vertices, limit, long_list_edges
        ).unionByName(
            _read_long_adjacency_lists(
                graph, long_list_edges.drop("depth"), vertices, deepest
            )
        )

    def merge_candidates(rows: DataFrame) -> DataFrame:
        merged = rows.groupBy("src", "dst").agg(
            F.expr("max(popularity) AS popularity"),
            F.expr("bool_or(is_upstream) AS upstream"),
            F.expr("bool_or(NOT is_upstream) AS alongside"),
            F.expr("bool_or(is_upstream IS NULL) AS known"),
        )
        return merged.where("popularity IS NOT NULL").sortWithinPartitions("dst")

    rows = candidates.where("src <> dst").unionByName(
        graph.edges, allowMissingColumns=True
    )
    rates = {name: f"avg(if({name}, int(known), NULL))" for name in _RELATIONS}
    return save(_apply_per_destination(graph, rows, merge_candidates), **rates)


def _read_short_adjacency_lists(
    graph: Graph,
    edges: DataFrame,
    vertices: DataFrame,
    limit: int,
    *long_list_edges: DataFrame,
) -> DataFrame:
    """Return ``(src, dst, popularity, is_upstream)`` from the in-adjacency lists of ``edges``.

    ``long_list_edges`` hold the graph's remaining edges, with the ``depth`` of their destinations.
    """
    entries = graph.hubs.join(edges, vertices, "src")
    adjacency = materialize(
        entries.repartition(partition_count(graph.edges), "dst")
        .groupBy(F.expr("dst AS id"))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(-popularity AS rank, src, depth))) AS list"
            )
        )
        .selectExpr(
            "id", "list.src AS sources", "list.rank AS ranks", "list.depth AS depths"
        )
    )
    depth_expr = f"size(sources) + {limit + 1}L AS depth"
    targets = adjacency.selectExpr("explode(sources) AS src", "id AS dst", depth_expr)
    upstream = graph.hubs.join(
        union_all([targets, *long_list_edges]), adjacency.drop("depths"), "src"
    )
    alongside = adjacency.selectExpr(
        "*", "inline(arrays_zip(sources, depths)) AS (dst, depth)"
    )
    length = "int(least(depth, size(sources)))"
    top_sources_expr = (
        f"inline(arrays_zip(slice(sources, 1, {length}), slice(ranks, 1, {length})))"
    )
    return union_all(
        rows.selectExpr("dst", f"{top_sources_expr} AS (src, rank)").selectExpr(
            "src", "dst", "-rank AS popularity", f"{is_upstream} AS is_upstream"
        )
        for rows, is_upstream in ((upstream, True), (alongside, False))
    )


def _read_long_adjacency_lists(
    graph: Graph, edges: DataFrame, vertices: DataFrame, deepest: int
) -> DataFrame:
    """Return candidates like ``_read_short_adjacency_lists``, for lists of any length.

    Entries are numbered globally, so the prefix of each list is a contiguous range of slots.
    """
    entries = graph.hubs.join(edges, vertices.drop("depth"), "src")
    entries = with_row_number(entries, ["dst", F.desc("popularity"), "src"], "slot")
    bounds = F.expr("min(slot) AS first"), F.expr("max(slot) AS last")
    slot_ranges = materialize(entries.groupBy(F.expr("dst AS id")).agg(*bounds))
    targets = union_all(
        graph.hubs.join(graph.edges, slot_ranges, join_key).selectExpr(
            f"{target_col} AS dst",
            f"{target_col == 'dst'} AS is_upstream",
            "first",
            "last",
        )
        for join_key, target_col in (("src", "dst"), ("dst", "src"))
    )
    depths = vertices.selectExpr("id AS dst", "depth")
    targets = salted_join(targets, depths, "dst", hot=graph.hubs.anywhere)
    lookups = explode_range(
        targets, "first", "least(last, first + depth - 1)", "slot", deepest
    )
    lookups = materialize(lookups.select("dst", "is_upstream", "slot"))
    return salted_join(lookups, entries.drop("dst"), "slot").drop("slot")
