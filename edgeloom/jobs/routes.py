"""Pathfinding and reachability jobs on the course prerequisite graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.functions.grouping import with_group_total
from edgeloom.functions.skew import salted_join
from edgeloom.graph import Graph
from edgeloom.operators import paths, reach_sketches, reachability
from edgeloom.operators.edits import apply_edits
from edgeloom.operators.longest_paths import longest_paths
from edgeloom.operators.schedules import schedules
from edgeloom.plans.sizing import shuffle_partitions
from edgeloom.plans.workspace import materialize
from edgeloom.sources.tables import (
    PREREQUISITE_ENDPOINT_COLUMNS,
    Source,
    load_course_graph,
    read_table,
)

_PATH_AS_TEXT = "array_join(CAST(path AS ARRAY<STRING>), '>') AS path"


def shortest_paths_between(
    spark: SparkSession,
    source: Source,
    from_code: str = "HYDR 101",
    to_code: str = "HYDR 690",
) -> DataFrame:
    """Find all shortest paths from courses with ``from_code`` to courses with ``to_code``."""
    graph = load_course_graph(spark, source).select_edges()
    code = F.col("code")
    shortest_paths = paths.shortest_paths(graph, code == from_code, code == to_code)
    return shortest_paths.selectExpr(
        "path[0] AS from_id", "path[hops] AS to_id", "hops", _PATH_AS_TEXT
    )


def shortest_path_steps(
    spark: SparkSession,
    source: Source,
    from_code: str = "HYDR 101",
    to_code: str = "HYDR 690",
) -> DataFrame:
    """Return one row per step of each shortest path, with course and edge attributes."""
    graph = load_course_graph(spark, source)
    code = F.col("code")
    steps = paths.explode_paths(
        graph, paths.shortest_paths(graph, code == from_code, code == to_code)
    )
    flattened = steps.selectExpr(
        _PATH_AS_TEXT, "hops", "position", "vertex.*", "edge.*"
    )
    return flattened.drop("src", "dst")


def longest_path(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the longest path to each course and flag courses blocked by a cycle."""
    return longest_paths(load_course_graph(spark, source))


def cheapest_path(
    spark: SparkSession,
    source: Source,
    start_codes: Sequence[str] = ("OPEN 100", "HYDR 101"),
) -> DataFrame:
    """Find minimum-effort paths from ``start_codes``, skipping null- or negative-effort edges."""
    graph = load_course_graph(spark, source).filter_edges("effort >= 0")
    return paths.cheapest_paths(graph, F.col("code").isin(*start_codes), "effort")


def hops_to_final_course(
    spark: SparkSession, source: Source, code_ending: str = " 690"
) -> DataFrame:
    """Find the nearest thesis course reachable from each course, if any."""
    graph = load_course_graph(spark, source)
    nearest = paths.nearest_targets(graph, F.col("code").endswith(code_ending))
    return graph.vertices.select("id").join(nearest, "id", "left")


def all_prerequisites(spark: SparkSession, source: Source) -> DataFrame:
    """List the direct and transitive prerequisites of each course, with their hop counts."""
    closure = reachability.transitive_closure(load_course_graph(spark, source))
    return closure.toDF("prereq_id", "class_id", "hops")


def redundant_prerequisites(spark: SparkSession, source: Source) -> DataFrame:
    """Find direct prerequisites that are already implied by a longer path."""
    return reachability.redundant_edges(load_course_graph(spark, source))


def thesis_study_plans(
    spark: SparkSession, source: Source, code_ending: str = " 690"
) -> DataFrame:
    """List each thesis's required courses with earliest/latest terms and a critical-path flag."""
    graph = load_course_graph(spark, source)
    terms = schedules(graph, F.col("code").endswith(code_ending))
    plans = materialize(
        salted_join(terms, graph.vertices.select("id", "code", "credits"), "id")
    )
    return with_group_total(plans, "target_id", "credits").selectExpr(
        "target_id",
        "id",
        "code",
        "earliest AS earliest_term",
        "latest AS latest_term",
        "earliest = latest AS critical",
        "nvl(total, 0) AS plan_credits",
    )


def prerequisite_edit_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Preview a batch of edits: the prerequisites each course gains or loses, and new cycles."""
    before = load_course_graph(spark, source).select_edges()
    edits = read_table(spark, source, "prereq_edits").withColumnsRenamed(
        PREREQUISITE_ENDPOINT_COLUMNS
    )
    after = Graph(
        before.vertices,
        materialize(apply_edits(before.edge_rows, edits, "recorded_at")),
    )
    impact = reachability.compare_reach(before, after)
    # An explicit partition count stops Spark from coalescing the join into a few tasks that spill.
    codes = before.vertices.select("id", "code").repartition(
        shuffle_partitions(spark), "id"
    )
    return codes.join(impact, "id")


def approx_unlock_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate how many courses are reachable from each course, directly or transitively."""
    return reach_sketches.estimate_reach(load_course_graph(spark, source)).toDF(
        "id", "unlocks"
    )


def approx_hop_distribution(
    spark: SparkSession, source: Source, max_hops: int = 10
) -> DataFrame:
    """Estimate the number of course pairs within each hop count, to measure catalog depth."""
    return reach_sketches.estimate_pairs_within(
        load_course_graph(spark, source), max_hops
    )
