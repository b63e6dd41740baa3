"""Jobs that find chains, cycles and other small graph motifs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators import triangles
from edgeloom.operators.motif_counts import WalkCounter
from edgeloom.operators.motifs import chain, cycle, find, flatten_matches
from edgeloom.plans.concurrency import run_concurrently
from edgeloom.plans.levels import union_all
from edgeloom.sources.tables import Source, load_chain_graph, load_course_graph

FINAL_COURSE = "HYDR 690"
_AUDITED_PATTERNS = (
    *(f"chain{n}" for n in range(2, 7)),
    "chain5_to_target",
    "cycle2",
    "cycle3",
)


def prerequisite_listing(spark: SparkSession, source: Source) -> DataFrame:
    """List every prerequisite and the course that requires it, with codes and titles."""
    return find(load_course_graph(spark, source), chain(2)).selectExpr(
        "a.id AS prereq_id",
        "a.code AS prereq_code",
        "a.label AS prereq_name",
        "b.id AS class_id",
        "b.code AS class_code",
        "b.label AS class_name",
    )


def motif_chain3(spark: SparkSession, source: Source) -> DataFrame:
    """List every prerequisite chain of three courses, with their titles."""
    return _find_course_chains(spark, source, "abc", "label")


def motif_chain4(spark: SparkSession, source: Source) -> DataFrame:
    """List every prerequisite chain of four courses, with their titles."""
    return _find_course_chains(spark, source, "abcd", "label")


def motif_chain5(spark: SparkSession, source: Source) -> DataFrame:
    """List every prerequisite chain of five courses, with their codes."""
    return _find_course_chains(spark, source, "abcde", "code")


def motif_chain6(spark: SparkSession, source: Source) -> DataFrame:
    """List every prerequisite chain of six courses, with their codes."""
    return _find_course_chains(spark, source, "abcdef", "code")


def motif_chain5_to_target(
    spark: SparkSession, source: Source, code: str = FINAL_COURSE
) -> DataFrame:
    """List the chains of five courses that end at a course with the given code."""
    return _find_course_chains(
        spark, source, "abcde", "label", {"e": F.col("code") == code}
    )


def motif_cycle2(spark: SparkSession, source: Source) -> DataFrame:
    """Find courses that are each other's prerequisite, returning each pair in both orders."""
    matches = find(load_course_graph(spark, source), cycle(2))
    type_exprs = ("ab.relationship_type AS ab_type", "ba.relationship_type AS ba_type")
    return flatten_matches(matches, "ab", ("id", "code"), *type_exprs)


def motif_cycle3(spark: SparkSession, source: Source) -> DataFrame:
    """Find prerequisite cycles of length three, returning one row per rotation."""
    return flatten_matches(
        find(load_course_graph(spark, source), cycle(3)), "abc", ("id", "code")
    )


def motif_shortcut(spark: SparkSession, source: Source) -> DataFrame:
    """Find direct prerequisites that are also required transitively via one intermediate course."""
    matches = find(load_course_graph(spark, source), [*chain(3), ("a", "ac", "c")])
    return flatten_matches(
        matches, "abc", ("id", "code"), "ac.relationship_type AS ac_type"
    )


def motif_diamond(spark: SparkSession, source: Source) -> DataFrame:
    """Find diamond motifs, where two successors of a course both lead to a fourth course."""
    return triangles.diamonds(load_course_graph(spark, source)).toDF(
        "a_id", "b_id", "c_id", "d_id"
    )


def motif_distinct_vertices(spark: SparkSession, source: Source) -> DataFrame:
    """Find paths of two transitions through three distinct states."""
    matches = find(load_chain_graph(spark, source), chain(3), distinct_vertices=True)
    return flatten_matches(
        matches, "abc", ("id",), "ab.weight AS ab_weight", "bc.weight AS bc_weight"
    )


def prerequisite_pattern_audit(
    spark: SparkSession, source: Source, code: str = FINAL_COURSE
) -> DataFrame:
    """Count the matches and distinct end courses for each chain and short cycle pattern."""
    graph = load_course_graph(spark, source)
    counter = WalkCounter(graph)
    chains = counter.chains(max_edges=5)
    cycle_counter = counter.cyclic_part(chains.where("length = 5"))
    two_cycles, three_cycles = run_concurrently(
        spark, lambda: cycle_counter.cycles(2), lambda: cycle_counter.cycles(3)
    )
    targets = graph.vertices.where(F.col("code") == code)
    counts_by_pattern = {
        "concat('chain', length + 1)": chains,
        "'chain5_to_target'": chains.where("length = 4").join(targets, "id", "semi"),
        "'cycle2'": two_cycles,
        "'cycle3'": three_cycles,
    }
    per_course_counts = [
        counts.selectExpr(f"{name_expr} AS pattern", "matches")
        for name_expr, counts in counts_by_pattern.items()
    ]
    zero_counts = spark.range(1).select(
        F.explode(F.lit(list(_AUDITED_PATTERNS))).alias("pattern"),
        F.lit(0).alias("matches"),
    )
    return (
        union_all([*per_course_counts, zero_counts])
        .groupBy("pattern")
        .agg(
            F.expr("sum(matches) AS matches"),
            F.expr("count_if(matches > 0) AS end_courses"),
        )
    )


def triangle_count(spark: SparkSession, source: Source) -> DataFrame:
    """Return the triangle count for each course that belongs to at least one triangle."""
    graph = load_course_graph(spark, source)
    counts = (
        triangles.triangle_counts(graph)
        .where("triangles > 0")
        .select("id", "triangles")
    )
    return graph.annotate(counts).drop("credits")


def clustering_coefficients(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the local clustering coefficient of every course."""
    return triangles.triangle_counts(load_course_graph(spark, source))


def approx_triangle_total(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the catalog's triangle count and global clustering coefficient."""
    return triangles.estimate_triangles(load_course_graph(spark, source))


def _find_course_chains(
    spark: SparkSession,
    source: Source,
    names: str,
    shown: str,
    where: Mapping[str, Column] | None = None,
) -> DataFrame:
    matches = find(load_course_graph(spark, source), chain(len(names)), where=where)
    return flatten_matches(matches, names, ("id", shown))
