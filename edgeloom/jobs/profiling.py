"""Jobs that profile the course and chain graphs: data quality, size, degrees and edge lists."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.functions.grouping import majority_vote
from edgeloom.functions.numbering import sort_descending, with_row_number
from edgeloom.graph import Graph
from edgeloom.operators import degrees, edge_lists, validation
from edgeloom.operators.groups import aggregate_group_edges
from edgeloom.operators.messages import aggregate_messages, send_messages
from edgeloom.plans.levels import union_all
from edgeloom.sources.tables import (
    Source,
    load_chain_graph,
    load_course_graph,
    read_table,
)


def graph_validation_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count invalid ids, invalid edge endpoints, self-loops and parallel edges in both graphs."""
    return _report_on_both_graphs(spark, source, validation.findings)


def graph_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return vertex, edge, self-loop and isolated vertex counts and maximum degrees per graph."""
    return _report_on_both_graphs(spark, source, validation.summary)


def in_degrees(spark: SparkSession, source: Source) -> DataFrame:
    """Count each course's prerequisites, sorted by descending in-degree."""
    graph = load_course_graph(spark, source)
    courses = graph.annotate(degrees.in_degrees(graph)).drop("credits")
    return sort_descending(courses, "in_degree", "id")


def out_degrees(spark: SparkSession, source: Source) -> DataFrame:
    """Count each course's outgoing edges, sorted by descending out-degree."""
    graph = load_course_graph(spark, source)
    courses = graph.annotate(degrees.out_degrees(graph)).drop("credits")
    return sort_descending(courses, "out_degree", "id")


def degree_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank non-isolated courses by descending total degree, breaking ties by ascending id."""
    graph = load_course_graph(spark, source)
    total_degrees = degrees.degrees(graph).select("id", "degree")
    ranked = with_row_number(
        total_degrees, [F.desc("degree"), "id"], "position", start=1
    )
    return graph.annotate(ranked).drop("credits")


def top_degree_courses(
    spark: SparkSession, source: Source, limit: int = 10
) -> DataFrame:
    """Return the top courses by in-degree, out-degree and total degree."""
    graph = load_course_graph(spark, source)
    top_courses = graph.annotate(degrees.top_by_degree(graph, limit))
    return top_courses.select("direction", "position", "id", "code", "degree")


def degree_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count the courses with each degree, and with at least that degree, to identify hubs."""
    histogram = degrees.degree_histogram(load_course_graph(spark, source))
    return histogram.withColumnRenamed("vertices", "courses")


def approx_degree_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper quantiles of the course degree distribution."""
    return degrees.degree_quantiles(
        load_course_graph(spark, source), (500, 900, 990, 999)
    )


def approx_hub_courses(spark: SparkSession, source: Source) -> DataFrame:
    """Detect hubs in a single scan of the raw prerequisite table, before more expensive jobs run.

    Reports every course that is the source of at least 0.7% of the rows, and none below 0.6%.
    """
    prereqs = read_table(spark, source, "prereqs")
    hubs = degrees.frequent_ends(prereqs, "from_node", min_share=0.0065, error=0.0004)
    return hubs.withColumnRenamed("rows", "out_rows")


def simple_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct ordered pairs of courses as a directed edge list for visualization."""
    return edge_lists.directed_pairs(load_course_graph(spark, source))


def undirected_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct unordered pairs of states as an undirected edge list for visualization."""
    return edge_lists.undirected_pairs(load_chain_graph(spark, source)).toDF(
        "a_id", "b_id"
    )


def weighted_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Return one edge per directed pair of states, with its total weight and both state names."""
    return edge_lists.weighted_pairs(load_chain_graph(spark, source), "state_name")


def messages_to_destination(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the total and average credits of each course's direct prerequisites."""
    return aggregate_messages(
        load_course_graph(spark, source),
        "count(msg) AS messages",
        "sum(msg) AS total_credits",
        "avg(msg) AS avg_credits",
        to_dst="src.credits",
    )


def messages_both_ways(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the departments of each course's incoming and outgoing neighbours."""
    messages = send_messages(
        load_course_graph(spark, source), to_src="dst.dept", to_dst="src.dept"
    )
    return majority_vote(messages, "id", "msg").selectExpr(
        "id", "votes AS messages", "choices AS depts", "winner AS top_dept"
    )


def department_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate prerequisite edges by department to show the dependencies between departments."""
    graph = load_course_graph(spark, source)
    agg_exprs = (
        "count(DISTINCT src) AS prerequisites",
        "count(DISTINCT dst) AS classes",
    )
    flows = aggregate_group_edges(graph, graph.vertices, "dept", *agg_exprs)
    # Each window partition has at most one row per department, regardless of the edge count.
    return flows.selectExpr(
        "*", "edges / sum(edges) OVER (PARTITION BY src_dept) AS share"
    )


def _report_on_both_graphs(
    spark: SparkSession, source: Source, report: Callable[[Graph], DataFrame]
) -> DataFrame:
    graphs = {
        "course": load_course_graph(spark, source),
        "chain": load_chain_graph(spark, source),
    }
    return union_all(
        report(graph).selectExpr(f"'{name}' AS graph", "*")
        for name, graph in graphs.items()
    )
