"""Jobs that analyze the catalog's weakly and strongly connected components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.functions.numbering import sort_descending
from edgeloom.functions.skew import salted_join
from edgeloom.graph import Graph
from edgeloom.operators.components import connected_components, find_isolated_vertices
from edgeloom.operators.degrees import degrees
from edgeloom.operators.groups import aggregate_group_edges, group_profiles, group_sizes
from edgeloom.operators.strong_components import (
    cycle_membership,
    strongly_connected_components,
)
from edgeloom.sources.store import TableStore, fingerprint_inputs
from edgeloom.sources.tables import Source, load_course_graph


def course_connectivity_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return each course's weakly connected component and its size, flagging isolated courses.

    Writes ``components``, ``component_sizes``, ``lone_courses``, and the graph without isolated
    courses as ``vertices`` and ``edges``. A restart on unchanged inputs reuses completed outputs.
    """
    store = TableStore.for_job(spark, "course_connectivity_report", output)
    raw_graph = load_course_graph(spark, source)
    fingerprint = fingerprint_inputs(raw_graph.vertices, raw_graph.edge_rows)
    graph = Graph(
        raw_graph.vertices,
        store.resume("edges", fingerprint, lambda: raw_graph.edges),
        checked=True,
    )
    components, isolated_courses, _ = store.resume_all(
        fingerprint,
        components=lambda: connected_components(graph),
        lone_courses=lambda: graph.annotate(find_isolated_vertices(graph)),
        vertices=lambda: graph.drop_isolated_vertices().vertices,
    )
    sizes = store.resume(
        "component_sizes", fingerprint, lambda: _get_sorted_component_sizes(components)
    )

    courses_with_sizes = graph.annotate(salted_join(components, sizes, "component"))
    return courses_with_sizes.join(
        isolated_courses.select("id", "has_loop"), "id", "left"
    ).selectExpr(
        "id",
        "code",
        "component",
        "size AS component_size",
        "has_loop IS FALSE AS isolated",
    )


def component_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Count the courses in each weakly connected component, largest first."""
    return _get_sorted_component_sizes(
        connected_components(load_course_graph(spark, source))
    )


def singleton_components(spark: SparkSession, source: Source) -> DataFrame:
    """List the courses with no edges to or from another course."""
    graph = load_course_graph(spark, source)
    return graph.annotate(find_isolated_vertices(graph)).select(
        "id", "dept", "code", "label", "has_loop"
    )


def drop_isolated_courses(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Drop courses with no incident edges. Writes the graph as ``vertices`` and ``edges``."""
    store = TableStore.for_job(spark, "drop_isolated_courses", output)
    raw_graph = load_course_graph(spark, source)
    store.write("edges", raw_graph.edges)
    graph = Graph(raw_graph.vertices, store.read("edges"), checked=True)
    store.write("vertices", graph.drop_isolated_vertices().vertices)
    return store.read("vertices")


def required_subgraph_components(spark: SparkSession, source: Source) -> DataFrame:
    """Label the components formed by required edges between courses with more than two credits."""
    graph = (
        load_course_graph(spark, source)
        .filter_vertices("credits > 2")
        .filter_edges(F.col("relationship_type").rlike(r"(?i)\A *REQUIRED *\z"))
        .stored()
    )
    return degrees(graph).select("id", "degree").join(connected_components(graph), "id")


def strong_components(spark: SparkSession, source: Source) -> DataFrame:
    """Return each course's strongly connected component and whether the course is on a cycle."""
    graph = load_course_graph(spark, source)
    return graph.annotate(cycle_membership(graph)).select(
        "id", "code", "component", "on_cycle"
    )


def strong_component_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Count courses and internal edges per strongly connected component, to detect cycles."""
    graph = load_course_graph(spark, source)
    profiles = group_profiles(graph, strongly_connected_components(graph), "component")
    return sort_descending(profiles.drop("outer_edges"), "size", "component")


def condensation_graph(spark: SparkSession, source: Source) -> DataFrame:
    """Contract each strongly connected component into one vertex and return the DAG's edges."""
    graph = load_course_graph(spark, source)
    component_edges = aggregate_group_edges(
        graph, strongly_connected_components(graph), "component"
    )
    return component_edges.where("src_component <> dst_component")


def _get_sorted_component_sizes(components: DataFrame) -> DataFrame:
    return sort_descending(group_sizes(components, "component"), "size", "component")
