"""Jobs that ingest uploads and edits into stored tables, quarantining invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.graph import Graph
from edgeloom.operators.edits import apply_edits, find_invalid_edits, upsert_vertices
from edgeloom.operators.indexing import apply_dictionaries, fit_dictionaries
from edgeloom.operators.validation import classify_edge_rows, require_unique_ids
from edgeloom.plans.workspace import materialize
from edgeloom.sources.csv_files import (
    Field,
    parse_uploads,
    mark_rejected,
    get_rejected_lines,
    deduplicate_vertices,
)
from edgeloom.sources.store import TableStore
from edgeloom.sources.tables import (
    PREREQUISITE_ENDPOINT_COLUMNS,
    Source,
    load_course_graph,
    read_table,
)

# Schema for each kind of uploaded file, with columns in file order.
LAYOUTS = {
    "courses": (
        Field("id", "BIGINT", required=True),
        Field("dept"),
        Field("code"),
        Field("label"),
    ),
    "prereqs": (
        Field("src", "BIGINT", required=True),
        Field("dst", "BIGINT", required=True),
        Field("relationship_type"),
    ),
    "chain_states": (Field("id", required=True), Field("name")),
    "chain_edges": (
        Field("src", required=True),
        Field("dst", required=True),
        Field("weight", "DOUBLE", required=True),
    ),
}


def load_course_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the uploaded course files into a vertex table with unique ids.

    Writes ``courses`` and ``rejected_course_lines``.
    """
    store = TableStore.for_job(spark, "load_course_files", output)
    courses, rejected_lines = deduplicate_vertices(
        _read_upload_lines(spark, source, "courses")
    )
    store.write_all(courses=courses, rejected_course_lines=rejected_lines)
    return store.read("courses")


def load_prerequisite_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the uploaded prerequisite files into an edge table, one row per valid line.

    Writes ``prerequisites`` and ``rejected_prerequisite_lines``. A rerun overwrites both.
    """
    store = TableStore.for_job(spark, "load_prerequisite_files", output)
    lines = materialize(_read_upload_lines(spark, source, "prereqs"))
    edges = lines.where("reason IS NULL").select(
        "file_name", "src", "dst", "relationship_type"
    )
    store.write_all(
        prerequisites=edges, rejected_prerequisite_lines=get_rejected_lines(lines)
    )
    return store.read("prerequisites")


def load_chain_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the uploaded state and transition files as a graph, and return its transitions.

    Writes ``states``, ``transitions`` and ``rejected_chain_lines``.
    """
    store = TableStore.for_job(spark, "load_chain_files", output)
    states, transitions, rejected_lines = _load_uploaded_chain(spark, source)
    store.write_all(
        states=states, transitions=transitions, rejected_chain_lines=rejected_lines
    )
    stored_graph = Graph(store.read("states"), store.read("transitions"), checked=True)
    return stored_graph.triplets().selectExpr(
        "edge.*", "src.name AS src_name", "dst.name AS dst_name"
    )


def rejected_upload_lines(spark: SparkSession, source: Source) -> DataFrame:
    """List every rejected upload line with its file name, line number and rejection reason."""
    _, course_rejects = deduplicate_vertices(
        _read_upload_lines(spark, source, "courses")
    )
    *_, chain_rejects = _load_uploaded_chain(spark, source)
    prerequisite_rejects = get_rejected_lines(
        _read_upload_lines(spark, source, "prereqs")
    )
    return course_rejects.union(prerequisite_rejects).union(chain_rejects)


def course_graph_build(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build a validated course graph and return every prerequisite row with its validation status.

    Writes ``vertices``, ``edges`` and ``rejected_edges``. Fails on a null or duplicate course id.
    """
    store = TableStore.for_job(spark, "course_graph_build", output)
    graph = load_course_graph(spark, source)
    require_unique_ids(graph.vertices)
    classified_edges = materialize(classify_edge_rows(graph))
    store.write_all(
        vertices=graph.vertices,
        edges=classified_edges.where("status = 'ok'").drop("status"),
        rejected_edges=classified_edges.where("status <> 'ok'"),
    )
    stored_graph = Graph(store.read("vertices"), store.read("edges"), checked=True)
    return stored_graph.edges.withColumn("status", F.lit("ok")).unionByName(
        store.read("rejected_edges")
    )


def course_catalog_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert the uploaded courses into the stored table and return each course with its outcome.

    Writes ``courses``, initialized from the source table, and ``rejected_course_lines``.
    """
    store = TableStore.for_job(spark, "course_catalog_upsert", output)
    if store.exists("courses"):
        existing_courses = store.read("courses")
    else:
        existing_courses = read_table(spark, source, "courses").withColumnRenamed(
            "node", "id"
        )
    uploads, rejected_lines = deduplicate_vertices(
        _read_upload_lines(spark, source, "courses")
    )
    merged = upsert_vertices(existing_courses, uploads)
    store.write_all(
        courses=merged.drop("outcome"), rejected_course_lines=rejected_lines
    )
    return merged


def prerequisite_edit_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply the latest upsert or delete for each (src, dst) pair to the stored prerequisites.

    Writes ``prerequisites``, initialized from the source table, and ``rejected_edits``.
    """
    store = TableStore.for_job(spark, "prerequisite_edit_merge", output)
    if store.exists("prerequisites"):
        existing_edges = store.read("prerequisites")
    else:
        existing_edges = read_table(spark, source, "prereqs").withColumnsRenamed(
            PREREQUISITE_ENDPOINT_COLUMNS
        )
    edits = read_table(spark, source, "prereq_edits").withColumnsRenamed(
        PREREQUISITE_ENDPOINT_COLUMNS
    )
    store.write_all(
        prerequisites=apply_edits(existing_edges, edits, "recorded_at"),
        rejected_edits=find_invalid_edits(edits),
    )
    return store.read("prerequisites")


def _read_upload_lines(spark: SparkSession, source: Source, kind: str) -> DataFrame:
    files = read_table(spark, source, "graph_files").where(f"kind = '{kind}'")
    return parse_uploads(files, LAYOUTS[kind])


def _load_uploaded_chain(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the accepted states, the valid transitions among them, and the rejected lines."""
    states, state_rejects = deduplicate_vertices(
        _read_upload_lines(spark, source, "chain_states")
    )
    lines = _read_upload_lines(spark, source, "chain_edges")
    lines = materialize(
        mark_rejected(lines, "weight NOT BETWEEN 0 AND 1", "weight_out_of_range")
    )
    reason = F.expr("coalesce(reason, nullif(status, 'ok'))")
    lines = classify_edge_rows(Graph(states, lines)).withColumn("reason", reason)
    transitions = lines.where("reason IS NULL").select("src", "dst", "weight")
    return states, transitions, state_rejects.union(get_rejected_lines(lines))


def index_numeric_columns(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Dictionary-encode prerequisite ``src``, ``dst`` and ``effort`` separately, by string value.

    Rows with a null in any of the three are dropped. Writes one ``<column>_dictionary`` per column,
    for use with ``indexing.apply_dictionaries``.
    """
    store = TableStore.for_job(spark, "index_numeric_columns", output)
    edges = (
        load_course_graph(spark, source)
        .edge_rows.select("src", "dst", "effort")
        .dropna()
    )
    dictionaries = fit_dictionaries(edges, edges.columns)
    store.write_all(
        **{f"{column}_dictionary": table for column, table in dictionaries.items()}
    )
    return apply_dictionaries(edges, dictionaries)
