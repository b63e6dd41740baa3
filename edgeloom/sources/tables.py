"""Input table schemas and readers, and loaders for the course and chain graphs."""

from pyspark.sql import DataFrame, SparkSession

from edgeloom.graph import Graph

SCHEMAS = {
    "courses": "node BIGINT, dept STRING, code STRING, label STRING, credits INT",
    "prereqs": (
        "from_node BIGINT, to_node BIGINT, relationship_type STRING, effort INT,"
        " recorded_at TIMESTAMP_NTZ"
    ),
    "prereq_edits": (
        "edit_id BIGINT, edit_kind STRING, from_node BIGINT, to_node BIGINT,"
        " relationship_type STRING, effort INT, edited_at TIMESTAMP_NTZ"
    ),
    "chain_states": "id STRING, state_name STRING, venue_id BIGINT, stage STRING",
    "chain_edges": "src STRING, dst STRING, weight DOUBLE",
    "visit_steps": (
        "step_id BIGINT, visit_id BIGINT, venue_id BIGINT, state_id STRING, seen_at TIMESTAMP_NTZ"
    ),
    "graph_files": "file_name STRING, kind STRING, body STRING",
}

# Maps the prerequisite tables' endpoint columns to the standard edge column names.
PREREQUISITE_ENDPOINT_COLUMNS = {"from_node": "src", "to_node": "dst"}

Source = str | None


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read ``<source>/<name>.parquet``, or the catalog table ``name`` if ``source`` is None."""
    if source is None:
        return spark.table(name)
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(source, name))


def table_path(source: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{source}/{name}.parquet"


def load_course_graph(
    spark: SparkSession,
    source: Source,
    courses_table: str = "courses",
    prereqs_table: str = "prereqs",
) -> Graph:
    """Load the course catalog as a graph with edges from prerequisites to dependent courses."""
    return Graph.from_tables(
        read_table(spark, source, courses_table),
        read_table(spark, source, prereqs_table),
        id_column="node",
        src_column="from_node",
        dst_column="to_node",
    )


def load_chain_graph(
    spark: SparkSession,
    source: Source,
    states_table: str = "chain_states",
    edges_table: str = "chain_edges",
) -> Graph:
    """Load the venue states as a graph with weighted transition edges."""
    return Graph(
        read_table(spark, source, states_table), read_table(spark, source, edges_table)
    )
