"""Jobs that replay a table through a streaming query and return the stored result.

Rerunning a job with the same ``output`` resumes it. To consume a live source instead, pass any
streaming DataFrame to the classes in ``edgeloom.streaming``.
"""

from pyspark.sql import DataFrame, SparkSession

from edgeloom.sources.store import TableStore
from edgeloom.sources.tables import PREREQUISITE_ENDPOINT_COLUMNS, Source, read_table
from edgeloom.streaming.edges import (
    StreamingComponents,
    StreamingDegrees,
    StreamingEdgeEdits,
    StreamingMutualEdges,
)
from edgeloom.streaming.replay import replay_table
from edgeloom.streaming.visits import StreamingTransitionCounts, StreamingOccupancy

BATCHES = 3


def stream_degrees(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Incrementally update each course's degrees as prerequisite edges arrive."""
    store = TableStore.for_job(spark, "stream_degrees", output)
    processor = StreamingDegrees(_read_course_ids(spark, source), store.folder)
    return processor.catch_up(_read_edge_stream(store, source, "prereqs", batches))


def stream_components(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Incrementally merge weakly connected components as prerequisite edges arrive."""
    store = TableStore.for_job(spark, "stream_components", output)
    processor = StreamingComponents(_read_course_ids(spark, source), store.folder)
    return processor.catch_up(_read_edge_stream(store, source, "prereqs", batches))


def stream_mutual_edge_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Emit one alert per pair of courses that become prerequisites of each other."""
    store = TableStore.for_job(spark, "stream_mutual_edge_alerts", output)
    processor = StreamingMutualEdges(_read_course_ids(spark, source), store.folder)
    return processor.catch_up(_read_edge_stream(store, source, "prereqs", batches))


def stream_edge_edits(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Track the latest state of each edited prerequisite, handling late and duplicate edits."""
    store = TableStore.for_job(spark, "stream_edge_edits", output)
    edits = _read_edge_stream(store, source, "prereq_edits", batches)
    latest_edits = StreamingEdgeEdits(spark, edits.schema, store.folder).catch_up(edits)
    is_active = "edit_kind = 'put'"
    attribute_exprs = [
        f"if({is_active}, {name}, NULL) AS {name}"
        for name in ("relationship_type", "effort")
    ]
    return latest_edits.selectExpr(
        "src", "dst", f"{is_active} AS live", "edit_id", "edited_at", *attribute_exprs
    )


def stream_transition_counts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Incrementally update transition counts from visit events, which may arrive out of order."""
    store = TableStore.for_job(spark, "stream_transition_counts", output)
    events = replay_table(store, source, "visit_steps", batches)
    return StreamingTransitionCounts(spark, store.folder).catch_up(events)


def stream_state_occupancy(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Track daily event and visit counts for each known state."""
    store = TableStore.for_job(spark, "stream_state_occupancy", output)
    events = replay_table(store, source, "visit_steps", batches)
    return StreamingOccupancy(
        read_table(spark, source, "chain_states"), store.folder
    ).catch_up(events)


def _read_course_ids(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "courses").selectExpr("node AS id")


def _read_edge_stream(
    store: TableStore, source: Source, table: str, batches: int
) -> DataFrame:
    return replay_table(store, source, table, batches).withColumnsRenamed(
        PREREQUISITE_ENDPOINT_COLUMNS
    )
