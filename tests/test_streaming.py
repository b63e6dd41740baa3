"""Tests for streaming results with late data, duplicate rows and restarts."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from edgeloom.jobs.streams import stream_degrees
from edgeloom.sources.store import TableStore
from edgeloom.sources.tables import read_table
from edgeloom.streaming.edges import (
    StreamingComponents,
    StreamingDegrees,
    StreamingEdgeEdits,
    StreamingMutualEdges,
)
from edgeloom.streaming.live import MergeOnReadTable
from edgeloom.streaming.replay import replay_table
from edgeloom.streaming.visits import StreamingTransitionCounts, StreamingOccupancy
from tests.support import collect_by_id, frame, collect_sorted_rows

EDGES_SCHEMA = "src BIGINT, dst BIGINT, recorded_at TIMESTAMP_NTZ"
EDITS_SCHEMA = (
    "edit_id BIGINT, edit_kind STRING, src BIGINT, dst BIGINT, edited_at TIMESTAMP_NTZ"
)
READINGS_SCHEMA = (
    "step_id BIGINT, visit_id BIGINT, state_id STRING, seen_at TIMESTAMP_NTZ"
)


def day(day_of_month):
    return datetime(2026, 1, day_of_month)


class FileStreamHarness:
    """Write one file per micro-batch to a source directory and stream it into the sink under test."""

    def __init__(self, spark, base_dir, schema, sink_factory):
        self._spark, self._schema = spark, schema
        self._inbox = str(base_dir / "inbox")
        self._open = lambda: sink_factory(str(base_dir / "result"))

    def deliver(self, *rows):
        return self._open().catch_up(self._stream_with(rows))

    def deliver_around_a_stop(self, *rows):
        """Fail the query after the batch is written but before Spark commits it, then restart."""
        stream_df = self._stream_with(rows)
        failing_sink = self._open()
        process_batch = failing_sink.absorb

        def process_batch_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError

        failing_sink.absorb = process_batch_then_fail
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            failing_sink.catch_up(stream_df)
        return self._open().catch_up(stream_df)

    def _stream_with(self, rows):
        frame(self._spark, rows, self._schema).coalesce(1).write.mode("append").parquet(
            self._inbox
        )
        return self._spark.readStream.schema(self._schema).parquet(self._inbox)


def test_degrees_accumulate_across_restart(spark, tmp_path):
    harness = FileStreamHarness(
        spark,
        tmp_path,
        EDGES_SCHEMA,
        lambda path: StreamingDegrees(spark.range(5), path),
    )
    assert collect_by_id(harness.deliver((1, 2, day(5)), (1, 9, day(9)))) == {
        1: (0, 1, day(5)),
        2: (1, 0, day(5)),
    }
    assert collect_by_id(
        harness.deliver_around_a_stop((1, 2, day(1)), (3, 3, None))
    ) == {
        1: (0, 2, day(5)),
        2: (2, 0, day(5)),
        3: (1, 1, None),
    }


def test_connecting_edge_merges_components(spark, tmp_path):
    harness = FileStreamHarness(
        spark,
        tmp_path,
        EDGES_SCHEMA,
        lambda path: StreamingComponents(spark.range(6), path),
    )
    initial_df = harness.deliver(
        (1, 2, None), (4, 3, None), (4, 5, None), (0, 9, None), (9, 1, None)
    )
    assert collect_by_id(initial_df) == {0: 0, 1: 1, 2: 1, 3: 3, 4: 3, 5: 3}
    assert collect_by_id(harness.deliver_around_a_stop((5, 2, None))) == {
        0: 0
    } | dict.fromkeys(range(1, 6), 1)


def test_mutual_edges_emit_one_alert_per_pair(spark, tmp_path):
    harness = FileStreamHarness(
        spark,
        tmp_path,
        EDGES_SCHEMA,
        lambda path: StreamingMutualEdges(spark.range(5), path),
    )
    assert (
        collect_sorted_rows(
            harness.deliver((2, 1, day(5)), (3, 3, day(1)), (1, 9, None), (9, 1, None))
        )
        == []
    )
    assert collect_sorted_rows(harness.deliver_around_a_stop((1, 2, None))) == [
        (1, 2, None, day(5))
    ]
    assert collect_sorted_rows(harness.deliver((1, 2, day(7)), (2, 1, day(2)))) == [
        (1, 2, day(7), day(2))
    ]


def test_late_upsert_does_not_restore_deleted_edge(spark, tmp_path):
    schema = StructType.fromDDL(EDITS_SCHEMA)
    harness = FileStreamHarness(
        spark,
        tmp_path,
        EDITS_SCHEMA,
        lambda path: StreamingEdgeEdits(spark, schema, path),
    )
    delete = (1, "drop", 1, 2, day(5))
    upsert = (4, "put", 3, 4, day(5))
    harness.deliver(delete, (2, "drop", 3, 4, day(5)))
    result_df = harness.deliver_around_a_stop(
        (3, "put", 1, 2, day(4)), upsert, upsert, (5, "x", 1, 2, day(9))
    )
    assert collect_sorted_rows(result_df) == [delete, upsert]


def test_late_step_splits_transition_in_two(spark, tmp_path):
    harness = FileStreamHarness(
        spark,
        tmp_path,
        READINGS_SCHEMA,
        lambda path: StreamingTransitionCounts(spark, path),
    )
    door_step = (1, 7, "door", day(1))
    till_step = (2, 7, "till", day(3))
    assert collect_sorted_rows(harness.deliver(door_step, till_step)) == [
        ("door", "till", 1)
    ]
    counts_df = harness.deliver_around_a_stop((3, 7, "queue", day(2)), till_step)
    assert collect_sorted_rows(counts_df) == [
        ("door", "queue", 1),
        ("queue", "till", 1),
    ]


def test_occupancy_deduplicates_steps_and_visits_across_batches(spark, tmp_path):
    states_df = frame(spark, [("door", 9)], "id STRING, venue_id BIGINT")
    harness = FileStreamHarness(
        spark,
        tmp_path,
        READINGS_SCHEMA,
        lambda path: StreamingOccupancy(states_df, path),
    )
    first_step = (1, 7, "door", day(1))
    harness.deliver(
        first_step,
        (2, None, "door", day(2)),
        (5, 7, "door", None),
        (6, 7, "dor", day(1)),
    )
    occupancy_df = harness.deliver_around_a_stop(
        first_step, (3, 7, "door", day(1)), (7, 8, "door", day(1))
    )
    assert collect_sorted_rows(occupancy_df) == [
        (date(2026, 1, 1), "door", 9, 3, 2),
        (date(2026, 1, 2), "door", 9, 1, 0),
    ]


@pytest.fixture
def rows_scanned(monkeypatch):
    """Record the number of rows scanned by each ``MergeOnReadTable.near`` lookup."""
    counts, original_near = [], MergeOnReadTable.near

    def near_spy(table, keys, before):
        df = original_near(table, keys, before)
        df.collect()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        counts.append(scan.metrics().apply("numOutputRows").value())
        return df

    monkeypatch.setattr(MergeOnReadTable, "near", near_spy)
    return counts


@pytest.mark.usefixtures("as_if_large")
def test_late_steps_avoid_full_history_scan(spark, tmp_path, rows_scanned):
    sink = StreamingTransitionCounts(spark, str(tmp_path))
    seen_at_expr = "make_timestamp_ntz(2026, 1, 1 + 2 * (id % 2), 0, 0, 0)"
    history_df = spark.range(200_000).selectExpr(
        "id", "id DIV 2", "'door'", seen_at_expr
    )
    sink.absorb(history_df.toDF("step_id", "visit_id", "state_id", "seen_at"), 0)
    late_steps = [
        (-visit_id, visit_id, "till", day(2)) for visit_id in (7, 40_000, 99_999)
    ]
    sink.absorb(frame(spark, late_steps, READINGS_SCHEMA), 1)
    assert 0 < sum(rows_scanned) < 200_000 / 20
    new_transitions = [("door", "till", 3), ("till", "door", 3)]
    assert collect_sorted_rows(sink.read()) == [
        ("door", "door", 99_997),
        *new_transitions,
    ]


@pytest.mark.usefixtures("as_if_large")
def test_merging_large_components_avoids_full_scan_and_rewrite(
    spark, tmp_path, rows_scanned
):
    sink = StreamingComponents(spark.range(200_000), str(tmp_path))
    sink.absorb(spark.range(200_000).selectExpr("id % 2 AS src", "id AS dst"), 0)
    sink.absorb(frame(spark, [(50_000, 150_001, None)], EDGES_SCHEMA), 1)
    assert 0 < sum(rows_scanned) < 200_000 / 4
    assert spark.read.parquet(f"{tmp_path}/membership/changes-1-*").count() == 2
    assert collect_sorted_rows(sink.read().groupBy("component").count()) == [
        (0, 200_000)
    ]


def test_snapshots_preserve_rows_and_limit_directory_count(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), "id BIGINT", batches_per_snapshot=2)
    for batch_id in range(10):
        table.add(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    table.add(9, spark.range(9, 10))
    assert collect_sorted_rows(table.read()) == [(row_id,) for row_id in range(10)]
    assert table.read(before=9).count() == 9
    assert len(list(tmp_path.iterdir())) <= 7


def test_table_replay_is_batched_and_idempotent(spark, sample_tables, tables, tmp_path):
    first_run_rows = collect_sorted_rows(
        stream_degrees(spark, sample_tables, str(tmp_path), batches=4)
    )
    assert (
        collect_sorted_rows(
            stream_degrees(spark, sample_tables, str(tmp_path), batches=4)
        )
        == first_run_rows
    )
    assert len(list(tmp_path.glob("degrees/changes-*"))) == 4
    with pytest.raises(ValueError, match="has changed"):
        stream_degrees(spark, tables, str(tmp_path))


def test_multi_file_table_is_streamed_without_copying(spark, sample_tables, tmp_path):
    prereqs_df = read_table(spark, sample_tables, "prereqs")
    prereqs_df.repartition(4).write.parquet(str(tmp_path / "prereqs.parquet"))
    store = TableStore(spark, tmp_path / "output")
    assert replay_table(store, str(tmp_path), "prereqs", batches=2).isStreaming
    assert not (tmp_path / "output").exists()


def test_catalog_table_is_streamed_without_copying(spark, sample_tables, tmp_path):
    prereqs_df = read_table(spark, sample_tables, "prereqs")
    prereqs_df.repartition(4).write.saveAsTable(
        "arriving_rows", path=str(tmp_path / "table")
    )
    stream_df = replay_table(
        TableStore(spark, tmp_path / "output"), None, "arriving_rows", batches=2
    )
    writer = stream_df.writeStream.format("noop").option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert (len(batch_sizes), sum(batch_sizes)) == (2, prereqs_df.count())
    assert not (tmp_path / "output").exists()
