"""Shared streaming components: a restartable query and a table with idempotent batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from edgeloom.functions.pruning import build_range_filter
from edgeloom.plans.sizing import fits_broadcast
from edgeloom.plans.workspace import scratch_scope
from edgeloom.sources.filesystem import ManagedDirectory
from edgeloom.sources.store import list_completed_dirs, write_with_marker

BATCHES_PER_SNAPSHOT = 16

_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}


class MergeOnReadTable:
    """A table stored as per-micro-batch deltas, which ``merge`` combines at read time.

    Each batch writes only its changes. A batch replayed after a restart is written again, but only
    one complete directory per batch is ever read. To keep reads fast, every
    ``batches_per_snapshot`` batches are compacted into a snapshot, and snapshots are compacted into
    larger ones in the same way, so a row is rewritten a logarithmic number of times. If ``key`` is
    set, files are sorted by it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
        key: str | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._merge = merge
        self._batches_per_snapshot = batches_per_snapshot
        self._key = key
        self._written: list[tuple[int, ManagedDirectory]] = []
        self._superseded: list[ManagedDirectory] = []

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current table, or its state before the given batch id."""
        return self._merge(self._unmerged(0, before))

    def near(self, keys: DataFrame, before: int) -> DataFrame:
        """Return a superset of the unmerged rows that match the given keys.

        Parquet's page index skips non-matching pages, so looking up a few keys stays cheap as the
        history grows.
        """
        df = self._unmerged(0, before)
        return (
            df if fits_broadcast(df) else df.where(build_range_filter(keys, self._key))
        )

    def add(self, batch_id: int, changes: DataFrame) -> DataFrame:
        """Write a batch's changes and return a DataFrame over the written files."""
        self._tidy_up(batch_id)
        sorted_df = changes.sortWithinPartitions(self._key) if self._key else changes
        path = self._write(sorted_df, "changes", batch_id, batch_id)
        return self._spark.read.schema(self._schema).parquet(path)

    def _tidy_up(self, batch_id: int) -> None:
        """Compact batches into a snapshot or delete superseded directories, if either is due.

        Superseded directories written by this instance are retained until the next snapshot is
        due, because readers may still be using them.
        """
        num_batches = 1
        while batch_id and batch_id % (num_batches * self._batches_per_snapshot) == 0:
            num_batches *= self._batches_per_snapshot
        if num_batches > 1:
            first_batch = batch_id - num_batches
            merged_df = self._merge(self._unmerged(first_batch, batch_id))
            compacted_dirs = [
                directory for start, directory in self._written if start >= first_batch
            ]
            self._written = [
                (start, directory)
                for start, directory in self._written
                if start < first_batch
            ]
            sorted_df = (
                merged_df.orderBy(self._key, *merged_df.columns)
                if self._key
                else merged_df
            )
            self._write(sorted_df, "snapshot", first_batch, batch_id - 1)
            self._superseded += compacted_dirs
        elif (batch_id + 1) % self._batches_per_snapshot == 0:
            while self._superseded:
                self._superseded.pop().remove()

    def _write(
        self, df: DataFrame, kind: str, first_batch: int, last_batch: int
    ) -> str:
        directory = ManagedDirectory(
            self._spark, self._folder, f"{kind}-{first_batch}-{last_batch}"
        )
        self._written.append((first_batch, directory))
        write_with_marker(
            df, directory.path, **(_SMALL_PAGE_OPTIONS if self._key else {})
        )
        return directory.path

    def _unmerged(self, start: int, before: int | None) -> DataFrame:
        """Read each batch in the range once, preferring the largest snapshot that contains it."""
        batch_ranges, paths = [], []
        for path in list_completed_dirs(self._spark, f"{self._folder}/*"):
            _, first_batch, last_batch, _ = path.rpartition("/")[2].split("-")
            batch_ranges.append((int(first_batch), int(last_batch), path))
        for first_batch, last_batch, path in sorted(
            batch_ranges, key=lambda r: (r[0], -r[1])
        ):
            if first_batch >= start and (before is None or last_batch < before):
                paths.append(path)
                start = last_batch + 1
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(*paths)


class StreamingView(ABC):
    """A materialized view in ``folder``, updated incrementally from a stream.

    Restarts resume from the checkpoint. No watermark is set, so late rows are never dropped.
    """

    def __init__(self, folder: str) -> None:
        self._progress = f"{folder}/progress"

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result over all batches processed so far."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored result. Implementations must be idempotent."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations; ``absorb`` receives the rows updated by each batch."""
        return stream

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query with the given trigger, which defaults to ``availableNow``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.absorb(batch_df, batch_id)

        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", self._progress)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available rows and return the result."""
        self.start(stream).awaitTermination()
        return self.read()
