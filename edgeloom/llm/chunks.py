"""Compare hashes across a corpus without shuffling one row per hash.

Documents are hash-partitioned into chunks of a few megabytes. Each chunk sends each distinct key
once to the bucket for that key range, packing all records for a bucket into one binary value.
The texts are shuffled once; later passes in the same plan reuse that shuffle.

Each sender writes to at most ``MAX_FAN_OUT`` buckets. Larger corpora use tree aggregation, in which
the first buckets act as relays: each merges the records from one group of chunks and forwards them
to buckets covering narrower key ranges and larger groups. Totals return along the same path. This
keeps messages large at any corpus size and bounds skew: a key present in every document reaches any
one bucket at most ``3 * MAX_FAN_OUT`` times. One relay level supports 150 TB of text.
"""

import itertools
import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.arrays import sizes_to_bounds, from_binary, run_bounds, to_binary
from edgeloom.llm.documents import total_text_bytes

CHUNK_BYTES = 3 << 20
MAX_FAN_OUT = 4096

KEY_COUNT = np.dtype([("name", "<u8"), ("count", "<f4")])

_CHUNKS_PER_BUCKET = 3
_MESSAGES = "sender BIGINT, bucket BIGINT, records BINARY"

Report = tuple[np.ndarray, np.ndarray]


class Aggregator(NamedTuple):
    """Defines how records are aggregated by key and what is sent back to each chunk.

    ``merge`` returns one total per key, sorted by key, and the index of each record's total.
    ``answer`` takes records and their aligned totals, and returns responses and a mask of those to
    send. Relays re-aggregate totals, so with relays a total must be a record with its key in the
    ``name`` field.
    """

    dtype: np.dtype
    merge: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    answer: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray | bool]]


class Chunks:
    """``(doc_id, text)`` rows hash-partitioned into chunks of about ``chunk_bytes`` of text."""

    def __init__(self, texts: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> None:
        num_cores = texts.sparkSession.sparkContext.defaultParallelism
        num_chunks = max(num_cores, math.ceil(total_text_bytes(texts) / chunk_bytes))
        self._rows = texts.withColumn(
            "chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_chunks))
        )
        self._ranges = _ranges_by_level(math.ceil(num_chunks / _CHUNKS_PER_BUCKET))

    @property
    def has_relays(self) -> bool:
        """Whether reports pass through more than one level of buckets."""
        return len(self._ranges) > 1

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        replies: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each chunk, also passing the chunk's replies if ``replies`` is set."""
        groups = self._rows.groupBy("chunk")
        if replies is None:
            return groups.applyInArrow(lambda chunk: func(chunk), schema)
        return groups.cogroup(replies.groupBy("sender")).applyInArrow(
            lambda chunk, chunk_replies: func(
                chunk, _sort_replies_by_key(chunk_replies)
            ),
            schema,
        )

    def report(
        self, func: Callable[..., Report], replies: DataFrame | None = None
    ) -> DataFrame:
        """Call ``func`` as in ``apply`` and partition its output into per-bucket messages.

        ``func`` must return 64-bit keys in ascending order and their records.
        """
        num_ranges = self._ranges[0]

        def build_messages(
            chunk: pa.Table, *chunk_replies: pa.ChunkedArray
        ) -> pa.Table:
            sender = chunk["chunk"][0].as_py()
            group_id = sender // (_CHUNKS_PER_BUCKET * num_ranges)
            return _partition_report(
                sender, group_id, num_ranges, func(chunk, *chunk_replies)
            )

        return self.apply(build_messages, _MESSAGES, replies)

    def reply(self, reports: DataFrame, aggregator: Aggregator) -> DataFrame:
        """Aggregate reports across the corpus and return replies in each chunk's key order."""
        return _aggregate_and_reply(reports, aggregator, self._ranges[1:])


def make_key_counts(keys: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    """Build a ``KEY_COUNT`` structured array from keys and counts."""
    records = np.empty(len(keys), dtype=KEY_COUNT)
    records["name"], records["count"] = keys, counts
    return records


def merge_counts(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``KEY_COUNT`` records by key, for use as ``Aggregator.merge``."""
    keys, inverse_indices = np.unique(records["name"], return_inverse=True)
    return (
        make_key_counts(keys, np.bincount(inverse_indices, records["count"])),
        inverse_indices,
    )


def _ranges_by_level(num_buckets: int) -> list[int]:
    """Return the number of key ranges per level; the last level has at least ``num_buckets``."""
    num_levels = next(n for n in itertools.count(1) if MAX_FAN_OUT**n >= num_buckets)
    fan_out = next(n for n in itertools.count(1) if n**num_levels >= num_buckets)
    return [fan_out**level for level in range(1, num_levels + 1)]


def _partition_report(
    sender: int, group_id: int, num_ranges: int, report: Report
) -> pa.Table:
    """Range-partition a report into one message per target bucket of the sender's group."""
    keys, records = report
    range_ids = (
        (keys >> np.uint64(32)) * np.uint64(num_ranges) >> np.uint64(32)
    ).astype(np.int64)
    bounds = run_bounds(range_ids)
    return pa.table(
        {
            "sender": np.full(len(bounds) - 1, sender, dtype=np.int64),
            "bucket": group_id * num_ranges + range_ids[bounds[:-1]],
            "records": to_binary(records, bounds),
        }
    )


def _aggregate_and_reply(
    messages: DataFrame, aggregator: Aggregator, downstream_ranges: Sequence[int]
) -> DataFrame:
    """Aggregate one level's messages and reply, recursing into later levels for global totals."""

    def forward_partial_totals(bucket: pa.Table) -> pa.Table:
        totals, _ = aggregator.merge(
            from_binary(bucket["records"], aggregator.dtype)[0]
        )
        relay_id = bucket["bucket"][0].as_py()
        num_ranges = downstream_ranges[0]
        return _partition_report(
            relay_id, relay_id // num_ranges, num_ranges, (totals["name"], totals)
        )

    def build_replies(bucket: pa.Table, bucket_replies: pa.Table | None) -> pa.Table:
        records, bounds = from_binary(bucket["records"], aggregator.dtype)
        totals, inverse_indices = aggregator.merge(records)
        if bucket_replies is not None:
            totals, _ = from_binary(
                _sort_replies_by_key(bucket_replies), aggregator.dtype
            )
        responses, send_mask = aggregator.answer(records, totals.take(inverse_indices))
        send_mask = np.broadcast_to(send_mask, len(responses))
        payloads = to_binary(responses[send_mask], sizes_to_bounds(send_mask)[bounds])
        return bucket.drop_columns("records").append_column("records", payloads)

    buckets = messages.groupBy("bucket")
    if not downstream_ranges:
        return buckets.applyInArrow(
            lambda bucket: build_replies(bucket, None), _MESSAGES
        )
    totals_aggregator = aggregator._replace(answer=lambda _, totals: (totals, True))
    replies = _aggregate_and_reply(
        buckets.applyInArrow(forward_partial_totals, _MESSAGES),
        totals_aggregator,
        downstream_ranges[1:],
    )
    return buckets.cogroup(replies.groupBy("sender")).applyInArrow(
        lambda bucket, bucket_replies: build_replies(bucket, bucket_replies), _MESSAGES
    )


def _sort_replies_by_key(replies: pa.Table) -> pa.ChunkedArray:
    return replies.sort_by("bucket")["records"]
