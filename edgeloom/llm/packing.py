"""Pack documents into fixed-length training sequences using best-fit decreasing.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). The steps are ``split_into_pieces``, ``pack_pieces`` and ``assemble_sequences``.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.arrays import (
    sizes_to_bounds,
    parent_indices,
    concat_ranges,
    to_binary,
)
from edgeloom.llm.documents import select_document_texts, iter_text_slices
from edgeloom.llm.tokenization import Encoder, Tokenizer
from edgeloom.plans.sizing import repartition_across_cores
from edgeloom.plans.workspace import save


def split_into_pieces(
    documents: DataFrame, tokenizer: Tokenizer, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` and return ``(doc_id, piece, start, length, ids)``.

    A document longer than ``capacity`` tokens is split so that the first piece holds the remainder
    and the rest are full. ``ids`` are little-endian 32-bit integers. Null or empty text yields one
    piece containing only ``eos_id``. Rows with a null id are dropped, duplicate rows are kept, and
    other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in iter_text_slices(batches):
            token_ids, bounds = encoder.encode(batch["text"], eos_id)
            doc_lengths = np.diff(bounds)
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = parent_indices(piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            ends = (
                doc_lengths[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            starts = np.maximum(ends - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": to_binary(token_ids, sizes_to_bounds(ends - starts)),
                }
            )

    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return repartition_across_cores(select_document_texts(documents)).mapInArrow(
        tokenize_and_split, schema
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 32_768
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Full pieces form their own sequences. The rest are hash-partitioned into shards of about
    ``shard_pieces`` with the same length distribution, and each shard is packed by one task using
    only the lengths. Ties in length are broken by ``doc_id``. Other columns are preserved; existing
    assignments are overwritten. Empty input returns an empty DataFrame.
    """
    saved = save(
        pieces.drop("sequence_id", "offset").withColumn(
            "_row", F.monotonically_increasing_id()
        ),
        partial=f"count_if(length < {capacity})",
        unfit=f"count_if((length BETWEEN 1 AND {capacity}) IS NOT TRUE)",
    )
    if saved.metrics["unfit"]:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    num_shards = max(1, math.ceil(saved.metrics["partial"] / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("_row", "ascending"),
        ]
        shard = shard.sort_by(sort_keys)
        bin_ids, offsets = pack_best_fit(shard["length"].to_numpy().tolist(), capacity)
        row_ids = shard["_row"]
        return pa.table(
            {"_row": row_ids, "sequence_id": row_ids.take(bin_ids), "offset": offsets}
        )

    assignments = (
        saved.frame.where(F.col("length") < capacity)
        .selectExpr(
            "_row", "doc_id", "length", f"pmod(xxhash64(_row), {num_shards}) AS shard"
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, "_row BIGINT, sequence_id BIGINT, offset BIGINT")
    )
    full_piece_defaults = {
        "sequence_id": F.coalesce("sequence_id", "_row"),
        "offset": F.coalesce("offset", F.lit(0)),
    }
    return (
        saved.frame.join(assignments, "_row", "left")
        .withColumns(full_piece_defaults)
        .drop("_row")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``(sequence_id, ids, doc_ids, offsets)``, listing each piece's document and offset."""
    sorted_pieces = F.expr(
        "array_sort(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def pack_best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the fullest bin it fits in. Return the items' bin ids and offsets.

    A bin's id is the index of its first item.
    """
    open_bins = _OpenBins(capacity)
    bin_ids, offsets = [], []
    for index, length in enumerate(lengths):
        bin_id, free_space = open_bins.take_tightest(length) or (index, capacity)
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space > length:
            open_bins.add(bin_id, free_space - length)
    return bin_ids, offsets


class _OpenBins:
    """A segment tree of bins keyed by free space. Each node stores the maximum in its subtree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins_with: list[list[int]] = [[] for _ in range(capacity)]

    def add(self, bin_id: int, free_space: int) -> None:
        self._bins_with[free_space].append(bin_id)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` as ``(bin_id, free_space)``, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        bin_id = self._bins_with[free_space].pop()
        self._refresh(free_space)
        return bin_id, free_space

    def _refresh(self, free_space: int) -> None:
        tree = self._most_room
        node = self._leaves + free_space
        value = free_space if self._bins_with[free_space] else 0
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node //= 2
