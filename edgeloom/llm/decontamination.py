"""Detect benchmark contamination in documents using word-level fuzzy matching.

Items of similar length share a window size. Document windows of that size are embedded with CGK
walks and looked up in an index of item keys, and every collision is verified by exact edit
distance. Windows sharing too few bigrams with the items to be within the edit limit are skipped;
by the q-gram lemma this causes no false negatives. The corpus is only scanned, never shuffled.

Tasks index the items in blocks and store the indexes in the shared checkpoint directory. Each block
is then broadcast, matched against the corpus and released, one at a time.
"""

import logging
import math
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.arrays import GOLDEN_GAMMA, sizes_to_bounds, concat_ranges
from edgeloom.llm.documents import (
    select_document_texts,
    map_texts,
    total_text_bytes,
    text_or_empty,
)
from edgeloom.llm.edit_distance import CgkHasher, find_best_match
from edgeloom.llm.words import Words
from edgeloom.plans.workspace import Saved, read_saved_tables, save

# Items are indexed and broadcast in blocks of about this much text, with one corpus scan per block.
# Nearly every word starts a passage with its own keys, so an index is far larger than its text.
BLOCK_BYTES = 512 << 10

_PART_BYTES = 16 << 10
_PARTS = "block BIGINT, part BIGINT, data BINARY, unsought BIGINT"

_log = logging.getLogger(__name__)


class _Pattern(NamedTuple):
    item_id: int | None
    words: np.ndarray
    max_edits: int


class _IndexBlock(NamedTuple):
    with_edits: list["_Index"]
    verbatim: list["_Index"]


class _Leak(NamedTuple):
    doc_id: int
    item_id: int | None
    n_words: int
    distance: int
    start: int
    end: int


class _Pickled:
    """Wraps already pickled bytes so that unpickling the wrapper returns the original object."""

    def __init__(self, data: bytes) -> None:
        self._data = data

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._data,)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    edit_share: float = 0.2,
    recall: float = 0.95,
    passage_words: int | None = 20,
    min_words: int = 8,
    min_chars: int = 20,
) -> DataFrame:
    """Return ``(doc_id, item_id, n_words, distance, start, end)`` per item found in a document.

    Texts are compared as lowercase words without punctuation. An item of ``benchmark(item_id,
    text)`` has leaked if a document span is within ``edit_share`` word edits per word of the whole
    item or of any ``passage_words`` consecutive words in it. Each row describes the match with the
    most unchanged words; ``start`` and ``end`` are code point offsets in the document. Exact copies
    are always found, matches at the edit limit are found with probability about ``recall`` or
    higher, and nothing beyond the limit is reported.

    Each Chinese or Japanese character counts as a word. Items shorter than ``min_words`` must match
    exactly. Those that also have fewer than ``min_chars`` alphanumeric characters, including null
    and empty items, are skipped to avoid false positives; their count is logged as a warning.

    Null or empty documents have no leaks. Rows with a null ``doc_id`` are dropped, rows sharing an
    id count as one document or item, and extra columns are ignored. The result is empty if either
    input is empty.
    """
    if not (0 <= edit_share < 0.5 and 0 < recall < 1 and min_words >= 2):
        raise ValueError(
            "expected 0 <= edit_share < 0.5, 0 < recall < 1 and min_words >= 2"
        )
    sc = documents.sparkSession.sparkContext
    texts = select_document_texts(documents)
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty("text").alias("text")
    )
    items = items.distinct()
    num_blocks = max(1, math.ceil(total_text_bytes(items) / BLOCK_BYTES))

    def build_block(block_items: pa.Table) -> pa.Table:
        block, num_skipped = _build_index_block(
            block_items, edit_share, recall, passage_words, min_words, min_chars
        )
        return _serialize_block(block_items["block"][0].as_py(), block, num_skipped)

    def scan_corpus(block: int) -> Saved:
        parts = (
            saved_indexes.frame.where(F.col("block") == block).toArrow().sort_by("part")
        )
        data = b"".join(parts["data"].to_pylist())
        broadcast_block = sc.broadcast(
            _Pickled(data or cloudpickle.dumps(_IndexBlock([], [])))
        )
        schema = ", ".join(f"{name} BIGINT" for name in _Leak._fields)
        try:
            return save(
                map_texts(
                    texts,
                    lambda rows: _search_block(rows, broadcast_block.value),
                    schema,
                )
            )
        finally:
            broadcast_block.destroy()

    items_with_block = items.withColumn(
        "block", F.expr(f"pmod(xxhash64(item_id, text), {num_blocks})")
    )
    grouped_items = items_with_block.repartition(num_blocks, "block").groupBy("block")
    saved_indexes = save(
        grouped_items.applyInArrow(build_block, _PARTS), unsought="sum(unsought)"
    )
    if saved_indexes.metrics["unsought"]:
        _log.warning(
            "%d benchmark items are too short to be sought",
            saved_indexes.metrics["unsought"],
        )
    matches = read_saved_tables([scan_corpus(block) for block in range(num_blocks)])
    saved_indexes.release()

    best_match_sql = "max(struct(n_words - distance AS kept, -start AS early, n_words, distance, start, end))"
    grouped_matches = matches.groupBy("doc_id", "item_id")
    fields = [f"best.{name}" for name in _Leak._fields[2:]]
    return grouped_matches.agg(F.expr(f"{best_match_sql} AS best")).select(
        "doc_id", "item_id", *fields
    )


def _build_index_block(
    items: pa.Table,
    edit_share: float,
    recall: float,
    passage_words: int | None,
    min_words: int,
    min_chars: int,
) -> tuple[_IndexBlock, int]:
    """Return the indexes for a block of items and the number of items skipped as too short."""
    short_items = items.filter(Words.normalised(items["text"]).counts < min_words)
    words = Words.normalised(short_items["text"], fine=True)
    hashes = np.split(words.hashes(), words.bounds[1:-1])
    item_ids = short_items["item_id"].to_pylist()
    eligible_rows = np.flatnonzero(words.characters() >= max(min_chars, 1))
    exact_patterns = [_Pattern(item_ids[row], hashes[row], 0) for row in eligible_rows]
    fuzzy_patterns = _patterns(items, edit_share, passage_words, min_words)
    return _IndexBlock(
        _build_indexes(fuzzy_patterns, recall), _build_indexes(exact_patterns, recall)
    ), len(item_ids) - len(eligible_rows)


def _serialize_block(block_id: int, block: _IndexBlock, unsought: int) -> pa.Table:
    """Pickle a block and split it into small rows, storing the skipped item count in the first."""
    data = cloudpickle.dumps(block)
    rows = [
        {
            "block": block_id,
            "part": part,
            "data": data[start : start + _PART_BYTES],
            "unsought": 0,
        }
        for part, start in enumerate(range(0, len(data), _PART_BYTES))
    ]
    rows[0]["unsought"] = unsought
    return pa.Table.from_pylist(rows)


def _build_indexes(patterns: Iterable[_Pattern], recall: float) -> list["_Index"]:
    """Bucket patterns by length and return one index per bucket, longest first."""
    length_buckets = defaultdict(list)
    for pattern in patterns:
        length_buckets[int(math.log(len(pattern.words), 1.25))].append(pattern)
    return [
        _Index(length_buckets[bucket], recall)
        for bucket in sorted(length_buckets, reverse=True)
    ]


def _patterns(
    items: pa.Table, edit_share: float, passage_words: int | None, min_words: int
) -> Iterator[_Pattern]:
    words = Words.normalised(items["text"])
    hashes = words.hashes()
    for row, item_id in enumerate(items["item_id"].to_pylist()):
        item_hashes = hashes[words.bounds[row] : words.bounds[row + 1]]
        sequences = [item_hashes]
        if passage_words and len(item_hashes) > passage_words:
            passages = sliding_window_view(item_hashes, passage_words)
            sequences += {passage.tobytes(): passage for passage in passages}.values()
        for sequence in sequences:
            if len(sequence) >= min_words:
                yield _Pattern(
                    item_id, sequence, int(len(sequence) * edit_share + 1e-9)
                )


class _Index:
    """An LSH index with a bigram prefilter for patterns of similar length."""

    def __init__(self, patterns: Sequence[_Pattern], recall: float) -> None:
        self.patterns = patterns
        sizes = np.array([len(pattern.words) for pattern in patterns])
        max_edits = np.array([pattern.max_edits for pattern in patterns])
        # An edit removes at most two bigrams and lengthens a match by at most one word.
        self._least_pairs = (sizes - 1 - 2 * max_edits).min()
        self._span = (sizes + max_edits).max()
        word_hashes = np.concatenate([pattern.words for pattern in patterns])
        starts = sizes_to_bounds(sizes)[:-1]

        self._pair_bits = max(16, (32 * len(word_hashes)).bit_length())
        self._has_pair = np.zeros(1 << self._pair_bits, dtype=bool)
        self._has_pair[
            self._slots(_hash_bigrams(word_hashes)[concat_ranges(starts, sizes - 1)])
        ] = True

        self._hasher = CgkHasher.for_recall(
            int(sizes.min()), int(max_edits.max()), recall
        )
        keys = self._hasher.keys(word_hashes, starts).ravel()
        order = np.argsort(keys)
        self._keys, self._key_owners = keys[order], (
            order // self._hasher.walks
        ).astype(np.int32)

    def collisions(
        self, word_hashes: np.ndarray, bigrams: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(pattern_id, start)`` for each window that shares a key with a pattern."""
        bigram_hits = np.pad(self._has_pair.take(self._slots(bigrams)), (1, self._span))
        prefix_sums = np.cumsum(bigram_hits, dtype=np.int32)
        starts = np.flatnonzero(
            prefix_sums[self._span :] - prefix_sums[: -self._span] >= self._least_pairs
        )
        for batch_starts in np.array_split(starts, len(starts) // 4096 + 1):
            keys = self._hasher.keys(word_hashes, batch_starts).ravel()
            lower_bounds = np.searchsorted(self._keys, keys)
            hits = np.flatnonzero(self._keys.take(lower_bounds, mode="clip") == keys)
            counts = (
                np.searchsorted(self._keys, keys[hits], "right") - lower_bounds[hits]
            )
            pattern_ids = self._key_owners[
                concat_ranges(lower_bounds[hits], counts)
            ].astype(np.int64)
            window_starts = np.repeat(batch_starts[hits // self._hasher.walks], counts)
            for encoded_pair in np.unique(
                pattern_ids * len(word_hashes) + window_starts
            ).tolist():
                yield divmod(encoded_pair, len(word_hashes))

    def _slots(self, bigrams: np.ndarray) -> np.ndarray:
        return (bigrams >> np.uint64(64 - self._pair_bits)).view(np.int64)


def _hash_bigrams(word_hashes: np.ndarray) -> np.ndarray:
    return word_hashes[:-1] * GOLDEN_GAMMA + word_hashes[1:]


def _search_block(rows: pa.RecordBatch, block: _IndexBlock) -> pa.RecordBatch:
    leaks = [
        *_iter_leaks(rows, block.with_edits, fine=False),
        *_iter_leaks(rows, block.verbatim, fine=True),
    ]
    schema = pa.schema(dict.fromkeys(_Leak._fields, pa.int64()))
    return pa.RecordBatch.from_pylist([leak._asdict() for leak in leaks], schema)


def _iter_leaks(
    rows: pa.RecordBatch, indexes: Sequence[_Index], fine: bool
) -> Iterator[_Leak]:
    if not indexes:
        return
    words = Words.normalised(rows["text"], fine)
    hashes = words.hashes()
    bigrams = _hash_bigrams(hashes)
    row_by_word = np.repeat(np.arange(len(rows)), words.counts)
    best_scores = defaultdict(int)
    for index in indexes if len(hashes) else ():
        candidate_starts = defaultdict(list)
        for pattern, start in index.collisions(hashes, bigrams):
            candidate_starts[pattern, row_by_word[start]].append(start)

        for (pattern_id, row), starts in candidate_starts.items():
            pattern, (doc_start, doc_end) = (
                index.patterns[pattern_id],
                words.bounds[row : row + 2],
            )
            match_key = (row, pattern.item_id)
            size = len(pattern.words)
            # Even an exact copy of this passage would score below the best match so far.
            if size < best_scores[match_key]:
                continue
            for low, high in _merge_candidate_ranges(starts, size, doc_start, doc_end):
                distance, start, end = find_best_match(
                    pattern.words.tolist(), hashes[low:high].tolist()
                )
                if distance <= pattern.max_edits:
                    best_scores[match_key] = max(
                        best_scores[match_key], size - distance
                    )
                    match_fields = rows["doc_id"][row].as_py(), pattern.item_id, size
                    span = words.code_points(row, low + start, low + end)
                    yield _Leak(*match_fields, distance, *span)


def _merge_candidate_ranges(
    starts: list[int], size: int, first: int, last: int
) -> list[list[int]]:
    """Merge the ranges where a match could overlap a window. ``starts`` must be ascending."""
    merged_ranges: list[list[int]] = []
    for start in starts:
        low = max(start - size, first)
        high = min(start + 2 * size, last)
        if merged_ranges and low <= merged_ranges[-1][1]:
            merged_ranges[-1][1] = high
        else:
            merged_ranges.append([low, high])
    return merged_ranges
