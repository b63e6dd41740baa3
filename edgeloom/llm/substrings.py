"""Substring deduplication: remove passages that already occur in an earlier document.

The corpus is split into chunks and processed in three passes:

1. Recompression reduces every window to a core of high-level symbols. Cores that occur in more
   than one chunk are flagged.
2. Only windows with a shared core can be duplicates. These candidates are verified with a 96-bit
   fingerprint of all their words. Each chunk receives its confirmed duplicates, with a flag for
   whether it holds the first occurrence.
3. Words covered by confirmed windows are removed from all later documents.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from edgeloom.llm.arrays import (
    sizes_to_bounds,
    from_binary,
    parent_indices,
    run_bounds,
    to_binary,
)
from edgeloom.llm.chunks import (
    CHUNK_BYTES,
    KEY_COUNT,
    Chunks,
    Report,
    Aggregator,
    make_key_counts,
    merge_counts,
)
from edgeloom.llm.documents import select_document_texts
from edgeloom.llm.recompression import compute_window_cores
from edgeloom.llm.words import PhraseFingerprints, Words

# Without relays, 32 bits per core suffice within a bucket: a collision costs one verification.
_SHORT_CORE = np.dtype("<u4")
# ``place`` is the window's index within its chunk, and ``first`` is the id of its document.
_WINDOW = np.dtype(
    [
        ("name", "<u8"),
        ("check", "<u4"),
        ("place", "<u4"),
        ("first", "<i8"),
        ("several", "?"),
    ]
)
_REPEAT = np.dtype([("place", "<u4"), ("is_original", "?")])

_RESULT_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, text STRING,"
    " removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
)


def remove_duplicate_substrings(
    documents: DataFrame, window: int = 13, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim. Duplicates are detected on the
    original input, and repeats within one document are kept. Returns ``(doc_id, n_words,
    n_removed, text, removed)``, where ``text`` is the remaining words joined by single spaces and
    ``removed`` lists the ranges of removed word positions.

    A null or empty text has no words, and nothing is removed from a text shorter than a window.
    Rows with a null id are dropped. Rows with the same id each produce a result and are never
    deduplicated against each other. Other columns are ignored. Empty input gives empty output.
    """
    if window < 1:
        raise ValueError("window must be positive")
    chunks = Chunks(select_document_texts(documents), chunk_bytes)
    shared_flags = _flag_shared_cores(chunks, window)
    candidates = chunks.report(
        lambda chunk, replies: _Chunk(chunk, window).suspects(replies), shared_flags
    )
    confirmed = chunks.reply(
        candidates, Aggregator(_WINDOW, _merge_windows, _confirm_duplicates)
    )
    return chunks.apply(
        lambda chunk, replies: _Chunk(chunk, window).cut(replies),
        _RESULT_SCHEMA,
        confirmed,
    )


class _Chunk:
    """The words and sliding windows of the documents in one chunk."""

    def __init__(self, rows: pa.Table, window: int) -> None:
        # Row order can differ between passes, so sort to keep window indices deterministic.
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.window = window
        self.doc_ids = rows["doc_id"].to_numpy()
        self.words = Words.between_spaces(rows["text"])
        self.hashes = self.words.hashes()
        self.names = PhraseFingerprints(self.hashes)
        self.firsts, doc_indices = self.words.windows(window)
        self.owner_ids = self.doc_ids[doc_indices]

    def cores(self, truncate: bool) -> Report:
        """Report the distinct cores, keeping only their low bits if ``truncate`` is set."""
        cores = np.sort(compute_window_cores(self.names, self.firsts, self.window))
        distinct = cores[run_bounds(cores)[:-1]]
        return distinct, (
            distinct.astype(_SHORT_CORE) if truncate else make_key_counts(distinct, 1)
        )

    def suspects(self, replies: pa.ChunkedArray) -> Report:
        """Report distinct candidate windows whose core also occurs in another chunk or document."""
        cores = compute_window_cores(self.names, self.firsts, self.window)
        bounds = run_bounds(cores, self.owner_ids)
        _, core_indices = np.unique(cores[bounds[:-1]], return_inverse=True)
        run_doc_ids = self.owner_ids[bounds[:-1]]
        is_shared = from_binary(replies, bool)[0].copy()
        doc_id_by_core = np.empty(len(is_shared), dtype=np.int64)
        doc_id_by_core[core_indices] = run_doc_ids
        is_shared[core_indices[run_doc_ids != doc_id_by_core[core_indices]]] = True

        candidates = np.flatnonzero(np.repeat(is_shared[core_indices], np.diff(bounds)))
        starts = self.firsts[candidates]
        windows = np.zeros(len(candidates), dtype=_WINDOW)
        windows["name"] = self.names(starts, starts + self.window)
        windows["check"] = self._checks(starts)
        windows["place"], windows["first"] = candidates, self.owner_ids[candidates]
        distinct, _ = _merge_windows(windows)
        return distinct["name"], distinct

    def cut(self, replies: pa.ChunkedArray) -> pa.Table:
        """Remove the words covered by windows confirmed to occur in an earlier document."""
        confirmed, _ = from_binary(replies, _REPEAT)
        fingerprints = self.names(self.firsts, self.firsts + self.window)
        checksums = self._checks(self.firsts)
        entries = pc.index_in(
            fingerprints, value_set=pa.array(fingerprints[confirmed["place"]])
        )
        matched = np.flatnonzero(entries.is_valid().to_numpy(False))
        entries = confirmed[entries.drop_null().to_numpy()]
        starts = self.firsts[matched]
        in_first_doc = self.owner_ids[entries["place"]] == self.owner_ids[matched]
        is_duplicate = checksums[entries["place"]] == checksums[matched]
        is_duplicate &= ~(in_first_doc & entries["is_original"])

        coverage_deltas = np.zeros(len(self.hashes) + 1, dtype=np.int32)
        coverage_deltas[starts[is_duplicate]] += 1
        coverage_deltas[starts[is_duplicate] + self.window] -= 1
        removed = np.cumsum(coverage_deltas[:-1]) > 0
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_words": self.words.counts,
                "n_removed": np.diff(sizes_to_bounds(removed)[self.words.bounds]),
                "text": _join_selected_words(self.words, np.flatnonzero(~removed)),
                "removed": _marked_ranges(self.words, removed),
            }
        )

    def _checks(self, starts: np.ndarray) -> np.ndarray:
        return PhraseFingerprints(self.hashes, seed=1)(
            starts, starts + self.window
        ).astype(np.uint32)


def _flag_shared_cores(chunks: Chunks, window: int) -> DataFrame:
    """Flag the cores of each chunk that also occur in another chunk."""
    truncate = not chunks.has_relays
    aggregator = Aggregator(
        _SHORT_CORE if truncate else KEY_COUNT,
        lambda cores: merge_counts(make_key_counts(cores, 1) if truncate else cores),
        lambda _, totals: (totals["count"] > 1, True),
    )
    return chunks.reply(
        chunks.report(lambda chunk: _Chunk(chunk, window).cores(truncate)), aggregator
    )


def _confirm_duplicates(
    windows: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    replies = np.zeros(len(windows), dtype=_REPEAT)
    replies["place"] = windows["place"]
    replies["is_original"] = windows["first"] == totals["first"]
    return replies, totals["several"]


def _merge_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return deduplicated windows sorted by fingerprint, and each input's index in the result."""
    order = np.lexsort((windows["first"], windows["check"], windows["name"]))
    windows = windows[order]
    bounds = run_bounds(windows["name"], windows["check"])
    group_starts = bounds[:-1]
    merged = windows[group_starts]
    merged["several"] = np.logical_or.reduceat(windows["several"], group_starts)
    merged["several"] |= windows["first"][bounds[1:] - 1] > merged["first"]
    inverse_indices = np.empty_like(order)
    inverse_indices[order] = parent_indices(np.diff(bounds))
    return merged, inverse_indices


def _join_selected_words(words: Words, indices: np.ndarray) -> pa.Array:
    """Join the selected words of each text with single spaces."""
    offsets = np.append(np.column_stack([words.starts, words.ends]), len(words.data))
    selected = to_binary(words.data, offsets).take(2 * indices)
    by_text = pa.ListArray.from_arrays(np.searchsorted(indices, words.bounds), selected)
    return pc.binary_join(by_text, b" ").view(pa.string())


def _marked_ranges(words: Words, mask: np.ndarray) -> pa.Array:
    """Return, for each text, the ranges of word positions where ``mask`` is true."""
    doc_indices = parent_indices(words.counts)
    runs = run_bounds(mask, doc_indices)
    starts = runs[:-1][mask[runs[:-1]]]
    ends = runs[1:][mask[runs[:-1]]]
    doc_starts = words.bounds[doc_indices[starts]]
    ranges = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, words.bounds), ranges)
