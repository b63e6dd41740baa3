"""Naive Bayes language model over the byte trigrams of a text's words."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.grouping import top_n_per_group
from edgeloom.llm.arrays import get_bytes_and_bounds, sum_lists
from edgeloom.llm.documents import (
    select_document_texts,
    document_sampling_key,
    iter_text_slices,
)
from edgeloom.llm.words import letter_byte_mask
from edgeloom.plans.workspace import materialize, scratch_scope

UNDETERMINED = "und"

_TRIGRAM_BITS = 16
_KNUTH_MULTIPLIER = np.uint32(2654435761)
# Fraction of each language's trigrams assumed to come from names, typos and foreign words.
_NOISE = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """Trigram log-probabilities by language. The last language, ``und``, is uniform over trigrams.

    It therefore scores highest on texts that resemble no known language.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-likelihoods, shifted to a maximum of 0, and a has-letters mask."""
        hashes, bounds = _hash_trigrams(texts)
        sums = [
            sum_lists(log_probs.take(hashes), bounds)
            for log_probs in self.log_probabilities
        ]
        # Each letter is in three trigrams but must count as evidence only once.
        scores = np.column_stack(sums).astype(np.float64) / 3
        return scores - scores.max(axis=1, keepdims=True), np.diff(bounds) > 0


def fit_language_model(
    labelled: DataFrame, docs_per_language: int = 500, max_languages: int = 128
) -> LanguageModel:
    """Fit a model on a bounded sample of ``(doc_id, text, lang)`` rows.

    Samples up to ``docs_per_language`` documents from each of the ``max_languages`` most frequent
    languages. Rows without a valid label are skipped; if none remain, the model has only ``und``.
    """
    documents = select_document_texts(
        labelled, parse_language_code("lang").alias("lang")
    )
    labels = documents.select("doc_id", "lang").where(F.col("lang") != UNDETERMINED)
    ranked_languages = labels.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    doc_counts = dict(ranked_languages.take(max_languages))
    languages = sorted(doc_counts)
    # Downsample each language to about twice its sample size to avoid skew from frequent ones.
    rate_cases = [
        f"WHEN '{lang}' THEN {2 * docs_per_language / count}D"
        for lang, count in doc_counts.items()
    ]
    sample_rate = (
        F.expr(f"CASE lang {' '.join(rate_cases)} END") if rate_cases else F.lit(0.0)
    )
    labels = labels.where(document_sampling_key() <= sample_rate)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            hashes, bounds = _hash_trigrams(batch["text"])
            language_ids = pc.index_in(
                batch["lang"], value_set=pa.array(languages)
            ).to_numpy()
            counts = np.bincount(
                hashes + np.repeat(language_ids << _TRIGRAM_BITS, np.diff(bounds))
            )
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

    with scratch_scope():
        sample_keys = top_n_per_group(
            labels, ["lang"], [document_sampling_key()], docs_per_language
        )
        sample = documents.join(
            F.broadcast(materialize(sample_keys)), ["doc_id", "lang"], "semi"
        )
        cell_counts = (
            sample.mapInArrow(count_trigrams, "cell BIGINT, n BIGINT")
            .groupBy("cell")
            .sum("n")
        )
        flat_indices, totals = (
            column.to_numpy() for column in cell_counts.toArrow().columns
        )

    counts = np.zeros((len(languages) + 1, 1 << _TRIGRAM_BITS))
    counts.flat[flat_indices] = totals
    counts[-1] = 1
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - _NOISE) * probs + _NOISE / counts.shape[1]
    return LanguageModel(
        (*languages, UNDETERMINED), np.log(smoothed).astype(np.float32)
    )


def parse_language_code(tag: Column | str) -> Column:
    """Extract the lower-case language code from a tag such as ``en-GB``, or null if it has none."""
    code = F.regexp_extract(F.lower(tag), r"^\s*([a-z]{2,3})(?![a-z])", 1)
    return F.nullif(code, F.lit(""))


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the trigram centred on each letter byte, treating non-letters as word boundaries."""
    data, text_bounds = get_bytes_and_bounds(pc.utf8_lower(texts))
    delimited = np.insert(data * letter_byte_mask(data), text_bounds, 0)
    trigram_starts = np.flatnonzero(delimited[1:] != 0)
    uint32_windows = np.ndarray(
        len(delimited) - 1, "<u4", np.pad(delimited, (0, 2)), strides=(1,)
    )
    hashes = (
        uint32_windows.copy().take(trigram_starts) & np.uint32(0xFFFFFF)
    ) * _KNUTH_MULTIPLIER
    hashes >>= np.uint32(32 - _TRIGRAM_BITS)
    separator_offsets = text_bounds + np.arange(len(text_bounds))
    return hashes.astype(np.int64), np.searchsorted(trigram_starts, separator_offsets)
