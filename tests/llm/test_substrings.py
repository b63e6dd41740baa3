import random
import re

import numpy as np
import pyarrow as pa
import pytest

from edgeloom.llm.chunks import Chunks
from edgeloom.llm.recompression import compute_window_cores
from edgeloom.llm.substrings import remove_duplicate_substrings
from edgeloom.llm.words import PhraseFingerprints, Words
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words


def brute_force(rows, window):
    tokenized_docs = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows
    ]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(tokenized_docs):
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized_docs:
        removed_positions = {
            pos
            for start in range(len(words) - window + 1)
            if first_doc_by_ngram[tuple(words[start : start + window])] < doc_id
            for pos in range(start, start + window)
        }
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduplicated_text, sorted(
            removed_positions
        )


def assert_matches_brute_force(docs_df, rows, window):
    result = remove_duplicate_substrings(docs_df, window, chunk_bytes=4_000).collect()
    actual = [
        (*row[:4], [pos for span in row.removed for pos in range(*span)])
        for row in result
    ]
    assert sorted(actual) == sorted(brute_force(rows, window))


def cores_of(words, window):
    tokenized = Words.between_spaces(pa.array([" ".join(words)]))
    return compute_window_cores(
        PhraseFingerprints(tokenized.hashes()), tokenized.windows(window)[0], window
    )


@pytest.mark.parametrize("window", [1, 2, 5, 13, 50])
@pytest.mark.parametrize("vocabulary", [1, 2, 3, 50])
def test_equal_windows_have_equal_cores_in_any_context(window, vocabulary):
    rng = random.Random(window)
    passage = generate_words(0, 120, vocabulary)
    words = []
    for seed in range(150):
        start = rng.randrange(60)
        words += (
            generate_words(seed, rng.randrange(6), vocabulary)
            + passage[start : start + window + 5]
        )
    core_by_ngram = {}
    for start, core in enumerate(cores_of(words, window)):
        assert (
            core_by_ngram.setdefault(tuple(words[start : start + window]), core) == core
        )


def test_longer_windows_produce_fewer_distinct_cores():
    words = generate_words(0, 20_000)
    short_density, long_density = (
        len(np.unique(cores_of(words, window))) / len(words) for window in (13, 100)
    )
    assert long_density < 0.3 and short_density < 0.8


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(13, 5_000), (13, 2), (4, 12), (50, 5_000)]
)
def test_removes_duplicate_passages_from_later_documents(spark, window, vocabulary):
    rng = random.Random(1)
    passage = generate_words(0, 200, vocabulary)
    rows = []
    for doc_id in rng.sample(range(-100, 100), 80):
        start = rng.randrange(100)
        size = window + rng.choice([-1, 0, 1, 30])
        filler = generate_words(1_000 + doc_id, rng.randrange(60), vocabulary)
        rows.append(
            (
                doc_id,
                " ".join(filler[:20] + passage[start : start + size] + filler[20:]),
            )
        )
    assert_matches_brute_force(documents(spark, rows), rows, window)


def test_result_is_independent_of_chunk_row_order_across_passes(spark, monkeypatch):
    original_apply = Chunks.apply

    def apply_permuted(chunks, func, *args):
        def call_with_permuted_rows(chunk, *func_args):
            return func(
                chunk.take(np.random.default_rng().permutation(len(chunk))), *func_args
            )

        return original_apply(chunks, call_with_permuted_rows, *args)

    monkeypatch.setattr(Chunks, "apply", apply_permuted)
    rows = [
        (i // 2, " ".join(generate_words(i, i) + generate_words(-i % 7, 20)))
        for i in range(60)
    ]
    assert_matches_brute_force(documents(spark, rows), rows, 13)


def test_removes_all_duplicates_and_keeps_first_occurrence_with_relays(
    spark, monkeypatch
):
    monkeypatch.setattr("edgeloom.llm.chunks.MAX_FAN_OUT", 4)
    common_suffix = generate_words(0, 15)
    texts = [
        generate_words(1 + n, 80) + generate_words(500 + n % 70, 14) + common_suffix
        for n in range(130)
    ]
    rows = [(i * 7 % 120, " ".join(words)) for i, words in enumerate(texts)]
    docs_df = documents(spark, rows)
    assert Chunks(docs_df, chunk_bytes=4_000).has_relays
    assert_matches_brute_force(docs_df, rows, 13)


def test_handles_edge_case_rows(spark):
    passage = generate_words(0, 30)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (50, " ".join(passage * 2)),
        (50, " ".join(passage)),
    ]
    rows += [
        (51, "\n\t".join(passage)),
        (52, " ".join(passage).upper()),
        (-(2**63), "again " * 13),
    ]
    docs_df = documents(
        spark, [*rows, (None, "no id")], clashing=["chunk", "records", "removed"]
    )
    assert_matches_brute_force(docs_df, rows, 13)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_matches_brute_force(documents(spark, rows), rows, 13)
