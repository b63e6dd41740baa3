import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from edgeloom.llm import candidates, similarity
from edgeloom.llm.fingerprints import fingerprint, fingerprint_classes, estimate_jaccard
from edgeloom.llm.near_duplicates import (
    deduplicate_by_class,
    near_duplicate_classes,
    prob_minhash,
)
from edgeloom.llm.shingle_sets import ShingleSets
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import collect_by_id, frame


def shingle_weights(text, weighted):
    words = (text or "").lower().encode().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {
        shingle: 1 + math.log(n) if weighted else 1 for shingle, n in counts.items()
    }


def reference_similarity(x, y):
    pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    return sum(
        n / sum(m * max(p / a, q / b) for (p, q), m in pair_counts.items())
        for (a, b), n in pair_counts.items()
        if a and b
    )


def brute_force_clusters(texts, weighted):
    shingle_sets, labels = [shingle_weights(text, weighted) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if (
            labels[i] != labels[j]
            and reference_similarity(shingle_sets[i], shingle_sets[j]) > 0.8 - 1e-9
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return dict(enumerate(labels))


def apply_random_edits(words, num_edits, seed):
    rng, words = random.Random(seed), list(words)
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"new{seed}x{pos}"
    return words


def make_mixed_corpus():
    """Build a corpus of near-duplicate test cases.

    Includes copies near the similarity threshold, a transitive chain of edited copies,
    documents that share a passage, and a pair with a similarity of exactly 0.8.
    """
    base = generate_words(1, 150)
    passage = generate_words(2, 120)
    edit_chain = [generate_words(3, 150)]
    for seed in range(15):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, 500 + seed))
    texts = (
        [apply_random_edits(base, 1 + seed % 4, seed) for seed in range(70)]
        + edit_chain
        + [base] * 10
    )
    texts += [passage + generate_words(100 + seed, 8 + seed) for seed in range(50)]
    texts += [
        generate_words(4, 104),
        generate_words(4, 84),
        generate_words(5, 104),
        generate_words(5, 83),
        generate_words(6, 40) * 3,
    ]
    random.Random(0).shuffle(texts)
    return [" ".join(words) for words in texts]


def test_exact_and_estimated_similarity_match_reference():
    line = generate_words(0, 12)
    texts = [
        " ".join(line * n + generate_words(1, size))
        for n, size in [(1, 30), (9, 30), (40, 8), (0, 2)]
    ]
    shingle_sets = ShingleSets.of(pa.array(texts), 5, weighted=True)
    signatures = prob_minhash(shingle_sets, 8_192)
    for i, j in combinations(range(len(texts)), 2):
        expected = reference_similarity(
            shingle_weights(texts[i], True), shingle_weights(texts[j], True)
        )
        assert shingle_sets.similarity(i, j) == pytest.approx(expected)
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(
            expected, abs=0.02
        )


def test_minhash_signature_is_independent_of_batch():
    texts = ["short", " ".join(generate_words(0, 3_000)), ""]
    batched = prob_minhash(ShingleSets.of(pa.array(texts), 5, True), 64)
    unbatched = [
        prob_minhash(ShingleSets.of(pa.array([text]), 5, True), 64)[0] for text in texts
    ]
    assert np.array_equal(batched, unbatched)


@pytest.mark.parametrize("operator", [near_duplicate_classes, fingerprint_classes])
def test_clusters_match_brute_force_with_edge_case_rows(spark, operator):
    texts = [*make_mixed_corpus(), *EDGE_CASE_TEXTS, "ONE", "again " * 9]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    docs_df = documents(spark, rows, clashing=["class_id", "sketch", "row", "place"])
    expected = brute_force_clusters(texts, weighted=operator is near_duplicate_classes)

    clusters_df = operator(docs_df)
    deduplicated_df = deduplicate_by_class(docs_df, clusters_df)
    assert collect_by_id(clusters_df) == expected
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        set(expected.values())
    )


def test_keeps_one_document_per_cluster_when_id_has_multiple_texts(spark):
    text_a, text_b, text_c = (" ".join(generate_words(seed, 30)) for seed in range(3))
    docs_df = documents(
        spark, [(1, text_a), (2, text_a), (2, text_b), (3, text_b), (4, text_c)]
    )
    clusters_df = near_duplicate_classes(docs_df)
    assert collect_by_id(clusters_df) == {1: 1, 2: 1, 3: 1, 4: 4}
    assert collect_by_id(deduplicate_by_class(docs_df, clusters_df)) == {
        1: text_a,
        4: text_c,
    }


def test_clusters_match_brute_force_with_oversized_buckets_and_candidate_sets(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(candidates, "MAX_BUCKET", 2)
    monkeypatch.setattr(similarity, "BLOCK_DOCUMENTS", 6)
    texts = make_mixed_corpus()
    clusters_df = near_duplicate_classes(documents(spark, texts))
    assert collect_by_id(clusters_df) == brute_force_clusters(texts, weighted=True)


@pytest.mark.parametrize("operator", [near_duplicate_classes, fingerprint_classes])
def test_empty_input_returns_no_clusters(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_fingerprints_estimate_jaccard_similarity(spark):
    base = generate_words(0, 400)
    pairs = [
        (" ".join(base), " ".join(apply_random_edits(base, num_edits, 1)))
        for num_edits in (0, 5, 30, 400)
    ]
    pairs += [(text, text or "") for text in EDGE_CASE_TEXTS] + [
        (None, "one"),
        ("one", "two"),
    ]
    pairs_df = frame(spark, pairs, "one STRING, other STRING")
    fingerprints_df = pairs_df.withColumns(
        {"a": fingerprint("one", 1_024), "b": fingerprint("other", 1_024)}
    )
    estimates_df = fingerprints_df.select(
        "one", "other", estimate_jaccard(F.col("a"), F.col("b"))
    )
    for text_a, text_b, actual in estimates_df.collect():
        expected = reference_similarity(
            shingle_weights(text_a, False), shingle_weights(text_b, False)
        )
        assert actual == pytest.approx(
            expected, abs=0.05 if 0 < round(expected, 6) < 1 else 1e-9
        )
