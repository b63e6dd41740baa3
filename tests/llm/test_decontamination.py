import os
import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkContext

from edgeloom.llm import decontamination
from edgeloom.llm.decontamination import find_leaks
from edgeloom.llm.edit_distance import find_best_match
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import frame, collect_sorted_rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def edit_distance_last_row(pattern, text, free_start):
    row = [0 if free_start else j for j in range(len(text) + 1)]
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for pos in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        words[pos : pos + 1] = rng.choice([[], ["zzz"], ["zzz", words[pos]]])
    return words


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70), st.lists(st.integers(0, 3))
)
def test_find_best_match_agrees_with_reference_edit_distance(pattern, text):
    distance, start, end = find_best_match(pattern, text)
    assert distance == min(edit_distance_last_row(pattern, text, free_start=True))
    assert (
        distance
        == edit_distance_last_row(pattern, text[start:end], free_start=False)[-1]
    )


def test_recall_at_max_edit_distance_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 8_000)
    rng = random.Random(0)
    items = [generate_words(seed, rng.randint(10, 70)) for seed in range(40)]
    texts, expected = [], {}
    for doc_id in range(600):
        item = items[doc_id % len(items)]
        max_distance = len(item) // 5
        num_edits = (0, max_distance, max_distance, max_distance + 3)[doc_id // 150]
        texts.append(
            generate_words(100 + doc_id, doc_id % 7)
            + apply_random_edits(item, num_edits, rng)
            + generate_words(900 + doc_id, 9)
        )
        if (
            distance := min(edit_distance_last_row(item, texts[-1], free_start=True))
        ) <= max_distance:
            expected[doc_id, doc_id % len(items)] = distance

    benchmark_df = frame(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    leaks_df = find_leaks(
        documents(spark, map(" ".join, texts)), benchmark_df, passage_words=None
    )
    actual = {(row.doc_id, row.item_id): row.distance for row in leaks_df.collect()}
    fuzzy_pairs = [pair for pair, distance in expected.items() if distance]
    assert actual.items() <= expected.items()
    assert all(pair in actual for pair, distance in expected.items() if not distance)
    assert sum(pair in actual for pair in fuzzy_pairs) >= 0.95 * len(fuzzy_pairs)


def test_handles_edge_cases_reformatted_items_and_partial_leaks(spark):
    item = " ".join(generate_words(1, 15))
    long_item = generate_words(2, 200)
    reformatted = item.upper().replace(" ", "!!\n")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"Été \U0001f35c “{reformatted}” end"),
        (None, item),
    ]
    rows += [
        (21, " ".join(long_item[50:70])),
        (22, f"{item} {item}"),
        (22, f"{item} {item}"),
    ]
    rows += [(23, item[:60]), (24, item[60:])]
    items = [
        (1, item),
        (1, item),
        (2, " ".join(long_item)),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    docs_df = documents(spark, rows, clashing=["item_id", "distance", "best"])

    benchmark_df = frame(spark, items, ITEMS_SCHEMA).selectExpr("*", "0 AS doc_id")
    assert collect_sorted_rows(find_leaks(docs_df, benchmark_df)) == [
        (20, 1, 15, 0, 7, 7 + len(reformatted)),
        (21, 2, 20, 0, 0, len(" ".join(long_item[50:70]))),
        (22, 1, 15, 0, 0, len(item)),
    ]


@pytest.mark.parametrize(
    ("size", "edits", "recall"),
    [(20, 0, 1), (20, 1, 0.95), (20, 4, 0.95), (16, 0, 0.95)],
)
def test_detects_excerpts_at_every_offset(spark, size, edits, recall):
    rng = random.Random(0)
    items = [generate_words(seed, 50) for seed in range(4)]
    texts, expected = [], {}
    for doc_id, (item_id, start) in enumerate(
        product(range(len(items)), range(51 - size))
    ):
        item = items[item_id]
        # The excerpts and their edits are synthetic test data.
        excerpt = apply_random_edits(item[start : start + size], edits, rng)
        texts.append(
            generate_words(100 + doc_id, doc_id % 7)
            + excerpt
            + generate_words(900 + doc_id, 9)
        )
        distance_rows = [
            edit_distance_last_row(
                item[offset : offset + 20], texts[-1], free_start=True
            )
            for offset in range(31)
        ]
        expected[doc_id, item_id] = min(map(min, distance_rows))

    benchmark_df = frame(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    leaks_df = find_leaks(documents(spark, map(" ".join, texts)), benchmark_df)
    actual = {(row.doc_id, row.item_id): row.distance for row in leaks_df.collect()}
    assert all(expected[pair] <= distance <= 4 for pair, distance in actual.items())
    assert len(actual.items() & expected.items()) >= recall * len(expected)


def test_short_items_require_exact_match_and_skipped_count_is_logged(spark, caplog):
    # These items and their copies are synthetic test data.
    items = [
        "Who painted the Velmar harbour?",
        "Velmarhafenmalereiverein",
        "the end",
        None,
    ]
    texts = [
        "So: WHO painted the Velmar-harbour",
        "Who painted the Orlen harbour? The end.",
    ]
    texts += ["Ein Velmarhafenmalereiverein", "Velmarhafenmalereivereine"]
    leaks_df = find_leaks(
        documents(spark, texts), frame(spark, enumerate(items), ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(leaks_df) == [(0, 0, 5, 0, 4, 34), (2, 1, 1, 0, 4, 28)]
    assert "2 benchmark items are too short" in caplog.text


def test_detects_embedded_items_in_languages_without_spaces(spark):
    # These items and their edited copies are synthetic test data.
    items = [
        "蓝色的小船，昨天停在𠮷村桥下。",
        "あおいボートが橋の下にある",
        "เรือสีฟ้าจอดอยู่ใต้สะพานเก่า",
    ]
    texts = [
        "他说蓝色的小船, 昨天停在𠮷村桥下了",
        "他说红色的小船昨天停在𠮷村桥下了",
        "蓝色的天空下没有别的东西",
    ]
    texts += [f"あの{items[1]}よ", f"เขาว่า{items[2]}นะ"]
    assert collect_sorted_rows(
        find_leaks(
            documents(spark, texts), frame(spark, enumerate(items), ITEMS_SCHEMA)
        )
    ) == [
        (0, 0, 13, 0, 2, 17),
        (1, 0, 13, 1, 3, 15),
        (3, 1, 13, 0, 2, 15),
        (4, 2, len(items[2]), 0, 6, 6 + len(items[2])),
    ]


def test_blocks_are_indexed_on_executors_and_broadcast_one_at_a_time(
    spark, monkeypatch
):
    driver_pid = os.getpid()
    original_patterns = decontamination._patterns
    original_broadcast = SparkContext.broadcast
    broadcasts = []

    def checked_patterns(*args):
        assert os.getpid() != driver_pid
        return original_patterns(*args)

    def checked_broadcast(sc, value):
        assert not any(previous._jbroadcast.isValid() for previous in broadcasts)
        broadcasts.append(original_broadcast(sc, value))
        return broadcasts[-1]

    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(decontamination, "_patterns", checked_patterns)
    monkeypatch.setattr(SparkContext, "broadcast", checked_broadcast)
    items = [" ".join(generate_words(seed, 250)) for seed in range(3)]
    leaks_df = find_leaks(
        documents(spark, items), frame(spark, enumerate(items), ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(leaks_df) == [
        (i, i, 250, 0, 0, len(item)) for i, item in enumerate(items)
    ]
    assert len(broadcasts) > len(items)


@pytest.mark.parametrize(("texts", "items"), [([], [(1, "a " * 9)]), (["a " * 9], [])])
def test_empty_input_returns_no_leaks(spark, texts, items):
    assert (
        find_leaks(documents(spark, texts), frame(spark, items, ITEMS_SCHEMA)).collect()
        == []
    )
