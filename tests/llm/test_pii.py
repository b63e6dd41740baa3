"""Tests for PII detection and masking. All names, addresses, numbers and secrets are synthetic."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeloom.llm.pii import Tagger, fit_tagger
from edgeloom.llm.skip_chain import UNKNOWN, SkipChainCrf, TokenGraph
from edgeloom.sources.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, find_reference_pii_spans
from tests.support import sort_rows, collect_sorted_rows

FRAGMENTS = [
    *" .-+@()a_é\U0001f35c1٣",
    "0255",
    "256.",
    "1.2.3",
    "x@y.z",
    "4111 1111",
    "11111111",
]


def extract_pii(tagger, text):
    spans = tagger.tag(pa.array([text])).get(0, [])
    return [(span.kind, text[span.start : span.end]) for span in spans]


@pytest.fixture(scope="module")
def tagger(session, sample_tables):
    return fit_tagger(read_table(session, sample_tables, "documents"))


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_validated_spans_match_reference_patterns(text):
    spans = Tagger.untrained().tag(pa.array([text], pa.string())).get(0, [])
    assert [span[:3] for span in spans if span.checked] == find_reference_pii_spans(
        text
    )


@pytest.mark.parametrize(("last_edge", "error"), [((3, 4), 1e-6), ((3, 0), 0.02)])
def test_beliefs_match_exact_marginals_on_chain_and_cycle(last_edge, error):
    rng = np.random.default_rng(0)
    crf = SkipChainCrf(rng.normal(size=(5, 3)), rng.normal(scale=0.6, size=(2, 3, 3)))
    edges = np.array([(0, 1), (1, 2), (2, 3), last_edge])
    edge_types = np.array([0, 0, 0, 1])
    observed_labels = np.array([UNKNOWN] * 4 + [2])
    marginals = np.zeros((5, 3))
    for labels in map(np.array, product(*[range(3)] * 4, [2])):
        edge_scores = crf.edge_weights[
            edge_types, labels[edges[:, 0]], labels[edges[:, 1]]
        ]
        marginals[range(5), labels] += np.exp(
            crf.node_weights[range(5), labels].sum() + edge_scores.sum()
        )
    beliefs, _ = crf.beliefs(
        TokenGraph(np.arange(5)[:, None], edges, edge_types), observed_labels
    )
    assert beliefs == pytest.approx(marginals / marginals[0].sum(), abs=error)


@pytest.mark.parametrize(
    ("clear", "bare", "kind"),
    [
        ("Dear Dr. Ilsa Vantor", "Vantor", "name"),
        ("ilsa.vantor@mail.example", "Vantor", "name"),
        ("+1 (202) 555-0143", "555 0143", "phone"),
        ("Card number: 4000 1234 5678 9011", "4000123456789011", "card"),
        ('password = "hunter2hunter2"', "hunter2hunter2", "secret"),
    ],
)
def test_label_propagates_from_unambiguous_mention_to_distant_mentions(
    tagger, clear, bare, kind
):
    ambiguous_text = f"{bare} came up. " + "Nothing else did. " * 100
    assert extract_pii(tagger, ambiguous_text * 30) == []
    for repeats in (1, 30):
        entities = extract_pii(
            tagger, f"{ambiguous_text * repeats}{clear}, then: {ambiguous_text}"
        )
        assert entities.count((kind, bare)) >= repeats + 1
        assert len(entities) == repeats + 2


@pytest.mark.parametrize(
    "text",
    [
        "The Order 4000123456789011 of 2024-05-17 cost 1 250 000. The end.",
        "Version 999.1.2.3 has the commit 04dbebab91ab85687d33, says The Board.",
    ],
)
def test_no_false_positives_on_pii_like_text(tagger, text):
    assert extract_pii(tagger, text) == []


def test_detects_adjacent_numbers_that_fail_validation(tagger):
    phone = "+1 (202) 555-0143"
    card = "4111111111111111"
    assert find_reference_pii_spans(f"{phone} {card}") == []
    assert extract_pii(tagger, f"{phone} {card}") == [("phone", phone), ("card", card)]


def test_fine_tuning_generalizes_to_held_out_text():
    examples = [(f"see {5550100 + 37 * n} now", [("phone", 4, 11)]) for n in range(40)]
    tuned_tagger = Tagger.untrained().refine(examples)
    assert extract_pii(Tagger.untrained(), "try 555-0199") == []
    assert extract_pii(tuned_tagger, "try 555-0199") == [("phone", "555-0199")]


@pytest.mark.parametrize(
    "name", ["Maria Jose Garcia Lopez", "Ana Ilsa Rosa Luz Vantor Ruiz Lopez"]
)
def test_detects_full_span_of_long_name_and_later_mentions(tagger, name):
    entities = extract_pii(tagger, f"Mrs {name} wrote from Velmar. Later, Lopez left.")
    assert entities == [("name", name), ("name", "Lopez")]


def test_fine_tuning_learns_names_without_context_cues():
    names = map(
        " ".join, product(["Jo", "Mira", "Tovin", "Ana"], ["Orlen", "Kesh", "Dravo"])
    )
    examples = [
        (f"{name} spoke. Then all left.", [("name", 0, len(name))]) for name in names
    ]
    text = "Ilsa Vantor wrote. Nobody answered."
    assert extract_pii(Tagger.untrained(), text) == []
    assert extract_pii(Tagger.untrained().refine(examples), text) == [
        ("name", "Ilsa Vantor")
    ]


def test_masking_handles_edge_case_rows(spark, tagger):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "7" * 200_000,
        "a" * 200_000 + "@",
        "0" * 5_000 + "256.1.1.1",
    ]
    clean_texts += ["1 " * 50_000 + "1x", "1 " + "Aa-" * 50_000 + "Aa1"]
    masked_by_text = {
        "\U0001f35c a@b.example, 192.0.2.1.": "\U0001f35c [EMAIL], [IP].",
        "+49 4111 1111 1117 5 or Mr Jo Vantor": "[PHONE] or Mr [NAME]",
        "4111111111111111@b.example or jo [at] b [dot] example": "[EMAIL] or [EMAIL]",
    }
    expected = [*((text, text) for text in clean_texts), *masked_by_text.items()] * 2
    docs_df = documents(
        spark, [(None, text) for text, _ in expected], clashing=["spans", "kind"]
    )
    assert collect_sorted_rows(
        docs_df.select("text", tagger.masked("text"))
    ) == sort_rows(expected)
    for text, spans in docs_df.select("text", tagger.spans("text")).collect():
        assert bool(spans) == (text in masked_by_text)


def test_fitting_on_empty_corpus_keeps_prior_weights(spark):
    empty_df = documents(spark, [])
    tagger = fit_tagger(empty_df)
    assert np.array_equal(tagger.crf.node_weights, Tagger.untrained().crf.node_weights)
    assert empty_df.select(tagger.spans("text")).collect() == []
