"""Tests for language identification. The pages and URLs are synthetic."""

import pytest

from edgeloom.llm.language import identify_languages, extract_page_features
from edgeloom.llm.language_model import fit_language_model
from edgeloom.sources.tables import read_table
from tests.support import collect_by_id, frame, collect_sorted_rows

EVIDENCE_SCHEMA = "doc_id BIGINT, text STRING, declared STRING, host STRING"
LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
# Two synthetic languages in which the word "taxi" has the same frequency.
FIRST = "kalo miren " * 20
SECOND = "zuwy bedog " * 20
EITHER = "taxi"


@pytest.fixture(scope="module")
def model(session):
    rows = [(1, FIRST + EITHER, "aa"), (2, SECOND + EITHER, "BB-x")]
    rows += [(3, None, "aa"), (4, "q", None)]
    return fit_language_model(frame(session, rows, LABELLED_SCHEMA))


def test_held_out_accuracy_without_metadata(spark, sample_tables):
    docs_df = read_table(spark, sample_tables, "documents")
    held_out_df = docs_df.where("doc_id % 2 = 1").selectExpr(
        "*", "'' AS declared", "'' AS host"
    )
    predictions_df = identify_languages(
        held_out_df, fit_language_model(docs_df.where("doc_id % 2 = 0"))
    )
    rows = predictions_df.join(held_out_df, "doc_id").collect()
    assert all(row.accepted for row in rows)
    assert sum(row.language == row.lang for row in rows) >= 0.95 * len(rows)


@pytest.mark.usefixtures("as_if_large")
def test_metadata_disambiguates_short_text_without_overriding_unambiguous_text(
    spark, model
):
    background_rows = [(FIRST, "aa", f"site{n}.example") for n in range(150)]
    background_rows += [(SECOND, "bb", f"site{n}.test") for n in range(40)]
    background_rows += [(SECOND, "bb", f"blog{n}.mixed.example") for n in range(40)]
    background_rows += [(FIRST, "aa", "aa.mixed.example")] * 20
    cases = {
        (EITHER, None, "unseen.invalid"): "aa",
        (EITHER, None, "unseen.test"): "bb",
        (EITHER, None, "unseen.mixed.example"): "bb",
        (EITHER, None, "AA.mixed.example."): "aa",
        (EITHER, "BB-GB", "other.invalid"): "bb",
        (FIRST, "bb", "site1.test"): "aa",
    }
    docs_df = frame(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate([*cases, *background_rows])],
        EVIDENCE_SCHEMA,
    )
    actual = collect_by_id(
        identify_languages(docs_df, model).select("doc_id", "language")
    )
    assert [actual[doc_id] for doc_id in range(len(cases))] == list(cases.values())


def test_handles_edge_case_rows(spark, model):
    texts = [None, "", "12 !? —", "нет такого " * 9]
    rows = [(doc_id, text, "aa", "h") for doc_id, text in enumerate(texts)]
    rows += [(7, SECOND.upper() * 2_000, None, None), (None, FIRST, "??", "")]
    rows += [(8, FIRST, "zz", None)] * 2
    docs_df = frame(spark, rows, EVIDENCE_SCHEMA).selectExpr(
        "*", "1 AS language", "2 AS share", "3 AS keys"
    )
    assert collect_sorted_rows(
        identify_languages(docs_df, model).drop("confidence")
    ) == [
        *[(doc_id, "und", False) for doc_id in range(4)],
        (7, "bb", True),
        (8, "aa", True),
        (8, "aa", True),
        (None, "aa", True),
    ]


def test_tie_resolves_to_first_language_and_is_not_accepted(spark, model):
    prediction = identify_languages(
        frame(spark, [(1, EITHER, None, None)], EVIDENCE_SCHEMA), model
    ).first()
    assert (prediction.language, prediction.accepted) == ("aa", False)


def test_handles_empty_input(spark):
    model = fit_language_model(frame(spark, [], LABELLED_SCHEMA))
    assert model.languages == ("und",)
    assert identify_languages(frame(spark, [], EVIDENCE_SCHEMA), model).collect() == []


def test_extracts_page_features(spark):
    boilerplate = "<style>p{}</style><script>var t='</p>'</script><!-- no --><nav><a>menu</a></nav>"
    meta_html = '<meta http-equiv="Content-Language" content="fr">deux <script>cut off'
    pages = [
        (
            1,
            "https://me@www.shop.test:80/a?b=c.d",
            f"<HTML LANG='de-AT'>{boilerplate}<p>eins&amp;</p>",
        ),
        (2, "news.example/fr", meta_html),
        (3, None, None),
    ]
    features_df = extract_page_features(
        frame(spark, pages, "page_id BIGINT, url STRING, html STRING")
    )
    assert collect_sorted_rows(
        features_df.selectExpr("page_id", "trim(text)", "declared", "host")
    ) == [
        (1, "eins", "de-AT", "www.shop.test"),
        (2, "deux", "fr", "news.example"),
        (3, None, None, None),
    ]
