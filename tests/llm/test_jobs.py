"""Validate the corpus jobs on the sample tables against SQL or Python reference results."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece

from edgeloom.llm import jobs, jobs_sql
from tests.llm.support import make_reference_encoder, find_reference_pii_spans
from tests.support import collect_by_id, sort_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def texts(sample_tables):
    rows = (
        pq.read_table(f"{sample_tables}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in rows}


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def test_formatted_conversations(spark, sample_tables):
    expected = defaultdict(str)
    for row in (
        pq.read_table(f"{sample_tables}/conversations.parquet")
        .sort_by("turn")
        .to_pylist()
    ):
        expected[row["conv_id"]] += f"### {row['role']}:\n{row['text']}</turn>\n"
    formatted_df = jobs.formatted_conversations(spark, sample_tables)
    assert collect_by_id(formatted_df.select("conv_id", "formatted")) == expected


def test_document_fingerprints(spark, sample_tables, texts):
    actual = collect_by_id(jobs.document_fingerprints(spark, sample_tables))
    by_text = {}
    assert all(
        by_text.setdefault(text, actual[doc_id]) == actual[doc_id]
        for doc_id, text in texts.items()
    )
    assert (
        0.9 * len(by_text)
        < len({class_id for _, class_id in actual.values()})
        < len(texts)
    )


def test_repeated_passages(spark, sample_tables):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_tables}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(jobs_sql.REPEATED_PASSAGES).fetchall()
    assert any(removed for _, _, removed, _ in expected)
    assert collect_sorted_rows(
        jobs.repeated_passages(spark, sample_tables)
    ) == sort_rows(expected)


def test_personal_data(spark, sample_tables, texts):
    actual = collect_by_id(jobs.personal_data(spark, sample_tables))
    assert actual.keys() == texts.keys()
    for doc_id, (*counts, digest, spans) in actual.items():
        reference_spans = find_reference_pii_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in reference_spans]
        kinds = [kind for kind, _, _ in reference_spans]
        assert counts == [
            kinds.count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(","))
        assert not spans or re.search("[0-9@]", texts[doc_id])


def test_benchmark_leaks(spark, sample_tables, texts):
    items = pq.read_table(f"{sample_tables}/benchmark.parquet").to_pylist()
    exact_matches = {
        (doc_id, item["item_id"])
        for doc_id in texts
        for item in items
        if item["text"] in texts[doc_id]
    }
    actual = {row[:2] for row in jobs.benchmark_leaks(spark, sample_tables).collect()}
    assert exact_matches and exact_matches <= actual
    assert len(actual) <= len(exact_matches) + 2


def test_corpus_languages(spark, sample_tables, texts):
    pages = pq.read_table(f"{sample_tables}/pages.parquet").to_pylist()
    rows = jobs.corpus_languages(spark, sample_tables).collect()
    language_by_page = {row.page_id: row.language for row in rows if row.doc_id is None}
    matches_declared = [
        f'lang="{language_by_page[page["page_id"]]}"' in page["html"] for page in pages
    ]
    assert len(rows) == len(texts) + len(pages)
    assert np.mean(matches_declared) >= 0.9


def test_packed_pieces(spark, sample_tables, texts):
    encode = make_reference_encoder("byte_bpe_50k.json")
    seq_lengths = defaultdict(int)
    token_ids = {doc_id: [*encode(text), 2] for doc_id, text in texts.items()}
    for row in jobs.packed_pieces(spark, sample_tables).orderBy("offset").collect():
        assert row.ids_crc32 == checksum(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert max(seq_lengths.values()) == 1024
    assert (
        sum(seq_lengths.values())
        == sum(map(len, token_ids.values()))
        >= 0.95 * 1024 * len(seq_lengths)
    )


def test_token_counts(spark, sample_tables, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    counts = {doc_id: len(model.encode(text)) for doc_id, text in texts.items()}
    assert collect_by_id(
        jobs.token_counts(spark, sample_tables, cache=str(tmp_path))
    ) == {
        doc_id: (len(text.encode()), counts[doc_id], counts[doc_id] > 4096)
        for doc_id, text in texts.items()
    }


def test_stored_tokens(spark, sample_tables, texts, tmp_path):
    encode = make_reference_encoder("word_bpe_49k.json")
    expected = {}
    start = 0
    for doc_id, text in texts.items():
        token_ids = [*encode(text), 2]
        expected[doc_id], start = (
            start,
            len(token_ids),
            checksum(token_ids),
        ), start + len(token_ids)
    assert (
        collect_by_id(
            jobs.stored_tokens(spark, sample_tables, output=f"{tmp_path}/ids")
        )
        == expected
    )
