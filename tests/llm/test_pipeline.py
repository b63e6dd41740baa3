"""End-to-end corpus pipeline tests. Injected rows, including the email address, are synthetic."""

import random

import pytest

import corpus_pipeline
from edgeloom.sources.store import TableStore
from edgeloom.sources.tables import read_table
from tests.support import frame

DOCUMENTS_TABLE_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
CONFLICTING_COLUMNS = ("language", "class_id", "item_id", "row", "place", "ids")


def write_tables(spark, sample_tables, tables_dir, docs_df):
    docs_df.write.parquet(f"{tables_dir}/documents.parquet")
    read_table(spark, sample_tables, "benchmark").write.parquet(
        f"{tables_dir}/benchmark.parquet"
    )
    return str(tables_dir)


def test_stages_process_injected_rows_and_rerun_skips_completed_stages(
    spark, sample_tables, tmp_path, monkeypatch
):
    sample_df = read_table(spark, sample_tables, "documents")
    english_words = " ".join(
        row.text for row in sample_df.where("lang = 'en'").collect()
    ).split()
    words = [word for word in english_words if word.isalpha() and word.islower()]
    benchmark_text = read_table(spark, sample_tables, "benchmark").first().text

    def make_text(seed, length=200):
        return " ".join(random.Random(seed).choices(words, k=length))

    injected_docs = {
        -1: (None, "language_id"),
        -2: ("", "language_id"),
        -3: ("\u4f60\u597d " * 50, "language_id"),
        -4: (make_text(1), "near_dedup"),
        -5: (make_text(1) + " tail", "near_dedup"),
        -6: (make_text(1), None),
        -7: (f"{make_text(2)} {benchmark_text} {make_text(3)}", "decontamination"),
        -8: (f"{make_text(4)} jo@mail.example", None),
        -9: (make_text(5, 30_000), None),
    }
    rows = [
        (doc_id, text, None, None, None) for doc_id, (text, _) in injected_docs.items()
    ]
    rows += [rows[5], (None, make_text(6), "en", "src0", 0)]
    docs_df = sample_df.union(frame(spark, rows, DOCUMENTS_TABLE_SCHEMA))
    docs_df = docs_df.selectExpr(
        "*", *[f"7 AS {column}" for column in CONFLICTING_COLUMNS]
    )
    tables_dir = write_tables(spark, sample_tables, tmp_path, docs_df)
    pieces_df = corpus_pipeline.run(spark, tables_dir, f"{tmp_path}/out")

    store = TableStore(spark, f"{tmp_path}/out")
    expected_ids = set(injected_docs)
    for stage, _ in corpus_pipeline.STAGES[:-1]:
        expected_ids -= {
            doc_id
            for doc_id, (_, dropped_by) in injected_docs.items()
            if dropped_by == stage
        }
        rows_by_id = {row.doc_id: row for row in store.read(stage).collect()}
        assert store.read(stage).dtypes == docs_df.dtypes
        assert {doc_id for doc_id in rows_by_id if doc_id < 0} == expected_ids
        assert {row[5:] for row in rows_by_id.values()} == {
            (7,) * len(CONFLICTING_COLUMNS)
        }
    assert store.read("language_id").where("doc_id >= 0").count() == sample_df.count()
    assert rows_by_id[-8][1:5] == (
        f"{make_text(4)} [EMAIL]",
        "en",
        None,
        len(make_text(4)) + 8,
    )
    assert sorted(
        row.doc_id for row in pieces_df.where("piece = 0").collect()
    ) == sorted(rows_by_id)

    failing_stages = [
        (stage, lambda *_: pytest.fail("ran again"))
        for stage, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert (
        corpus_pipeline.run(spark, tables_dir, f"{tmp_path}/out").count()
        == pieces_df.count()
    )


def test_pipeline_handles_empty_corpus(spark, sample_tables, tmp_path):
    tables_dir = write_tables(
        spark, sample_tables, tmp_path, frame(spark, [], DOCUMENTS_TABLE_SCHEMA)
    )
    assert corpus_pipeline.run(spark, tables_dir, f"{tmp_path}/out").collect() == []
