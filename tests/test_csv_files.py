"""Tests for CSV ingestion. All input files, including the malformed ones, are synthetic."""

import csv
import io
import random

import pytest
from py4j.protocol import Py4JJavaError

from edgeloom.sources import csv_files
from edgeloom.sources.csv_files import Field
from tests.support import frame, sort_rows, collect_sorted_rows, spark_settings

LAYOUT = (Field("id", "BIGINT", required=True), Field("code"), Field("title"))


def test_quoted_fields_round_trip_from_csv_writer(spark):
    rng = random.Random(1)

    def random_text():
        return "".join(rng.choices("ab ,\"'\\#\té🍜", k=rng.randrange(6))) or None

    records = [(record_id, random_text(), random_text()) for record_id in range(2_000)]
    files = []
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        body = io.StringIO()
        csv.writer(body, quoting=quoting).writerows(
            [("\ufeffid", "code", "title"), *records]
        )
        files.append((f"{quoting}.csv", body.getvalue()))
    parsed_df = csv_files.parse_uploads(
        frame(spark, files, "file_name STRING, body STRING"), LAYOUT
    )
    expected = sort_rows((*record, None) for record in records * 2)
    assert (
        collect_sorted_rows(parsed_df.select("id", "code", "title", "reason"))
        == expected
    )


def test_quarantined_rows_include_file_line_number_and_reason(spark, tmp_path):
    body = "id,code,title\n1,A,One\n\n1,A,One\n2,B,Two\n2,B,\nthree,C,\n,D,\n5,E\n"
    (tmp_path / "upload.csv").write_text(body)
    parsed_df = csv_files.parse_lines(
        csv_files.read_uploads(spark, str(tmp_path)), LAYOUT
    )
    valid_df, quarantine_df = csv_files.deduplicate_vertices(parsed_df)
    assert collect_sorted_rows(valid_df) == [(1, "A", "One")]
    assert all(row.file_name.endswith("/upload.csv") for row in quarantine_df.collect())
    assert collect_sorted_rows(quarantine_df.drop("file_name")) == [
        (5, "2,B,Two", "conflicting_id"),
        (6, "2,B,", "conflicting_id"),
        (7, "three,C,", "invalid_id"),
        (8, ",D,", "missing_id"),
        (9, "5,E", "wrong_field_count"),
    ]


def test_line_with_excessive_field_count_does_not_fail_load(spark):
    commas, quotes = "," * 30_000, '""' * 30_000
    body = f'id,code,title\n{commas}\n1,"{commas}","{quotes}"\n2,"broken,B'
    files_df = frame(spark, [("wide.csv", body)], "file_name STRING, body STRING")
    parsed_df = csv_files.parse_uploads(files_df, LAYOUT)
    assert collect_sorted_rows(
        parsed_df.selectExpr("line_number", "length(code || title)", "reason")
    ) == [
        (2, None, "wrong_field_count"),
        (3, 60_000, None),
        (4, None, "wrong_field_count"),
    ]


def test_read_csv_strips_bom_and_preserves_whitespace(spark, tmp_path):
    path = tmp_path / "vertices.csv"
    path.write_text(
        '\ufeffNode,Code,Title\r\n1,A 1 ,"One, ""two"""\r\n', encoding="utf-8"
    )
    assert collect_sorted_rows(csv_files.read_csv(spark, str(path), LAYOUT)) == [
        (1, "A 1 ", 'One, "two"')
    ]


def test_read_csv_raises_on_malformed_record(spark, tmp_path):
    path = tmp_path / "vertices.csv"
    path.write_text("Node,Code,Title\none,A,B\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        csv_files.read_csv(spark, str(path), LAYOUT).collect()


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    (tmp_path / "large.csv").write_bytes(
        b"\r\n".join(b"%d" % n for n in range(1, 3_001))
    )
    (tmp_path / "small.csv").write_bytes(b"1\n2\n")
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        lines = csv_files.read_uploads(spark, str(tmp_path)).collect()
    assert len(lines) == 3_002
    assert all(row.line == str(row.line_number) for row in lines)
