"""CSV ingestion with an explicit schema. Invalid lines are quarantined without failing the load.

Every file starts with a header, optionally preceded by a byte-order mark. Fields may be quoted but
cannot span lines. Empty fields are read as null and whitespace is not trimmed.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.functions.numbering import with_row_number
from edgeloom.functions.skew import salted_join
from edgeloom.plans.workspace import materialize

_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^,]*+)'

# A cast alone would also accept whitespace padding, "1.5" as an integer, or "NaN" as a double.
_NUMBER_PATTERNS = {
    "BIGINT": r"\A[+-]?[0-9]+\z",
    "DOUBLE": r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z",
}

QUARANTINE_COLUMNS = ("file_name", "line_number", "line", "reason")


class Field(NamedTuple):
    """A column definition in a CSV schema."""

    name: str
    type: str = "STRING"
    required: bool = False


def read_csv(spark: SparkSession, path: str, fields: Sequence[Field]) -> DataFrame:
    """Read trusted CSV files of any size directly from storage, failing on malformed lines."""
    schema = ", ".join(f"`{field.name}` {field.type}" for field in fields)
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, header=True, mode="FAILFAST"
    )


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of uploads as ``(file_name, line_number, line)`` for ``parse_lines``.

    Large files are read by multiple tasks, with lines numbered consecutively across splits.
    """
    raw_lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS row",
        r"regexp_replace(value, '\r\\z', '') AS line",
    )
    lines = with_row_number(raw_lines, ["file_name", "split", "row"], "number")
    file_offsets = lines.groupBy("file_name").agg(F.expr("min(number) AS first"))
    numbered = salted_join(lines, file_offsets, "file_name", spread_by=["number"])
    return numbered.selectExpr("file_name", "number - first + 1 AS line_number", "line")


def parse_uploads(files: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Apply ``parse_lines`` to files that are stored as ``(file_name, body)`` rows."""
    lines = files.selectExpr(
        "file_name", r"posexplode(split(body, '\r?\n')) AS (offset, line)"
    )
    return parse_lines(
        lines.selectExpr("file_name", "offset + 1 AS line_number", "line"), fields
    )


def parse_lines(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse ``(file_name, line_number, line)`` into one row per non-empty data line.

    Adds the typed fields and a rejection ``reason``, which is null for valid lines.
    """
    lines = lines.where("line_number > 1 AND line <> ''")
    lines = lines.hint("rebalance", "file_name", "line_number")
    string_schema = ", ".join(
        f"`{name}` STRING" for name in [*(f.name for f in fields), "_malformed"]
    )
    options = {
        **_CSV_OPTIONS,
        "lineSep": "\n",
        "columnNameOfCorruptRecord": "_malformed",
    }
    # The parser throws on lines with a very large number of fields, so check the count first.
    has_valid_field_count = F.col("line").rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(fields) - 1}}}\z"
    )
    parsed = lines.withColumn(
        "_fields",
        F.from_csv(
            F.when(has_valid_field_count, F.col("line")), string_schema, options
        ),
    )

    is_malformed = F.expr("_fields IS NULL OR _fields._malformed IS NOT NULL")
    reason = F.when(is_malformed, "wrong_field_count")
    typed_columns = []
    for field in fields:
        raw_value = F.expr(f"nullif(_fields.`{field.name}`, '')")
        value = _cast_field(raw_value, field.type)
        if field.required:
            reason = reason.when(raw_value.isNull(), f"missing_{field.name}")
        if field.type != "STRING":
            reason = reason.when(
                raw_value.isNotNull() & value.isNull(), f"invalid_{field.name}"
            )
        typed_columns.append(value.alias(field.name))
    return parsed.select(
        "file_name", "line_number", "line", *typed_columns, reason.alias("reason")
    )


def mark_rejected(lines: DataFrame, condition: str, reason: str) -> DataFrame:
    """Set ``reason`` on lines that match a SQL condition and are not already rejected."""
    return lines.withColumn(
        "reason", F.coalesce("reason", F.when(F.expr(condition), reason))
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their source file, line number and rejection reason."""
    return lines.where("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)


def deduplicate_vertices(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate parsed lines by ``id``. Return the unique rows and the rejected lines.

    Exact duplicates are collapsed. If an id has conflicting valid lines, all of them are rejected,
    since there is no way to determine which is correct.
    """
    lines = materialize(lines)
    valid_lines = lines.where("reason IS NULL")
    attributes = [
        name for name in lines.columns if name not in ("id", *QUARANTINE_COLUMNS)
    ]
    versions = materialize(
        valid_lines.select("id", *attributes)
        .distinct()
        .groupBy("id")
        .agg(
            F.expr("count(1) AS _versions"),
            *[F.first(name).alias(name) for name in attributes],
        )
    )
    conflicting_ids = versions.where("_versions > 1").select("id")
    conflicts = salted_join(
        valid_lines,
        conflicting_ids,
        "id",
        "semi",
        spread_by=("file_name", "line_number"),
    )
    quarantine = get_rejected_lines(lines).unionByName(
        get_rejected_lines(mark_rejected(conflicts, "true", "conflicting_id"))
    )
    return versions.where("_versions = 1").drop("_versions"), quarantine


def _cast_field(raw_value: Column, data_type: str) -> Column:
    if data_type in _NUMBER_PATTERNS:
        raw_value = F.when(raw_value.rlike(_NUMBER_PATTERNS[data_type]), raw_value)
    return raw_value.try_cast(data_type)
