"""Merge changes into existing vertex and edge tables."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.skew import salted_join

_INVALID_EDIT_REASON_EXPR = """
    CASE WHEN edit_kind IS NULL OR edit_kind NOT IN ('put', 'drop') THEN 'unknown_kind'
         WHEN src IS NULL OR dst IS NULL THEN 'null_end'
         WHEN edited_at IS NULL THEN 'null_time' END
"""


def upsert_vertices(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates``, one row per id, and add an ``outcome``: inserted, updated or unchanged.

    Every column in ``updates`` is overwritten, even with nulls. Other columns keep their values.
    """
    update_cols = [column for column in updates.columns if column != "id"]
    merged = existing.withColumn("_stored", F.lit(True)).join(
        updates.select("id", F.struct(*update_cols).alias("_new")), "id", "full"
    )
    new = F.col("_new")
    is_unchanged = reduce(
        and_, [F.col(name).eqNullSafe(new[name]) for name in update_cols], F.lit(True)
    )
    outcome = (
        F.when(F.expr("_stored IS NULL"), "inserted")
        .when(new.isNull() | is_unchanged, "unchanged")
        .otherwise("updated")
    )
    values = {
        name: F.when(new.isNull(), F.col(name)).otherwise(new[name])
        for name in update_cols
    }
    return merged.withColumns({**values, "outcome": outcome}).select(
        *existing.columns, "outcome"
    )


def find_invalid_edits(edits: DataFrame) -> DataFrame:
    """Return the edge edits that cannot be applied, each with its ``reason``."""
    return edits.selectExpr("*", f"{_INVALID_EDIT_REASON_EXPR} AS reason").where(
        "reason IS NOT NULL"
    )


def winning_edits(edits: DataFrame) -> DataFrame:
    """Return the latest valid edit per ``(src, dst)``, by ``edited_at`` and then ``edit_id``.

    This is a single aggregation, so it also runs on a stream and can be reapplied to its output.
    """
    return (
        edits.where(f"{_INVALID_EDIT_REASON_EXPR} IS NULL")
        .groupBy("src", "dst")
        .agg(F.expr("max_by(struct(*), struct(edited_at, edit_id)) AS edit"))
        .select("edit.*")
    )


def apply_edits(edges: DataFrame, edits: DataFrame, time_column: str) -> DataFrame:
    """Apply each pair's latest edit: a put replaces all its rows with one, a drop deletes them.

    A put supplies the edge attributes, and its ``edited_at`` becomes the edge's ``time_column``.
    """
    latest_edits = winning_edits(edits)
    upserts = latest_edits.where("edit_kind = 'put'").withColumnRenamed(
        "edited_at", time_column
    )
    unchanged_edges = salted_join(edges, latest_edits, ["src", "dst"], "anti")
    return upserts.select(*edges.columns).unionByName(unchanged_edges)
