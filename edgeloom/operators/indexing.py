"""Encode column values as contiguous indices, keeping the dictionary as a distributed table."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.numbering import with_row_number
from edgeloom.functions.skew import HotKeys, salted_join
from edgeloom.plans.concurrency import run_concurrently
from edgeloom.plans.levels import union_all


def index_vertices(vertices: DataFrame) -> DataFrame:
    """Add a zero-based ``index`` to the vertices, in descending id order."""
    return with_row_number(vertices, [F.desc("id")], "index")


def fit_dictionary(frame: DataFrame, column: str) -> DataFrame:
    """Return ``(value, index)``: the distinct non-null values in descending lexicographic order.

    Values are sorted as strings, so 9 comes before 80, but they keep their original type.
    """
    values = (
        frame.selectExpr(f"`{column}` AS value").where("value IS NOT NULL").distinct()
    )
    return with_row_number(values, [F.col("value").cast("string").desc()], "index")


def fit_dictionaries(frame: DataFrame, columns: Sequence[str]) -> dict[str, DataFrame]:
    """Fit an independent dictionary for each column."""
    fit_jobs = [partial(fit_dictionary, frame, column) for column in columns]
    return dict(
        zip(columns, run_concurrently(frame.sparkSession, *fit_jobs), strict=True)
    )


def apply_dictionaries(
    frame: DataFrame, dictionaries: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``<column>_index`` for each dictionary. Values not in the dictionary get a null index."""
    indexed = frame
    for column, dictionary in dictionaries.items():
        lookup = dictionary.selectExpr(
            f"value AS `{column}`", f"index AS `{column}_index`"
        )
        indexed = salted_join(
            indexed, lookup, column, "left", hot=HotKeys(frame, column)
        )
    return indexed.select(
        *frame.columns, *[f"{column}_index" for column in dictionaries]
    )


def compare_dictionaries(dictionaries: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(column_name, value, index, agrees)``, flagging entries shared by all columns."""
    entries = union_all(
        dictionary.select(F.lit(column).alias("column_name"), "value", "index")
        for column, dictionary in dictionaries.items()
    )
    is_shared = f"count(1) OVER (PARTITION BY value, index) = {len(dictionaries)}"
    return entries.selectExpr("*", f"{is_shared} AS agrees")
