"""Grouped aggregations and rankings that avoid sending a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.functions.skew import HotKeys, salted_join
from edgeloom.plans.sizing import partition_count

# Up to this limit, Spark keeps only each group's top rows before shuffling for a ranking window.
MAX_TOP_ROWS = 1000


def majority_vote(
    df: DataFrame,
    key: str,
    value_column: str,
    weight: str = "1",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute the weighted mode of a column per key, ignoring nulls; ties go to the smallest value.

    ``weight`` is an SQL expression for each row's votes. The result has the key, ``winner``,
    ``winner_votes``, the total ``votes`` and the distinct value count, ``choices``.

    Partial aggregation before each of two shuffles handles groups of any size. If ``hot`` reports
    no hot keys, a single shuffle is used.
    """
    non_null_df = df.where(f"`{value_column}` IS NOT NULL")
    if hot and not hot.salts:
        non_null_df = non_null_df.repartition(partition_count(hot.frame), key)
    vote_counts = non_null_df.groupBy(key, value_column).agg(
        F.expr(f"sum({weight}) AS _votes")
    )
    return vote_counts.groupBy(key).agg(
        F.expr(
            f"min(struct(-_votes AS lead, `{value_column}` AS choice)).choice AS winner"
        ),
        F.expr("max(_votes) AS winner_votes"),
        F.expr("sum(_votes) AS votes"),
        F.expr("count(1) AS choices"),
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Keep each group's first ``limit`` rows in the given order, adding a 1-based ``position``."""
    if not 1 <= limit <= MAX_TOP_ROWS:
        raise ValueError(f"limit must be between 1 and {MAX_TOP_ROWS}")
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(f"position <= {limit}")


def with_group_total(df: DataFrame, key: str, value_column: str) -> DataFrame:
    """Add ``total``, the sum of ``value_column`` over the rows with the same non-null key.

    ``df`` is scanned more than once, so it should be materialized.
    """
    totals = df.groupBy(key).agg(F.expr(f"sum(`{value_column}`) AS total"))
    return salted_join(df, totals, key)
