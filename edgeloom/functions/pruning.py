"""Pushdown predicates that let scans of sorted Parquet skip data that cannot match a join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 256


def build_range_filter(keys_df: DataFrame, key: str) -> Column:
    """Return a predicate covering all values of ``key`` with up to about ``MAX_RANGES`` ranges.

    Integers or strings are bucketed by the longest bit or character prefix that fits that limit.
    """
    if dict(keys_df.dtypes)[key] == "string":
        prefixes = [
            F.left(key, F.lit(length)) for length in (256, 32, 16, 12, 8, 6, 4, 2, 1, 0)
        ]
    else:
        prefixes = [
            F.shiftright(F.col(key).cast("long"), bits) for bits in range(0, 64, 4)
        ]
    counts = keys_df.agg(*map(F.approx_count_distinct, prefixes)).first()
    prefix_index = next(
        index for index, count in enumerate(counts) if count <= MAX_RANGES
    )
    ranges = (
        keys_df.groupBy(prefixes[prefix_index]).agg(F.min(key), F.max(key)).collect()
    )
    return _any_of([F.col(key).between(low, high) for _, low, high in ranges])


def _any_of(conditions: Sequence[Column]) -> Column:
    """OR the conditions as a balanced tree, since Spark and Parquet walk filters recursively."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    mid = len(conditions) // 2
    return _any_of(conditions[:mid]) | _any_of(conditions[mid:])
