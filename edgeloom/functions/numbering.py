"""Distributed sorting and row numbering without a single-partition bottleneck."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.plans.sizing import shuffle_partitions
from edgeloom.plans.workspace import materialize

# monotonically_increasing_id() puts the row index in these low bits and the partition id above.
_ROW_BITS = 33
_SUBRANGE_LENGTH = 10_000


def sort_descending(df: DataFrame, metric: str, *keys: str) -> DataFrame:
    """Sort in descending order by a metric that may have many ties, such as vertex degree.

    Equal sort values all go to one task, so ties are broken by ``keys`` and then by partition id.
    """
    return df.orderBy(F.desc(metric), *keys, F.spark_partition_id())


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 0
) -> DataFrame:
    """Add a BIGINT column ``name`` that numbers the rows from ``start`` in the given order.

    Rows are range-partitioned, sorted and numbered within each partition. Only the row count of
    each partition is collected to the driver, to compute the partition offsets.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_slot", F.monotonically_increasing_id())
    )
    partition_sql = f"CAST(shiftright(_slot, {_ROW_BITS}) AS INT)"
    partition_sizes = dict(sorted_df.groupBy(F.expr(partition_sql)).count().collect())
    offsets = [start]
    for partition_id in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(partition_id, 0))
    offset_sql = (
        f"array({', '.join(f'{value}L' for value in offsets)})[{partition_sql}]"
    )
    row_number = F.expr(f"{offset_sql} + (_slot & {(1 << _ROW_BITS) - 1}L)")
    return sorted_df.withColumn(name, row_number).drop("_slot")


def explode_range(
    df: DataFrame, first: str, last: str, name: str, longest: int
) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last``, which are SQL expressions.

    If ``longest``, the maximum range length, exceeds ``_SUBRANGE_LENGTH``, ranges are split into
    subranges and repartitioned so that they are exploded in parallel.
    """
    if longest <= _SUBRANGE_LENGTH:
        return df.selectExpr("*", f"explode(sequence({first}, {last})) AS {name}")
    subranges = df.selectExpr(
        "*", f"explode(sequence({first}, {last}, {_SUBRANGE_LENGTH})) AS _run"
    )
    subrange_sql = f"sequence(_run, least(_run + {_SUBRANGE_LENGTH - 1}, {last}))"
    subranges = subranges.repartition(
        shuffle_partitions(df.sparkSession), *subranges.columns
    )
    return subranges.withColumn(name, F.explode(F.expr(subrange_sql))).drop("_run")
