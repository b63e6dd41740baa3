"""Size estimates for partitioning and broadcast decisions."""

import math
import sys

from pyspark.sql import DataFrame, SparkSession

# Minimum and maximum row counts for a task that holds its rows in memory.
# Python workers retain their peak memory while idle, and an executor may have several per core.
MIN_TASK_ROWS = 20_000
MAX_TASK_ROWS = 250_000

_MIN_PARTITION_BYTES = 4 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a job."""
    estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return min(int(estimate), sys.maxsize)


def file_count(df: DataFrame) -> int:
    """Return the number of input files of ``df`` without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


def fits_broadcast(df: DataFrame, fraction: float = 1.0) -> bool:
    """Tell whether a share of ``frame`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) * fraction <= sql_conf.autoBroadcastJoinThreshold()


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that may be read as a single split, before expensive per-row work."""
    spark = df.sparkSession
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    if estimated_bytes(df) > split_bytes:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def partition_count(materialized_df: DataFrame) -> int:
    """Return a fixed shuffle partition count that uses all cores but avoids tiny partitions."""
    spark = materialized_df.sparkSession
    partitions_by_size = estimated_bytes(materialized_df) // _MIN_PARTITION_BYTES
    return min(
        shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, partitions_by_size),
    )


def task_count(spark: SparkSession, rows: int, min_rows: int | None = None) -> int:
    """Return a task count for ``rows`` rows that keeps the cluster busy within memory limits."""
    max_useful_tasks = math.ceil(rows / min(min_rows or MIN_TASK_ROWS, MIN_TASK_ROWS))
    parallelism = min(spark.sparkContext.defaultParallelism, max_useful_tasks)
    return max(1, parallelism, math.ceil(rows / MAX_TASK_ROWS))
