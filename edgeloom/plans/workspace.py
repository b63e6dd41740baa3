"""Intermediate tables in the cluster's shared checkpoint directory.

Iterative algorithms truncate their lineage by writing Parquet there and reading it back. These
tables survive executor loss and give the optimizer accurate size statistics, so Spark broadcasts
them only when they are actually small.
"""

import logging
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import wraps
from typing import Any, ParamSpec

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from edgeloom.plans.sizing import fits_broadcast
from edgeloom.sources.filesystem import ManagedDirectory

RESULTS_SETTING = "spark.edgeloom.results.dir"

# Disable dictionary encoding so that file size stays close to in-memory size.
_SCRATCH_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

Arguments = ParamSpec("Arguments")

_log = logging.getLogger(__name__)
_scratch_dirs: dict[str, ManagedDirectory] = {}
_scratch_lock = threading.Lock()
_scoped_dirs: ContextVar[list[ManagedDirectory]] = ContextVar("scoped_folders")


@dataclass(frozen=True)
class Saved:
    """A materialized intermediate table and the metrics observed while writing it."""

    frame: DataFrame
    rows: int
    metrics: dict[str, Any]
    folder: ManagedDirectory

    def part(self, condition: str, rows: int) -> DataFrame:
        """Filter the table by a SQL condition that is known to match ``rows`` rows.

        Spark estimates a filtered table at its unfiltered size. The subset is therefore
        materialized separately when that is needed to make it eligible for broadcast.
        """
        filtered = self.frame.where(condition)
        if fits_broadcast(self.frame) or not fits_broadcast(
            self.frame, rows / max(self.rows, 1)
        ):
            return filtered
        return materialize(filtered)

    def release(self) -> None:
        """Delete the table's files. ``frame`` must not be used afterwards."""
        self.folder.remove()


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return root


def new_results_dir(spark: SparkSession, purpose: str) -> str:
    """Log and return a unique directory path for results that outlive the application.

    The path is under ``spark.edgeloom.results.dir`` if set, or else the checkpoint directory.
    """
    root = spark.conf.get(RESULTS_SETTING, None) or shared_root(spark)
    path = ManagedDirectory(spark, root, purpose).path
    _log.warning("no output folder was given, so %s is stored in %s", purpose, path)
    return path


def save(frame: DataFrame, **metrics: str) -> Saved:
    """Write ``frame`` to a scratch table, computing ``metrics`` (SQL aggregates) in the same pass."""
    spark = frame.sparkSession
    directory = ManagedDirectory(spark, _scratch_root(spark), "table")
    _scoped_dirs.get([]).append(directory)
    observation = Observation()
    metric_exprs = [
        F.expr(f"{sql} AS {name}")
        for name, sql in {"rows": "count(1)", **metrics}.items()
    ]
    frame.observe(observation, *metric_exprs).write.options(**_SCRATCH_OPTIONS).parquet(
        directory.path
    )
    metric_values = observation.get
    _log.info("saved (%s): %s", ", ".join(frame.columns), metric_values)
    materialized_df = spark.read.schema(frame.schema).parquet(directory.path)
    return Saved(materialized_df, metric_values.pop("rows"), metric_values, directory)


def materialize(frame: DataFrame) -> DataFrame:
    """Return a materialized copy of ``frame`` for reuse across query plans."""
    return save(frame).frame


def read_saved_tables(tables: Sequence[Saved]) -> DataFrame:
    """Read multiple saved tables with the same schema in a single scan."""
    first_df = tables[0].frame
    paths = [table.folder.path for table in tables]
    return first_df.sparkSession.read.schema(first_df.schema).parquet(*paths)


@contextmanager
def scratch_scope() -> Iterator[list[ManagedDirectory]]:
    """Delete the tables saved within the block on exit, rather than at application shutdown.

    Results must be written or collected inside the block.
    """
    directories: list[ManagedDirectory] = []
    token = _scoped_dirs.set(directories)
    try:
        yield directories
    finally:
        _scoped_dirs.reset(token)
        for directory in directories:
            directory.remove()


def frees_intermediates(
    operator: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate an operator to delete its intermediate tables, except those its result reads."""

    @wraps(operator)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        outer_dirs = _scoped_dirs.get([])
        with scratch_scope() as directories:
            result = operator(*args, **kwargs)
            input_dirs = {file.split("/")[-2] for file in result.inputFiles()}
            outer_dirs.extend(
                directory for directory in directories if directory.name in input_dirs
            )
            directories[:] = [
                directory
                for directory in directories
                if directory.name not in input_dirs
            ]
        return result

    return wrapper


def _scratch_root(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _scratch_lock:
        if app_id not in _scratch_dirs:
            directory = ManagedDirectory(spark, shared_root(spark), "edgeloom-scratch")
            directory.remove_at_exit()
            _scratch_dirs[app_id] = directory
        return _scratch_dirs[app_id].path
