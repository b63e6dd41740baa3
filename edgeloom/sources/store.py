"""Versioned storage for named result tables under a root directory."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgeloom.plans.concurrency import run_concurrently
from edgeloom.plans.levels import union_all
from edgeloom.plans.workspace import new_results_dir, scratch_scope
from edgeloom.sources.filesystem import glob_paths

_log = logging.getLogger(__name__)


class TableStore:
    """Versioned Parquet tables at ``<folder>/<name>/v<number>``. Supports one writer job at a time.

    Writes add a version and reads use the latest complete one. Nothing is overwritten, so a job
    can replace the table it is reading, and an interrupted write leaves the table intact.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._schemas: dict[str, StructType] = {}

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, folder: str | None
    ) -> "TableStore":
        """Open a store at ``folder``, defaulting to a new results directory named after the job."""
        return cls(spark, folder or new_results_dir(spark, job_name))

    def exists(self, name: str) -> bool:
        """Return whether the table has a complete version."""
        return self._current(name) is not None

    def location(self, name: str) -> str:
        """Return the path of the table's latest complete version."""
        path = self._current(name)
        if path is None:
            raise FileNotFoundError(f"no table {name!r} in {self.folder}")
        return path

    def stamp(self, name: str) -> str | None:
        """Return the latest version's input fingerprint, or None if the table does not exist."""
        path = self._current(name)
        return path and _parse_version(path)[1]

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        path = self.location(name)
        schema = self._schemas.get(path)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            path
        )

    def write(
        self, name: str, df: DataFrame, fingerprint: str = "", **options: str
    ) -> None:
        """Write ``df`` as a new version of the table. ``fingerprint`` identifies its inputs."""
        versions = glob_paths(self.spark, f"{self.folder}/{name}/v[0-9]*")
        latest_version = _parse_version(versions[-1])[0] if versions else 0
        path = f"{self.folder}/{name}/v{latest_version + 1:06d}" + (
            f"-{fingerprint}" if fingerprint else ""
        )
        write_with_marker(df, path, **options)
        self._schemas[path] = df.schema
        _log.info("stored %s in %s", name, path)

    def write_all(self, **tables: DataFrame) -> None:
        """Write multiple independent tables concurrently."""
        run_concurrently(
            self.spark, *[partial(self.write, *table) for table in tables.items()]
        )

    def resume(
        self, name: str, fingerprint: str, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return a stage's table, computing it unless a non-empty ``fingerprint`` matches its own."""
        if not fingerprint or self.stamp(name) != fingerprint:
            with scratch_scope():
                self.write(name, compute(), fingerprint)
        return self.read(name)

    def resume_all(
        self, fingerprint: str, **stages: Callable[[], DataFrame]
    ) -> list[DataFrame]:
        """Resume multiple independent stages concurrently."""
        actions = [
            partial(self.resume, name, fingerprint, compute)
            for name, compute in stages.items()
        ]
        return run_concurrently(self.spark, *actions)

    def _current(self, name: str) -> str | None:
        return max(
            list_completed_dirs(self.spark, f"{self.folder}/{name}/v[0-9]*"),
            default=None,
        )


def write_with_marker(df: DataFrame, path: str, **options: str) -> None:
    """Write ``df`` to a new Parquet directory, adding a ``_SUCCESS`` marker on completion."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.options(**options).parquet(path)


def list_completed_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted directories that match a glob pattern and have a ``_SUCCESS`` marker."""
    return [
        path.rpartition("/")[0] for path in glob_paths(spark, f"{pattern}/_SUCCESS")
    ]


def fingerprint_inputs(*tables: DataFrame) -> str:
    """Hash the path, size and modification time of every file that contributes rows to the tables.

    No data columns are read and no file listing is collected. Returns an empty string if any table
    is not read directly from files, because changes to it cannot be detected.
    """
    try:
        files = union_all(
            table.select(F.lit(index), table.metadataColumn("_metadata")).toDF(
                "place", "file"
            )
            for index, table in enumerate(tables)
        ).select(
            "place", "file.file_path", "file.file_size", "file.file_modification_time"
        )
    except AnalysisException:
        return ""
    digest = files.distinct().agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0]
    return f"{(digest or 0) % 2**64:016x}"


def _parse_version(path: str) -> tuple[int, str]:
    version, _, fingerprint = path.rpartition("/v")[2].partition("-")
    return int(version), fingerprint
