"""Directory operations on any Hadoop-compatible file system (HDFS, object stores, local disk)."""

import uuid

from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


class ManagedDirectory:
    """A new, uniquely named directory under ``parent``. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
