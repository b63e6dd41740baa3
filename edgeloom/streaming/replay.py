"""Replay a stored table as a stream to backfill a streaming view."""

import math

from pyspark.sql import DataFrame

from edgeloom.plans.sizing import estimated_bytes, file_count
from edgeloom.sources.store import TableStore, fingerprint_inputs
from edgeloom.sources.tables import Source, read_table, table_path

MAX_BATCH_BYTES = 64 << 30

_STAGING_TABLE = "arrivals"


def replay_table(
    store: TableStore, source: Source, table_name: str, batches: int
) -> DataFrame:
    """Return a stream that delivers every row of a table, in about ``batches`` micro-batches.

    Each batch reads at least one file, and the batch count is increased if batches would exceed
    about ``MAX_BATCH_BYTES``. A directory or catalog table with enough files is streamed in place,
    and a restart picks up new files. Other inputs are first staged in ``store`` as multiple files.
    """
    spark = store.spark
    df = read_table(store.spark, source, table_name)
    is_view = source is None and spark.catalog.getTable(table_name).tableType in (
        "VIEW",
        "TEMPORARY",
    )
    if is_view or file_count(df) < max(batches, 2) or store.exists(_STAGING_TABLE):
        path = _write_staging_copy(store, df, batches)
        df = store.read(_STAGING_TABLE)
    else:
        path = source and table_path(source, table_name)
    batches = max(batches, math.ceil(estimated_bytes(df) / MAX_BATCH_BYTES))
    files_per_batch = max(1, file_count(df) // batches)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(df.schema).parquet(path) if path else reader.table(table_name)


def _write_staging_copy(store: TableStore, df: DataFrame, num_files: int) -> str:
    fingerprint = fingerprint_inputs(df)
    if not store.exists(_STAGING_TABLE):
        store.write(
            _STAGING_TABLE,
            df,
            fingerprint,
            maxRecordsPerFile=str(math.ceil(df.count() / num_files)),
        )
    elif store.stamp(_STAGING_TABLE) != fingerprint:
        raise ValueError(
            f"the table has changed since it was first replayed into {store.folder}"
        )
    return store.location(_STAGING_TABLE)
