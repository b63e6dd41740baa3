"""Vectorised Arrow processing of partitions in bounded-size chunks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

import edgeloom


def register_pickle_by_value() -> None:
    """Pickle task functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(edgeloom)


register_pickle_by_value()


def map_partition_chunks(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str, cut_after: int
) -> DataFrame:
    """Apply ``func`` to each non-empty partition in chunks.

    A chunk is flushed once it exceeds ``cut_after`` rows.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            row_count += batch.num_rows
            if row_count > cut_after:
                yield from func(pa.Table.from_batches(buffer)).to_batches()
                buffer, row_count = [], 0
        if row_count:
            yield from func(pa.Table.from_batches(buffer)).to_batches()

    return df.mapInArrow(process_batches, schema)


def encode_endpoints(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode ``src`` and ``dst``, returning the sorted ids and both index arrays."""
    ids = pc.unique(pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)).sort()
    src, dst = (
        pc.index_in(edges[end], value_set=ids).to_numpy() for end in ("src", "dst")
    )
    return ids, src, dst
