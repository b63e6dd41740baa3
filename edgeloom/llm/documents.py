"""Select documents and process their texts in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.arrow import register_pickle_by_value
from edgeloom.llm.arrays import get_bytes_and_bounds, iter_bounded_slices
from edgeloom.plans.sizing import repartition_across_cores

SLICE_BYTES = 1 << 20

_ROW_BYTES = 16

register_pickle_by_value()


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 with replacement characters."""
    text = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def select_document_texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``(doc_id, text, *extra_cols)``, dropping null ids and treating null text as empty."""
    return documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty("text").alias("text"),
        *extra_cols
    )


def has_duplicate_ids(documents: DataFrame) -> bool:
    """Return whether any non-null ``doc_id`` is duplicated. Only the id column is read."""
    counts = documents.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
    return not counts.where("count > 1").isEmpty()


def total_text_bytes(texts: DataFrame) -> int:
    """Return the byte size of the ``text`` column plus a per-row overhead, even for empty texts."""
    return texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0


def document_sampling_key() -> Column:
    """Hash ``doc_id`` to a value between 0 and 1 for deterministic sampling."""
    return F.xxhash64("doc_id") / 2.0**64 + 0.5


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding at most ``max_bytes`` of text, or one oversized text."""
    for batch in batches:
        for row_slice in iter_bounded_slices(
            get_bytes_and_bounds(batch["text"])[1], max_bytes
        ):
            yield batch[row_slice]


def map_texts(
    texts: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to small slices of the rows, so that its arrays stay in the CPU cache."""
    repartitioned = repartition_across_cores(texts)
    return repartitioned.mapInArrow(
        lambda batches: map(func, iter_text_slices(batches)), schema
    )
