"""Cached token counting, so that each text is encoded only once per tokenizer."""

import logging
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.functions.skew import salted_join
from edgeloom.llm.documents import (
    select_document_texts,
    has_duplicate_ids,
    text_or_empty,
    iter_text_slices,
)
from edgeloom.llm.tokenization import Encoder, Tokenizer
from edgeloom.plans.sizing import repartition_across_cores
from edgeloom.plans.workspace import frees_intermediates, materialize, save
from edgeloom.sources.filesystem import glob_paths

_ENTRY_SCHEMA = "digest BINARY, n_tokens BIGINT"

_log = logging.getLogger(__name__)


@frees_intermediates
def count_tokens(
    documents: DataFrame,
    tokenizer: Tokenizer,
    cache: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)``, and append the counts of new texts to ``cache``.

    Cache entries are keyed by the tokenizer's version digest, used as the subfolder name, and the
    SHA-256 of the normalised text. Default normalisation replaces null with an empty string (0
    tokens) and repairs invalid UTF-8. Further normalisation would change the count, so it is opt-in
    through ``normalise``, which is applied before counting.

    Rows with a null id are dropped, duplicate rows each produce a result, and other columns are
    ignored. Empty input leaves the cache unchanged. Duplicate cache entries are harmless.
    """
    spark = documents.sparkSession
    cache_dir = f"{cache.rstrip('/')}/{tokenizer.version_digest()}"
    texts = select_document_texts(documents)
    if normalise:
        texts = texts.withColumn("text", text_or_empty(normalise(F.col("text"))))
    digest = F.unhex(F.sha2("text", 256))
    n_bytes = F.octet_length("text").cast("long")
    keys = materialize(
        texts.select("doc_id", n_bytes.alias("n_bytes"), digest.alias("digest"))
    )

    distinct_keys = keys.groupBy("digest").agg(F.expr("min(doc_id) AS doc_id"))
    misses = save(distinct_keys.join(_read_entries(spark, cache_dir), "digest", "anti"))
    _log.info("encoding %d new texts into %s", misses.rows, cache_dir)
    if misses.rows:
        # Cache misses are joined back on id and digest, which every duplicate row would match.
        texts = texts.distinct() if has_duplicate_ids(keys) else texts
        uncached = (
            repartition_across_cores(texts)
            .join(misses.frame, "doc_id")
            .where(F.col("digest") == digest)
        )
        _compute_token_counts(uncached.select("digest", "text"), tokenizer).write.mode(
            "append"
        ).parquet(cache_dir)

    counts = (
        _read_entries(spark, cache_dir)
        .groupBy("digest")
        .agg(F.expr("min(n_tokens) AS n_tokens"))
    )
    doc_counts = salted_join(keys, counts, "digest", spread_by=["doc_id"])
    return doc_counts.select("doc_id", "n_bytes", "n_tokens")


def _read_entries(spark: SparkSession, cache_dir: str) -> DataFrame:
    paths = [cache_dir] if glob_paths(spark, cache_dir) else []
    return spark.read.schema(_ENTRY_SCHEMA).parquet(*paths)


def _compute_token_counts(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in iter_text_slices(batches):
            _, bounds = encoder.encode(batch["text"])
            yield pa.record_batch(
                {"digest": batch["digest"], "n_tokens": np.diff(bounds)}
            )

    return texts.mapInArrow(count_partition_tokens, _ENTRY_SCHEMA)
