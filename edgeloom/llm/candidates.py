"""LSH candidate generation for near-duplicates, without materializing all pairs in a bucket.

The result is a sparse edge list. Two similar documents that share a signature band end up in the
same connected component, though not always with a direct edge between them.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.functions.skew import salted_join
from edgeloom.llm.arrays import from_binary, mix64, run_bounds
from edgeloom.llm.chunks import (
    KEY_COUNT,
    Chunks,
    Report,
    Aggregator,
    make_key_counts,
    merge_counts,
)
from edgeloom.llm.shingle_sets import ShingleSets
from edgeloom.operators.components import find_component_roots
from edgeloom.plans.sizing import shuffle_partitions
from edgeloom.plans.workspace import frees_intermediates, materialize, save

# Buckets above this size use prefix filtering on rare shingles instead of sketch comparison.
MAX_BUCKET = 512

_BATCH_ROWS = 100_000
_BATCHES_PER_PARTITION = 8
# Sketch match tolerance in standard deviations; misses about 1 in 300,000 pairs at the threshold.
_MARGIN = 4.5

Shingler = Callable[[pa.Array | pa.ChunkedArray], ShingleSets]


@frees_intermediates
def candidate_links(
    sketches: DataFrame,
    texts: DataFrame,
    shingler: Shingler,
    bands: int,
    threshold: float,
) -> DataFrame:
    """Build ``(src, dst)`` edges from materialized ``(doc_id, sketch)``, one byte per register."""
    band_width = f"CAST(length(sketch) / {bands} AS INT)"
    band_hashes = [
        f"xxhash64({n}, substr(sketch, {n} * {band_width} + 1, {band_width}))"
        for n in range(bands)
    ]
    doc_buckets = sketches.selectExpr(
        "doc_id", f"explode(array({', '.join(band_hashes)})) AS bucket"
    )
    shared_buckets = (
        doc_buckets.groupBy("bucket")
        .agg(F.expr("count(1) AS size"))
        .where("size > 1")
        .selectExpr("bucket", f"size > {MAX_BUCKET} AS crowded")
    )
    members = save(
        salted_join(doc_buckets, shared_buckets, "bucket"), crowded="count_if(crowded)"
    )

    num_batches = choose_batch_count(sketches.sparkSession, members.rows / _BATCH_ROWS)
    edges = (
        members.frame.where("NOT crowded")
        .join(sketches, "doc_id")
        .selectExpr(
            "bucket", "doc_id", "sketch", f"pmod(bucket, {num_batches}) AS batch"
        )
        .groupBy("batch")
        .applyInArrow(
            lambda batch: _link_by_sketch(batch, threshold), "src BIGINT, dst BIGINT"
        )
    )
    if not members.metrics["crowded"]:
        return edges
    hot_bucket_docs = materialize(
        members.frame.where("crowded").select("doc_id").distinct()
    )
    hot_bucket_texts = materialize(texts.join(hot_bucket_docs, "doc_id", "semi"))
    return edges.union(_link_by_rare_shingles(hot_bucket_texts, shingler, threshold))


def choose_batch_count(spark: SparkSession, needed: float) -> int:
    """Return a batch count of at least ``needed``, high enough to hash evenly across partitions."""
    return max(math.ceil(needed), _BATCHES_PER_PARTITION * shuffle_partitions(spark))


def build_root_edges(doc_ids: np.ndarray, roots: np.ndarray) -> pa.Table:
    """Return ``(src, dst)`` edges to each non-root document from its root, ``doc_ids[roots]``."""
    is_non_root = doc_ids != doc_ids[roots]
    return pa.table({"src": doc_ids[roots][is_non_root], "dst": doc_ids[is_non_root]})


def _link_by_sketch(members: pa.Table, threshold: float) -> pa.Table:
    """Link documents in each bucket whose sketch similarity meets the threshold minus a margin."""
    members = members.sort_by("bucket")
    doc_ids, doc_idx = np.unique(members["doc_id"].to_numpy(), return_inverse=True)
    sketches = from_binary(members["sketch"], np.uint8)[0].reshape(len(doc_idx), -1)
    num_registers = sketches.shape[1]
    min_matches = num_registers * threshold - _MARGIN * math.sqrt(
        num_registers * threshold * (1 - threshold)
    )
    bounds = run_bounds(members["bucket"].to_numpy())
    bucket_end = np.repeat(bounds[1:], np.diff(bounds))

    roots = np.arange(len(doc_ids))
    rows = np.arange(len(doc_idx))
    for offset in range(1, np.diff(bounds).max()):
        rows = rows[rows + offset < bucket_end[rows]]
        unlinked_rows = rows[roots[doc_idx[rows]] != roots[doc_idx[rows + offset]]]
        match_counts = np.count_nonzero(
            sketches[unlinked_rows] == sketches[unlinked_rows + offset], axis=1
        )
        similar_rows = unlinked_rows[match_counts >= min_matches]
        if len(similar_rows):
            left_roots = roots[doc_idx[similar_rows]]
            right_roots = roots[doc_idx[similar_rows + offset]]
            roots = find_component_roots(left_roots, right_roots, len(roots))[roots]
    return build_root_edges(doc_ids, roots)


def _link_by_rare_shingles(
    texts: DataFrame, shingler: Shingler, threshold: float
) -> DataFrame:
    """Link documents that share one of their rarest shingles (prefix filtering).

    Shingles are sorted by document frequency. In a similar pair, at most ``1 - threshold`` of
    either document's weight precedes the first shared shingle, so there are no false negatives.
    Documents that share only boilerplate are not linked.
    """

    def count_shingles(chunk: pa.Table) -> Report:
        shingle_hashes, doc_freqs = np.unique(
            shingler(chunk["text"]).elements, return_counts=True
        )
        return shingle_hashes, make_key_counts(shingle_hashes, doc_freqs)

    chunks = Chunks(texts)
    aggregator = Aggregator(
        KEY_COUNT, merge_counts, lambda _, doc_freqs: (doc_freqs["count"], True)
    )
    totals = chunks.reply(chunks.report(count_shingles), aggregator)
    get_representatives = partial(
        _get_shingle_representatives, shingler=shingler, threshold=threshold
    )
    keyed_docs = materialize(
        chunks.apply(get_representatives, "point BIGINT, dst BIGINT", totals)
    )
    min_doc_ids = keyed_docs.groupBy("point").agg(F.expr("min(dst) AS src"))
    return (
        salted_join(keyed_docs, min_doc_ids, "point")
        .where("src <> dst")
        .select("src", "dst")
    )


def _get_shingle_representatives(
    chunk: pa.Table, totals: pa.ChunkedArray, shingler: Shingler, threshold: float
) -> pa.Table:
    """Emit a chunk's representative per rare shingle, and a shared join key per local component."""
    shingle_sets = shingler(chunk["text"])
    doc_ids = chunk["doc_id"].to_numpy()
    shingle_hashes, shingle_idx = np.unique(shingle_sets.elements, return_inverse=True)
    doc_freqs = from_binary(totals, np.float32)[0][shingle_idx]
    doc_idx = shingle_sets.owners()
    order = np.lexsort((doc_freqs, doc_idx))
    cumulative_weight = (
        np.cumsum(shingle_sets.weights[order]) - shingle_sets.weights[order]
    )
    preceding_weight = (
        cumulative_weight - cumulative_weight[shingle_sets.bounds[doc_idx]]
    )
    prefix = order[(preceding_weight <= 1 - threshold + 1e-6) & (doc_freqs[order] > 1)]

    representatives = np.full(len(shingle_hashes), -1)
    representatives[shingle_idx[prefix]] = doc_idx[prefix]
    roots = find_component_roots(
        doc_idx[prefix], representatives[shingle_idx[prefix]], len(shingle_sets)
    )
    join_keys = np.concatenate(
        [shingle_hashes[representatives >= 0], mix64(doc_ids[roots].view(np.uint64))]
    )
    dst_ids = np.concatenate([doc_ids[representatives[representatives >= 0]], doc_ids])
    return pa.table({"point": join_keys.view(np.int64), "dst": dst_ids})
