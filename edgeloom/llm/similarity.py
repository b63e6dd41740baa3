"""Cluster near-duplicate documents using signatures and exact verification.

1. Exact duplicates are reduced to one representative.
2. LSH banding groups representatives into candidate neighbourhoods (see ``candidates``).
3. Candidates within a neighbourhood are verified by exact similarity. Each text is sent to one
   task, which emits a spanning forest instead of all similar pairs.
4. A neighbourhood too large for one task is hash-partitioned into blocks twice, which connects a
   large cluster of near-duplicates in linear time. Only documents outside its largest class are
   then compared against all other blocks.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.grouping import majority_vote
from edgeloom.functions.skew import salted_join
from edgeloom.llm.arrays import run_bounds, to_binary
from edgeloom.llm.candidates import (
    Shingler,
    choose_batch_count,
    candidate_links,
    build_root_edges,
)
from edgeloom.llm.documents import select_document_texts, map_texts
from edgeloom.llm.shingle_sets import ShingleSets
from edgeloom.operators.components import fill_missing_labels, label_weak_components
from edgeloom.plans.workspace import Saved, frees_intermediates, materialize, save

# Approximate block size in documents or bytes of text, whichever limit is reached first.
BLOCK_DOCUMENTS = 512
BLOCK_BYTES = 2 << 20


@frees_intermediates
def similarity_classes(
    documents: DataFrame,
    shingler: Shingler,
    signer: Callable[[ShingleSets], np.ndarray],
    bands: int,
    threshold: float,
) -> DataFrame:
    """Return ``(doc_id, class_id)`` for the connected components of the similarity graph.

    ``class_id`` is the smallest ``doc_id`` in the component. ``signer`` computes one row of
    signature registers per text, which is split into ``bands`` equal parts.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = select_document_texts(documents)
    sketches = materialize(_compute_sketches(texts, shingler, signer))
    agg_exprs = [
        "min(doc_id) AS doc_id",
        "first(n_bytes) AS n_bytes",
        "first(sketch) AS sketch",
    ]
    distinct = materialize(sketches.groupBy("digest").agg(*map(F.expr, agg_exprs)))

    candidates = candidate_links(distinct, texts, shingler, bands, threshold)
    neighbourhoods = label_weak_components(save(candidates.distinct())).toDF(
        "doc_id", "neighbourhood"
    )
    load_expr = f"greatest(n_bytes / {BLOCK_BYTES}, 1 / {BLOCK_DOCUMENTS}) AS load"
    members = neighbourhoods.join(distinct.selectExpr("doc_id", load_expr), "doc_id")
    verify = partial(
        _find_verified_links, texts=texts, shingler=shingler, threshold=threshold
    )
    classes = _assign_verified_classes(materialize(members), verify).toDF(
        "original", "class_id"
    )

    representatives = distinct.selectExpr("digest", "doc_id AS original")
    labelled = representatives.join(classes, "original", "left")
    all_documents = salted_join(sketches.select("doc_id", "digest"), labelled, "digest")
    return _merge_classes_by_id(
        all_documents.selectExpr("doc_id", "coalesce(class_id, original)")
    )


def _merge_classes_by_id(memberships: DataFrame) -> DataFrame:
    """Merge classes that contain different texts with the same ``doc_id``.

    Otherwise a ``class_id`` could refer to a document that is itself assigned to another class.
    """
    edges = memberships.toDF("src", "dst")
    class_ranges = edges.groupBy(F.expr("src AS id")).agg(
        F.expr("min(dst) AS lowest"), F.expr("max(dst) AS highest")
    )
    per_id = save(class_ranges, torn="count_if(lowest < highest)")
    if not per_id.metrics["torn"]:
        return per_id.frame.selectExpr("id AS doc_id", "lowest AS class_id")
    labels = label_weak_components(save(edges.where("src <> dst").distinct()))
    return fill_missing_labels(per_id.frame, labels).toDF("doc_id", "class_id")


def _compute_sketches(
    texts: DataFrame, shingler: Shingler, signer: Callable[[ShingleSets], np.ndarray]
) -> DataFrame:
    """Compute a digest and a sketch with one byte per register (b-bit hashing) for each text.

    One byte is enough for banding and similarity estimation.
    """

    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        registers = signer(shingler(batch["text"])).astype(np.uint8)
        return batch.drop_columns("text").append_column("sketch", to_binary(registers))

    digest_expr = "unhex(sha2(text, 256)) AS digest"
    keyed = texts.selectExpr("*", digest_expr, "octet_length(text) AS n_bytes")
    return map_texts(
        keyed, sketch_batch, "doc_id BIGINT, digest BINARY, n_bytes INT, sketch BINARY"
    )


def _assign_verified_classes(
    members: DataFrame, verify: Callable[[DataFrame], Saved]
) -> DataFrame:
    """Assign class labels to materialized ``(doc_id, neighbourhood, load)`` rows.

    ``load`` is the fraction of a block's capacity that a document uses.
    """
    sizes = members.groupBy("neighbourhood").agg(
        F.expr(f"{_block_count_sql('true')} AS blocks")
    )
    sized = save(
        salted_join(members, sizes, "neighbourhood"), large="count_if(blocks > 1)"
    )
    replicas = sized.frame.selectExpr(
        "*", "explode(if(blocks > 1, array(0, 1), array(0))) AS deal"
    )
    block = "pmod(xxhash64(deal, doc_id), blocks)"
    edges = verify(
        replicas.selectExpr("doc_id", "load", f"xxhash64(neighbourhood, deal, {block})")
    )
    labels = label_weak_components(edges)
    if not sized.metrics["large"]:
        return labels

    large = sized.frame.where("blocks > 1").join(
        labels.toDF("doc_id", "label"), "doc_id", "left"
    )
    extra_edges = verify(
        _build_residual_tiles(large.withColumn("label", F.coalesce("label", "doc_id")))
    )
    return (
        label_weak_components(save(edges.frame.union(extra_edges.frame).distinct()))
        if extra_edges.rows
        else labels
    )


def _build_residual_tiles(members: DataFrame) -> DataFrame:
    """Pair each block of documents outside a neighbourhood's largest class with every block."""
    members = materialize(members)
    largest_classes = majority_vote(members, "neighbourhood", "label").select(
        "neighbourhood", "winner"
    )
    flagged = materialize(
        salted_join(members, largest_classes, "neighbourhood").selectExpr(
            "doc_id", "neighbourhood", "load", "label <> winner AS outside"
        )
    )
    sizes = flagged.groupBy("neighbourhood").agg(
        F.expr(f"{_block_count_sql('outside')} AS outer"),
        F.expr(f"{_block_count_sql('NOT outside')} AS inner"),
    )
    block_pairs = salted_join(
        flagged, sizes.where("outer > 0"), "neighbourhood"
    ).selectExpr(
        "*",
        "if(outside, pmod(xxhash64(doc_id), outer), outer + pmod(xxhash64(doc_id), inner)) AS own",
        "explode(sequence(0, if(outside, outer + inner, outer) - 1)) AS partner",
    )
    tile_expr = "xxhash64(neighbourhood, least(own, partner), greatest(own, partner))"
    return block_pairs.selectExpr("doc_id", "load", tile_expr)


def _block_count_sql(condition: str) -> str:
    return f"ceil(sum(if({condition}, least(load, 1), 0)))"


def _find_verified_links(
    seats: DataFrame, texts: DataFrame, shingler: Shingler, threshold: float
) -> Saved:
    """Return edges connecting the similar documents within each tile.

    ``seats`` holds the tile assignments as ``(doc_id, load, tile)`` rows.
    """

    def verify_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by([("tile", "ascending"), ("doc_id", "ascending")])
        bounds = run_bounds(batch["tile"].to_numpy())
        roots = [
            start + shingler(batch["text"][start:end]).classes(threshold)
            for start, end in zip(bounds[:-1], bounds[1:], strict=True)
        ]
        return build_root_edges(batch["doc_id"].to_numpy(), np.concatenate(roots))

    assignments = save(
        seats.toDF("doc_id", "load", "tile"), load="coalesce(sum(load), 0)"
    )
    batch_count = choose_batch_count(seats.sparkSession, assignments.metrics["load"])
    return save(
        assignments.frame.join(texts, "doc_id")
        .selectExpr("doc_id", "text", "tile", f"pmod(tile, {batch_count}) AS batch")
        .groupBy("batch")
        .applyInArrow(verify_batch, "src BIGINT, dst BIGINT")
        .distinct()
    )
