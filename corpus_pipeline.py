"""Five-stage pipeline that converts raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve the input columns, including any extra ones. Every stage drops rows with a null
``doc_id`` and returns an empty result for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.decontamination import find_leaks
from edgeloom.llm.jobs import END_OF_DOCUMENT, PACKING_TOKENIZER, SEQUENCE_TOKENS
from edgeloom.llm.language import extract_document_features, identify_languages
from edgeloom.llm.language_model import fit_language_model
from edgeloom.llm.near_duplicates import deduplicate_by_class, near_duplicate_classes
from edgeloom.llm.packing import split_into_pieces, pack_pieces
from edgeloom.llm.pii import fit_tagger
from edgeloom.llm.tokenization import Tokenizer
from edgeloom.plans.workspace import materialize
from edgeloom.sources.store import TableStore, fingerprint_inputs
from edgeloom.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with null or empty text or an unrecognised language, and correct ``lang``.

    The model is trained on the labels in the ``documents`` table under ``sf_dir``. Rows with the
    same id are all assigned their highest-confidence accepted language.
    """
    model = fit_language_model(read_table(spark, sf_dir, "documents"))
    accepted = identify_languages(extract_document_features(docs), model).where(
        "accepted"
    )
    languages = accepted.groupBy("doc_id").agg(
        F.expr("max(struct(confidence, language)).language AS lang")
    )
    filtered_docs = docs.drop("lang").join(materialize(languages), "doc_id")
    return filtered_docs.select(*[f"`{name}`" for name in docs.columns])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Empty texts form one group."""
    return deduplicate_by_class(docs, near_duplicate_classes(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows of documents that contain a benchmark item. Null and empty texts are kept."""
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    leaked_ids = materialize(leaks.select("doc_id").distinct())
    valid_docs = docs.where("doc_id IS NOT NULL")
    return valid_docs.join(
        leaked_ids, valid_docs["doc_id"] == leaked_ids["doc_id"], "anti"
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and update ``n_chars``. Null texts and duplicate rows are kept."""
    masked = docs.where("doc_id IS NOT NULL").withColumn(
        "text", fit_tagger(docs).masked("text")
    )
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into chunks and return their token ids and positions in training sequences.

    A null or empty text yields one chunk. ``packing.assemble_sequences`` concatenates the chunks.
    """
    tokenizer = Tokenizer.from_file(PACKING_TOKENIZER)
    chunks = split_into_pieces(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result as a Parquet table under ``output``.

    A rerun with the same ``output`` and unchanged inputs skips completed stages.
    """
    docs = read_table(spark, sf_dir, "documents")
    store = TableStore.for_job(spark, "corpus_pipeline", output)
    fingerprint = fingerprint_inputs(docs, read_table(spark, sf_dir, "benchmark"))
    for name, stage in STAGES:
        docs = store.resume(name, fingerprint, partial(stage, spark, docs, sf_dir))
    return docs
