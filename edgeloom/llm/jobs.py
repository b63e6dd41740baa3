"""Predefined jobs over the tables ``documents``, ``pages``, ``benchmark`` and ``conversations``.

Every job takes ``(spark, source)``, where ``source`` is a directory of ``<table>.parquet`` tables
or ``None`` for the session catalog. Tokenizer files are looked up in ``$TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.chat import format_conversations
from edgeloom.llm.chat_layouts import normalize_turns, turns_to_records
from edgeloom.llm.decontamination import find_leaks
from edgeloom.llm.documents import select_document_texts
from edgeloom.llm.fingerprints import fingerprint, fingerprint_classes
from edgeloom.llm.language import (
    extract_document_features,
    identify_languages,
    extract_page_features,
)
from edgeloom.llm.language_model import fit_language_model
from edgeloom.llm.near_duplicates import near_duplicate_classes
from edgeloom.llm.packing import split_into_pieces, pack_pieces
from edgeloom.llm.pii import fit_tagger
from edgeloom.llm.pii_patterns import PATTERNS
from edgeloom.llm.substrings import remove_duplicate_substrings
from edgeloom.llm.token_counts import count_tokens
from edgeloom.llm.token_store import TokenStore
from edgeloom.llm.tokenization import Tokenizer
from edgeloom.plans.sizing import repartition_across_cores
from edgeloom.plans.workspace import new_results_dir
from edgeloom.sources.tables import Source, read_table

END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024
PACKING_TOKENIZER = "byte_bpe_50k.json"


def formatted_conversations(spark: SparkSession, source: Source) -> DataFrame:
    """Render the turns of every conversation as a training text with its loss mask."""
    turns = read_table(spark, source, "conversations")
    return format_conversations(normalize_turns(turns_to_records(turns)))


def repeated_passages(
    spark: SparkSession, source: Source, window: int = 13
) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining text."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, source, "documents"), window
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def personal_data(spark: SparkSession, source: Source) -> DataFrame:
    """List each document's PII spans, with per-kind counts and a hash of the validated spans."""
    texts = select_document_texts(read_table(spark, source, "documents"))
    tagged = repartition_across_cores(texts).select(
        "doc_id", fit_tagger(texts).spans("text").alias("found")
    )

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def count_spans_sql(kind: str) -> str:
        return f"CAST(size(filter(base, s -> s.kind = '{kind}')) AS BIGINT) AS n_{kind}"

    return tagged.selectExpr("*", "filter(found, s -> s.checked) AS base").selectExpr(
        "doc_id",
        *map(count_spans_sql, PATTERNS),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('found')} AS spans",
    )


def benchmark_leaks(
    spark: SparkSession, source: Source, edit_share: float = 0.2
) -> DataFrame:
    """List the documents that contain a benchmark item, with the item id and match offsets."""
    documents, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return find_leaks(documents, benchmark, edit_share)


def corpus_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Identify the language of every document (by ``doc_id``) and web page (by ``page_id``)."""
    documents = read_table(spark, source, "documents")
    page_features = extract_page_features(read_table(spark, source, "pages"))
    features = extract_document_features(documents).unionByName(
        page_features, allowMissingColumns=True
    )
    return identify_languages(
        features, fit_language_model(documents), keys=("doc_id", "page_id")
    )


def near_duplicates(
    spark: SparkSession, source: Source, threshold: float = 0.8
) -> DataFrame:
    """Group exact and near duplicates into classes and flag all but the lowest id in each."""
    classes = near_duplicate_classes(read_table(spark, source, "documents"), threshold)
    return classes.selectExpr("*", "doc_id <> class_id AS is_duplicate")


def document_fingerprints(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's MinHash fingerprint and its class of verified near duplicates."""
    texts = select_document_texts(read_table(spark, source, "documents"))
    fingerprints = texts.select("doc_id", fingerprint("text").alias("fingerprint"))
    return fingerprints.join(fingerprint_classes(texts), "doc_id")


def packed_pieces(
    spark: SparkSession,
    source: Source,
    tokenizer: str = PACKING_TOKENIZER,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack document pieces into training sequences; return each piece's placement and checksum."""
    documents = read_table(spark, source, "documents")
    pieces = split_into_pieces(
        documents, Tokenizer.from_file(tokenizer), capacity, END_OF_DOCUMENT
    )
    return pack_pieces(_with_checksum(pieces), capacity)


def token_counts(
    spark: SparkSession,
    source: Source,
    tokenizer: str = "piece_bpe_32k.model",
    limit: int = 4096,
    cache: str = "",
) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the context limit.

    Reuse the same ``cache`` directory across runs to tokenize only uncached texts.
    """
    counts = count_tokens(
        read_table(spark, source, "documents"),
        Tokenizer.from_file(tokenizer),
        cache or new_results_dir(spark, "token_counts"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def stored_tokens(
    spark: SparkSession,
    source: Source,
    tokenizer: str = "word_bpe_49k.json",
    output: str | None = None,
) -> DataFrame:
    """Write the corpus as searchable token files, and list each document as read back from them.

    The files are written to a new ``token_ids`` directory under ``output``.
    """
    store = TokenStore.write(
        read_table(spark, source, "documents"),
        f"{output}/token_ids" if output else new_results_dir(spark, "stored_tokens"),
        Tokenizer.from_file(tokenizer),
        END_OF_DOCUMENT,
    )
    return _with_checksum(store.documents())


def _with_checksum(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
