from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from edgeloom.llm import chunks
from edgeloom.llm.arrays import from_binary
from edgeloom.llm.chunks import (
    KEY_COUNT,
    Chunks,
    Aggregator,
    make_key_counts,
    merge_counts,
)
from edgeloom.llm.words import Words
from tests.llm.support import documents, generate_words
from tests.support import collect_by_id


@pytest.mark.parametrize("fan_out", [3, 6, chunks.MAX_FAN_OUT])
def test_chunks_receive_global_counts_via_bounded_buckets(spark, monkeypatch, fan_out):
    monkeypatch.setattr(chunks, "MAX_FAN_OUT", fan_out)
    texts = [
        " ".join(["everywhere", *generate_words(seed, 20, vocabulary=300)])
        for seed in range(200)
    ]

    def count_words(chunk):
        keys, counts = np.unique(
            Words.between_spaces(chunk["text"]).hashes(), return_counts=True
        )
        return keys, make_key_counts(keys, counts)

    def build_totals_table(chunk, totals):
        keys, _ = count_words(chunk)
        return pa.table(
            {"key": keys.view(np.int64), "total": from_binary(totals, np.float32)[0]}
        )

    corpus = Chunks(documents(spark, [*texts, ""]), chunk_bytes=500)
    partial_counts = corpus.report(count_words)
    aggregator = Aggregator(
        KEY_COUNT, merge_counts, lambda _, totals: (totals["count"], True)
    )
    totals_df = corpus.apply(
        build_totals_table,
        "key BIGINT, total FLOAT",
        corpus.reply(partial_counts, aggregator),
    )

    expected = Counter(
        Words.between_spaces(pa.array(texts)).hashes().view(np.int64).tolist()
    )
    assert collect_by_id(totals_df.distinct()) == expected
    sender_counts, bucket_counts = map(
        Counter, zip(*partial_counts.select("sender", "bucket").collect(), strict=True)
    )
    assert corpus.has_relays == (len(sender_counts) > 3 * fan_out)
    assert max(sender_counts.values()) <= fan_out
    assert max(bucket_counts.values()) <= 3 * fan_out


def test_texts_with_same_doc_id_are_distributed_across_chunks(spark):
    rows = [(7, " ".join(generate_words(seed, 20))) for seed in range(200)]
    corpus = Chunks(documents(spark, rows), chunk_bytes=2_000)
    chunk_sizes = corpus.apply(
        lambda chunk: pa.table({"size": [len(chunk)]}), "size BIGINT"
    ).collect()
    assert max(row.size for row in chunk_sizes) <= 30
