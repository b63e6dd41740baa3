import random
from collections import defaultdict

import numpy as np
import pytest

from edgeloom.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    split_into_pieces,
    pack_pieces,
)
from edgeloom.llm.tokenization import TOKEN, Tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_reference_encoder,
    generate_words,
)
from tests.support import frame

TOKENIZER_NAME = "byte_bpe_50k.json"
LENGTHS_SCHEMA = "doc_id BIGINT, length BIGINT"


def bin_loads_by_linear_search(lengths, capacity):
    loads = []
    for length in lengths:
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def build_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(piece.length for piece in sequences[row.sequence_id])
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_packing_matches_linear_search(capacity):
    rng = random.Random(capacity)
    lengths = [rng.randint(1, capacity) for _ in range(500)]
    bins, _ = pack_best_fit(lengths, capacity)
    loads = np.bincount(bins, lengths)
    assert sorted(loads[loads > 0]) == bin_loads_by_linear_search(lengths, capacity)


def test_packs_each_token_exactly_once_for_edge_case_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(seed, seed)) for seed in range(60)),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    reference_encode = make_reference_encoder(TOKENIZER_NAME)
    docs_df = documents(spark, rows, clashing=["ids", "length", "offset", "_row"])
    packed_df = pack_pieces(
        split_into_pieces(docs_df, Tokenizer.from_file(TOKENIZER_NAME), 64, 2),
        64,
        shard_pieces=20,
    )
    pieces = packed_df.collect()

    for doc_id, text in enumerate(texts):
        doc_pieces = sorted({row[:5] for row in pieces if row.doc_id == doc_id})
        token_ids = [np.frombuffer(row[4], TOKEN).tolist() for row in doc_pieces]
        assert sum(token_ids, []) == [*reference_encode(text), 2]
        assert all(len(piece) == 64 for piece in token_ids[1:])
        assert [row[1:4] for row in doc_pieces] == [
            (i, sum(map(len, token_ids[:i])), len(piece))
            for i, piece in enumerate(token_ids)
        ]
    assert sum(row.doc_id == 3 for row in pieces) == 2
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == {
        seq_id: b"".join(piece.ids for piece in seq_pieces)
        for seq_id, seq_pieces in build_sequences(pieces, 64).items()
    }


def test_sharding_adds_few_extra_sequences(spark):
    rng = random.Random(1)
    lengths = [min(1024, int(rng.expovariate(1 / 300)) + 1) for _ in range(4_000)]
    packed_df = pack_pieces(
        frame(spark, enumerate(lengths), LENGTHS_SCHEMA), 1024, shard_pieces=1_000
    )
    assert len(build_sequences(packed_df.collect(), 1024)) <= sum(lengths) / 1024 + 8


def test_empty_input_returns_no_sequences(spark):
    packed_df = pack_pieces(
        split_into_pieces(
            documents(spark, []), Tokenizer.from_file(TOKENIZER_NAME), 8, 2
        ),
        8,
    )
    assert assemble_sequences(packed_df).collect() == []


@pytest.mark.parametrize("length", [0, 9, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_pieces(frame(spark, [(1, length)], LENGTHS_SCHEMA), 8)
