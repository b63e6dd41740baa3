import numpy as np
import pytest

from edgeloom.llm.token_store import TokenStore
from edgeloom.llm.tokenization import TOKEN, Tokenizer
from edgeloom.llm.wavelet import WaveletMatrix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_reference_encoder,
    generate_words,
)
from tests.support import collect_by_id, spark_settings

TOKENIZER_NAME = "word_bpe_49k.json"


@pytest.mark.parametrize("length", [1, 63, 64, 65, 3_000])
@pytest.mark.parametrize("symbols", [1, 2, 5, 256, 70_000])
def test_wavelet_matrix_queries_match_numpy(length, symbols):
    tokens = 3 * np.random.default_rng(length).integers(1, symbols + 1, length)
    original = WaveletMatrix.of(tokens)
    matrix = WaveletMatrix.from_bytes(original.alphabet, original.to_bytes(), length)

    assert (
        matrix.tokens().tolist()
        == matrix.access(np.arange(length)).tolist()
        == tokens.tolist()
    )
    for token in [*tokens[:5], 0, 4, 10**9]:
        assert (
            matrix.occurrences(token).tolist()
            == np.flatnonzero(tokens == token).tolist()
        )
        assert matrix.count(token, length // 3) == np.sum(
            tokens[length // 3 :] == token
        )


def test_edge_case_documents_round_trip_in_order_across_files(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(seed, 3 * seed)) for seed in range(40)),
    ]
    rows = [((-1) ** i * 7 * i, text) for i, text in enumerate(texts)]
    rows += [(5, "tie b"), (5, "tie a"), (5, "tie a"), (2**63 - 1, "last")]
    docs_df = documents(
        spark, [*rows, (None, "no id")], clashing=["start", "part", "planes"]
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        TokenStore.write(
            docs_df,
            f"{tmp_path}/ids",
            Tokenizer.from_file(TOKENIZER_NAME),
            2,
            shard_tokens=300,
        )
    store = TokenStore(spark, f"{tmp_path}/ids")
    encode = make_reference_encoder(TOKENIZER_NAME)

    expected, token_stream = [], []
    for doc_id, text in sorted(rows):
        token_ids = [*encode(text), 2]
        expected.append(
            (
                doc_id,
                len(token_stream),
                len(token_ids),
                np.array(token_ids, TOKEN).tobytes(),
            )
        )
        token_stream += [
            (doc_id, offset, token) for offset, token in enumerate(token_ids)
        ]
    query_token = token_stream[3][2]

    assert len(list(tmp_path.glob("ids/*.parquet"))) > 8
    assert sorted(map(tuple, store.documents().collect())) == expected
    assert sorted(map(tuple, store.access(100, 2_000).collect())) == [
        (pos, doc_id, token)
        for pos, (doc_id, _, token) in enumerate(token_stream[100:2_000], 100)
    ]
    assert sorted(map(tuple, store.occurrences(query_token).collect())) == [
        (pos, doc_id, offset)
        for pos, (doc_id, offset, token) in enumerate(token_stream)
        if token == query_token
    ]
    assert collect_by_id(store.count([query_token, 10**6])) == {
        query_token: sum(token == query_token for _, _, token in token_stream),
        10**6: 0,
    }


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = TokenStore.write(
        documents(spark, []), f"{tmp_path}/ids", Tokenizer.from_file(TOKENIZER_NAME), 2
    )
    assert store.documents().collect() == store.access(0, 5).collect() == []
