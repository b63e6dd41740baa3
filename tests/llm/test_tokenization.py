import json
import os

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from edgeloom.llm import tokenization
from edgeloom.llm.token_counts import count_tokens
from edgeloom.llm.tokenization import Encoder, Tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_reference_encoder,
    generate_words,
)
from tests.support import sort_rows, collect_sorted_rows

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
EDGE_CASE_CHARACTERS = [
    *" \n\r\t,.'aZs7\x1c\x85\xa0é\u0301Σİ\u2028\u3000你\ufeff\U0001f35c"
]


def encode_to_lists(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [
        token_ids[start:end].tolist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    encoder = Encoder(Tokenizer.from_file(name))
    reference_encode = make_reference_encoder(name)
    fragments = st.sampled_from(
        [*EDGE_CASE_CHARACTERS, *"×÷Àß#!", "<|endoftext|>", "'ll"]
    )
    texts = st.lists(fragments, max_size=30).map("".join)

    @settings(max_examples=400, deadline=None, database=None)
    @given(st.lists(texts, max_size=8))
    def assert_matches_reference(batch):
        assert encode_to_lists(encoder, batch) == [
            reference_encode(text) for text in batch
        ]

    assert_matches_reference()
    assert encode_to_lists(encoder, EDGE_CASE_TEXTS[1:]) == [
        reference_encode(text) for text in EDGE_CASE_TEXTS[1:]
    ]


def test_encoding_is_correct_after_word_cache_reset(monkeypatch):
    monkeypatch.setattr(tokenization, "_MAX_CACHED_WORDS", 10)
    encoder = Encoder(Tokenizer.from_file("byte_bpe_50k.json"))
    reference_encode = make_reference_encoder("byte_bpe_50k.json")
    for seed in range(3):
        text = " ".join(generate_words(seed, 50, vocabulary=60))
        assert encode_to_lists(encoder, [text]) == [reference_encode(text)]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(Tokenizer.from_file("byte_bpe_50k.json").definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    modified_json = json.dumps(definition)
    text = "One, two.\nThree"
    expected = (
        tokenizers.Tokenizer.from_str(modified_json)
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert encode_to_lists(
        Encoder(Tokenizer("tokenizers", modified_json.encode())), [text]
    ) == [expected]


def test_token_counts_match_sentencepiece_on_edge_case_rows(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (3, "another text"), (9, "one")]
    docs_df = documents(
        spark, [*rows, (None, "no id")], clashing=["digest", "n_tokens", "n_bytes"]
    )

    counts_df = count_tokens(
        docs_df, Tokenizer.from_file(SENTENCEPIECE_MODEL), str(tmp_path)
    )
    assert collect_sorted_rows(counts_df) == sort_rows(
        (doc_id, len((text or "").encode()), len(model.encode(text or "")))
        for doc_id, text in rows
    )


def test_encodes_only_distinct_uncached_texts(spark, tmp_path, as_if_large):
    default_tokenizer = Tokenizer.from_file(SENTENCEPIECE_MODEL)
    cache_dir = str(tmp_path)

    def run_and_get_cache_size(texts, tokenizer=default_tokenizer, **options):
        counts_df = count_tokens(
            documents(spark, texts), tokenizer, cache_dir, **options
        )
        assert counts_df.count() == len(texts)
        return spark.read.parquet(f"{cache_dir}/*").count()

    assert run_and_get_cache_size(["a b"] * 40 + ["c", None, ""]) == 3
    assert run_and_get_cache_size(["c", "d", "d"]) == 4
    assert run_and_get_cache_size([]) == 4
    assert (
        run_and_get_cache_size([" C"], normalise=lambda text: F.lower(F.trim(text)))
        == 4
    )
    assert run_and_get_cache_size(["c"], Tokenizer.from_file("byte_bpe_50k.json")) == 5
    assert run_and_get_cache_size([(1, "e")] * 30 + [(1, "f"), (2, "f")]) == 7


def test_uses_cached_count_despite_duplicate_cache_entries(spark, tmp_path):
    tokenizer = Tokenizer.from_file(SENTENCEPIECE_MODEL)
    # Use a fake token count to verify that the result comes from the cache.
    cache_df = spark.range(2).selectExpr(
        "unhex(sha2('word', 256)) AS digest", "777L AS n_tokens"
    )
    cache_df.write.parquet(f"{tmp_path}/{tokenizer.version_digest()}")
    counts_df = count_tokens(documents(spark, ["word"]), tokenizer, str(tmp_path))
    assert collect_sorted_rows(counts_df) == [(0, 4, 777)]
