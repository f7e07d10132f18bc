"""Tests for encoder caching and per-word encoding, neither of which may change the token ids."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridgap.llm.byte_bpe import make_bpe_encoder, read_ranks
from gridgap.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from gridgap.llm.token_ids import make_tokenizer_encoder, resolve_vocabulary_path

FRAGMENTS = [
    *"aZs.,!?'~7 \n\x0b\xa0\u0301éİΣ名",
    "The",
    "ing",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def word_encoder(spark):
    return make_tokenizer_encoder(
        spark, resolve_vocabulary_path(WORD_VOCABULARY), by_word=True
    )


def byte_encoder(spark):
    return make_bpe_encoder(spark, read_ranks(resolve_vocabulary_path(BYTE_VOCABULARY)))


@pytest.mark.parametrize("build", [word_encoder, byte_encoder])
def test_long_text_without_spaces_is_encoded_but_not_cached(spark, monkeypatch, build):
    captured = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: captured.append(broadcast(value)) or captured[-1],
    )
    encode = build(spark)
    texts = pa.array(["名前" * 500, "short"])
    token_ids = encode(texts).to_pylist()
    assert len(token_ids[0]) > 1000 and encode(texts).to_pylist() == token_ids
    assert list(captured[0].value[1]) == ["short"]


def test_per_word_encoding_matches_full_text_encoding(spark):
    encode_words = word_encoder(spark)
    encode_text = make_tokenizer_encoder(
        spark, resolve_vocabulary_path(WORD_VOCABULARY)
    )

    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
    def assert_same_ids(texts):
        assert (
            encode_words(pa.array(texts)).to_pylist()
            == encode_text(pa.array(texts)).to_pylist()
        )

    assert_same_ids()


def test_per_word_encoding_rejects_tokenizer_that_preserves_case_and_whitespace(spark):
    with pytest.raises(ValueError, match="word by word"):
        make_tokenizer_encoder(
            spark, resolve_vocabulary_path("byte_bpe_50k.json"), by_word=True
        )
