"""Tests comparing the segment-tree BPE encoder with a naive merge loop and with tiktoken."""

from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gridgap.llm import byte_bpe, queries
from gridgap.llm.token_ids import pack_ids, trim_cache, resolve_vocabulary_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_rows, sort_null_safe
from tests.support import create_df, to_sorted_rows


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(resolve_vocabulary_path(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def ids_of(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(deadline=None, max_examples=300)
@given(
    st.text("ab", min_size=6, max_size=40),
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
)
def test_segment_tree_merges_leftmost_lowest_rank_pair(text, merges):
    vocabulary = {
        token.encode(): rank for rank, token in enumerate([*merges, "a", "b"])
    }
    parts = [char.encode() for char in text]
    while pairs := [
        (vocabulary[a + b], n)
        for n, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in vocabulary
    ]:
        pos = min(pairs)[1]
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    assert byte_bpe.encode_piece(text.encode(), vocabulary) == [
        vocabulary[part] for part in parts
    ]


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, ranks, ids_of):
    encoded = byte_bpe.encode(
        documents(spark, EDGE_CASE_ROWS), ranks, keep=["doc_id", "ids"]
    )
    expected = [
        (doc_id, len(ids_of(text or "")), pack_ids(ids_of(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_null_safe(to_sorted_rows(encoded)) == sort_null_safe(expected)
    decoded = to_sorted_rows(byte_bpe.decode(encoded, ranks), "doc_id", "decoded")
    assert sort_null_safe(decoded) == sort_null_safe(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS
    )


def test_pretokenization_matches_tiktoken_for_old_and_new_unicode_characters(
    spark, ranks, ids_of
):
    # A contraction is split off as its own piece only after a letter or digit, which reveals each character's class.
    probes = [
        f"a{chr(code_point)}'s  {chr(code_point)}"
        for code_point in (*range(0xD800), *range(0xE000, 0x40000))
    ]
    texts = [
        " ".join(probes[start : start + 16]) for start in range(0, len(probes), 16)
    ]
    encoded = byte_bpe.make_bpe_encoder(spark, ranks)(pa.array(texts)).to_pylist()
    assert [
        text for text, ids in zip(texts, encoded) if ids != pack_ids(ids_of(text))
    ] == []


def test_decodes_unknown_ids_to_null_and_null_to_empty_bytes(spark, ranks):
    rows = [(0, pack_ids([ranks[b"\xc3"]])), (1, pack_ids([5, 2**31])), (2, None)]
    decoded = byte_bpe.decode(create_df(spark, "n int, ids binary", rows), ranks)
    assert to_sorted_rows(decoded) == [(0, b"\xc3"), (1, None), (2, b"")]


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        byte_bpe.decode(byte_bpe.encode(documents(spark, []), ranks), ranks).collect()
        == []
    )


def test_trim_cache_keeps_oldest_entries():
    cache = dict.fromkeys("abcde")
    trim_cache(cache, 4)
    assert list(cache) == ["a", "b", "c"]


def test_sample_documents_match_tiktoken(spark, small_dir, ids_of):
    expected = [
        (
            doc_id,
            len(ids_of(text)),
            sha256(pack_ids(ids_of(text))).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in sorted(read_rows(small_dir, "documents", "doc_id", "text"))
    ]
    assert to_sorted_rows(queries.bpe_round_trip(spark, small_dir)) == expected
