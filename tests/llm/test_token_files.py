"""Tests for token files, using the tokenizer's output as the reference."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridgap.llm import queries
from gridgap.llm.token_files import (
    compress_block,
    decompress_block,
    read_chunk_index,
    read_token_files,
    write_token_files,
)
from gridgap.llm.token_ids import (
    pack_ids,
    make_tokenizer_encoder,
    resolve_vocabulary_path,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    read_rows,
    sort_null_safe,
    prose,
)
from tests.support import to_sorted_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(queries.WORD_VOCABULARY))
    return lambda text: pack_ids(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    )


def make_encoder(spark, by_word=True):
    return make_tokenizer_encoder(
        spark, resolve_vocabulary_path(queries.WORD_VOCABULARY), by_word
    )


@given(
    st.lists(st.integers(0, 2**32 - 1), min_size=1), st.sampled_from(["bit", "byte"])
)
def test_block_compression_round_trips(ids, planes):
    assert decompress_block(
        compress_block(pack_ids(ids), planes), len(ids), planes
    ) == pack_ids(ids)


@pytest.mark.parametrize("planes, count", [("bit", 32), ("byte", 4)])
def test_plane_compression_outperforms_plain_zstd_and_detects_corruption(planes, count):
    block = pack_ids(np.random.default_rng(0).integers(0, 5000, 50_000))
    frames = compress_block(block, planes)
    assert len(frames) == count
    assert sum(map(len, frames)) < 0.9 * len(zstandard.compress(block))
    # Flip one bit in the first plane to simulate corruption.
    frames[0] = frames[0][:100] + bytes([frames[0][100] ^ 1]) + frames[0][101:]
    with pytest.raises(zstandard.ZstdError):
        decompress_block(frames, 50_000, planes)


@pytest.mark.parametrize("planes, by_word", [("bit", True), ("byte", False)])
def test_edge_case_rows_round_trip_in_order_across_blocks(
    spark, tmp_path, configure, ids_of, planes, by_word
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    rows = EDGE_CASE_ROWS + [(n, " ".join(prose(n, 9 * n))) for n in range(40, 0, -1)]
    path = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, rows),
        path,
        make_encoder(spark, by_word),
        1,
        block_ids=1000,
        planes=planes,
    )

    offsets, doc_ids, sizes, ids = zip(
        *to_sorted_rows(
            read_token_files(spark, path), "start", "doc_id", "n_tokens", "ids"
        )
    )
    assert sort_null_safe(zip(doc_ids, ids)) == sort_null_safe(
        (doc_id, ids_of(text)) for doc_id, text in rows
    )
    assert doc_ids == (None, None, *sorted(doc_ids[2:]))
    assert offsets == (0, *accumulate(sizes[:-1]))

    block_offsets, block_sizes = zip(
        *to_sorted_rows(read_chunk_index(spark, path), "start", "n_ids")
    )
    assert (*block_offsets, sum(sizes)) == (0, *accumulate(block_sizes))
    assert sum(size != 1000 for size in block_sizes) <= 3

    filtered_rows = to_sorted_rows(
        read_token_files(spark, path, doc_ids=(17, 31)), "start", "doc_id", "ids"
    )
    assert filtered_rows == [
        row for row in zip(offsets, doc_ids, ids) if row[1] in range(17, 32)
    ]


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path / "tokens"), make_encoder(spark), 1
    )
    assert (
        read_token_files(spark, str(tmp_path / "tokens"), doc_ids=(0, 9)).collect()
        == []
    )


def test_token_file_contents_match_tokenizer_output(spark, small_dir, ids_of):
    expected, offset = [], 0
    for doc_id, text in sorted(read_rows(small_dir, "documents", "doc_id", "text")):
        ids = ids_of(text)
        expected.append((doc_id, offset, len(ids) // 4, zlib.crc32(ids)))
        offset += len(ids) // 4
    assert to_sorted_rows(queries.token_file_contents(spark, small_dir)) == expected
