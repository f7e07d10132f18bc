"""Byte-level BPE encoding and decoding using the merge ranks from a ``.tiktoken`` file.

Text is pre-tokenized into pieces with a regex. Within each piece, the lowest-ranked adjacent pair is merged until no
mergeable pair remains. A segment tree finds that pair, so encoding a piece of n bytes takes O(n log n) time.
"""

from base64 import b64decode
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from gridgap.llm.corpus import map_texts
from gridgap.llm.token_ids import (
    ID_TYPE,
    MAX_CACHED_LENGTH,
    Encoder,
    pack_ids,
    trim_cache,
)

# Pre-tokenization pattern for the 50k vocabularies: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches characters that have no category in the older Unicode tables used by Arrow's regex engine.
_UNKNOWN_CHARACTER_PATTERN = r"[^\p{L}\p{M}\p{N}\p{P}\p{S}\p{Z}\p{C}]"

_NO_PAIR = 1 << 62
# Number of encoded pieces cached per worker (about 100 MB).
_PIECE_CACHE_SIZE = 600_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks, which are also the token ids, from a file with one Base64 token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} does not rank every single byte")
    return ranks


def encode_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one pre-tokenized piece into token ids.

    Leaf ``i`` of the segment tree represents the pair formed by the current token at byte ``i`` and the next token.
    It stores ``rank * size + i`` and each internal node stores the minimum of its children, so the root identifies the
    leftmost lowest-ranked pair. A merge updates three leaves: those of the removed, merged and preceding tokens.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    tree = [_NO_PAIR] * (2 * size)
    for start in range(size - 1):
        if (rank := get_rank(piece[start : start + 2])) is not None:
            tree[size + start] = rank * size + start
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))

    def update_leaf(start: int, rank: int | None) -> None:
        node = size + start
        min_key = _NO_PAIR if rank is None else rank * size + start
        while node and tree[node] != min_key:
            tree[node] = min_key
            if tree[node ^ 1] < min_key:
                min_key = tree[node ^ 1]
            node >>= 1

    while tree[1] != _NO_PAIR:
        start = tree[1] % size
        right_start = next_start[start]
        end = next_start[start] = next_start[right_start]
        prev_start[end] = start
        update_leaf(right_start, None)
        if start:
            update_leaf(prev_start[start], get_rank(piece[prev_start[start] : end]))
        update_leaf(
            start, get_rank(piece[start : next_start[end]]) if end < size else None
        )

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


def make_bpe_encoder(
    spark: SparkSession, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> Encoder:
    """Return an encoder that applies BPE to each match of ``pattern``. Special tokens are treated as ordinary text.

    The ``regex`` library supports newer Unicode letters than tiktoken and would split around them differently. The few
    texts containing newer characters fall back to ``tokenizers``, which is slower but matches tiktoken.
    """
    splitter = regex.compile(pattern)
    if splitter.groups:
        raise ValueError("The split pattern must not have capturing groups")
    # Each Python worker deserializes a broadcast variable once, so the cache persists across tasks.
    broadcast_state = spark.sparkContext.broadcast((dict(ranks), {}))

    def pre_tokenize(text: str, needs_fallback: bool) -> list[str]:
        if not needs_fallback:
            return splitter.findall(text)
        return [
            piece
            for piece, _ in Split(
                Regex(pattern), "removed", invert=True
            ).pre_tokenize_str(text)
        ]

    def encode_pieces(pieces: list[str]) -> bytes:
        vocabulary, cache = broadcast_state.value
        trim_cache(cache, _PIECE_CACHE_SIZE)

        def encode_and_cache(piece: str) -> bytes:
            packed_ids = pack_ids(encode_piece(piece.encode(), vocabulary))
            if len(piece) <= MAX_CACHED_LENGTH:
                cache[piece] = packed_ids
            return packed_ids

        return b"".join(
            [cache.get(piece) or encode_and_cache(piece) for piece in pieces if piece]
        )

    def encode_texts(texts: pa.Array) -> pa.Array:
        fallback_mask = pc.match_substring_regex(
            texts, _UNKNOWN_CHARACTER_PATTERN
        ).to_pylist()
        return pa.array(
            [
                encode_pieces(pieces)
                for pieces in map(pre_tokenize, texts.to_pylist(), fallback_mask)
            ],
            pa.binary(),
        )

    return encode_texts


def encode(
    docs_df: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row's full text without a shuffle, returning the ``keep`` columns, ``n_tokens`` and packed ``ids``.

    Null or empty text produces no token ids. Duplicate rows and rows with a null id are encoded like any other.
    """
    encoder = make_bpe_encoder(docs_df.sparkSession, ranks, pattern)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = encoder(texts)
        return [_count_tokens(ids), ids]

    return map_texts(docs_df, encode_batch, "n_tokens bigint, ids binary", keep)


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Replace the packed ``ids`` with ``decoded`` bytes. Null input yields empty bytes, and an unknown id yields null.

    The result is binary because a token sequence may end inside a multi-byte character; cast it to string to get text.
    """
    decoder = _make_decoder(encoded_df.sparkSession, ranks)
    keep = encoded_df.drop("ids").columns
    return map_texts(
        encoded_df, lambda ids: [decoder(ids)], "decoded binary", keep, column="ids"
    )


def encode_and_verify(
    docs_df: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize like :func:`encode`, adding a ``round_trips`` flag for whether the ids decode to the original bytes.

    Encoding and decoding run in one UDF, so a task needs only one Python worker. Null text is treated as empty.
    """
    encoder = make_bpe_encoder(docs_df.sparkSession, ranks, pattern)
    decoder = _make_decoder(docs_df.sparkSession, ranks)

    def encode_and_verify_batch(texts: pa.Array) -> list[pa.Array]:
        ids = encoder(texts)
        return [
            _count_tokens(ids),
            ids,
            pc.equal(decoder(ids), texts.cast(pa.binary())),
        ]

    return map_texts(
        docs_df,
        encode_and_verify_batch,
        "n_tokens bigint, ids binary, round_trips boolean",
        keep,
    )


def _count_tokens(packed_ids: pa.Array) -> pa.Array:
    return pc.divide(pc.binary_length(packed_ids).cast(pa.int64()), ID_TYPE.itemsize)


def _make_decoder(
    spark: SparkSession, ranks: Mapping[bytes, int]
) -> Callable[[pa.Array], pa.Array]:
    id_to_token = {rank: token for token, rank in ranks.items()}
    unknown_id = max(id_to_token) + 1
    broadcast_tokens = spark.sparkContext.broadcast(
        pa.array(map(id_to_token.get, range(unknown_id + 1)), pa.binary())
    )

    def decode_ids(packed_ids: pa.Array) -> pa.Array:
        ids = np.minimum(
            np.frombuffer(b"".join(packed_ids.to_pylist()), ID_TYPE), unknown_id
        )
        offsets = (
            np.r_[0, np.cumsum(pc.binary_length(packed_ids).to_numpy())]
            // ID_TYPE.itemsize
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, broadcast_tokens.value.take(ids)),
            b"",
        )

    return decode_ids
