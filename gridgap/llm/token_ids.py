"""Encode texts with the ``tokenizers`` library into one binary value of token ids per document.

Ids are packed as little-endian unsigned 32-bit integers and can be read with ``numpy.frombuffer(ids, ID_TYPE)``.
"""

import os
from collections.abc import Callable, Sequence
from string import ascii_letters
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from gridgap.llm.words import split_words

ID_TYPE = np.dtype("<u4")

# Longer words rarely repeat, and in languages written without spaces they would fill the cache with whole paragraphs.
MAX_CACHED_LENGTH = 32
# Each worker caches the ids of this many words, using about 200 MB.
_WORD_CACHE_SIZE = 1_200_000
_WORDS_PER_CALL = 256
_WORD_SEPARATOR = "~"
_CLOSING_PUNCTUATION = ".,;:!?"
_PROBE_SENTENCE = "Well,  it's 20 DEGREES;\nunseasonably warm... Très bien!?"

# Maps an array of texts to an array of packed ids.
Encoder = Callable[[pa.Array], pa.Array]


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return pack(f"<{len(ids)}I", *ids)


def trim_cache(cache: dict, max_size: int) -> None:
    """Evict the newest entries once the cache exceeds ``max_size``, because frequent words tend to be cached first."""
    if len(cache) > max_size:
        while len(cache) > max_size * 3 // 4:
            cache.popitem()


def make_tokenizer_encoder(
    spark: SparkSession, path: str, by_word: bool = False
) -> Encoder:
    """Build an encoder from a ``tokenizers`` file. The encoder adds no special tokens.

    Only the driver needs the file. Set ``by_word`` for a tokenizer that lowercases, drops whitespace and splits
    letters from punctuation: each distinct word is then encoded once, which gives the same ids several times faster.
    Raises ``ValueError`` if ``by_word`` is set and it changes the ids of a probe sentence.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = pa.array([_PROBE_SENTENCE])
    if by_word and _encode_by_word(tokenizer, {}, probe) != _encode_full_texts(
        tokenizer, probe
    ):
        raise ValueError(f"{path} cannot be applied word by word")
    # Each Python worker deserializes a broadcast once, so its cache persists across tasks.
    broadcast_state = spark.sparkContext.broadcast((tokenizer, {}))

    def encode(texts: pa.Array) -> pa.Array:
        worker_tokenizer, cache = broadcast_state.value
        return (
            _encode_by_word(worker_tokenizer, cache, texts)
            if by_word
            else _encode_full_texts(worker_tokenizer, texts)
        )

    return encode


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    return pa.array(
        [pack_ids(_encode(tokenizer, text)) for text in texts.to_pylist()], pa.binary()
    )


def _encode_by_word(
    tokenizer: Tokenizer, cache: dict[str, bytes], texts: pa.Array
) -> pa.Array:
    """Encode ASCII-letter words and trailing punctuation separately, so ``Word,`` and ``word`` share a cache entry."""
    words = split_words(texts)
    stripped = pc.ascii_rtrim(words.vocabulary, _CLOSING_PUNCTUATION)
    is_ascii_alpha = pc.ascii_is_alpha(stripped)
    base_words = pc.if_else(is_ascii_alpha, pc.ascii_lower(stripped), words.vocabulary)
    suffixes = pc.if_else(
        is_ascii_alpha, pc.ascii_ltrim(words.vocabulary, ascii_letters), ""
    )
    packed = pc.binary_join_element_wise(
        _encode_with_cache(tokenizer, cache, base_words),
        _encode_with_cache(tokenizer, cache, suffixes),
        b"",
    )
    return pc.binary_join(
        pa.LargeListArray.from_arrays(
            np.r_[0, np.cumsum(words.counts)], packed.take(words.ids)
        ),
        b"",
    )


def _encode_with_cache(
    tokenizer: Tokenizer, cache: dict[str, bytes], words: pa.Array
) -> pa.Array:
    """Return the packed ids of each word, encoding only those missing from ``cache``."""
    trim_cache(cache, _WORD_CACHE_SIZE)
    dictionary_array = words.dictionary_encode()
    distinct_words = dictionary_array.dictionary.to_numpy(zero_copy_only=False).tolist()
    cached_ids = list(map(cache.get, distinct_words))
    new_entries = _encode_cache_misses(
        tokenizer,
        [word for word, ids in zip(distinct_words, cached_ids) if ids is None],
    )
    cache.update(
        (word, ids)
        for word, ids in new_entries.items()
        if 0 < len(word) <= MAX_CACHED_LENGTH
    )
    packed = [
        new_entries[word] if ids is None else ids
        for word, ids in zip(distinct_words, cached_ids)
    ]
    return pa.array(packed, pa.binary()).take(dictionary_array.indices)


def _encode_cache_misses(tokenizer: Tokenizer, words: list[str]) -> dict[str, bytes]:
    """Encode uncached words. Lowercase a-z words need no normalization or splitting, so go directly to the model."""
    bare_tokenizer = Tokenizer(tokenizer.model)
    bare_tokenizer.pre_tokenizer = WhitespaceSplit()
    alpha_words, other_words, encoded = [], [], {}
    for word in words:
        (alpha_words if word.isascii() and word.isalpha() else other_words).append(word)
    for group_tokenizer, group in (
        (bare_tokenizer, alpha_words),
        (tokenizer, other_words),
    ):
        for start in range(0, len(group), _WORDS_PER_CALL):
            batch = group[start : start + _WORDS_PER_CALL]
            encoded.update(zip(batch, _encode_word_batch(group_tokenizer, batch)))
    return encoded


def _encode(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_word_batch(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """Return each word's packed ids. One call on separator-delimited words is twice as fast as one call per word."""
    separator_ids = _encode(tokenizer, _WORD_SEPARATOR)
    ids = np.array(
        _encode(tokenizer, f" {_WORD_SEPARATOR} ".join([*words, ""])), ID_TYPE
    )
    separator_offsets = (
        np.flatnonzero(np.isin(ids, separator_ids)) * ID_TYPE.itemsize
    ).tolist()
    if len(separator_ids) != 1 or len(separator_offsets) != len(words):
        return [pack_ids(_encode(tokenizer, word)) for word in words]
    packed = ids.tobytes()
    return [
        packed[start + ID_TYPE.itemsize : stop]
        for start, stop in zip(
            [-ID_TYPE.itemsize, *separator_offsets], separator_offsets
        )
    ]
