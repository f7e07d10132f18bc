"""Splitting and hashing the words of many texts at once, inside a task."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _SCRAMBLE_1, _SCRAMBLE_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
# Hashing takes dozens of bytes for each character, so a large vocabulary is hashed in parts.
_WORDS_PER_CHUNK = 8192


class TokenizedTexts(NamedTuple):
    """The words of consecutive texts: ``counts`` of them for each text, as ``ids`` into a ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts at ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    coded = lists.flatten().dictionary_encode()
    ids = coded.indices.to_numpy()
    is_word = (pc.binary_length(coded.dictionary).to_numpy() > 0)[ids]
    edges = lists.offsets.to_numpy()
    return TokenizedTexts(
        coded.dictionary,
        ids[is_word],
        np.diff(edges - np.searchsorted(np.flatnonzero(~is_word), edges)),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into 64 evenly spread bits."""
    mixed = values.astype(np.uint64) + GOLDEN
    mixed ^= mixed >> 30
    mixed *= _SCRAMBLE_1
    mixed ^= mixed >> 27
    mixed *= _SCRAMBLE_2
    mixed ^= mixed >> 31
    return mixed


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Where each run begins when runs of these lengths are laid end to end."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges with these starts and lengths, laid end to end."""
    return np.repeat(starts - run_starts(lengths), lengths) + np.arange(lengths.sum())


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``; zero for an empty run."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    sums[lengths > 0] = np.add.reduceat(values, run_starts(lengths)[lengths > 0])
    return sums


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    parts = (
        run_sums(mix64(concat_ranges(0, lengths) << 21 | points), lengths)
        for points, lengths in _iter_code_points(words)
    )
    return mix64(np.concatenate(list(parts)))


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """For each text, the sorted and distinct 64-bit hashes of its runs of ``width`` words, with A to Z in lower case.

    A text with fewer words is one shingle, and a text without words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    starts = run_starts(words.counts + width)
    padded = np.zeros(len(words.ids) + (len(texts) + 1) * width, np.uint64)
    padded[concat_ranges(starts, words.counts)] = hash_words(words.vocabulary)[
        words.ids
    ]
    rolling = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        rolling += padded[offset:][: len(rolling)]
        rolling *= GOLDEN
    sizes = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    ordered = (
        np.sort(rolling[start : start + size])
        for start, size in zip(starts.tolist(), sizes.tolist())
    )
    return [
        np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        for hashes in ordered
    ]


def hash_character_ngrams(
    words: pa.Array, sizes: Sequence[int], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of ``<word>``, word after word, and how many each word has.

    Hashes have ``bits`` bits. A word too short for any n-gram has none.
    """
    marks = [pa.scalar(mark, words.type) for mark in ("<", ">", "")]
    marked = pc.binary_join_element_wise(marks[0], words, *marks[1:])
    counts = sum(
        np.maximum(pc.utf8_length(marked).to_numpy() - size + 1, 0) for size in sizes
    ).astype(np.int64)
    hashes = np.empty(counts.sum(), np.int32)
    filled = 0
    for points, lengths in _iter_code_points(marked):
        part = _hash_ngrams(points, lengths, sizes, bits)
        hashes[filled : filled + len(part)] = part
        filled += len(part)
    return hashes, counts


def _hash_ngrams(
    points: np.ndarray, lengths: np.ndarray, sizes: Sequence[int], bits: int
) -> np.ndarray:
    room = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(points))
    padded = np.pad(points, (0, max(sizes)))
    rolling = np.ones(len(points), np.uint64)
    hashes = np.empty((len(points), len(sizes)), np.int32)
    for size in range(1, max(sizes) + 1):
        rolling += padded[size - 1 :][: len(points)]
        rolling *= GOLDEN
        if size in sizes:
            hashes[:, sizes.index(size)] = rolling >> (64 - bits)
    return hashes[np.column_stack([room >= size for size in sizes])]


def _iter_code_points(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one part of the words after another, their characters end to end and their lengths."""
    for start in range(0, max(len(words), 1), _WORDS_PER_CHUNK):
        part = words[start : start + _WORDS_PER_CHUNK]
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(part)], part), pa.scalar("", part.type)
        )[0].as_py()
        yield np.frombuffer(joined.encode("utf-32-le"), "<u4"), pc.utf8_length(
            part
        ).to_numpy().astype(np.int64)
