"""Tests checking the PartEnum similarity join against a brute-force all-pairs comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridgap.llm import queries
from gridgap.llm.definitions import NEAR_DUPLICATE_COMPONENTS_SQL
from gridgap.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from gridgap.llm.partenum import PartEnum
from gridgap.llm.words import build_shingle_sets
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_null_safe, prose
from tests.support import assert_same_rows, to_sorted_rows, run_sql

SMALL_BLOCKS = SimilarityConfig(block_sets=8)


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def is_similar(left, right):
    return bool(left) and 100 * len(left & right) >= 80 * len(left | right)


@pytest.fixture(scope="module")
def rows():
    """Build a near-threshold cluster, a transitive chain, pairs at the threshold and boilerplate-heavy texts."""
    rng = Random(3)
    base = prose(1, 120)
    chain = prose(2, 400)
    boundary = prose(3, 54)

    def mutate_base(n_edits):
        positions = rng.sample(range(len(base)), n_edits)
        return [
            f"x{rng.randrange(3)}" if pos in positions else word
            for pos, word in enumerate(base)
        ]

    texts = [
        *(mutate_base(n % 6) for n in range(70)),
        *(chain[start : start + 100] for start in range(0, 300, 9)),
        *(boundary[:size] for size in (54, 44, 35)),
        *(prose(4, 40) + prose(100 + n, n) for n in range(25)),
        *(["One", "ID"], ["É"], ["é"], prose(5, 8), prose(5, 9)),
    ]
    return EDGE_CASE_ROWS + list(
        zip(rng.sample(range(1000), len(texts)), map(" ".join, texts))
    )


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé \n ", max_size=40), min_size=1))
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts):
    hashed = build_shingle_sets(pa.array(texts), 5)
    unhashed = [shingles(text) for text in texts]
    assert [len(np.intersect1d(hashed[0], other)) for other in hashed] == [
        len(unhashed[0] & other) for other in unhashed
    ]
    assert list(map(len, hashed)) == list(map(len, unhashed))


@settings(deadline=None, max_examples=400)
@given(
    st.integers(1, 400),
    st.floats(0, 1),
    st.sampled_from([30, 80, 100]),
    st.integers(2, 4),
    st.integers(1, 64),
)
def test_similar_sets_share_more_signatures_than_either_can_prune(
    n_common, split, threshold_pct, n_parts, spread
):
    # A small spread concentrates the features in a few partitions, which is the worst case.
    n_differing = n_common * 100 // threshold_pct - n_common
    features = np.random.default_rng(n_common).integers(
        0, (spread << 58) - 1, n_common + n_differing, np.uint64
    )
    n_left_only = int(split * n_differing)
    sets = [
        np.sort(features[: n_common + n_left_only]),
        np.sort(features[n_left_only:]),
    ]
    signatures = PartEnum(threshold_pct, n_parts).signatures(sets)

    def compute_margin(band):
        masks = [
            (signatures.owner == set_index) & (signatures.signature & 1 == band)
            for set_index in (0, 1)
        ]
        shared = np.intersect1d(*(signatures.signature[mask] for mask in masks))
        return len(shared) - signatures.spare[masks[0] | masks[1]].max(initial=0)

    assert max(compute_margin(0), compute_margin(1)) > 0


def test_finds_all_similar_pairs_of_distinct_sets(spark, rows):
    min_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        min_ids.setdefault(shingles(text), doc_id)
    pairs, equivalence_classes = find_similar_pairs(
        documents(spark, rows), SMALL_BLOCKS
    )
    assert to_sorted_rows(pairs) == sorted(
        (min_ids[a], min_ids[b])
        for a, b in combinations(min_ids, 2)
        if is_similar(a, b)
    )
    assert sort_null_safe(to_sorted_rows(equivalence_classes)) == sort_null_safe(
        (
            doc_id,
            len(shingles(text)),
            (
                min_ids[shingles(text)]
                if shingles(text) and doc_id is not None
                else doc_id
            ),
        )
        for doc_id, text in rows
    )


def test_groups_match_connected_components_across_blocks(spark, rows):
    components = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [(n, shingles(text)) for n, text in rows if n is not None], 2
    ):
        if is_similar(left, right):
            low, high = sorted([components[left_id], components[right_id]])
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    expected = [
        (doc_id, len(shingles(text)), components[doc_id]) for doc_id, text in rows
    ]
    assert sort_null_safe(
        to_sorted_rows(find_near_duplicate_groups(documents(spark, rows), SMALL_BLOCKS))
    ) == sort_null_safe(expected)


def test_empty_input_preserves_columns(spark):
    deduplicated = drop_near_duplicates(documents(spark, []))
    assert (
        deduplicated.collect() == []
        and deduplicated.columns == documents(spark, []).columns
    )


def test_sample_components_match_reference_sql(spark, sample_dir):
    expected = run_sql(NEAR_DUPLICATE_COMPONENTS_SQL, sample_dir, ["documents"])
    assert_same_rows(queries.near_duplicate_components(spark, sample_dir), expected)
