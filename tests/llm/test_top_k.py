"""Tests for the dual-tree top-k search, using brute-force inner products as the reference."""

from itertools import combinations
from math import ceil, floor, log2

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridgap.llm import queries
from gridgap.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from gridgap.llm.definitions import NEAREST_EMBEDDINGS_SQL
from gridgap.llm.top_k import exact_top_k
from tests.support import create_df, to_sorted_rows, run_sql

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def assert_exact(points, query_stride, k):
    ids = np.arange(len(points))
    search = DualTreeSearch(points[::query_stride], ids[::query_stride], points, ids, k)
    for query_id, rows, scores in zip(ids[::query_stride], search.rows, search.scores):
        products = points @ points[query_id]
        top_k = [
            row
            for row in np.argsort(-products, kind="stable")[: k + 1]
            if row != query_id
        ][:k]
        assert rows[scores != NO_SCORE].tolist() == top_k
        assert scores[: len(top_k)].tolist() == products[top_k].tolist()
    return search


def test_cover_tree_satisfies_covering_nesting_and_separation_invariants():
    points = np.random.default_rng(0).integers(-20, 20, (300, 2))
    tree = CoverTree(points)
    assert sorted(tree.centre[tree.n_children == 0]) == list(range(300))
    for node in np.flatnonzero(tree.radius):
        children, scale = tree.children(np.array([node])), 2 ** (
            ceil(log2(tree.radius[node])) - 1
        )
        assert (
            np.linalg.norm(
                points[tree.members[node]] - points[tree.centre[node]], axis=1
            ).max()
            == tree.radius[node]
        )
        assert (
            tree.centre[children[0]] == tree.centre[node]
            and tree.radius[children].max() <= scale
        )
        assert all(
            np.linalg.norm(a - b) > scale
            for a, b in combinations(points[tree.centre[children]], 2)
        )


@settings(deadline=None, max_examples=60)
@given(
    st.integers(1, 150),
    st.integers(0, 20),
    st.sampled_from([1, 2, 200, 10**8]),
    st.integers(1, 7),
)
def test_search_is_exact_with_ties_duplicates_and_large_components(
    n_points, n_dims, max_abs, k
):
    assert_exact(
        np.random.default_rng(n_points).integers(-max_abs, max_abs, (n_points, n_dims)),
        3,
        k,
    )


def test_search_prunes_most_pairs_on_clustered_data():
    rng = np.random.default_rng(0)
    points = rng.integers(-500, 500, (40, 8))[
        rng.integers(40, size=3000)
    ] + rng.integers(-9, 9, (3000, 8))
    assert assert_exact(points, 10, 5).n_products < 0.15 * 300 * 3000


def test_top_k_is_exact_across_blocks_and_ignores_invalid_rows(spark):
    rng = np.random.default_rng(2)
    valid = [(n, rng.choice([-0.3, 0.0, 0.25], 3).tolist()) for n in range(90)]
    valid += [(90, [9.0, 9.0, 9.0])] * 2 + [(100, [2.5]), (110, [])]
    invalid = [
        (120, None),
        (130, [1.0, None]),
        (140, [np.nan]),
        (150, [np.inf, 0.0]),
        (160, [1e30]),
        (None, [50.0]),
    ]
    df = create_df(spark, VECTORS_SCHEMA, valid + invalid).withColumns(
        dict.fromkeys(["score", "vector", "hash"], F.lit(0))
    )
    expected = []
    for query_id, query in {n: vector for n, vector in valid if n % 10 == 0}.items():
        scores = [
            (-sum(floor(256 * a) * floor(256 * b) for a, b in zip(query, candidate)), n)
            for n, candidate in valid
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:4]
        expected += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
        ]
    assert (
        to_sorted_rows(exact_top_k(df.where("vec_id % 10 = 0"), df, k=4, block_rows=12))
        == expected
    )


@pytest.mark.parametrize(
    "rows, found",
    [([], []), ([(0, [1.0])], []), ([(0, [1.0]), (1, [-1.0])], [(0, 1, 1, -65536)])],
)
def test_returns_all_candidates_when_fewer_than_k(spark, rows, found):
    df = create_df(spark, VECTORS_SCHEMA, rows)
    assert to_sorted_rows(exact_top_k(df.where("vec_id = 0"), df, k=5)) == found


def test_nearest_embeddings_match_sql_definition(spark, sample_dir):
    expected = run_sql(NEAREST_EMBEDDINGS_SQL, sample_dir, ["embeddings"])
    actual = queries.nearest_embeddings(spark, sample_dir).toArrow()
    assert actual.schema.types == expected.schema.types
    assert to_sorted_rows(actual) == to_sorted_rows(expected)
