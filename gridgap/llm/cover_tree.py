"""Cover trees and dual-tree maximum inner product search between two blocks of integer vectors.

The tree follows Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor", ICML 2006. The pruning bound
follows Curtin and Ram, "Dual-tree fast exact max-kernel search", 2014.
"""

from math import ceil, log2

import numpy as np

from gridgap.llm.words import concat_ranges

NO_SCORE = np.iinfo(np.int64).min

_GROUPS_PER_STEP = 128
# Bounds are computed in float64 and widened by this fraction of the maximum possible score to absorb rounding error.
_ROUNDING_TOLERANCE = 1e-9


class CoverTree:
    """A cover tree over ``points``, with node 0 as the root.

    Each node has a ``centre`` point, and its ``members`` lie within ``radius`` of it. Its children are separated by
    more than a power-of-two scale and cover their own members within that scale. The first child shares the parent's
    centre. Every point has its own leaf, so duplicate points are leaves under one node of radius 0.
    """

    def __init__(self, points: np.ndarray) -> None:
        self.points = points.astype(np.float64)
        self.norms = np.linalg.norm(self.points, axis=1)
        self.members = [np.arange(len(points))]
        centres, radii, n_children = [0], [], []
        for centre, members in zip(centres, self.members):
            radius, children = (
                self._split(centre, members) if len(members) > 1 else (0.0, {})
            )
            radii.append(radius)
            n_children.append(len(children))
            centres.extend(children)
            self.members.extend(children.values())
        self.centre = np.array(centres)
        self.radius = np.array(radii)
        self.n_children = np.array(n_children)
        self._first_child = 1 + np.cumsum(n_children) - self.n_children

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the concatenated child indices of ``nodes``."""
        return concat_ranges(self._first_child[nodes], self.n_children[nodes])

    def _split(
        self, centre: int, members: np.ndarray
    ) -> tuple[float, dict[int, np.ndarray]]:
        """Split a node by farthest-first traversal, returning its radius and a map of child centres to members."""
        offsets = self.points[members] - self.points[centre]
        sq_dists = np.einsum("ij,ij->i", offsets, offsets)
        radius = float(np.sqrt(sq_dists.max()))
        if radius == 0:
            return radius, dict(zip(members, members[:, None]))
        scale = 2.0 ** (ceil(log2(radius)) - 1)
        min_sq_dists = sq_dists.copy()
        nearest = np.zeros(len(members), np.int64)
        centres = [centre]
        while min_sq_dists[farthest := min_sq_dists.argmax()] > scale**2:
            new_sq_dists = (
                sq_dists - 2 * (offsets @ offsets[farthest]) + sq_dists[farthest]
            )
            nearest[new_sq_dists < min_sq_dists] = len(centres)
            np.minimum(min_sq_dists, new_sq_dists, out=min_sq_dists)
            centres.append(members[farthest])
        split_indices = np.cumsum(np.bincount(nearest))[:-1]
        return radius, dict(
            zip(
                centres,
                np.split(members[np.argsort(nearest, kind="stable")], split_indices),
            )
        )


class DualTreeSearch:
    """Top-``k`` inner product search for each query, excluding data points with the same id as the query.

    ``rows`` and ``scores`` have one row per query, sorted by descending score with ties broken by the lower data index.
    Unfilled slots have the score ``NO_SCORE``. ``n_products`` counts the inner products computed during the search.
    """

    def __init__(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        data: np.ndarray,
        data_ids: np.ndarray,
        k: int,
    ):
        self._queries = CoverTree(queries)
        self._data = CoverTree(data)
        self._query_ids = query_ids
        self._data_ids = data_ids
        self._k = k
        self._largest = self._queries.norms.max() * self._data.norms.max()
        self.rows = np.tile(-1 - np.arange(k), (len(queries), 1))
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.n_products = 0
        stack = [(np.array([0]), np.array([0]))]
        while stack:
            query_nodes, data_nodes = stack.pop()
            for start in range(
                0, len(query_nodes) if len(data_nodes) else 0, _GROUPS_PER_STEP
            ):
                stack.extend(
                    self._visit(
                        query_nodes[start : start + _GROUPS_PER_STEP], data_nodes
                    )
                )

    def _visit(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Score query node centres against data node centres, and return the node pairs left to visit.

        For centres q and d with radii r and s, a member pair's inner product exceeds that of the centres by at most
        r|d| + s|q| + rs. A node pair is pruned if this upper bound is below the lowest kth score in the query node.
        """
        queries, data = self._queries, self._data
        query_rows = queries.centre[query_nodes]
        data_rows = data.centre[data_nodes]
        products = self._products(query_rows, data_rows)
        self._offer(query_rows, data_rows, products)
        max_gain = np.outer(
            queries.radius[query_nodes], data.norms[data_rows] + data.radius[data_nodes]
        )
        max_gain += np.outer(queries.norms[query_rows], data.radius[data_nodes])
        margin = (
            products
            + max_gain
            + _ROUNDING_TOLERANCE * self._largest
            - self._worst_kth(query_nodes)[:, None]
        )
        unpruned = margin >= 0

        # Batch the query leaves together. Expand the highest-margin data nodes first and recheck the rest later.
        is_query_leaf = queries.n_children[query_nodes] == 0
        is_data_leaf = data.n_children[data_nodes] == 0
        expandable = unpruned[is_query_leaf] & ~is_data_leaf
        order = np.argsort(-margin[is_query_leaf].max(axis=0, initial=0), kind="stable")
        query_leaves = query_nodes[is_query_leaf][expandable.any(axis=1)]
        candidates = data_nodes[order[expandable.any(axis=0)[order]]]
        to_expand, deferred = np.split(candidates, [ceil(len(candidates) / 4)])
        next_pairs = [
            (query_leaves, deferred),
            (query_leaves, data.children(to_expand)),
        ]
        for query_node, keep_mask in zip(
            query_nodes[~is_query_leaf], unpruned[~is_query_leaf]
        ):
            expand_mask = keep_mask & (
                data.radius[data_nodes] > queries.radius[query_node]
            )
            next_nodes = np.concatenate(
                [
                    data_nodes[keep_mask & ~expand_mask],
                    data.children(data_nodes[expand_mask]),
                ]
            )
            next_pairs.append((queries.children(np.array([query_node])), next_nodes))
        return next_pairs

    def _worst_kth(self, query_nodes: np.ndarray) -> np.ndarray:
        """Return a lower bound on the kth best score of every query in each node.

        Uses the tighter of the members' lowest current kth score and a bound derived from the centre's top-k rows.
        """
        queries = self._queries
        centres = self._queries.centre[query_nodes]
        min_kth_scores = [
            self.scores[queries.members[node], -1].min() for node in query_nodes
        ]
        max_loss = queries.radius[query_nodes, None] * self._data.norms.take(
            self.rows[centres], mode="clip"
        )
        return np.maximum(min_kth_scores, (self.scores[centres] - max_loss).min(axis=1))

    def _products(self, query_rows: np.ndarray, data_rows: np.ndarray) -> np.ndarray:
        """Compute exact inner products, in float64 if it can represent every partial sum and slower int64 otherwise."""
        self.n_products += len(query_rows) * len(data_rows)
        dtype = np.float64 if self._largest < 2**52 else np.int64
        left = self._queries.points[query_rows]
        right = self._data.points[data_rows]
        return (
            left.astype(dtype, copy=False) @ right.astype(dtype, copy=False).T
        ).astype(np.int64)

    def _offer(
        self, query_rows: np.ndarray, data_rows: np.ndarray, products: np.ndarray
    ) -> None:
        """Merge scores into the running top k, deduplicating pairs because a centre recurs at deeper tree levels."""
        k = self._k
        allowed = self._query_ids[query_rows, None] != self._data_ids[data_rows]
        threshold = self.scores[query_rows, -1]
        if len(data_rows) > k:
            threshold = np.maximum(
                threshold,
                np.partition(np.where(allowed, products, NO_SCORE), -k, axis=1)[:, -k],
            )
        row_idx, col_idx = np.nonzero(allowed & (products >= threshold[:, None]))
        query_idx = np.concatenate([np.repeat(query_rows, k), query_rows[row_idx]])
        data_idx = np.concatenate([self.rows[query_rows].ravel(), data_rows[col_idx]])
        scores = np.concatenate(
            [self.scores[query_rows].ravel(), products[row_idx, col_idx]]
        )
        order = np.lexsort((data_idx, ~scores, query_idx))
        order = order[
            np.concatenate(
                [
                    [True],
                    (np.diff(query_idx[order]) != 0) | (np.diff(data_idx[order]) != 0),
                ]
            )
        ]
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        order, rank = order[rank < k], rank[rank < k]
        self.rows[query_idx[order], rank], self.scores[query_idx[order], rank] = (
            data_idx[order],
            scores[order],
        )
