"""PartEnum signatures, based on Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", VLDB 2006.

Sets are bucketed into size bands. Within a band, a minimum Jaccard similarity implies a maximum Hamming distance k.
The feature domain is partitioned into more than k / 2 groups of a few parts each. Two sets within distance k differ
by at most one feature in some group, so they agree on all but one part of that group. A set's signatures are its
projections onto every such subset of parts, so similar sets are guaranteed to share a signature.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from gridgap.llm.words import mix64, concat_ranges, run_starts, run_sums

# Each band has 20% more groups than required, plus three, so that sets can drop their most frequent signatures.
_SURPLUS, _EXTRA_GROUPS = 1.2, 3
_MIN_BAND_SIZE = 8
_FEATURES_PER_MATMUL = 4096


class Signatures(NamedTuple):
    """Signatures and the index of the set each belongs to.

    The lowest bit of a ``signature`` distinguishes a set's two bands. A set can drop up to ``spare`` of its signatures
    in a band and still share at least one with every similar set.
    """

    owner: np.ndarray
    signature: np.ndarray
    spare: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard similarity threshold of ``percent``, with ``parts`` parts per group."""

    percent: int = 80
    parts: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.parts < 2:
            raise ValueError(
                "The similarity is a percentage above 0, and a group has at least two parts"
            )

    def signatures(self, sets: list[np.ndarray]) -> Signatures:
        """Compute signatures for sets of uniformly distributed 64-bit features.

        Two similar sets share a signature in the larger set's band. Empty sets get no signatures.
        """
        sizes = np.array([len(features) for features in sets])
        set_idx, band, size_limit = self._bands(sizes)
        max_distance = self._distance(sizes[set_idx], size_limit)
        n_groups = (
            np.ceil(_SURPLUS * (self._distance(size_limit, size_limit) + 1) / 2).astype(
                np.int64
            )
            + _EXTRA_GROUPS
        )
        n_parts = n_groups * self.parts

        features = np.concatenate(sets)[
            concat_ranges(run_starts(sizes)[set_idx], sizes[set_idx])
        ]
        part_idx = (features >> 32).astype(np.int64) * np.repeat(
            n_parts, sizes[set_idx]
        ) >> 32
        part_sizes = np.bincount(
            np.repeat(run_starts(n_parts), sizes[set_idx]) + part_idx,
            minlength=n_parts.sum(),
        )
        part_hashes, part_sizes = (
            values.reshape(-1, self.parts)
            for values in (run_sums(mix64(features), part_sizes), part_sizes)
        )
        projections = (sum(part_hashes.T)[:, None] - part_hashes).ravel()
        is_empty = (sum(part_sizes.T)[:, None] == part_sizes).ravel()

        # Changing all non-empty projections of a group takes two differences, or one if only one part has features.
        # Empty projections collide across unrelated sets, so emit them only if k differences could change all others.
        min_diffs_to_miss = run_sums(np.minimum(sum((part_sizes > 0).T), 2), n_groups)
        needs_empty = min_diffs_to_miss <= max_distance
        n_droppable = np.maximum(min_diffs_to_miss - max_distance - 1, 0)

        set_band_idx = np.repeat(np.arange(len(set_idx)), n_parts)
        hashes = mix64(
            projections + mix64(band[set_band_idx] << 32 | concat_ranges(0, n_parts))
        )
        signature = (hashes >> 2).astype(np.int64) << 1 | band[set_band_idx] & 1
        emit_mask = ~is_empty | needs_empty[set_band_idx]
        return Signatures(
            set_idx[set_band_idx[emit_mask]],
            signature[emit_mask],
            n_droppable[set_band_idx[emit_mask]].astype(np.int32),
        )

    def similar(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs that meet the threshold, lower index first. Intended for a few hundred sets."""
        sizes = np.array([len(features) for features in sets])
        features = np.concatenate(sets)
        order = np.argsort(features, kind="stable")
        is_duplicate = np.zeros(len(order) + 1, bool)
        is_duplicate[1:-1] = np.diff(features[order]) == 0
        is_shared = is_duplicate[:-1] | is_duplicate[1:]
        row_idx = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
        col_idx = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

        intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
        for col_offset in range(0, col_idx.max(initial=-1) + 1, _FEATURES_PER_MATMUL):
            start, stop = np.searchsorted(
                col_idx, [col_offset, col_offset + _FEATURES_PER_MATMUL]
            )
            incidence = np.zeros(
                (len(sets), col_idx[stop - 1] - col_offset + 1), np.float32
            )
            incidence[row_idx[start:stop], col_idx[start:stop] - col_offset] = 1
            intersection_sizes += (incidence @ incidence.T).astype(np.int64)
        left, right = np.nonzero(
            100 * intersection_sizes
            >= self.percent * (sizes[:, None] + sizes - intersection_sizes)
        )
        return left[left < right], right[left < right]

    def _largest_partner(self, size: np.ndarray | int) -> np.ndarray | int:
        return size * 100 // self.percent

    def _distance(self, size: np.ndarray, size_limit: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between similar sets of ``size`` and at most ``size_limit`` features."""
        return (
            (size + np.minimum(self._largest_partner(size), size_limit))
            * (100 - self.percent)
            // (100 + self.percent)
        )

    def _bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign each non-empty set to its size band, and also to the next band if a similar set could fall there.

        Return the set index, band and band size limit of each assignment.
        """
        size_limits = [_MIN_BAND_SIZE]
        while size_limits[-1] < self._largest_partner(sizes.max()):
            size_limits.append(
                max(size_limits[-1] * 3 // 2, self._largest_partner(size_limits[-1]))
            )
        own_band, max_band = np.searchsorted(
            size_limits, [sizes, self._largest_partner(sizes)]
        )
        non_empty_idx = np.flatnonzero(sizes)
        cross_band_idx = np.flatnonzero(max_band > own_band)
        band = np.concatenate([own_band[non_empty_idx], max_band[cross_band_idx]])
        return (
            np.concatenate([non_empty_idx, cross_band_idx]),
            band,
            np.array(size_limits)[band],
        )
