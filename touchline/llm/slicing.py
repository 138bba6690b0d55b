"""Nearest-neighbour search in a small codebook using the slicing algorithm (Nene and Nayar, 1997).

An entry within a given radius of a point is also within that radius along every dimension. Entries are sorted along
each dimension, with a bitmask for every prefix of the sort order. Two binary searches and an XOR select the entries in
a slice, and exact distances are only needed for the intersection of a point's slices.
"""

from __future__ import annotations

import numpy as np

_MASK_BITS = 64
# Slice bounds are computed in floating point, so widen them enough to absorb rounding errors.
_TOLERANCE = 1e-12


def select_exact_dtype(n_terms: int, *arrays: np.ndarray) -> type:
    """Return a dtype that can sum `n_terms` squared differences of the arrays' integers without overflow."""
    max_difference = 2 * max(int(np.abs(array).max(initial=0)) for array in arrays)
    return np.int64 if n_terms * max_difference**2 <= np.iinfo(np.int64).max else object


class SlicedCodebook:
    """Nearest-neighbour index over a non-empty integer matrix `entries`, with one entry per row."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self._orders = np.argsort(entries.T, axis=1, kind="stable")
        self._coordinates = np.take_along_axis(entries.T, self._orders, axis=1).astype(
            float
        )
        indices = np.arange(len(entries), dtype=np.uint64)
        bits = np.zeros((len(entries), -(-len(entries) // _MASK_BITS)), np.uint64)
        bits[indices, indices // _MASK_BITS] = np.uint64(1) << indices % _MASK_BITS
        self._prefix_masks = np.pad(
            np.bitwise_or.accumulate(bits[self._orders], axis=1),
            [(0, 0), (1, 0), (0, 0)],
        )

    def _radii(self, points: np.ndarray) -> np.ndarray:
        """Return each point's search radius: the distance to the closer of its neighbours along the widest dimension.

        This guarantees at least one candidate per point.
        """
        widest_dim = np.ptp(self._coordinates, axis=1).argmax()
        insert_idx = np.searchsorted(
            self._coordinates[widest_dim], points[:, widest_dim]
        )
        neighbours = self._orders[widest_dim][
            np.clip([insert_idx - 1, insert_idx], 0, len(self.entries) - 1)
        ]
        return np.linalg.norm(self.entries[neighbours] - points, axis=2).min(axis=0)

    def candidates(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (point indices, entry indices) for the pairs where the entry lies in all of the point's slices."""
        points = points.astype(float)
        radii = self._radii(points)
        radii += _TOLERANCE * (radii + np.abs(points).max(axis=1))
        candidate_mask = self._prefix_masks[0, -1]
        for values, coordinates, masks in zip(
            points.T, self._coordinates, self._prefix_masks
        ):
            start = coordinates.searchsorted(values - radii)
            end = coordinates.searchsorted(values + radii, "right")
            candidate_mask = candidate_mask & (masks[end] ^ masks[start])
        mask_bytes = candidate_mask.astype("<u8").view(np.uint8)
        return np.nonzero(
            np.unpackbits(
                mask_bytes, axis=1, count=len(self.entries), bitorder="little"
            )
        )

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry index (lowest on ties) and its squared distance in the points' dtype."""
        point_idx, entry_idx = self.candidates(points)
        differences = points[point_idx] - self.entries.astype(points.dtype)[entry_idx]
        distances = (differences * differences).sum(axis=1)
        offsets = np.searchsorted(point_idx, np.arange(len(points)))
        min_dists = np.minimum.reduceat(distances, offsets)
        return (
            np.minimum.reduceat(
                np.where(
                    distances == min_dists[point_idx], entry_idx, len(self.entries)
                ),
                offsets,
            ),
            min_dists,
        )
