"""A forest of random-projection trees, built from a sample of vectors.

Each is a complete binary tree stored as an array in heap order: the children of node n are 2n + 1 and 2n + 2.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np

_REFINEMENT_ITERATIONS = 2
# Distances to hyperplanes are computed lazily, in batches of this many consecutive nodes.
_PLANE_BATCH_SIZE = 64
_SHORT_SEARCH_LIMIT = 32
_QUERY_BATCH_SIZE = 16


@dataclass(frozen=True)
class Forest:
    """Splitting hyperplanes, indexed by tree and node. Leaf ids are global and assigned in tree order."""

    normals: np.ndarray
    offsets: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        n_trees, n_splits = self.offsets.shape
        nodes = np.zeros((n_trees, len(vectors)), np.int32)
        for normals, offsets, node in zip(self.normals, self.offsets, nodes):
            for _ in range(n_splits.bit_length()):
                node += (
                    node
                    + 1
                    + (np.einsum("ij,ij->i", vectors, normals[node]) > offsets[node])
                )
        return nodes.T - n_splits + (n_splits + 1) * np.arange(n_trees, dtype=np.int32)

    def leaves_by_cost(self, query: np.ndarray) -> Iterator[tuple[int, float]]:
        """Yield (leaf id, cost) for every leaf, in ascending order of cost.

        All trees share one priority queue. A branch's cost is the sum of squared distances to the hyperplanes crossed.
        """
        n_trees, n_splits = self.offsets.shape

        @cache
        def compute_margins(tree: int, batch_idx: int) -> list[float]:
            planes = slice(
                batch_idx * _PLANE_BATCH_SIZE, (batch_idx + 1) * _PLANE_BATCH_SIZE
            )
            return (
                self.normals[tree, planes] @ query - self.offsets[tree, planes]
            ).tolist()

        queue = [(0.0, tree, 0) for tree in range(n_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < n_splits:
                margin = compute_margins(tree, node // _PLANE_BATCH_SIZE)[
                    node % _PLANE_BATCH_SIZE
                ]
                heapq.heappush(
                    queue, (cost + margin * margin, tree, 2 * node + 1 + (margin <= 0))
                )
                node = 2 * node + 1 + (margin > 0)
            yield tree * (n_splits + 1) + node - n_splits, cost

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order."""
        return (leaf for leaf, _ in self.leaves_by_cost(query))

    def first_leaves(self, queries: np.ndarray, n_leaves: int) -> Iterator[np.ndarray]:
        """Yield the first `n_leaves` results of `search` for each query.

        A long search visits most of the forest, so it computes all leaf costs at once and sorts them instead.
        """
        n_trees, n_splits, dimensions = self.normals.shape
        if n_leaves <= _SHORT_SEARCH_LIMIT:
            yield from (
                np.array(list(islice(self.search(query), n_leaves)))
                for query in queries
            )
            return
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            projections = batch @ self.normals.reshape(-1, dimensions).T
            margins = projections.reshape(len(batch), n_trees, n_splits) - self.offsets
            costs = np.zeros((len(batch), n_trees, 1))
            for depth in range(n_splits.bit_length()):
                level_margins = margins[:, :, 2**depth - 1 : 2 ** (depth + 1) - 1]
                child_costs = [
                    costs + np.square(clamp(level_margins, 0))
                    for clamp in (np.maximum, np.minimum)
                ]
                costs = np.stack(child_costs, axis=3).reshape(len(batch), n_trees, -1)
            yield from np.argsort(costs.reshape(len(batch), -1), axis=1, kind="stable")[
                :, :n_leaves
            ]

    def leaves_needed(
        self,
        queries: np.ndarray,
        ground_truth: Sequence[Sequence[Sequence[int]]],
        recall: float,
    ) -> int:
        """Return the number of leaves a search must visit to reach the target `recall`.

        `ground_truth` lists each query's true neighbours, each given as its leaf ids from `leaves`.
        """
        probe_counts = []
        for order, neighbours in zip(
            self.first_leaves(queries, self.offsets.size + len(self.offsets)),
            ground_truth,
        ):
            leaf_ranks = np.argsort(order)
            probe_counts.extend(leaf_ranks[leaves].min() + 1 for leaves in neighbours)
        return (
            int(np.quantile(probe_counts, recall, method="higher"))
            if probe_counts
            else 1
        )


def _split_by_hyperplane(
    points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, float, list[np.ndarray]]:
    """Split `points` at the median projection and return the hyperplane's normal, its offset and the two halves.

    The normal is initialized randomly, then refined towards the line between the centroids of the halves.
    """
    mid = len(points) // 2
    direction = rng.standard_normal(points.shape[1])
    normal = direction = direction / np.linalg.norm(direction)
    for _ in range(_REFINEMENT_ITERATIONS):
        sorted_points = points[np.argsort(points @ normal)]
        centroid_diff = sorted_points[mid:].mean(axis=0) - sorted_points[:mid].mean(
            axis=0
        )
        # Add a small random component to break ties between the projections of grid-aligned points.
        normal = centroid_diff / (np.linalg.norm(centroid_diff) or 1) + direction / 100
        normal /= np.linalg.norm(normal)
    sorted_points = points[np.argsort(points @ normal)]
    return (
        normal,
        (sorted_points[mid - 1 : mid + 1] @ normal).mean(),
        [sorted_points[:mid], sorted_points[mid:]],
    )


def build_forest(
    vectors: np.ndarray, n_trees: int, leaf_size: int, seed: int = 0
) -> Forest:
    """Build a forest from distinct `vectors`, splitting as long as every leaf keeps at least `leaf_size` of them."""
    n_splits = 2 ** max((len(vectors) // leaf_size).bit_length() - 1, 0) - 1
    rng = np.random.default_rng(seed)
    normals = np.zeros((n_trees, n_splits, vectors.shape[1]))
    offsets = np.zeros((n_trees, n_splits))
    for tree in range(n_trees):
        queue = [vectors]
        for node in range(n_splits):
            normals[tree, node], offsets[tree, node], halves = _split_by_hyperplane(
                queue.pop(0), rng
            )
            queue += halves
    return Forest(normals, offsets)
