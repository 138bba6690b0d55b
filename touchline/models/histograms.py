"""Histogram-based regression trees. Tasks aggregate blocks of binned examples and return only the aggregates.

A node's histogram holds the example count and residual sum for each feature and bin.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

# Bin indices are stored in one byte.
MAX_BINS = 256
# Gains, and relative differences between gains, below these tolerances are treated as floating-point error.
_LEAST_GAIN = float(np.finfo(float).eps)
_TIE = 1e-9


@dataclass
class Node:
    """A tree node. Examples whose bin for `feature` is at most `cut` go to node `left`, the rest to `left + 1`."""

    count: float
    total: float
    feature: int = -1
    cut: int = MAX_BINS - 1
    left: int = -1
    gain: float = -1.0

    @property
    def is_leaf(self) -> bool:
        return self.left < 0

    @property
    def mean(self) -> float:
        return self.total / self.count


def build_routing_table(tree: Sequence[Node]) -> np.ndarray:
    """Encode a tree as rows of split features, split bins and left child IDs. Leaves point to themselves."""
    routes = [
        (0, node.cut, node_id) if node.is_leaf else (node.feature, node.cut, node.left)
        for node_id, node in enumerate(tree)
    ]
    return np.array(routes).T.copy()


def route_to_nodes(bins: np.ndarray, tree_routes: np.ndarray, depth: int) -> np.ndarray:
    """Return the node ID each example reaches after `depth` levels. `bins` has shape (n_features, n_examples)."""
    features, split_bins, left_children = tree_routes
    n_examples = bins.shape[1]
    example_indices = np.arange(n_examples)
    offsets = features * n_examples
    node_ids = np.zeros(n_examples, np.intp)
    for _ in range(depth):
        node_ids = left_children.take(node_ids) + (
            bins.take(offsets.take(node_ids) + example_indices)
            > split_bins.take(node_ids)
        )
    return node_ids


def compute_histograms(
    bins: np.ndarray,
    residuals: np.ndarray,
    group_ids: np.ndarray,
    n_groups: int,
    n_bins: int,
) -> np.ndarray:
    """Compute example counts and residual sums by group, feature and bin."""
    histograms = np.empty((n_groups, 2, len(bins), n_bins))
    offsets = group_ids * n_bins
    for feature, feature_bins in enumerate(bins):
        flat_indices = offsets + feature_bins
        for stat_index, weights in enumerate((None, residuals)):
            histograms[:, stat_index, feature] = np.bincount(
                flat_indices, weights, n_groups * n_bins
            ).reshape(n_groups, n_bins)
    return histograms


def _split_node(tree: list[Node], node: Node, histogram: np.ndarray) -> bool:
    """Split `node` to maximise variance reduction and return whether it was split. Ties go to the first candidate."""
    left = np.where(histogram[0] > 0, histogram, 0).cumsum(axis=2)
    right = left[:, :, -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            left[0]
            * right[0]
            * ((left[1] / left[0] - right[1] / right[0]) / node.count) ** 2
        )
    gains = np.where(left[0] * right[0] > 0, gains, 0)
    if gains.max() <= _LEAST_GAIN:
        return False
    feature, split_bin = map(
        int, np.unravel_index(np.argmax(gains >= gains.max() * (1 - _TIE)), gains.shape)
    )
    node.feature, node.cut, node.left, node.gain = (
        feature,
        split_bin,
        len(tree),
        float(gains[feature, split_bin]),
    )
    tree.extend(
        Node(*child_stats[:, feature, split_bin].tolist())
        for child_stats in (left, right)
    )
    return True


def grow_tree(
    histogram_fn: Callable[[np.ndarray, int, list[int]], np.ndarray], max_depth: int
) -> list[Node]:
    """Grow a tree level by level. `histogram_fn` maps the current routing table, a level and node IDs to histograms.

    Uses histogram subtraction: only the smaller sibling is aggregated, and the larger is derived from the parent.
    """
    (root_histogram,) = histogram_fn(build_routing_table([Node(0, 0)]), 0, [0])
    tree, level_histograms = [Node(*root_histogram[:, 0].sum(axis=1).tolist())], {
        0: root_histogram
    }
    for level in range(1, max_depth + 1):
        parents = [
            node_id
            for node_id, histogram in level_histograms.items()
            if _split_node(tree, tree[node_id], histogram)
        ]
        if level == max_depth or not parents:
            break
        siblings = [
            sorted(
                (tree[node_id].left, tree[node_id].left + 1),
                key=lambda child: tree[child].count,
            )
            for node_id in parents
        ]
        smaller_histograms = histogram_fn(
            build_routing_table(tree), level, [smaller for smaller, _ in siblings]
        )
        parent_histograms, level_histograms = level_histograms, {}
        for parent, (smaller, larger), histogram in zip(
            parents, siblings, smaller_histograms
        ):
            level_histograms.update(
                {smaller: histogram, larger: parent_histograms[parent] - histogram}
            )
    return tree
