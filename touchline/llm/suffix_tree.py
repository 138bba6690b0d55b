"""Longest common extension (LCE) queries on a suffix tree: the length of the common prefix of two suffixes.

The tree is built in linear time (Ukkonen, 1995). The LCE of two suffixes is the string depth of their leaves' lowest
common ancestor, which is the shallowest node between them in an Euler tour (Bender and Farach-Colton, 2000).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_END = -1
_ROOT = 0


def _build_tree(symbols: Sequence[int]) -> tuple[list[dict[int, int]], list[int]]:
    """Build the suffix tree and return each internal node's children (keyed by first symbol) and string depth.

    The leaf for suffix n is encoded as `~n`. Edge labels are not stored: each node records the start of one suffix in
    its subtree, and its path label is read from that offset.
    """
    children = [{}]
    depths = [0]
    starts = [0]
    suffix_links = [_ROOT]
    node, suffix = _ROOT, 0
    for end, symbol in enumerate(symbols):
        pending_link_node = None
        while suffix <= end:
            match_length = end - suffix
            edges = children[node]
            first_symbol = symbols[suffix + depths[node]]
            child, split_node = edges.get(first_symbol), None
            if child is None:
                edges[first_symbol] = ~suffix
            elif child > _ROOT and depths[child] <= match_length:
                node = child
                continue
            else:
                start = starts[child] if child > _ROOT else ~child
                if symbols[start + match_length] == symbol:
                    if pending_link_node:
                        suffix_links[pending_link_node] = node
                    break
                split_node = edges[first_symbol] = len(depths)
                children.append({symbols[start + match_length]: child, symbol: ~suffix})
                depths.append(match_length)
                starts.append(start)
                suffix_links.append(_ROOT)
            if pending_link_node:
                suffix_links[pending_link_node] = split_node or node
            pending_link_node = split_node
            node = suffix_links[node]
            suffix = suffix + 1
    return children, depths


def _euler_tour(
    children: list[dict[int, int]], depths: list[int], n_leaves: int
) -> tuple[list[int], list[int]]:
    """Return the string depths along an Euler tour in symbol order, and each leaf's position in the tour."""
    tour = []
    leaf_positions = [0] * n_leaves
    stack = [(_ROOT, 0)]
    while stack:
        node, parent_depth = stack.pop()
        tour.append(parent_depth)
        if node < _ROOT:
            leaf_positions[~node] = len(tour)
            tour.append(n_leaves - ~node - 1)
        else:
            edges, depth = children[node], depths[node]
            stack += [
                (edges[first_symbol], depth)
                for first_symbol in sorted(edges, reverse=True)
            ]
    return tour, leaf_positions


class SuffixTree:
    """Suffix tree over a sequence of non-negative integers, including the empty suffix.

    `order` holds a lexicographic sort key for each suffix.
    """

    def __init__(self, symbols: Sequence[int]):
        terminated = [*symbols, _END]
        tour, leaf_positions = _euler_tour(*_build_tree(terminated), len(terminated))
        self._tour = np.array(tour, np.int32)
        self.order = np.array(leaf_positions)

    def common_extensions(
        self, left_starts: np.ndarray, right_starts: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix length of each suffix pair, using range minimum queries on a sparse table.

        Each query takes two lookups. The table has one row per power of two, and only one row is in memory at a time.
        """
        lows, highs = np.sort(
            [self.order[left_starts], self.order[right_starts]], axis=0
        )
        levels = np.frexp(highs - lows + 1)[1] - 1
        prefix_lengths = np.zeros(len(lows), np.int64)
        minima = self._tour
        for level in range(levels.max(initial=-1) + 1):
            span = 1 << level
            pair_indices = np.flatnonzero(levels == level)
            prefix_lengths[pair_indices] = np.minimum(
                minima[lows[pair_indices]], minima[highs[pair_indices] - span + 1]
            )
            minima = np.minimum(minima[:-span], minima[span:])
        return prefix_lengths
