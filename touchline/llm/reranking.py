"""Exact reranking within one tile of a nearest neighbour search.

Single-precision matrix products give fast approximate distances. Every candidate that could be among the nearest,
allowing for rounding error, is then rescored from its component-wise differences in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from touchline.llm.numerics import to_matrix

# Sized so that each block's matrix product fits in the CPU cache.
_QUERY_BATCH_SIZE = 256
_VECTOR_BATCH_SIZE = 1024
_MAX_BUFFERED_PAIRS = 1 << 20

# Parallel arrays of visit indices, vector ids and distances.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _limit_duplicates(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> np.ndarray:
    """Return the row indices of the `max_copies` smallest ids per distinct vector. The rest always lose the tie-break."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort([ids, group_ids])
    order = order[
        np.r_[True, (np.diff(group_ids[order]) != 0) | (np.diff(ids[order]) != 0)]
    ]
    return order[
        np.arange(len(order)) - np.searchsorted(group_ids[order], group_ids[order])
        < max_copies
    ]


def _merge_top_k(partial_results: list[Pairs], k: int) -> Pairs:
    """Merge partial results into the `k` nearest ids per visit, keeping the smallest distance for each id."""
    visits, ids, scores = map(np.concatenate, zip(*partial_results))
    order = np.lexsort([scores, ids, visits])
    order = order[
        (np.diff(visits[order], prepend=-1) != 0)
        | (np.diff(ids[order], prepend=0) != 0)
    ]
    order = order[np.lexsort([scores[order], visits[order]])]
    order = order[
        np.arange(len(order)) - np.searchsorted(visits[order], visits[order]) < k
    ]
    return visits[order], ids[order], scores[order]


def _close(
    queries: np.ndarray, radii: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query indices, vector indices) of candidate pairs, covering each query's `k` nearest within its radius."""
    # Centre on the mean vector to limit rounding error, and rescale to stay within float32 range.
    centroid = vectors.mean(axis=0)
    queries, vectors = queries - centroid, vectors - centroid
    scale = max(queries.max(), -queries.min(), vectors.max(), -vectors.min()) or 1.0
    left, right = (
        np.ones((len(side), side.shape[1] + 1), np.float32)
        for side in (queries, vectors)
    )
    left[:, :-1], right[:, :-1] = queries / scale, vectors / scale
    query_sq_norms, vector_sq_norms = (
        np.einsum("ij,ij->i", side[:, :-1], side[:, :-1]) for side in (left, right)
    )
    right *= -2
    right[:, -1] = vector_sq_norms
    float32_info = np.finfo(np.float32)
    tolerance = (
        4
        * (left.shape[1] + 4)
        * (
            float32_info.eps * (query_sq_norms + vector_sq_norms.max())
            + float32_info.tiny
        )
    )
    thresholds = (
        np.square(np.minimum(radii / scale, 2 * left.shape[1]))
        - query_sq_norms
        + tolerance
    ).astype(np.float32)
    for vector_start in range(0, len(right), _VECTOR_BATCH_SIZE):
        block = np.ascontiguousarray(
            right[vector_start : vector_start + _VECTOR_BATCH_SIZE].T
        )
        for query_start in range(0, len(left), _QUERY_BATCH_SIZE):
            approx_scores = left[query_start : query_start + _QUERY_BATCH_SIZE] @ block
            active_idx = np.flatnonzero(
                approx_scores.min(axis=1)
                <= thresholds[query_start : query_start + _QUERY_BATCH_SIZE]
            )
            approx_scores = approx_scores[active_idx]
            active_idx = active_idx + query_start
            if approx_scores.shape[1] > k:
                kth_scores = np.partition(approx_scores, k - 1, axis=1)[:, k - 1]
                thresholds[active_idx] = np.minimum(
                    thresholds[active_idx], kth_scores + tolerance[active_idx]
                )
            query_idx, vector_idx = np.divmod(
                np.flatnonzero(approx_scores <= thresholds[active_idx, None]),
                block.shape[1],
            )
            if len(query_idx):
                yield active_idx[query_idx], vector_idx + vector_start


def find_nearest_in_tile(
    indexed_vectors: pa.Table, visits: pa.Table, k: int
) -> pa.Table:
    """Return `query_id`, `vec_id` and `score` for each visit's `k` nearest vectors within its search radius.

    `indexed_vectors` has `vec_id`, `embedding` and `leaf`. Each row of `visits` is a query routed to this tile, with
    `query_id`, `query`, a bitmask of the `leaves` to search, and the search radius `reach`.
    """
    query_ids, leaf_masks, radii = (
        visits[name].to_numpy() for name in ("query_id", "leaves", "reach")
    )
    embeddings = indexed_vectors["embedding"].combine_chunks()
    all_queries = visits["query"].combine_chunks()
    all_ids = indexed_vectors["vec_id"].to_numpy()
    leaves = indexed_vectors["leaf"].to_numpy()
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    n_buffered = 0
    for leaf in np.unique(leaves):
        visit_rows = np.flatnonzero((leaf_masks >> leaf) & 1)
        vector_rows = np.flatnonzero(leaves == leaf)
        if not len(visit_rows):
            continue
        ids = all_ids[vector_rows]
        vectors = to_matrix(embeddings.take(vector_rows), len(embeddings[0]))
        # Keep k + 1 candidates throughout, since self-matches are excluded.
        keep_idx = _limit_duplicates(ids, vectors, k + 1)
        ids, vectors, queries = (
            ids[keep_idx],
            vectors[keep_idx],
            to_matrix(all_queries.take(visit_rows), vectors.shape[1]),
        )
        for query_idx, vector_idx in _close(
            queries, radii[visit_rows], vectors, k + 1 + len(ids) - len(np.unique(ids))
        ):
            visit_idx = visit_rows[query_idx]
            scores = np.sqrt(
                np.square(vectors[vector_idx] - queries[query_idx]).sum(axis=1)
            )
            is_valid = (ids[vector_idx] != query_ids[visit_idx]) & (
                scores <= radii[visit_idx]
            )
            results.append(
                (visit_idx[is_valid], ids[vector_idx[is_valid]], scores[is_valid])
            )
            n_buffered += len(visit_idx)
            if n_buffered > _MAX_BUFFERED_PAIRS:
                results = [_merge_top_k(results, k)]
                n_buffered = 0
    visit_idx, ids, scores = _merge_top_k(results, k)
    return pa.table({"query_id": query_ids[visit_idx], "vec_id": ids, "score": scores})
