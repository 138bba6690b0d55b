"""Approximate nearest neighbour search by Euclidean distance, using a forest of random-projection trees.

The top-level forest is built on a bounded sample, and every vector is then assigned to one leaf per tree. Oversized
leaves are split into `subtrees`, so the index scales with the table. Each query takes leaves from a priority queue
shared by all trees, and the vectors in those leaves are ranked by exact distance. The number of leaves to visit is
calibrated beforehand with a brute-force search for a few probe queries. On unstructured vectors it is a large fraction
of all leaves. Traversing the subtrees with such a long queue would cost far more than it saves, so the top-level leaves
are scanned in full instead.

Vectors and queries are cogrouped by *branch*, a range of consecutive leaves. Skewed branches are salted into tiles on
both sides. On large tables, top-level leaves are scanned one tree at a time, using each query's current k-th nearest
distance as its search radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    expr,
    forall,
    inline,
    least,
    lit,
    mode,
    pmod,
    sequence,
    size,
    xxhash64,
)

from touchline.llm import subtrees
from touchline.llm.forest import Forest, build_forest
from touchline.llm.frames import make_batch_udf, sample_by_id
from touchline.llm.numerics import to_matrix
from touchline.llm.reranking import find_nearest_in_tile
from touchline.operators.joins import count_rows_by_key, prepare_lookup_table, union_all
from touchline.operators.ordering import top_n_per_group
from touchline.sources.scratch import materialize, stored_meanwhile

N_TREES = 4
LEAF_SIZE = 16
MAX_LEAF_ROWS = 128
MAX_SAMPLE_ROWS = 36_000
RECALL = 0.98
N_PROBE_QUERIES = 200

# Target size of each side of a tile, in rows. High-dimensional vectors are limited by total component count instead.
TILE_ROWS = 1 << 18
TILE_VALUES = 1 << 24
# Subtree traversal produces a number of rows quadratic in the queue size, per query and level.
MAX_SUBTREE_QUEUE_SIZE = 32

# The leaves a query visits within a branch are encoded as a single bitmask.
_LEAVES_PER_BRANCH = subtrees.MAX_LEAVES
_PAIR_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class VectorIndex:
    """A forest, all vectors with their assigned `leaves`, and up to `N_PROBE_QUERIES` held-out probe vectors.

    The subtrees below the forest are built lazily.
    """

    forest: Forest
    rows: DataFrame
    probes: np.ndarray
    leaf_size: int
    max_leaf_rows: int

    @property
    def in_forest(self) -> DataFrame:
        """One row per vector and tree, with the vector's `leaf` in the top-level forest."""
        return self.rows.select(
            "vec_id",
            "embedding",
            explode(col("leaves").cast("array<bigint>")).alias("leaf"),
        )

    @cached_property
    def _grown(self) -> tuple[list[DataFrame], DataFrame]:
        return subtrees.build_subtrees(
            self.in_forest, self.leaf_size, self.max_leaf_rows
        )

    @property
    def levels(self) -> Sequence[DataFrame]:
        """The subtree levels below the forest."""
        return self._grown[0]

    @property
    def filed(self) -> DataFrame:
        """One row per vector and tree, with the vector's final `leaf` after subtree splits."""
        return self._grown[1]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_not_zero = exists("embedding", lambda value: value != 0)
    return (
        vectors.select(col("vec_id").cast("bigint"), "embedding")
        .dropna()
        .filter(is_finite & is_not_zero)
    )


def build_index(
    vectors: DataFrame,
    n_trees: int = N_TREES,
    leaf_size: int = LEAF_SIZE,
    max_sample_rows: int = MAX_SAMPLE_ROWS,
    max_leaf_rows: int = MAX_LEAF_ROWS,
    dimensions: int | None = None,
) -> VectorIndex:
    """Index the `embedding` of every `vec_id`, building the trees on half of a sample of at most `max_sample_rows`.

    Leaves with more than `max_leaf_rows` rows are split further. Rows with a null id are dropped, as are vectors that
    are null, all zero, or have a null or non-finite component. An index only holds vectors of one length: `dimensions`,
    which defaults to the most common length. `search_vectors` builds one index per length.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dimensions = (
        dimensions
        or valid_vectors.agg(mode(size("embedding"), deterministic=True)).first()[0]
        or 1
    )
    valid_vectors = valid_vectors.filter(size("embedding") == dimensions)
    sample = to_matrix(
        sample_by_id(valid_vectors, "vec_id", max_sample_rows).toArrow()["embedding"],
        dimensions,
    )
    sample = np.random.default_rng(0).permutation(np.unique(sample, axis=0))
    forest = build_forest(sample[::2], n_trees, leaf_size)

    def assign_leaves(batch: pa.Array) -> pa.Array:
        return pa.array(
            list(forest.leaves(to_matrix(batch, dimensions))), pa.list_(pa.int32())
        )

    leaves = make_batch_udf(valid_vectors, lambda: assign_leaves, "array<int>")(
        "embedding"
    )
    rows = materialize(valid_vectors.withColumn("leaves", leaves))
    return VectorIndex(
        forest, rows, sample[1::2][:N_PROBE_QUERIES], leaf_size, max_leaf_rows
    )


def _find_exact_neighbours(index: VectorIndex, k: int) -> list[Row]:
    """Collect the `k` nearest rows per `probe` by brute force. Only each batch's top candidates are shuffled."""
    probes = index.probes

    def find_nearest_in_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        # Centre on one of the vectors to limit rounding error when the data lies far from the origin.
        vectors = to_matrix(batch["embedding"], probes.shape[1]) - probes[0]
        scores = np.square(vectors).sum(axis=1) - 2 * (probes - probes[0]) @ vectors.T
        top_indices = np.argpartition(scores, min(k, len(batch) - 1), axis=1)[
            :, : k + 1
        ]
        probe_idx = np.repeat(np.arange(len(probes)), top_indices.shape[1])
        row_idx = top_indices.ravel()
        return (
            batch.take(row_idx)
            .append_column("probe", probe_idx)
            .append_column("score", scores[probe_idx, row_idx])
        )

    schema = f"{index.rows.schema.toNullable().toDDL()}, probe bigint, score double"
    candidates = index.rows.mapInArrow(
        lambda batches: map(find_nearest_in_batch, filter(len, batches)), schema
    )
    # Skip rank 1, which is the probe itself.
    return (
        top_n_per_group(candidates, ["probe"], ["score", "vec_id"], k + 1, "rank")
        .filter("rank > 1")
        .collect()
    )


def _build_search_queue(
    queries: DataFrame, index: VectorIndex, n_leaves: int
) -> DataFrame:
    """Return each `query_id` and `query` with its `n_leaves` lowest-cost final `leaf`s, ranked by 1-based `turn`."""
    forest = index.forest
    visit_type = pa.struct({"leaf": pa.int64(), "cost": pa.float64()})

    def route_batch(batch: pa.Array) -> pa.Array:
        queues = [
            list(islice(forest.leaves_by_cost(query), n_leaves))
            for query in to_matrix(batch, len(batch[0]))
        ]
        return pa.array(queues, pa.list_(visit_type))

    route_col = make_batch_udf(
        queries, lambda: route_batch, "array<struct<leaf: bigint, cost: double>>"
    )("query")
    return subtrees.traverse_subtrees(
        queries.select("query_id", "query", inline(route_col)), index.levels, n_leaves
    )


def _calibrate_search_depth(
    index: VectorIndex, k: int, recall: float
) -> tuple[int, bool]:
    """Return the number of leaves to visit and whether to search the subtrees. See `estimate_leaves_to_visit`."""
    exact_neighbours = _find_exact_neighbours(index, k) if len(index.probes) else []
    target_leaves = [[] for _ in index.probes]
    for row in exact_neighbours:
        target_leaves[row.probe].append(row.leaves)
    n_leaves = index.forest.leaves_needed(index.probes, target_leaves, recall)
    if not (exact_neighbours and n_leaves <= MAX_SUBTREE_QUEUE_SIZE and index.levels):
        return n_leaves, False
    spark = index.rows.sparkSession
    probes = spark.createDataFrame(
        list(enumerate(index.probes.tolist())), "query_id bigint, query array<double>"
    )
    pairs = {(row.probe, row.vec_id) for row in exact_neighbours}
    ground_truth = broadcast(
        spark.createDataFrame(list(pairs), "query_id bigint, vec_id bigint")
    )
    leaf_lookup = prepare_lookup_table(
        index.filed.join(ground_truth, "vec_id")
        .select("query_id", "vec_id", "leaf")
        .distinct()
    )
    hits = _build_search_queue(probes, index, MAX_SUBTREE_QUEUE_SIZE).join(
        leaf_lookup, ["query_id", "leaf"]
    )
    hit_ranks = sorted(
        rank for *_, rank in hits.groupBy("query_id", "vec_id").min("turn").collect()
    )
    n_needed = math.ceil(recall * len(pairs))
    return (
        (hit_ranks[n_needed - 1], True)
        if len(hit_ranks) >= n_needed
        else (n_leaves, False)
    )


def estimate_leaves_to_visit(index: VectorIndex, k: int, recall: float = RECALL) -> int:
    """Estimate how many leaves a query must visit to reach the target `recall` at `k`, using the index's probes.

    The count refers to subtree leaves if `MAX_SUBTREE_QUEUE_SIZE` of them are enough, and otherwise to top-level leaves.
    """
    return _calibrate_search_depth(index, k, recall)[0]


def _routes(
    queries: DataFrame, index: VectorIndex, n_leaves: int, use_subtrees: bool
) -> DataFrame:
    """Return each query with its `route`: every `branch` to search, with a bitmask of the `leaves` to visit in it."""
    forest = index.forest
    dimensions = index.forest.normals.shape[2]
    valid_queries = (
        _filter_valid_vectors(queries)
        .filter(size("embedding") == dimensions)
        .toDF("query_id", "query")
    )
    if use_subtrees:
        by_branch = _build_search_queue(valid_queries, index, n_leaves).groupBy(
            "query_id", "query", _branch_id()
        )
        visits = by_branch.agg(
            expr(f"bit_or(shiftleft(1L, int(leaf % {_LEAVES_PER_BRANCH}))) as leaves")
        )
        return materialize(
            visits.selectExpr(
                "query_id", "query", "array(struct(branch, leaves)) as route"
            )
        )

    def encode_route(leaf_ids: np.ndarray) -> list[tuple[int, int]]:
        branches, leaves = np.divmod(leaf_ids, _LEAVES_PER_BRANCH)
        leaf_masks = np.zeros(branches.max() + 1, np.int64)
        np.bitwise_or.at(leaf_masks, branches, 1 << leaves)
        return [visit for visit in enumerate(leaf_masks.tolist()) if visit[1]]

    def route_batch(batch: pa.Array) -> pa.Array:
        visit_type = pa.struct({"branch": pa.int64(), "leaves": pa.int64()})
        return pa.array(
            list(
                map(
                    encode_route,
                    forest.first_leaves(to_matrix(batch, dimensions), n_leaves),
                )
            ),
            pa.list_(visit_type),
        )

    route_col = make_batch_udf(
        valid_queries,
        lambda: route_batch,
        "array<struct<branch: bigint, leaves: bigint>>",
    )("query")
    return materialize(valid_queries.withColumn("route", route_col))


def _branch_id() -> Column:
    return expr(f"leaf div {_LEAVES_PER_BRANCH}").alias("branch")


def _find_candidates(
    indexed_vectors: DataFrame, visits: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Return the `k` nearest vectors per tile for each visit (query-branch pair), within its search radius `reach`."""
    sides = {"filed_tile": indexed_vectors, "visit_tile": visits}
    tile_counts = prepare_lookup_table(
        count_rows_by_key(["branch"], **sides)
        .withColumns({side: ceil(col(side) / tile_rows) for side in sides})
        .filter(least(*sides) > 0)
    )

    def group_by_tile(side: str, other_side: str, salt_col: str) -> GroupedData:
        return (
            sides[side]
            .join(tile_counts, "branch")
            .withColumn(side, pmod(xxhash64(salt_col), side))
            .withColumn(other_side, explode(sequence(lit(0), col(other_side) - 1)))
            .groupBy("branch", *sides)
        )

    cogrouped = group_by_tile("filed_tile", "visit_tile", "vec_id").cogroup(
        group_by_tile("visit_tile", "filed_tile", "query_id")
    )
    return cogrouped.applyInArrow(
        lambda vectors, queries: find_nearest_in_tile(vectors, queries, k), _PAIR_SCHEMA
    )


def _rank_candidates(pairs: DataFrame, k: int) -> DataFrame:
    deduplicated = pairs.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    return top_n_per_group(
        deduplicated, ["query_id"], ["score", "vec_id"], k, "rank"
    ).select("query_id", "rank", "vec_id", "score")


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int = 10, recall: float = RECALL
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query.

    `queries` has `vec_id` and `embedding`. The result has `query_id`, a 1-based `rank`, `vec_id` and the distance as
    `score`. Queries that `build_index` would drop produce no rows, and a query never matches its own id. Ties are broken
    by the smaller `vec_id`, and duplicate ids count once, at their smallest distance.
    """
    n_trees, n_splits, dimensions = index.forest.normals.shape
    tile_rows = min(TILE_ROWS, TILE_VALUES // dimensions + 1)
    n_leaves, use_subtrees = _calibrate_search_depth(index, k, recall)
    routes = _routes(queries, index, n_leaves, use_subtrees)
    indexed_vectors = (index.filed if use_subtrees else index.in_forest).select(
        "vec_id",
        "embedding",
        _branch_id(),
        (col("leaf") % _LEAVES_PER_BRANCH).alias("leaf"),
    )

    def search(
        query_routes: DataFrame,
        radius: Column = lit(math.inf),
        branch_filter: Column = lit(True),
    ) -> DataFrame:
        visits = query_routes.select(
            "query_id", "query", radius.alias("reach"), inline("route")
        )
        return _find_candidates(
            indexed_vectors.filter(branch_filter),
            visits.filter(branch_filter),
            k,
            tile_rows,
        )

    if use_subtrees or index.rows.count() <= tile_rows:
        return _rank_candidates(search(routes), k)
    # Search tree by tree so that only one tree's copy of the vectors is on disk at a time. The radius from the first
    # leaf alone already prunes most vectors.
    candidates = search(_routes(queries, index, 1, False))
    for tree in range(n_trees):
        with stored_meanwhile(_rank_candidates(candidates, k)) as ranked:
            top_k = materialize(ranked)
        bounded_routes = routes.join(
            top_k.filter(col("rank") == k).select("query_id", "score"),
            "query_id",
            "left",
        )
        in_tree = expr(f"branch * {_LEAVES_PER_BRANCH} div {n_splits + 1}") == tree
        new_candidates = search(
            materialize(bounded_routes), coalesce("score", lit(math.inf)), in_tree
        )
        candidates = new_candidates.unionByName(top_k.drop("rank"))
    return _rank_candidates(candidates, k)


def search_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = RECALL
) -> DataFrame:
    """Run `find_nearest_neighbours` on queries of mixed lengths, matching each against `vectors` of the same length."""
    lengths = [
        length
        for (length,) in _filter_valid_vectors(queries)
        .select(size("embedding"))
        .distinct()
        .collect()
    ]
    indexes = (
        build_index(vectors, dimensions=length) for length in sorted(lengths) or [1]
    )
    return union_all(
        find_nearest_neighbours(index, queries, k, recall) for index in indexes
    )
