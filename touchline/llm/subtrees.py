"""Random-projection subtrees that split a forest's oversized leaves, built and stored on the executors.

A *level* is a DataFrame with one small tree for each `leaf` it splits. The new leaves may also be oversized, so the
number of levels is logarithmic in the row count. Vectors and queries are shuffled to the trees, which are never
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    xxhash64,
)

from touchline.llm.forest import Forest, build_forest
from touchline.llm.numerics import to_matrix
from touchline.operators.joins import prepare_lookup_table
from touchline.operators.ordering import top_n_per_group
from touchline.sources.scratch import materialize

MAX_LEAVES = 64
ROWS_PER_TASK = 8_192

# The largest per-group limit that Spark applies before the shuffle.
_SAMPLE_ROWS = 1000


def _build_level(
    oversized_leaf_rows: DataFrame, leaf_size: int, depth: int
) -> DataFrame:
    """Build a tree for each `leaf` whose sample has enough distinct vectors, with leaf ids starting at `first_leaf`."""

    def build_tree(sample: pa.Table) -> pa.Table:
        vectors = np.unique(
            to_matrix(sample["embedding"], len(sample["embedding"][0])), axis=0
        )
        tree = build_forest(
            vectors, 1, max(leaf_size, len(vectors) // MAX_LEAVES + 1), seed=depth
        )
        hyperplanes = {
            "normals": [tree.normals.ravel()],
            "offsets": [tree.offsets.ravel()],
        }
        return pa.table({"leaf": sample["leaf"][:1], **hyperplanes})

    hashed_rows = oversized_leaf_rows.select(
        "leaf", "embedding", xxhash64("leaf", "embedding").alias("lot")
    )
    samples = top_n_per_group(
        hashed_rows, ["leaf"], ["lot"], _SAMPLE_ROWS, "turn"
    ).groupBy("leaf")
    trees = samples.applyInArrow(
        build_tree, "leaf bigint, normals array<double>, offsets array<double>"
    )
    first_leaf = shiftrightunsigned(xxhash64("leaf"), 1).bitwiseAND(-MAX_LEAVES)
    return materialize(
        trees.filter(size("offsets") > 0).withColumn("first_leaf", first_leaf)
    )


def _route_to_child_leaves(
    df: DataFrame, vector_col: str, level: DataFrame, n_leaves: int
) -> DataFrame:
    """Route each row of a split `leaf` to its `n_leaves` lowest-cost child leaves, accumulating `cost`.

    Other rows pass through unchanged. Each leaf is sharded according to its row count, and its tree is replicated to
    every shard.
    """

    def route_shard(rows: pa.Table, trees: pa.Table) -> pa.Table:
        if not len(rows):
            return rows.drop_columns(["shard"])
        vectors = to_matrix(rows[vector_col], len(rows[vector_col][0]))
        offsets = trees["offsets"][0].values.to_numpy()[None]
        tree = Forest(to_matrix(trees["normals"], vectors.shape[1])[None], offsets)
        row_indices, leaves, costs = map(
            np.array, _find_lowest_cost_leaves(tree, vectors, n_leaves)
        )
        routed_rows = rows.take(row_indices)
        first_leaf = trees["first_leaf"][0].as_py()
        updates = {
            "leaf": first_leaf + leaves.astype(np.int64),
            "cost": routed_rows["cost"].to_numpy() + costs,
        }
        return pa.table(
            {name: updates.get(name, routed_rows[name]) for name in columns}
        )

    columns = df.columns
    shard_counts = df.groupBy("leaf").agg(
        ceil(count("*") / ROWS_PER_TASK).alias("n_shards")
    )
    shard_counts = prepare_lookup_table(
        shard_counts.join(level.select("leaf"), "leaf", "left_semi")
    )
    sharded_rows = df.join(shard_counts, "leaf").select(
        *columns, pmod(xxhash64(columns[0]), "n_shards").alias("shard")
    )
    tree_replicas = level.join(shard_counts, "leaf").withColumn(
        "shard", explode(sequence(lit(0), col("n_shards") - 1))
    )
    cogrouped = sharded_rows.groupBy("leaf", "shard").cogroup(
        tree_replicas.groupBy("leaf", "shard")
    )
    return (
        df.join(shard_counts, "leaf", "left_anti")
        .unionByName(cogrouped.applyInArrow(route_shard, df.schema))
        .select(*columns)
    )


def _find_lowest_cost_leaves(
    tree: Forest, vectors: np.ndarray, n_leaves: int
) -> Iterator[Sequence]:
    """Return each vector's `n_leaves` lowest-cost leaves as three columns: vector index, leaf and cost."""
    if n_leaves == 1:
        return iter(
            [range(len(vectors)), tree.leaves(vectors)[:, 0], np.zeros(len(vectors))]
        )
    searches = (islice(tree.leaves_by_cost(vector), n_leaves) for vector in vectors)
    return zip(
        *[
            (vector_idx, *probe)
            for vector_idx, probes in enumerate(searches)
            for probe in probes
        ]
    )


def build_subtrees(
    assignments: DataFrame, leaf_size: int, max_leaf_rows: int
) -> tuple[list[DataFrame], DataFrame]:
    """Repeatedly split leaves with more than `max_leaf_rows` rows.

    Returns the levels and the final `leaf` assignment of each `vec_id` and `embedding`. Identical vectors cannot be
    split, so their leaf remains oversized.
    """
    levels = []
    while True:
        oversized = prepare_lookup_table(
            assignments.groupBy("leaf").count().filter(col("count") > max_leaf_rows)
        )
        level = (
            oversized
            if oversized.isEmpty()
            else _build_level(
                assignments.join(oversized, "leaf"), leaf_size, len(levels)
            )
        )
        if level.isEmpty():
            return levels, assignments
        levels.append(level)
        assignments = materialize(
            _route_to_child_leaves(
                assignments.withColumn("cost", lit(0.0)), "embedding", level, 1
            ).drop("cost")
        )


def traverse_subtrees(
    probes: DataFrame, levels: Sequence[DataFrame], n_leaves: int
) -> DataFrame:
    """Route each (`query_id`, `query`) from its lowest-cost forest leaves to subtree leaves, with their rank in `turn`.

    A leaf's cost equals the minimum cost of its descendants, so pruning to `n_leaves` candidates after each level never
    discards one of the lowest-cost leaves.
    """
    for level in levels:
        child_probes = _route_to_child_leaves(
            materialize(probes), "query", level, n_leaves
        )
        probes = top_n_per_group(
            child_probes, ["query_id", "query"], ["cost", "leaf"], n_leaves, "turn"
        )
    return probes
