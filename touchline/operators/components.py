"""Distributed connected components for graphs too large for a single machine.

Implements the alternating star algorithm (Kiveris et al., "Connected components in MapReduce and beyond", 2014). The
small-star step is extended to contract all edges in the same batch, which eliminates most iterations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count

from touchline.operators.groups import map_groups
from touchline.operators.joins import (
    broadcast_if_small,
    join_lookup,
    prepare_lookup_table,
)
from touchline.sources.scratch import materialize_compact, materialize_with_count

EDGE_SCHEMA = "node bigint, parent bigint"
EDGES_PER_BATCH = 500_000
MAX_SEARCH_STEPS = 8


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Convert edges to an equivalent star forest, where each non-root node points to its component's smallest node."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    def contract_batch(batch: pa.Table) -> pa.RecordBatch:
        return to_star_edges(batch["node"].to_numpy(), batch["parent"].to_numpy())

    # An extra contraction before the shuffle reduces a high-degree node to one edge per batch. Sorting keeps batches
    # deterministic when a task is retried after executor loss, as its first output may already be partly consumed.
    sorted_df = edges_df.sortWithinPartitions("node", "parent")
    contracted_df = sorted_df.mapInArrow(
        lambda batches: map(contract_batch, batches), EDGE_SCHEMA
    )
    return materialize_compact(
        map_groups(contracted_df, "node", contract_batch, EDGE_SCHEMA, EDGES_PER_BATCH)
    )


def _link_to_grandparents(edges_df: DataFrame) -> DataFrame:
    grandparents_df = (
        edges_df.groupBy("node")
        .agg(F.min("parent").alias("grandparent"))
        .withColumnRenamed("node", "parent")
    )
    joined_df = join_lookup(edges_df, grandparents_df, ["parent"], spread_by="node")
    return joined_df.select("node", coalesce("grandparent", "parent").alias("parent"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, parent, false) as (node, has_parent)"
    )
    has_extra_edges = bool_or("has_parent") & (count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(has_extra_edges.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(links_df: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, identified by its smallest node. That root node is omitted from the output.

    `links_df` has two bigint columns. Direction, duplicates, self-loops and edges with a null endpoint are ignored.
    """
    edges_df = _contract_edges(links_df.toDF("node", "parent").dropna())
    while not _is_star_forest(edges_df):
        edges_df = _contract_edges(_link_to_grandparents(edges_df))
    return edges_df.withColumnRenamed("parent", "component")


def find_reachable_superset(
    links_df: DataFrame, seeds_df: DataFrame, max_steps: int = MAX_SEARCH_STEPS
) -> DataFrame:
    """Return a lookup table of distinct nodes that includes the seeds and shares no key with any node outside it.

    `links_df` must be materialized and have two fixed-width columns: a node and one of its keys. `seeds_df` has the
    same node column. The search is breadth-first, and while the visited set is small the links are scanned without a
    shuffle. Returns exactly the seeds' components, or all nodes if the search does not converge within `max_steps`.
    """
    node_col, key_col = links_df.columns
    nodes_df, n_nodes = materialize_with_count(seeds_df.select(node_col).distinct())
    for _ in range(max_steps):
        visited_df = broadcast_if_small(nodes_df)
        keys_df = prepare_lookup_table(
            links_df.join(visited_df, node_col, "left_semi").select(key_col).distinct()
        )
        nodes_df, n_found = materialize_with_count(
            links_df.join(keys_df, key_col, "left_semi")
            .select(node_col)
            .union(nodes_df)
            .distinct()
        )
        if n_found == n_nodes:
            return visited_df
        n_nodes = n_found
    return prepare_lookup_table(links_df.select(node_col).union(nodes_df).distinct())
