"""Join and union helpers shared across jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from touchline.session import shuffle_partitions
from touchline.sources.layouts import is_among
from touchline.sources.scratch import materialize, materialize_with_count

MAX_BROADCAST_ROWS = 500_000
MAX_IDS_IN_FILTER = 1_000

# Target number of rows from each side (items and subscriptions) in one salted bucket of `fan_out`.
TILE_EDGE = 500
PAIRS_PER_PARTITION = 10_000_000


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`, ignoring case."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_rows_by_key(keys: Sequence[str], **dfs: DataFrame) -> DataFrame:
    """Count rows per key in each DataFrame, returning one count column named after each keyword argument."""
    unioned_df = union_all(
        rows.select(*keys, lit(1).alias(name)) for name, rows in dfs.items()
    )
    return unioned_df.groupBy(*keys).agg(*[count(name).alias(name) for name in dfs])


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames contain the same rows, including duplicate counts."""
    return (
        count_rows_by_key(left.columns, _left=left, _right=right)
        .filter("_left != _right")
        .isEmpty()
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small enough. Expects materialized rows of a few fixed-width columns."""
    return broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame of a few fixed-width columns for joins with much larger tables.

    The result is broadcast if its row count is small enough. Otherwise the join shuffles, and since both sides are
    then materialized, adaptive query execution (AQE) can split skewed partitions.
    """
    return broadcast_if_small(materialize(rows))


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    list_column: str | None = None,
    elements_per_row: int = 1,
) -> DataFrame:
    """Left-join a narrow lookup `table` with one row per key to `rows`, whose join keys may be heavily skewed.

    The table is broadcast if its row count is small enough. Otherwise the keys are salted by the `spread_by` column,
    and each lookup row is replicated only for the salts that occur with its key; `rows` is then read twice. If the
    table has a `list_column`, every `elements_per_row` of its elements count as one row toward the broadcast limit.
    """
    keys, (table, row_count) = list(keys), materialize_with_count(table)
    if list_column:
        row_count = max(
            row_count,
            table.select(explode_outer(list_column)).count() / elements_per_row,
        )
    if row_count <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(table), keys, "left")
    salt_col = unique_column_name(rows, "_salt")
    salted_df = rows.withColumn(
        salt_col, pmod(xxhash64(spread_by), lit(shuffle_partitions(rows.sparkSession)))
    )
    salted_lookup_df = salted_df.select(*keys, salt_col).distinct().join(table, keys)
    return salted_df.join(
        salted_lookup_df.hint("shuffle_hash"), [*keys, salt_col], "left"
    ).drop(salt_col)


def add_membership_flag(
    rows: DataFrame, column: str, ids: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true if `column` is non-null and appears in the first column of `ids`, which must be unique."""
    lookup_df = ids.select(col(ids.columns[0]).alias(flag_col))
    # Null keys are common and would all land in one partition, so replace them with a hash of the row's first column.
    join_key = coalesce(
        column, F.hash(rows.columns[0]).cast(rows.schema[column].dataType)
    )
    is_member = col(flag_col).isNotNull() & col(column).isNotNull()
    return rows.join(lookup_df, join_key == col(flag_col), "left").withColumn(
        flag_col, is_member
    )


def translate(
    rows: DataFrame, column: str, mapping_df: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` by looking up `column` in `mapping_df`, a (key, value) table with unique keys."""
    # As in `add_membership_flag`, replace null join keys with a hash to avoid skew.
    join_key = coalesce(
        column, F.hash(rows.columns[0]).cast(rows.schema[column].dataType)
    )
    joined_df = rows.join(
        mapping_df.toDF("_source", output_col), join_key == col("_source"), "left"
    )
    return joined_df.withColumn(
        output_col, when(col(column).isNotNull(), col(output_col))
    ).drop("_source")


def make_id_filter(ids: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a table to `ids`, a single integer column named like the table's id column.

    A small id set becomes a predicate, letting the scan skip most of a sorted table. A larger one uses a semi join.
    """
    (column,), distinct_ids_df = ids.columns, ids.dropna().distinct()
    collected_ids = [value for (value,) in distinct_ids_df.take(MAX_IDS_IN_FILTER + 1)]
    if len(collected_ids) <= MAX_IDS_IN_FILTER:
        return lambda table: table.filter(is_among(column, collected_ids))
    lookup_df = prepare_lookup_table(distinct_ids_df)
    return lambda table: table.join(lookup_df, column, "left_semi").select(
        *table.columns
    )


def fan_out(
    items: DataFrame, subscriptions: DataFrame, topic_keys: Sequence[str]
) -> DataFrame:
    """Join each item to every subscription with the same `topic_keys`. Both inputs are read twice.

    The output is much larger than the inputs, which AQE cannot predict. Topics with many rows on either side are
    therefore salted into buckets of bounded size, and the partition count scales with the estimated output size.
    """
    sides = {"_items": items, "_subscriptions": subscriptions}
    counts_df = materialize(count_rows_by_key(topic_keys, **sides))
    num_pairs = (
        counts_df.agg(
            F.sum((col("_items") + 1.0) * (col("_subscriptions") + 1))
        ).first()[0]
        or 0
    )
    num_partitions = max(
        math.ceil(num_pairs / PAIRS_PER_PARTITION),
        items.sparkSession.sparkContext.defaultParallelism,
    )
    buckets_df = counts_df.withColumns(
        {side: greatest(ceil(col(side) / TILE_EDGE), lit(1)) for side in sides}
    )
    skewed_topics_df = broadcast_if_small(buckets_df.filter(greatest(*sides) > 1))

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        rows = sides[side]
        return (
            rows.join(skewed_topics_df, list(topic_keys), "left")
            .fillna(1, list(sides))
            .withColumn(side, pmod(xxhash64(*rows.columns), side))
            .withColumn(other_side, explode(sequence(lit(0), col(other_side) - 1)))
            .repartition(num_partitions, *topic_keys, *sides)
        )

    # Force a sort-merge join: Spark's size estimates ignore the replicated rows, so it must not broadcast either side.
    salted_items_df = salt_and_replicate("_items", "_subscriptions").hint("merge")
    return salted_items_df.join(
        salt_and_replicate("_subscriptions", "_items"), [*topic_keys, *sides]
    ).drop(*sides)
