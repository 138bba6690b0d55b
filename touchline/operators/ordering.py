"""Ranking, running totals and pagination that avoid processing a whole table or a skewed group in one task.

A plain window sorts each group in a single task. Here the rows are first range-partitioned evenly by their sort
order, so a skewed group spans many partitions. The window runs within each partition, and offsets from the group's
other partitions are applied afterwards. Only the first and last group in a partition can cross its boundaries, so
there are at most two offset rows per partition, which is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    least,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from touchline.sources.scratch import materialize

Order = Sequence[Column | str]

MAX_PAGE_SIZE = 100

# monotonically_increasing_id stores a row's index within its partition in the lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def _sliced(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition by `order` and add the partition id as `_slice`.

    Range boundaries are sampled, so the result must be materialized before it is read twice.
    """
    return rows.repartitionByRange(*order).withColumn("_slice", spark_partition_id())


def _join_partition_offsets(
    partitioned_df: DataFrame, offsets_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    join_key = struct("_slice", *keys)
    offsets_df = offsets_df.withColumn("_part", join_key).drop("_slice", *keys)
    return partitioned_df.join(broadcast(offsets_df), join_key == col("_part"), "left")


def _preceding_rows_window(keys: Sequence[str], order: Order):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def add_row_number(
    rows: DataFrame, order: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Add `output_col`, a consecutive bigint row number over all rows sorted by `order`, beginning at `start`."""
    partitioned_df = materialize(
        _sliced(rows, order)
        .sortWithinPartitions(*order)
        .withColumn(
            output_col, monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        )
    )
    row_counts = dict(partitioned_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    partition_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    )
    return partitioned_df.withColumn(
        output_col, col(output_col) + partition_offset
    ).drop("_slice")


def add_group_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    output_col: str,
    size: str | None = None,
) -> DataFrame:
    """Add `output_col`, a 1-based bigint row number per group, and optionally the group's row count as `size`."""
    window = Window.partitionBy("_slice", *keys).orderBy(*order)
    window_cols = {output_col: F.row_number().over(window)}
    if size:
        window_cols[size] = count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
    partitioned_df = materialize(_sliced(rows, [*keys, *order]))
    group_window = _preceding_rows_window(keys, ["_slice"]).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        partitioned_df.groupBy("_slice", *keys)
        .agg(count("*").alias("_rows"))
        .select(
            "_slice",
            *keys,
            F.sum("_rows")
            .over(_preceding_rows_window(keys, ["_slice"]))
            .alias("_before"),
            (F.sum("_rows").over(group_window) - col("_rows")).alias("_elsewhere"),
        )
        .filter(col("_elsewhere") > 0)
    )
    offset_cols = {output_col: "_before", size: "_elsewhere"}
    return _join_partition_offsets(
        partitioned_df.withColumns(window_cols), offsets_df, keys
    ).select(
        *rows.columns,
        *[
            (col(column) + zeroifnull(offset_cols[column])).alias(column)
            for column in window_cols
        ],
    )


def add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    minima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums, maxima and minima per group, excluding the current row. `order` must have no ties.

    With no preceding rows, sums are 0 and maxima and minima are null.
    """
    sums, maxima, minima = sums or {}, maxima or {}, minima or {}
    exprs = {**sums, **maxima, **minima}
    agg_fns = {
        name: F.sum if name in sums else F.max if name in maxima else F.min
        for name in exprs
    }
    partitioned_df = materialize(
        _sliced(rows, [*keys, *order]).withColumns(
            {
                f"_here_{name}": agg_fns[name](exprs[name]).over(
                    _preceding_rows_window(["_slice", *keys], order)
                )
                for name in exprs
            }
        )
    )
    preceding_partitions = _preceding_rows_window(keys, ["_slice"])
    offsets_df = (
        partitioned_df.groupBy("_slice", *keys)
        .agg(*[agg_fns[name](exprs[name]).alias(name) for name in exprs])
        .select(
            "_slice",
            *keys,
            count("*").over(preceding_partitions).alias("_slices_before"),
            *[
                agg_fns[name](name).over(preceding_partitions).alias(f"_before_{name}")
                for name in exprs
            ],
        )
        .filter(col("_slices_before") > 0)
    )
    return _join_partition_offsets(partitioned_df, offsets_df, keys).select(
        *[column for column in rows.columns if column not in exprs],
        *[
            (zeroifnull(f"_here_{name}") + zeroifnull(f"_before_{name}")).alias(name)
            for name in sums
        ],
        *[greatest(f"_here_{name}", f"_before_{name}").alias(name) for name in maxima],
        *[least(f"_here_{name}", f"_before_{name}").alias(name) for name in minima],
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, with their row number as `rank_col`.

    Spark also applies a literal rank limit before the shuffle, so skewed groups are pruned early.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def top_n_with_ties(
    rows: DataFrame, keys: Sequence[str], score_col: str, n: int, rank_col: str
) -> DataFrame:
    """Return each group's top `n` rows by descending `score_col`, including ties, with their rank as `rank_col`.

    Only distinct scores are ranked, so tied rows need not be shuffled to one task. Keys and scores must not be null.
    """
    rows = materialize(rows)
    preceding_count = zeroifnull(
        F.sum("_tied").over(_preceding_rows_window(keys, [desc(score_col)]))
    )
    ranks_df = (
        rows.groupBy(*keys, score_col)
        .agg(count("*").alias("_tied"))
        .withColumn(rank_col, preceding_count + 1)
    )
    top_ranks_df = ranks_df.filter(col(rank_col) <= n).select(
        *keys, score_col, col(rank_col).cast("int")
    )
    return rows.join(materialize(top_ranks_df), [*keys, score_col])


def validate_pagination(skip: int, limit: int, max_limit: int = MAX_PAGE_SIZE) -> None:
    """Raise ValueError if `skip` or `limit` is outside the range the application allows."""
    if skip < 0:
        raise ValueError(f"skip must not be negative, got {skip}")
    if not 1 <= limit <= max_limit:
        raise ValueError(f"limit must be from 1 to {max_limit}, got {limit}")


def page(
    rows: DataFrame, order: Order, skip: int, limit: int, output_col: str
) -> DataFrame:
    """Return one page of the sorted rows, with each row's position in the full result as `output_col`."""
    validate_pagination(skip, limit)
    page_df = rows.orderBy(*order).offset(skip).limit(limit)
    # An unpartitioned window is safe here because it only covers a single page.
    return page_df.withColumn(
        output_col, F.row_number().over(Window.orderBy(*order)).cast("bigint") + skip
    )


def page_number(place: Column, page_size: int = MAX_PAGE_SIZE) -> Column:
    """Return the 1-based page number for the 1-based row position `place`."""
    return floor((place - 1) / page_size) + 1
