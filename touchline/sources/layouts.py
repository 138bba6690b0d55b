"""File layouts that let readers and later writers skip most of a table, using native Spark and Parquet features.

Each layout wraps a DataFrame to be written by `Warehouse.commit`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr

from touchline.session import shuffle_partitions

# Data skipping works on row groups and pages, so keep both small in files used for lookups.
_LOOKUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.row.count.limit": 1_000,
    "parquet.bloom.filter.adaptive.enabled": True,
}


def is_among(column: str, values: Collection[int | None]) -> Column:
    """Build a null-safe IN predicate for an integer column. `values` may include null; the result is never null."""
    literals = ", ".join(f"{value}L" for value in values if value is not None)
    predicate = expr(
        f"{column} is not null and {column} in ({literals})" if literals else "false"
    )
    return predicate | col(column).isNull() if None in values else predicate


def _make_lookup_writer(df: DataFrame, *columns: str) -> DataFrameWriter:
    return df.write.options(
        **_LOOKUP_OPTIONS,
        **{f"parquet.bloom.filter.enabled#{name}": True for name in columns},
    )


class PartitionLayout(NamedTuple):
    """A layout partitioned by a bigint `column`. If `values` is set, only those partitions are overwritten.

    With `hidden`, the column is used only for partitioning and is excluded from the table schema. With `packed`, each
    file holds a range of values, and readers skip data using Parquet statistics instead of directory pruning.
    """

    rows: DataFrame
    column: str
    values: Sequence[int | None] | None = None
    hidden: bool = False
    packed: bool = False

    def write(self, path: str) -> None:
        df = (
            self.rows
            if self.values is None
            else self.rows.filter(is_among(self.column, self.values))
        )
        # Range partitioning writes one file for most values, but spreads a skewed value across many tasks.
        sort_columns = [self.column, *df.drop(self.column).columns[:2]]
        repartitioned_df = df.repartitionByRange(
            shuffle_partitions(df.sparkSession), *sort_columns
        )
        writer = repartitioned_df.sortWithinPartitions(*sort_columns).write
        (writer if self.packed else writer.partitionBy(self.column)).parquet(path)


def read_partitions(
    read_fn: Callable[[str], DataFrame],
    paths: Sequence[str],
    column: str,
    overwrites: Mapping[str, Sequence[int | None]],
) -> DataFrame:
    """Read and union `paths`, excluding partitions of `column` that a later path overwrites."""
    dfs, overwritten_values = [], set()
    for path in reversed(paths):
        dfs.append(read_fn(path).filter(~is_among(column, overwritten_values)))
        overwritten_values.update(overwrites.get(path, ()))
    return reduce(DataFrame.unionByName, dfs)


class RangeLayout(NamedTuple):
    """A layout range-partitioned and sorted by `order`, with Bloom filters on the `looked_up` columns."""

    rows: DataFrame
    order: Sequence[str]
    looked_up: Sequence[str]

    def write(self, path: str) -> None:
        repartitioned_df = self.rows.repartitionByRange(
            shuffle_partitions(self.rows.sparkSession), *self.order
        )
        _make_lookup_writer(
            repartitioned_df.sortWithinPartitions(*self.order), *self.looked_up
        ).parquet(path)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through its catalog. The table is external, so dropping it keeps the files.
    """
    table_name = f"touchline_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"drop table if exists {table_name}")


class BucketLayout(NamedTuple):
    """A layout hash-bucketed by `column` into `count` sorted files.

    Joins and aggregations on matching buckets need no shuffle.
    """

    rows: DataFrame
    column: str
    count: int

    def write(self, path: str) -> None:
        writer = _make_lookup_writer(
            self.rows.repartition(self.count, self.column), self.column
        )
        with _temporary_table_name(self.rows.sparkSession) as table_name:
            writer.bucketBy(self.count, self.column).sortBy(self.column).saveAsTable(
                table_name, "parquet", path=path
            )


def read_buckets(
    spark: SparkSession, path: str, schema: str, column: str, n_buckets: int
) -> DataFrame:
    """Read a bucketed table written by `BucketLayout` in this or any other session."""
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        bucket_spec = (
            f"clustered by ({column}) sorted by ({column}) into {n_buckets} buckets"
        )
        spark.sql(
            f"create table {table_name} ({schema}) using parquet {bucket_spec} location '{escaped_path}'"
        )
        return spark.table(table_name)
