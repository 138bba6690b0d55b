"""DataFrame helpers for reading, sampling and adding columns to corpus tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit, xxhash64

from touchline.operators.joins import unique_column_name
from touchline.sources import files

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_SIZE = "4m"

_SMALL_TABLE_BYTES_PER_CORE = 16 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`. Small tables with few files are repartitioned to use all cores."""
    path = f"{data_dir}/{name}.parquet"
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    if (
        len(df.inputFiles()) < n_cores
        and files.total_bytes(spark, path) < n_cores * _SMALL_TABLE_BYTES_PER_CORE
    ):
        return df.repartition(n_cores)
    return df


def text_or_empty(column: str = "text") -> Column:
    """Return `column` with nulls replaced by the empty string."""
    return coalesce(col(column), lit(""))


def quoted_column_names(df: DataFrame) -> list[str]:
    """Return the column names in backticks, so that names with special characters can be selected."""
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column."""
    name = unique_column_name(df, "_fields")
    nested = df.withColumn(name, struct)
    return nested.withColumns(
        {field: col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def sample_by_id(df: DataFrame, id_col: str, size: int) -> DataFrame:
    """Sample up to `size` ids and return one row per id. Ids are selected by hash, independent of file layout."""
    sampled_ids = (
        df.select(id_col).dropna().distinct().orderBy(xxhash64(id_col)).limit(size)
    )
    return df.join(broadcast(sampled_ids), id_col, "left_semi").dropDuplicates([id_col])


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set the session's `ARROW_BATCH_SETTING` to `ARROW_BATCH_SIZE` unless it is already set, and return `df`.

    Spark's default batch size assumes narrow rows, and text processing needs many times the input size in memory.
    """
    if df.sparkSession.conf.get(ARROW_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)
    return df


def make_batch_udf(
    df: DataFrame,
    make_batch_fn: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF for `df` that calls `make_batch_fn` once per task and applies the result to each batch."""
    limit_arrow_batch_size(df)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(make_batch_fn(), batches)

    return arrow_udf(map_batches, return_type)
