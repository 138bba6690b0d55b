"""Materialize intermediate results to the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from touchline.sources import files

ROWS_PER_FILE = 20_000

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SCRATCH_DIR_LOCK = threading.Lock()
_SHUFFLE_CLEANUP_LOCK = threading.RLock()


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's own folder under `spark.checkpoint.dir`.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SCRATCH_DIR_LOCK:
        checkpoint_dir = sc.getCheckpointDir() or ""
        if shared_dir and not checkpoint_dir.startswith(
            files.qualify_path(spark, shared_dir).rstrip("/") + "/"
        ):
            sc.setCheckpointDir(shared_dir)
        elif not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
        return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a reliable checkpoint. Use this for results that are read more than once."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_count(
    rows: DataFrame, rows_per_file: int = ROWS_PER_FILE
) -> tuple[DataFrame, int]:
    """Like `materialize_compact`, but also return the row count."""
    cached_df = rows.persist()
    try:
        n_rows = cached_df.count()
        return materialize(cached_df.coalesce(n_rows // rows_per_file + 1)), n_rows
    finally:
        cached_df.unpersist()


def materialize_compact(
    rows: DataFrame, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Like `materialize`, but coalesce first so that a small result does not write a tiny file per shuffle partition.

    The rows are computed and counted at full parallelism. Only the write runs in fewer tasks.
    """
    return materialize_with_count(rows, rows_per_file)[0]


def materialize_partitioned(rows: DataFrame, column: str) -> DataFrame:
    """Like `materialize`, but partition by a low-cardinality `column` to enable partition pruning."""
    path = files.make_unique_path(get_scratch_dir(rows.sparkSession))
    rows.write.partitionBy(column).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make writes in this context delete their shuffle files on completion instead of waiting for driver GC."""
    with _SHUFFLE_CLEANUP_LOCK:
        previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            yield
        finally:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def stored_meanwhile(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage a large DataFrame as Parquet that is deleted on exit. Materialize derived results inside the context.

    Upstream shuffle files are deleted immediately, so peak disk usage for a chain of such steps is that of the largest.
    """
    spark = rows.sparkSession
    with files.temporary_path(spark, get_scratch_dir(spark)) as path:
        with _shuffle_cleanup_enabled(spark):
            rows.write.parquet(path, compression="zstd")
        yield spark.read.schema(rows.schema).parquet(path)
