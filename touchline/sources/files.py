"""Helpers for small metadata files on any file system Spark is configured for (local, HDFS, object stores)."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path: absolute and including the scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_unique_path(parent: str) -> str:
    """Return a path under `parent` that is unique across runs."""
    return f"{parent}/{uuid.uuid4().hex}"


@contextmanager
def temporary_path(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique path under `parent` and delete it recursively on exit."""
    path = make_unique_path(parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)


class Journal:
    """A commit log stored as a directory of numbered JSON entries. The latest entry holds the current state.

    Entries are published by rename, so readers never see a partial one. Jobs first write their data to new directories
    and then add an entry that references them; a job that fails before that has no visible effect.
    """

    def __init__(self, spark: SparkSession, log_dir: str):
        self._spark = spark
        self._folder = log_dir
        fs, hadoop_path = _get_filesystem_and_path(spark, log_dir)
        entries = (
            fs.globStatus(hadoop_path.suffix("/*.json"))
            if fs.exists(hadoop_path)
            else []
        )
        self._length = (
            int(entries[-1].getPath().getName().removesuffix(".json"))
            if len(entries)
            else 0
        )

    def __len__(self) -> int:
        return self._length

    def _entry(self, version: int) -> str:
        return f"{self._folder}/{version:08d}.json"

    def latest(self) -> dict | None:
        if not self._length:
            return None
        fs, hadoop_path = _get_filesystem_and_path(
            self._spark, self._entry(self._length)
        )
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add(self, entry: dict) -> None:
        """Commit `entry` as the next version. Raise if a concurrent writer has committed since the log was opened."""
        fs, target_path = _get_filesystem_and_path(
            self._spark, self._entry(self._length + 1)
        )
        _, temp_path = _get_filesystem_and_path(
            self._spark, make_unique_path(self._folder) + ".draft"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(entry, indent=1).encode())
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise RuntimeError(
                f"another job has written to {self._folder} in the meantime; run this one again"
            )
        self._length += 1
