"""Helpers for inspecting the disk usage of a local Spark session."""

from contextlib import suppress
from pathlib import Path


def shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def total_size(paths):
    """Return the total size in bytes, skipping missing files because Spark may delete them at any time."""
    total = 0
    for path in paths:
        with suppress(FileNotFoundError):
            total += path.stat().st_size
    return total
