"""Helpers for timezone-naive timestamps, unaffected by daylight saving time or the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

# Timestamp of the database dump. Jobs use it as the default current time so that runs are reproducible.
DUMP_TIME = "2024-12-01 00:00:00"


def moment(text: str) -> Column:
    """Convert an ISO date or datetime string to a `timestamp_ntz` literal."""
    return lit(text).cast("timestamp_ntz")


def add_one_day(timestamp: Column) -> Column:
    return timestamp + expr("interval 24 hours")


def subtract_one_day(timestamp: Column) -> Column:
    return timestamp - expr("interval 24 hours")
