"""Invalid pages and rows get a `reject_reason` and are quarantined in a separate table instead of failing the load."""

from __future__ import annotations

from pyspark.sql import DataFrame


def accepted(df: DataFrame) -> DataFrame:
    return df.filter("reject_reason is null").drop("reject_reason")


def filter_rejected(df: DataFrame) -> DataFrame:
    return df.filter("reject_reason is not null")
