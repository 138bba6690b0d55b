"""CSV reader and writer that round-trip data losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable across tasks, so keep them small.
ROWS_PER_FILE = 1_000_000

_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory. Nulls are written as empty fields and empty strings as a pair of quotes."""
    df.write.options(**_DIALECT, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with an explicit schema, failing on any header or value that does not match it."""
    # Spark substitutes `nullValue` for unquoted empty fields. With the default, it would also parse "" as null.
    null_sentinel = uuid.uuid4().hex
    options = {
        **_DIALECT,
        "nullValue": null_sentinel,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(path)
