"""Helpers for writing, reading and comparing small test tables."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.plans.sql import get_sql
from touchline.sources.schemas import TABLES


def write_parquet_file(path, table_name, records):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(records),
            to_arrow_schema(StructType.fromDDL(TABLES[table_name].schema)),
        ),
        path,
    )


def write_tables(data_dir, tables, skip=()):
    """Write an input directory of Parquet tables. Omitted tables are empty and omitted columns are null."""
    for name in TABLES.keys() - set(skip):
        write_parquet_file(
            Path(data_dir) / f"{name}.parquet", name, tables.get(name, [])
        )
    return str(data_dir)


def read_tables(data_dir):
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist() for name in TABLES
    }


def run_sql(query_name, data_dir):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"create view {table} as select * from '{data_dir}/{table}.parquet'"
            )
        return connection.sql(get_sql(query_name)).to_arrow_table().to_pylist()


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df):
    """Execute the query and return the number of rows read by its Parquet scans."""

    def sum_scan_rows(node):
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def rows(df):
    return df.toArrow().to_pylist()


def index_by(key, records):
    """Index records or DataFrame rows by the `key` column, which must be unique."""
    records = rows(records) if isinstance(records, DataFrame) else list(records)
    indexed = {record[key]: record for record in records}
    assert len(indexed) == len(records), f"{key} is not unique"
    return indexed


def select_fields(record, columns):
    return {column: record.get(column) for column in columns}


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{round(value, 7):.11g}")
    if isinstance(value, dict):
        return tuple(
            sorted((name, _normalize_value(item)) for name, item in value.items())
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or lists of dicts have the same rows, counting duplicates and ignoring order."""
    actual, expected = (
        Counter(
            map(_normalize_value, rows(data) if isinstance(data, DataFrame) else data)
        )
        for data in (actual, expected)
    )
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:3]}\nmissing: {list(expected - actual)[:3]}"
