"""Table catalog for reading a job's inputs and committing its outputs."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property, lru_cache, partial, reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import ArrayType, DataType, LongType, StructType

from touchline.session import run_concurrently
from touchline.sources import files
from touchline.sources.csv_files import read_csv, write_csv
from touchline.sources.layouts import (
    BucketLayout,
    PartitionLayout,
    RangeLayout,
    is_among,
    read_buckets,
    read_partitions,
)
from touchline.sources.schemas import TABLES
from touchline.sources.scratch import get_scratch_dir

Tables = Mapping[str, DataFrame]

COMMITS_DIR = "_commits"

# Each append or partition overwrite adds a directory. A write that would exceed this limit compacts the table.
MAX_FOLDERS_PER_TABLE = 100

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_VERSION_COLUMN = "_version"


class Upsert(NamedTuple):
    """Rows to upsert. They must be unique on `keys` and supersede existing rows with the same key."""

    rows: DataFrame
    keys: Sequence[str]


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of `rows` to match `schema`, filling missing columns with null."""
    column_exprs = {name: f"`{name}`" for name in rows.columns}
    return rows.selectExpr(
        *[
            f"cast({column_exprs.get(field.name, 'null')} as {field.dataType.simpleString()}) `{field.name}`"
            for field in schema
        ]
    )


def as_table(name: str, rows: DataFrame) -> DataFrame:
    """Conform `rows` to the declared schema of the site table `name`."""
    return conform_to_schema(rows, StructType.fromDDL(TABLES[name].schema))


def _leaf_columns(data_type: DataType, path: tuple[str, ...] = ()) -> set[str]:
    if isinstance(data_type, ArrayType):
        return _leaf_columns(data_type.elementType, path)
    if isinstance(data_type, StructType):
        return {
            leaf
            for field in data_type
            for leaf in _leaf_columns(field.dataType, (*path, field.name))
        }
    return {".".join(path)}


def _new_entry(rows: DataFrame, *paths: str) -> dict:
    return {"schema": rows.schema.toNullable().toDDL(), "paths": list(paths)}


def _list_partitions(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """Read a Parquet path, capping partition discovery parallelism unless the session already sets it.

    By default Spark launches one task per directory, which costs more than the listing itself.
    """
    if spark.conf.get(LISTING_TASKS_SETTING, None) is None:
        spark.conf.set(LISTING_TASKS_SETTING, spark.sparkContext.defaultParallelism)
    return spark.read.schema(schema).parquet(path)


def _read_partitioned_table(
    entry: dict, read_fn: Callable[[str, str], DataFrame]
) -> DataFrame:
    """Read a partitioned table, including its partition column. `read_fn` takes a schema and a path."""
    schema = StructType.fromDDL(entry["schema"])
    partition_column = entry["partition_by"]
    schema = (
        schema
        if partition_column in schema.names
        else schema.add(partition_column, LongType())
    )
    df = read_partitions(
        partial(read_fn, schema.toDDL()),
        entry["paths"],
        partition_column,
        entry["replaces"],
    )
    return df.select(*schema.names)


def _select_declared_columns(rows: DataFrame, entry: dict) -> DataFrame:
    return rows.select(*StructType.fromDDL(entry["schema"]).names)


def _get_latest_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        return rows
    version_rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc(_VERSION_COLUMN))
    )
    return rows.withColumn("_age", version_rank).filter("_age = 1").drop("_age")


class Warehouse(Tables):
    """A catalog of the input tables in `data_dir`, overlaid with the tables committed to `output_dir`.

    `data_dir` is read-only. It holds one `<table>.parquet` file or directory per table, or is itself the output
    directory of upstream jobs. `output_dir` defaults to a new scratch directory.

    A commit writes each table to a new directory and then publishes them all atomically, so a job that fails midway
    leaves the previous tables intact. Superseded directories are never deleted. Only one job may write at a time, and
    streams that share a warehouse hold its `turn` lock while they compute and commit a micro-batch.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = files.qualify_path(spark, data_dir)
        self._requested_output_dir = output_dir
        upstream_commit = files.Journal(
            spark, f"{self.data_dir}/{COMMITS_DIR}"
        ).latest()
        if upstream_commit:
            in_place = output_dir and self.output_dir == self.data_dir
            self._inputs = {
                **upstream_commit["inputs"],
                **({} if in_place else upstream_commit["tables"]),
            }
        else:
            self._inputs = {
                name: {
                    "schema": table.schema,
                    "paths": [f"{self.data_dir}/{name}.parquet"],
                }
                for name, table in TABLES.items()
            }
        latest_commit = self._journal.latest() if output_dir else None
        self._tables = latest_commit["tables"] if latest_commit else {}
        self.progress = latest_commit["progress"] if latest_commit else {}
        self.turn = threading.Lock()
        # Cache file listings: directories are immutable, and listing one with many partitions launches a Spark job.
        self._listed = lru_cache(4 * MAX_FOLDERS_PER_TABLE)(
            partial(_list_partitions, spark)
        )

    def with_input(self, name: str, source_dir: str | None) -> Self:
        """Point the input table `name` at `source_dir`, if given, and return this warehouse."""
        if source_dir:
            self._inputs[name] = Warehouse(self.spark, source_dir)._entry(name)
        return self

    @cached_property
    def output_dir(self) -> str:
        return files.qualify_path(
            self.spark,
            self._requested_output_dir
            or files.make_unique_path(get_scratch_dir(self.spark)),
        )

    @cached_property
    def _journal(self) -> files.Journal:
        return files.Journal(self.spark, f"{self.output_dir}/{COMMITS_DIR}")

    def _entry(self, name: str) -> dict | None:
        return self._tables.get(name) or self._inputs.get(name)

    def _scan(self, entry: dict) -> DataFrame:
        if entry.get("csv"):
            return read_csv(self.spark, entry["paths"][0], entry["schema"])
        if "buckets" in entry:
            return read_buckets(
                self.spark, *entry["paths"], entry["schema"], *entry["buckets"]
            )
        if "partition_by" in entry:
            return _select_declared_columns(
                _read_partitioned_table(entry, self._listed), entry
            )
        return self.spark.read.schema(entry["schema"]).parquet(*entry["paths"])

    def _read(self, entry: dict) -> DataFrame:
        df, keys = self._scan(entry), entry.get("keys")
        if not keys:
            return df
        return (_get_latest_by_key(df, keys) if len(entry["paths"]) > 1 else df).drop(
            _VERSION_COLUMN
        )

    def __contains__(self, name: str) -> bool:
        return self._entry(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        """Return the current snapshot of a table. Later commits do not affect the returned DataFrame."""
        if name not in self:
            raise KeyError(f"no table named {name!r}; there are {', '.join(self)}")
        return self._read(self._entry(name))

    def is_partitioned(self, name: str) -> bool:
        return "partition_by" in (self._entry(name) or {})

    def is_packed(self, name: str) -> bool:
        """Return whether the table's partitions share files."""
        return (self._entry(name) or {}).get("packed", False)

    def partitioned(self, name: str) -> DataFrame:
        """Read a partitioned table, including its partition column even if it is hidden."""
        return _read_partitioned_table(self._entry(name), self._listed)

    @property
    def n_commits(self) -> int:
        return len(self._journal)

    def changed_since(self, commit: int, *names: str) -> bool:
        """Return whether any of the named tables was written after the given commit number (1-based)."""
        return any(
            self._tables.get(name, {}).get("commit", 0) > commit for name in names
        )

    def or_empty(self, name: str, like: DataFrame) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of `like` if it does not exist yet."""
        return self[name] if name in self else like.limit(0)

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._inputs.keys() | self._tables.keys()))

    def __len__(self) -> int:
        return len(self._inputs.keys() | self._tables.keys())

    def paths(self, name: str) -> list[str]:
        """Return the table's data directories: the base directory plus one per append."""
        return self._entry(name)["paths"] if name in self else []

    def optional(self, name: str) -> DataFrame:
        """Read a site table, or return an empty DataFrame with its schema if none of its paths exist."""
        if any(files.exists(self.spark, path) for path in self.paths(name)):
            return self[name]
        return as_table(name, self.spark.range(0).limit(0))

    def is_input(self, name: str) -> bool:
        return name in self._inputs

    def input(self, name: str) -> DataFrame:
        """Read an input table from `data_dir`, ignoring later commits."""
        return self._read(self._inputs[name])

    def checked_input(self, name: str) -> DataFrame:
        """Like `input`, but raise if the files are missing a declared column, which would otherwise read as null."""
        input_df = self.input(name)
        if "partition_by" in self._inputs[name]:
            return input_df
        inferred_df = self.spark.read.parquet(*self._inputs[name]["paths"])
        missing = _leaf_columns(input_df.schema) - _leaf_columns(inferred_df.schema)
        if missing:
            raise ValueError(
                f"table {name} in {self.data_dir} lacks the columns {', '.join(sorted(missing))}"
            )
        return input_df

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read an input table as a streaming DataFrame that picks up new files."""
        entry = self._inputs[name]
        options = (
            {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
        )

        def read_stream(schema: str, path: str) -> DataFrame:
            # The streaming file source accepts a single file only as a glob pattern.
            parent_dir, _, basename = path.rpartition("/")
            reader = self.spark.readStream.schema(schema).options(**options)
            return reader.parquet(
                f"{parent_dir}/{{{basename}}}"
                if files.is_file(self.spark, path)
                else path
            )

        if "partition_by" in entry:
            return _select_declared_columns(
                _read_partitioned_table(entry, read_stream), entry
            )
        return reduce(
            DataFrame.union,
            (read_stream(entry["schema"], path) for path in entry["paths"]),
        )

    def commit(
        self,
        replace: (
            Mapping[str, DataFrame | PartitionLayout | BucketLayout | RangeLayout]
            | None
        ) = None,
        append: Mapping[str, DataFrame | Upsert] | None = None,
        export: Mapping[str, DataFrame] | None = None,
        link: Mapping[str, Sequence[str]] | None = None,
        progress: Mapping[str, object] | None = None,
    ) -> None:
        """Atomically commit changes to multiple tables.

        `replace` and `append` write Parquet, and `export` overwrites CSV tables. `link` then points tables at the files
        of other tables with the same schema, without copying data. `progress` records the job's progress.
        """
        writes = {
            name: partial(
                write_fn,
                name,
                change,
                files.make_unique_path(f"{self.output_dir}/{name}"),
            )
            for write_fn, changes in (
                (self._replace, replace),
                (self._append, append),
                (self._export, export),
            )
            for name, change in (changes or {}).items()
        }
        updates = dict(zip(writes, run_concurrently(self.spark, *writes.values())))
        for name, source_tables in (link or {}).items():
            entries = [
                updates.get(source_table) or self._entry(source_table)
                for source_table in source_tables
            ]
            updates[name] = {
                **entries[0],
                "paths": [path for entry in entries for path in entry["paths"]],
            }
        tables = {
            **self._tables,
            **{
                name: {**entry, "commit": self.n_commits + 1}
                for name, entry in updates.items()
            },
        }
        progress = {**self.progress, **(progress or {})}
        self._journal.add(
            {"inputs": self._inputs, "tables": tables, "progress": progress}
        )
        self._tables, self.progress = tables, progress

    def _replace(
        self,
        name: str,
        change: DataFrame | PartitionLayout | BucketLayout | RangeLayout,
        path: str,
    ) -> dict:
        if isinstance(change, DataFrame):
            change.write.parquet(path)
            return _new_entry(change, path)
        if isinstance(change, PartitionLayout):
            return self._replace_partitions(name, change, path)
        change.write(path)
        layout = (
            {"buckets": [change.column, change.count]}
            if isinstance(change, BucketLayout)
            else {}
        )
        return {**_new_entry(change.rows, path), **layout}

    def _replace_partitions(
        self, name: str, change: PartitionLayout, path: str
    ) -> dict:
        """Like Spark's dynamic partition overwrite, but retain the old files so that the commit is atomic."""
        entry = self._entry(name)
        if change.values is None:
            change.write(path)
            table_df = change.rows.drop(change.column) if change.hidden else change.rows
            layout = {
                "partition_by": change.column,
                "packed": change.packed,
                "replaces": {},
            }
            return {**_new_entry(table_df, path), **layout}
        if not change.values:
            return entry
        change = change._replace(packed=self.is_packed(name))
        overwrites = {
            old_path: values
            for old_path, values in entry["replaces"].items()
            if not set(values) <= set(change.values)
        }
        paths = [
            old_path
            for old_path in entry["paths"]
            if old_path in overwrites or old_path not in entry["replaces"]
        ]
        if len(paths) >= MAX_FOLDERS_PER_TABLE:
            is_overwritten = is_among(change.column, change.values)
            merged_df = (
                self.partitioned(name)
                .filter(~is_overwritten)
                .unionByName(change.rows.filter(is_overwritten))
            )
            return self._replace_partitions(
                name, change._replace(rows=merged_df, values=None), path
            )
        change.write(path)
        return {
            **entry,
            "paths": [*paths, path],
            "replaces": {**overwrites, path: list(change.values)},
        }

    def _export(self, name: str, rows: DataFrame, path: str) -> dict:
        write_csv(rows, path)
        return {**_new_entry(rows, path), "csv": True}

    def _append(self, name: str, change: DataFrame | Upsert, path: str) -> dict:
        df, keys = change if isinstance(change, Upsert) else (change, ())
        if keys:
            df = df.withColumn(_VERSION_COLUMN, lit(len(self._journal)))
        entry = self._entry(name) or {**_new_entry(df), "keys": list(keys)}
        df = conform_to_schema(df, StructType.fromDDL(entry["schema"]))
        paths = entry["paths"]
        if len(paths) >= MAX_FOLDERS_PER_TABLE:
            df = _get_latest_by_key(self._scan(entry).union(df), keys)
            # Sort the compacted data by key so that key lookups can skip most of it.
            df, paths = df.orderBy(*keys) if keys else df, []
            entry = {"schema": entry["schema"], "keys": list(keys)}
        df.write.parquet(path)
        return {**entry, "paths": [*paths, path]}
