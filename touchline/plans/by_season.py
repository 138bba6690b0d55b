"""Partition standings, matches, line-ups and events by season, so that a change rewrites only the affected partitions.

Line-ups and events are partitioned by their match's season. Rows with an unknown match go to the null partition, as do
appended rows until their table is next repartitioned. Per-directory overhead outweighs the cost of a season's rows, so
a job that partitions many seasons as a side effect packs them into shared files. Later changes still write only the
affected seasons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from touchline.operators.joins import count_rows_by_key, union_all
from touchline.plans.stages import row_checksum
from touchline.session import map_concurrently
from touchline.sources.layouts import PartitionLayout
from touchline.sources.warehouse import Tables, Warehouse, as_table

SEASON = "season_id"
MATCH_DETAILS = ("match_lineups", "match_events")
FACT_TABLES = ("team_seasons", "league_matches", *MATCH_DETAILS)

MAX_SEASONS_UNPACKED = 1_000


def with_season(rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Add the season column to fact rows if it is missing. It is null for rows with an unknown match."""
    if SEASON in rows.columns:
        return rows
    return rows.join(matches.select("match_id", SEASON), "match_id", "left").select(
        *rows.columns, SEASON
    )


def collect_season_ids(rows: DataFrame) -> list[int | None]:
    """Collect the distinct season ids. There is one per partition directory, which Spark also lists on the driver."""
    return [season_id for (season_id,) in rows.select(SEASON).distinct().collect()]


def build_partition_overwrite(
    name: str, rows: DataFrame, seasons: Sequence[int | None] | None
) -> PartitionLayout:
    """Build an overwrite of a fact table's `seasons` partitions with `rows`. `None` overwrites all partitions."""
    return PartitionLayout(rows, SEASON, seasons, hidden=name in MATCH_DETAILS)


def _find_changed_seasons(before: DataFrame, after: DataFrame) -> list[int | None]:
    signed_checksums = [
        df.select(SEASON, (row_checksum() * sign).alias("sum"))
        for sign, df in ((-1, before), (1, after))
    ]
    return collect_season_ids(
        union_all(signed_checksums)
        .groupBy(SEASON)
        .agg(F.sum("sum").alias("sum"))
        .filter("sum != 0")
    )


def by_season(
    warehouse: Warehouse, tables: Tables, arrange: bool = True
) -> dict[str, DataFrame | PartitionLayout]:
    """Plan the writes that store `tables` in the warehouse, overwriting only the changed partitions of fact tables.

    An unpartitioned fact table is written in full. Unless `arrange` is false, it is partitioned by season, and packed
    into shared files if it has more than `MAX_SEASONS_UNPACKED` seasons.
    """

    def plan_write(name: str) -> DataFrame | PartitionLayout:
        if name not in FACT_TABLES or not (arrange or warehouse.is_partitioned(name)):
            return tables[name]
        rows = season_source = as_table(name, tables[name])
        if name in MATCH_DETAILS:
            season_source = (tables if "league_matches" in tables else warehouse)[
                "league_matches"
            ]
            rows = with_season(rows, season_source)
        if warehouse.is_partitioned(name):
            return build_partition_overwrite(
                name, rows, _find_changed_seasons(warehouse.partitioned(name), rows)
            )
        n_seasons = season_source.select(SEASON).distinct().count()
        return build_partition_overwrite(name, rows, None)._replace(
            packed=n_seasons > MAX_SEASONS_UNPACKED
        )

    return dict(zip(tables, map_concurrently(warehouse.spark, plan_write, tables)))


def plan_season_partitions(warehouse: Warehouse) -> dict[str, PartitionLayout]:
    """Plan the writes that move fact rows to their season partitions. If none must move, no season files are read."""
    overwrites = {
        name: build_partition_overwrite(
            name,
            with_season(as_table(name, warehouse[name]), warehouse["league_matches"]),
            None,
        )
        for name in FACT_TABLES
        if not warehouse.is_partitioned(name) or warehouse.is_packed(name)
    }
    for name in set(MATCH_DETAILS) - overwrites.keys():
        existing = warehouse.partitioned(name)
        has_season = col(SEASON).isNotNull()
        backfilled = with_season(
            existing.filter(~has_season).drop(SEASON), warehouse["league_matches"]
        )
        if seasons := collect_season_ids(backfilled.filter(has_season)):
            overwrites[name] = build_partition_overwrite(
                name,
                existing.filter(has_season).unionByName(backfilled),
                [*seasons, None],
            )
    return overwrites


def store_by_season(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition standings, matches, line-ups and events by season. Return each table's row count per season."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    warehouse.commit(replace=plan_season_partitions(warehouse))
    return count_rows_by_key(
        [SEASON], **{name: warehouse.partitioned(name) for name in FACT_TABLES}
    )


def season_facts(
    spark: SparkSession, data_dir: str, table: str, season_id: int
) -> DataFrame:
    """Return a fact table's rows for one season. If the table is partitioned, other seasons' partitions are pruned."""
    warehouse = Warehouse(spark, data_dir)
    is_target_season = col(SEASON) == season_id
    if table not in MATCH_DETAILS:
        return warehouse[table].filter(is_target_season)
    rows = warehouse[table]
    if warehouse.is_partitioned(table):
        rows = (
            warehouse.partitioned(table)
            .filter(is_target_season | col(SEASON).isNull())
            .drop(SEASON)
        )
    return rows.join(
        warehouse["league_matches"].filter(is_target_season), "match_id", "left_semi"
    ).select(*rows.columns)
