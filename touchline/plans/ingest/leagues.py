"""Registration of the configured leagues and their seasons before their pages are loaded.

The configuration has the seasons table's schema. Only rows with a `standings_url` are used, and each league's external
id is extracted from that URL. Leagues are stored in `site_leagues`; until it exists, they are derived from `seasons`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, min_by, nullif, regexp_extract, when

from touchline.operators.joins import union_all
from touchline.operators.merge import (
    deduplicate_by_key,
    finalise_upsert,
    upsert,
    assign_new_ids,
)
from touchline.plans.admin.catalog import leagues
from touchline.plans.ingest.merges import used_ids
from touchline.plans.ingest.quarantine import accepted, filter_rejected
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse

_LEAGUE_COLUMNS = ("league_id", "league_name", "country", "tier")
_SEASON_KEY = ["league_id", "season_year"]
_DATE_COLUMNS = ("start_date", "end_date")


def _extract_site_id() -> Column:
    return nullif(regexp_extract("standings_url", "/comps/([^/]*)/", 1), lit(""))


def derive_leagues_from_seasons(seasons: DataFrame) -> DataFrame:
    """Derive leagues from stored seasons, taking each league's first non-null external id in `season_id` order."""
    with_external_id = seasons.withColumn("ext_id", _extract_site_id()).dropna(
        subset="ext_id"
    )
    external_ids = deduplicate_by_key(
        with_external_id, ["league_id"], ["season_id"], first=["ext_id"]
    )
    return (
        leagues(seasons)
        .join(external_ids, "league_id", "left")
        .select("league_id", "ext_id", *_LEAGUE_COLUMNS[1:])
    )


def _validate_configuration(configuration: DataFrame) -> DataFrame:
    reason = when(col("ext_id").isNull(), "no_site_id").when(
        col("league_name").isNull(), "no_league_name"
    )
    configured = configuration.dropna(subset="standings_url").drop("league_id")
    return configured.withColumn("ext_id", _extract_site_id()).withColumn(
        "reject_reason", reason
    )


def merge_leagues(warehouse: Warehouse, configuration: DataFrame) -> DataFrame:
    """Upsert configured leagues into `site_leagues`. Returns all leagues with `merge_action`; new ones have null ids."""
    existing = (
        warehouse["site_leagues"]
        if "site_leagues" in warehouse
        else derive_leagues_from_seasons(warehouse["seasons"])
    )
    validated = _validate_configuration(configuration)
    source = deduplicate_by_key(
        accepted(validated),
        ["ext_id"],
        ["season_id"],
        first=["country", "tier"],
        last=["league_name"],
    )
    merged = materialize(upsert(existing, source, ["ext_id"], ["league_name"]))
    ids_in_use = union_all(
        table.select("league_id") for table in (existing, warehouse["seasons"])
    )
    table = finalise_upsert(merged, ids_in_use, "league_id", ["ext_id"])
    warehouse.commit(
        replace={
            "site_leagues": table,
            "site_leagues_rejects": filter_rejected(validated),
        }
    )
    return merged


def register_seasons(warehouse: Warehouse, configuration: DataFrame) -> DataFrame:
    """Upsert the leagues, then append a season for each configured league and year that has none yet.

    Returns one season per requested league and year. Rows flagged `created` have a null `season_id`.
    """
    merge_leagues(warehouse, configuration)
    league_lookup = deduplicate_by_key(
        warehouse["site_leagues"], ["ext_id"], ["league_id"], first=_LEAGUE_COLUMNS
    )
    first_value_exprs = [
        min_by(column, "season_id").alias(column)
        for column in (*_DATE_COLUMNS, "standings_url")
    ]
    requested = materialize(
        accepted(_validate_configuration(configuration))
        .groupBy("ext_id", "season_year")
        .agg(count("*").alias("n_asked"), *first_value_exprs)
        .join(league_lookup, "ext_id")
    )
    existing = deduplicate_by_key(
        warehouse["seasons"],
        _SEASON_KEY,
        ["season_id"],
        first=["season_id", *_DATE_COLUMNS],
    )
    new_seasons = requested.join(existing, _SEASON_KEY, "left_anti")
    warehouse.commit(
        append={
            "seasons": assign_new_ids(
                new_seasons, used_ids(warehouse, "seasons"), "season_id", _SEASON_KEY
            )
        }
    )
    return union_all(
        [requested.drop(*_DATE_COLUMNS).join(existing, _SEASON_KEY), new_seasons]
    ).selectExpr(
        "ext_id as league_ext_id",
        "season_year",
        "season_id",
        *_DATE_COLUMNS,
        "season_id is null as created",
        "n_asked",
    )


def league_upsert(
    spark: SparkSession,
    data_dir: str,
    configuration: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert leagues from the Parquet table `configuration` by external id. Matched rows only update their name."""
    return merge_leagues(
        Warehouse(spark, data_dir, output_dir), spark.read.parquet(configuration)
    )


def league_season_register(
    spark: SparkSession,
    data_dir: str,
    configuration: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Look up each season in the Parquet table `configuration` by league and year, and insert any that are missing."""
    return register_seasons(
        Warehouse(spark, data_dir, output_dir), spark.read.parquet(configuration)
    )
