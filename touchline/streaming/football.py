"""Streaming jobs for match results, events and league standings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from touchline.functions import markup
from touchline.plans.ingest.merges import ROW_ORDER
from touchline.plans.ingest.pages import FIXTURES, was_fetched
from touchline.plans.ingest.quarantine import accepted, filter_rejected
from touchline.plans.ingest.table_pages import fixture_rows, extract_table_rows
from touchline.plans.league.standings import (
    TEAM_SEASON_KEY,
    aggregate_season_records,
    with_league_position,
)
from touchline.sources.schemas import EVENT_NATURAL_KEY
from touchline.sources.warehouse import Upsert, Warehouse
from touchline.streaming.once import filter_new_events
from touchline.streaming.runner import Changes, Pace, run_stream


def _merge_observations(observations: DataFrame) -> DataFrame:
    """Aggregate each match's first and last observation and count. Associative, so batches merge incrementally."""
    return observations.groupBy("match_ext_id").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("n_sightings").alias("n_sightings"),
    )


def stream_page_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert `live_results` from incoming fixtures pages, keeping the latest score and other fields' first values."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    static_columns = ("season_id", "match_date", "home_team", "away_team")

    def compute_changes(batch: DataFrame) -> Changes:
        observations = accepted(batch).select(
            "match_ext_id",
            struct(*ROW_ORDER, *static_columns, "home_xg", "away_xg").alias("first"),
            struct(*ROW_ORDER, "home_score", "away_score").alias("last"),
            lit(1).alias("n_sightings"),
        )
        match_ids = observations.select("match_ext_id").distinct()
        existing_results = warehouse.or_empty("live_results", like=observations).join(
            match_ids, "match_ext_id", "left_semi"
        )
        return {
            "live_results": Upsert(
                _merge_observations(observations.unionByName(existing_results)),
                ["match_ext_id"],
            ),
            "live_results_rejects": filter_rejected(batch),
        }

    page_stream = (
        warehouse.stream("site_pages", pace.max_files_per_batch)
        .filter(was_fetched() & (col("page_kind") == FIXTURES))
        # Repartition to parse in parallel: a batch is often a single file, and parsing costs far more than the shuffle.
        .repartition(spark.sparkContext.defaultParallelism, "page_id")
        .withColumn("html", markup.visible(col("html")))
    )
    run_stream(
        warehouse,
        "stream_page_ingest",
        fixture_rows(extract_table_rows(page_stream)),
        compute_changes,
        pace,
    )
    return warehouse["live_results"].select(
        "match_ext_id",
        *[f"first.{column}" for column in static_columns],
        "last.home_score",
        "last.away_score",
        "first.home_xg",
        "first.away_xg",
        "n_sightings",
        col("last.fetched_at").alias("last_fetched_at"),
    )


def stream_event_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append incoming match events to `live_match_events`, dropping duplicates no matter how late they arrive."""
    warehouse = Warehouse(spark, data_dir, output_dir)

    def compute_changes(batch: DataFrame) -> Changes:
        return {
            "live_match_events": filter_new_events(
                batch, warehouse.get("live_match_events")
            )
        }

    event_stream = warehouse.stream("match_events", pace.max_files_per_batch)
    run_stream(warehouse, "stream_event_ingest", event_stream, compute_changes, pace)
    return warehouse["live_match_events"].select(*EVENT_NATURAL_KEY)


def stream_standings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert `live_standings` as results arrive. League positions are computed at read time."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    season_records = aggregate_season_records(
        warehouse.stream("league_matches", pace.max_files_per_batch)
    )
    run_stream(
        warehouse,
        "stream_standings",
        season_records,
        lambda batch: {"live_standings": Upsert(batch, TEAM_SEASON_KEY)},
        pace,
    )
    return with_league_position(warehouse["live_standings"])
