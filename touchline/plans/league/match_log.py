"""Bucket matches, line-ups and events identically by match ID, and build per-match player records.

The tables are shuffled once, when they are published under `by_match/`. Later joins and aggregations by match need no
shuffle, and point lookups read only a few pages of the relevant buckets. A match with too many rows for one task would
skew its bucket, so it is stored separately under `by_match/crowded/` and processed with a regular shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    inline,
    max_by,
    min_by,
    struct,
    when,
)

from touchline.functions.football import ASSIST, GOAL
from touchline.operators.joins import prepare_lookup_table, union_all
from touchline.plans.repeats import deduplicate_events
from touchline.plans.stages import StageTracker, fingerprint_tables
from touchline.sources.layouts import BucketLayout, is_among
from touchline.sources.warehouse import Tables, Warehouse, conform_to_schema

MATCH_TABLES = ("league_matches", "match_lineups", "match_events")
BUCKETED = "by_match/"
CROWDED = "by_match/crowded/"

# One task sorts and groups a whole bucket.
ROWS_PER_BUCKET = 1_000_000
MAX_ROWS_PER_MATCH = 10_000
# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000

_COUNTED_EVENTS = {
    "goals": GOAL,
    "assists": ASSIST,
    "yellow_cards": "Yellow Card",
    "red_cards": "Red Card",
}


def bucket_by_match(tables: Tables) -> dict[str, DataFrame | BucketLayout]:
    """Split each of the `MATCH_TABLES` into a bucketed table and a table of skewed matches, ready to publish."""
    match_ids = union_all(tables[name].select("match_id") for name in MATCH_TABLES)
    skewed_keys = prepare_lookup_table(
        match_ids.groupBy("match_id").count().filter(col("count") > MAX_ROWS_PER_MATCH)
    )
    parallelism = match_ids.sparkSession.sparkContext.defaultParallelism
    n_buckets = min(
        max(math.ceil(match_ids.count() / ROWS_PER_BUCKET), parallelism), MAX_BUCKETS
    )

    def filter_by_skew(name: str, how: str) -> DataFrame:
        return (
            tables[name]
            .join(skewed_keys, "match_id", how)
            .select(*tables[name].columns)
        )

    bucketed = {
        BUCKETED
        + name: BucketLayout(filter_by_skew(name, "left_anti"), "match_id", n_buckets)
        for name in MATCH_TABLES
    }
    return {
        **bucketed,
        **{CROWDED + name: filter_by_skew(name, "left_semi") for name in MATCH_TABLES},
    }


def _union_preserving_buckets(
    matches: DataFrame, parts: Sequence[DataFrame]
) -> DataFrame:
    """Join `matches` to the rows of all `parts` via per-match arrays, since a plain union would lose the bucketing."""
    schema, joined = union_all(parts).schema, matches
    row_struct = struct(*[name for name in schema.names if name != "match_id"])
    for i, part in enumerate(parts):
        by_match = (
            conform_to_schema(part, schema)
            .groupBy("match_id")
            .agg(collect_list(row_struct).alias(f"part_{i}"))
        )
        joined = joined.join(by_match.hint("merge"), "match_id", "left")
    row_array = flatten(array_compact(array(*joined.drop(*matches.columns).columns)))
    return joined.select(*matches.columns, inline(row_array))


def build_player_records(
    matches: DataFrame, lineups: DataFrame, events: DataFrame, bucketed: bool = False
) -> DataFrame:
    """Build one row per known match and player with a line-up or event in it. Line-ups and events are deduplicated.

    If the tables are identically `bucketed`, and so contain no skewed matches, no shuffle or broadcast is needed.
    """
    lineup_rows = lineups.select(
        "match_id", "player_id", "lineup_id", "team_id", "is_starter", "minutes_played"
    )
    parts = [lineup_rows, deduplicate_events(events.dropna(subset="player_id"))]
    matches = matches.select(
        "match_id", "season_id", "match_date", "home_team_id", "away_team_id"
    )
    team_id = col("team_id")
    side = when(team_id == col("home_team_id"), "H").when(
        team_id == col("away_team_id"), "A"
    )
    stat_columns = ("is_starter", "minutes_played", *_COUNTED_EVENTS, "xg", "xa")
    return (
        (
            _union_preserving_buckets(matches, parts)
            if bucketed
            else matches.join(union_all(parts), "match_id")
        )
        .groupBy(*matches.columns, "player_id")
        .agg(
            coalesce(
                max_by("team_id", "lineup_id"), min_by("team_id", "event_id")
            ).alias("team_id"),
            *[
                max_by(name, "lineup_id").alias(name)
                for name in ("is_starter", "minutes_played")
            ],
            *[
                count_if(col("event_type") == kind).alias(name)
                for name, kind in _COUNTED_EVENTS.items()
            ],
            *[F.sum(name).alias(name) for name in ("xg", "xa")],
        )
        .select(
            "match_id",
            "player_id",
            "season_id",
            "match_date",
            team_id,
            side.alias("side"),
            *stat_columns,
        )
    )


def _build_match_log(tables: Tables) -> DataFrame:
    bucketed_records = build_player_records(
        *(tables[BUCKETED + name] for name in MATCH_TABLES), bucketed=True
    )
    return bucketed_records.unionByName(
        build_player_records(*(tables[CROWDED + name] for name in MATCH_TABLES))
    )


def player_match_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish matches, line-ups and events bucketed by match, and build per-match player records from them.

    The tables are republished only if their source files have changed.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    tracker = StageTracker(
        warehouse, "player_match_log", fingerprint_tables(warehouse, *MATCH_TABLES)
    )
    if tracker.due("publish"):
        tracker.finish("publish", replace=bucket_by_match(warehouse))
    return _build_match_log(warehouse)


def match_records(spark: SparkSession, data_dir: str, match_ids: str) -> DataFrame:
    """Return player records for comma-separated match IDs. `data_dir` must contain the output of `player_match_log`."""
    return _build_match_log(Warehouse(spark, data_dir)).filter(
        is_among("match_id", list(map(int, match_ids.split(","))))
    )
