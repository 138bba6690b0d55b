"""Goal and assist leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from touchline.functions.football import ASSIST, GOAL
from touchline.operators.joins import union_all
from touchline.operators.ordering import top_n_with_ties
from touchline.sources.warehouse import Tables, Warehouse

LEADERBOARD_SIZE = 10


def aggregate_player_seasons(
    events: DataFrame, lineups: DataFrame, matches: DataFrame, event_type: str
) -> DataFrame:
    """Count `event_type` events and matches played (those with a line-up row or any event) per season and player."""
    is_target_event = col("event_type") == event_type
    player_activity = union_all(
        [
            events.select(
                "match_id",
                "player_id",
                when(is_target_event, 1).alias("counts"),
                *[
                    when(is_target_event, col(column)).alias(column)
                    for column in ("event_minute", "team_id")
                ],
            ),
            lineups.select("match_id", "player_id"),
        ]
    )
    return (
        player_activity.distinct()
        .groupBy("match_id", "player_id")
        .agg(count("counts").alias("n_events"))
        .join(matches.select("match_id", "season_id"), "match_id")
        .groupBy("season_id", "player_id")
        .agg(F.sum("n_events").alias("n_events"), count("*").alias("matches_played"))
    )


def _build_player_leaderboard(
    tables: Tables, event_type: str, metric_name: str, length: int
) -> DataFrame:
    player_totals = (
        aggregate_player_seasons(
            tables["match_events"],
            tables["match_lineups"],
            tables["league_matches"],
            event_type,
        )
        .filter(col("n_events") > 0)
        .join(
            tables["players"].select(
                "player_id", col("full_name").alias("player_name"), "team_id"
            ),
            "player_id",
        )
    )
    return (
        top_n_with_ties(player_totals, ["season_id"], "n_events", length, "season_rank")
        .join(tables["teams"], "team_id", "left")
        .withColumnRenamed("n_events", metric_name)
        .select(
            "season_id",
            "player_id",
            "player_name",
            "team_name",
            metric_name,
            "matches_played",
            "season_rank",
        )
    )


def top_scorers(
    spark: SparkSession, data_dir: str, length: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return each season's top players by goals, including ties at the cutoff."""
    return _build_player_leaderboard(Warehouse(spark, data_dir), GOAL, "goals", length)


def top_assists(
    spark: SparkSession, data_dir: str, length: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return each season's top players by assists, including ties at the cutoff."""
    return _build_player_leaderboard(
        Warehouse(spark, data_dir), ASSIST, "assists", length
    )
