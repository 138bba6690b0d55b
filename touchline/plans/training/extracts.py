"""The five denormalized datasets used for analysis and model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    lit,
    max_by,
    posexplode,
    when,
    zeroifnull,
)

from touchline.functions.features import TeamRecord
from touchline.functions.football import (
    AWAY_WIN,
    DRAW,
    GOAL,
    HOME_WIN,
    is_played,
    match_result,
)
from touchline.operators.joins import union_all
from touchline.plans.league.matches import SIDES, with_teams
from touchline.plans.repeats import (
    distinct_events,
    deduplicate_events,
    get_latest_lineups,
)
from touchline.sources.schemas import STANDINGS_STATS
from touchline.sources.warehouse import Tables, Warehouse

_SIDE_STAT_COLUMNS = [f"{side}_{stat}" for side in SIDES for stat in TeamRecord._fields]

# Schemas of the two training files.
MATCH_OUTCOMES_SCHEMA = (
    "match_id bigint, match_date date, home_team string, away_team string, home_score_final int, away_score_final int, "
    "result string, home_xg double, away_xg double, venue string, attendance int, season string, "
) + ", ".join(f"{column} int" for column in _SIDE_STAT_COLUMNS)
TEAM_SEASONS_SCHEMA = (
    "team string, season string, points int, wins int, draws int, losses int, goals_for int, goals_against int, "
    "goal_diff int, position int, league string, country string"
)


def _match_day() -> Column:
    return col("match_date").cast("date")


def with_season_stats(matches: DataFrame, team_seasons: DataFrame) -> DataFrame:
    """Join both teams' season stats (`home_points`, `away_gd`, etc.), dropping matches that lack a standings row."""
    for side in SIDES:
        stats = [
            col(column).alias(f"{side}_{suffix}")
            for column, suffix in zip(STANDINGS_STATS, TeamRecord._fields)
        ]
        side_stats = team_seasons.select(
            "season_id", col("team_id").alias(f"{side}_team_id"), *stats
        )
        matches = matches.join(side_stats, ["season_id", f"{side}_team_id"])
    return matches


def match_outcomes(tables: Tables) -> DataFrame:
    """Build the match dataset, excluding matches whose season, teams or standings rows are missing."""
    matches = with_season_stats(
        tables["league_matches"].filter(is_played()), tables["team_seasons"]
    )
    return (
        with_teams(matches, tables["teams"])
        .join(tables["seasons"], "season_id")
        .select(
            "match_id",
            _match_day(),
            "home_team",
            "away_team",
            *[col(f"{side}_score").alias(f"{side}_score_final") for side in SIDES],
            match_result().alias("result"),
            *[col(f"{side}_xg").cast("double") for side in SIDES],
            "venue",
            "attendance",
            col("season_year").alias("season"),
            *_SIDE_STAT_COLUMNS,
        )
    )


def build_team_season_dataset(tables: Tables, *keys: str) -> DataFrame:
    """Build the season dataset, with any `keys` from the standings row or its team as the leading columns."""
    return (
        tables["team_seasons"]
        .join(tables["teams"], "team_id")
        .join(tables["seasons"].dropna(subset="league_id"), "season_id")
        .select(
            *keys,
            col("team_name").alias("team"),
            col("season_year").alias("season"),
            *STANDINGS_STATS,
            col("league_position").alias("position"),
            col("league_name").alias("league"),
            "country",
        )
    )


def build_player_dataset(tables: Tables) -> DataFrame:
    """Build the player dataset. A line-up row or any event in a match counts as an appearance."""
    # Union events and line-ups instead of joining them to avoid fan-out.
    per_match = (
        union_all(
            [
                distinct_events(tables["match_events"].dropna(subset="player_id")),
                tables["match_lineups"].drop("position_in_match"),
            ]
        )
        .groupBy("player_id", "match_id")
        .agg(
            count_if(col("event_type") == GOAL).alias("goals"),
            max_by(zeroifnull("minutes_played"), "lineup_id").alias("minutes"),
            max_by("is_starter", "lineup_id").alias("started"),
        )
    )
    metrics = {
        "matches_played": count("*"),
        "goals_scored": F.sum("goals"),
        "avg_minutes": avg("minutes"),
        "starts": count_if("started"),
    }
    per_player = per_match.groupBy("player_id").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    return (
        tables["players"]
        .join(
            tables["teams"].select("team_id", col("team_name").alias("team")),
            "team_id",
            "left",
        )
        .join(per_player, "player_id", "left")
        .select(
            "player_id",
            "full_name",
            col("player_position").alias("position"),
            "nationality",
            "shirt_number",
            "team",
            *[zeroifnull(name).alias(name) for name in metrics],
        )
    )


def _with_names(rows: DataFrame, tables: Tables) -> DataFrame:
    """Enrich each row with its match's date and teams, its player's name and position, and its own team's name."""
    teams = tables["teams"]
    matches = with_teams(tables["league_matches"], teams).select(
        "match_id", _match_day(), "home_team", "away_team"
    )
    players = tables["players"].selectExpr(
        "player_id", "full_name as player_name", "player_position as position"
    )
    return (
        rows.join(teams.selectExpr("team_id", "team_name as player_team"), "team_id")
        .join(players, "player_id")
        .join(matches, "match_id")
    )


def build_event_dataset(tables: Tables) -> DataFrame:
    """Build the event dataset, excluding events whose match, teams or player are missing."""
    events = _with_names(
        deduplicate_events(tables["match_events"]), tables
    ).withColumnRenamed("event_minute", "minute")
    detail_columns = (
        "minute",
        "event_type",
        "xg",
        "player_name",
        "position",
        "player_team",
    )
    return events.select(
        "match_id", "match_date", "home_team", "away_team", *detail_columns
    )


def build_lineup_dataset(tables: Tables) -> DataFrame:
    """Build the line-up dataset, excluding rows whose match, teams or player are missing."""
    lineups = _with_names(get_latest_lineups(tables["match_lineups"]), tables)
    detail_columns = (
        "player_name",
        "position",
        "player_team",
        "is_starter",
        "minutes_played",
    )
    return lineups.select(
        "match_id", "match_date", "home_team", "away_team", *detail_columns
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts for every column in one scan. Empty input yields zero counts."""
    values = array(*[col(column).cast("string") for column in rows.columns])
    column_indices = rows.sparkSession.range(len(rows.columns), numPartitions=1)
    zero_counts = column_indices.selectExpr("int(id) as pos", "0L as count")
    return (
        union_all(
            [rows.select(posexplode(values)).groupBy("pos", "col").count(), zero_counts]
        )
        .groupBy(get(lit(rows.columns), "pos").alias("column_name"))
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(col("col").isNull(), col("count"))).alias("n_null"),
            count("col").alias("n_distinct"),
        )
    )


def match_outcomes_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the match training set: each played match with both teams' stored season stats.

    The stats come from the stored snapshot, which may already include the match. `standing_before_match` avoids this
    target leakage.
    """
    return match_outcomes(Warehouse(spark, data_dir))


def team_season_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the season training set: the stored standings of known teams in known leagues."""
    return build_team_season_dataset(Warehouse(spark, data_dir))


def player_goal_stats_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each player's appearances, goals, average minutes and starts, counting duplicate rows once."""
    return build_player_dataset(Warehouse(spark, data_dir))


def match_events_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract deduplicated match events with the names of both teams, the player and the player's team."""
    return build_event_dataset(Warehouse(spark, data_dir))


def match_lineups_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the latest line-up row for each match and player, with team and player names."""
    return build_lineup_dataset(Warehouse(spark, data_dir))


def training_data_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, class balance and coverage of the two training sets in one row."""
    tables = Warehouse(spark, data_dir)
    results = {"n_home_wins": HOME_WIN, "n_draws": DRAW, "n_away_wins": AWAY_WIN}
    return union_all(
        [
            match_outcomes(tables).select("result"),
            build_team_season_dataset(tables).select("season", "team"),
        ]
    ).agg(
        count("result").alias("n_matches"),
        *[
            count_if(col("result") == result).alias(name)
            for name, result in results.items()
        ],
        count("team").alias("n_team_seasons"),
        count_distinct("season").alias("n_seasons"),
        count_distinct("team").alias("n_teams"),
    )


def dataset_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the five datasets as CSV, overwriting earlier exports, then read them back and profile each column."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    datasets = {
        "match_outcomes_extract": match_outcomes(warehouse).orderBy(
            "match_date", "match_id"
        ),
        "team_season_extract": build_team_season_dataset(warehouse),
        "player_goal_stats_extract": build_player_dataset(warehouse).orderBy(
            desc("goals_scored"), "player_id"
        ),
        "match_events_extract": build_event_dataset(warehouse),
        "match_lineups_extract": build_lineup_dataset(warehouse),
    }
    warehouse.commit(export=datasets)
    return union_all(
        profile_columns(warehouse[name]).select(lit(name).alias("dataset"), "*")
        for name in datasets
    )
