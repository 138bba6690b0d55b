"""Lists and summaries of matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, struct, zeroifnull

from touchline.functions.football import is_played, format_score, total_goals
from touchline.operators.ordering import (
    MAX_PAGE_SIZE,
    validate_pagination,
    add_row_number,
    page,
    page_number,
    top_n_per_group,
)
from touchline.plans.league.standings import explode_team_appearances
from touchline.plans.repeats import distinct_events
from touchline.sources.warehouse import Warehouse

SIDES = ("home", "away")
TEAM_COLUMNS = (
    "team_id",
    "team_name",
    "founded_year",
    "stadium_name",
    "city",
    "logo_url",
    "ext_id",
)
MAX_RECENT_MATCHES = 50


def with_teams(
    matches: DataFrame, teams: DataFrame, team_expr: Column | None = None
) -> DataFrame:
    """Inner join matches to both teams, adding `home_team` and `away_team` from `team_expr` (default: team name)."""
    team_expr = col("team_name") if team_expr is None else team_expr
    for side in SIDES:
        team_lookup = teams.select(
            col("team_id").alias(f"{side}_team_id"), team_expr.alias(f"{side}_team")
        )
        matches = matches.join(team_lookup, f"{side}_team_id")
    return matches


def _newest_first() -> list[Column]:
    return [desc("match_date"), asc("match_id")]


def _build_match_summaries(matches: DataFrame, teams: DataFrame) -> DataFrame:
    return with_teams(matches, teams, struct(*TEAM_COLUMNS)).select(
        "match_id",
        "match_date",
        "season_id",
        "venue",
        "attendance",
        format_score(" - ").alias("score_text"),
        "home_team",
        "away_team",
    )


def match_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches, newest first in pages of 100, with both teams as nested structs."""
    tables = Warehouse(spark, data_dir)
    numbered = add_row_number(
        _build_match_summaries(tables["league_matches"], tables["teams"]),
        _newest_first(),
        "list_no",
    )
    return numbered.withColumn("page_no", page_number(col("list_no")))


def matches_page(
    spark: SparkSession,
    data_dir: str,
    skip: int = 0,
    limit: int = MAX_PAGE_SIZE,
    team_id: int | None = None,
) -> DataFrame:
    """Return one page of the match list, newest first, optionally filtered to one team's home and away matches."""
    tables = Warehouse(spark, data_dir)
    matches = tables["league_matches"]
    if team_id is not None:
        matches = matches.filter(
            (col("home_team_id") == team_id) | (col("away_team_id") == team_id)
        )
    return page(
        _build_match_summaries(matches, tables["teams"]),
        _newest_first(),
        skip,
        limit,
        "list_no",
    )


def team_recent_matches(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return each team's latest home and away matches, including unplayed ones."""
    validate_pagination(0, limit, MAX_RECENT_MATCHES)
    tables = Warehouse(spark, data_dir)
    teams = tables["teams"]
    appearances = explode_team_appearances(tables["league_matches"]).filter(
        "side = 'H' or team_id != opponent_id"
    )
    return (
        top_n_per_group(appearances, ["team_id"], _newest_first(), limit, "recent_no")
        .join(teams.select("team_id"), "team_id")
        .join(
            teams.select(col("team_id").alias("opponent_id"), "team_name"),
            "opponent_id",
            "left",
        )
        .select(
            "team_id",
            "match_id",
            "recent_no",
            "match_date",
            "side",
            "opponent_id",
            col("team_name").alias("opponent_name"),
            "goals_for",
            "goals_against",
        )
    )


def match_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each played match: teams, score, expected goals, goals and cards."""
    tables = Warehouse(spark, data_dir)
    cards = distinct_events(tables["match_events"]).filter(
        col("event_type").endswith("Card")
    )
    return (
        with_teams(tables["league_matches"].filter(is_played()), tables["teams"])
        .join(cards.groupBy("match_id").count(), "match_id", "left")
        .select(
            "match_id",
            "home_team",
            "away_team",
            format_score("-").alias("score"),
            "match_date",
            "home_xg",
            "away_xg",
            total_goals().alias("total_goals"),
            zeroifnull("count").alias("total_cards"),
        )
    )
