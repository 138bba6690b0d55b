"""League standings: stored, computed from match results, and point-in-time before each match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from touchline.functions.football import POINTS_PER_WIN, is_played
from touchline.operators.merge import assign_new_ids
from touchline.operators.ordering import add_group_row_number, add_running_aggregates
from touchline.sources.schemas import STANDINGS_STATS
from touchline.sources.warehouse import Warehouse

TEAM_SEASON_KEY = ["season_id", "team_id"]
LEAGUE_TABLE_STATS = (
    "played",
    "wins",
    "draws",
    "losses",
    "goals_for",
    "goals_against",
    "goal_diff",
    "points",
)
FORM_MATCHES = 5


def explode_team_appearances(matches: DataFrame) -> DataFrame:
    """Explode each match into two rows, one per team, in a single scan."""

    def appearance_struct(side: str, team_prefix: str, opponent_prefix: str) -> Column:
        return struct(
            lit(side).alias("side"),
            col(f"{team_prefix}_team_id").alias("team_id"),
            col(f"{opponent_prefix}_team_id").alias("opponent_id"),
            col(f"{team_prefix}_score").alias("goals_for"),
            col(f"{opponent_prefix}_score").alias("goals_against"),
        )

    sides = array(
        appearance_struct("H", "home", "away"), appearance_struct("A", "away", "home")
    )
    return matches.select("match_id", "season_id", "match_date", inline(sides))


def _stat_increments() -> dict[str, Column]:
    """Return expressions for one played match's contribution to each of a team's standings stats."""
    scored = col("goals_for").cast("bigint")
    conceded = col("goals_against").cast("bigint")
    win, draw, loss = (
        outcome.cast("int")
        for outcome in (scored > conceded, scored == conceded, scored < conceded)
    )
    points = POINTS_PER_WIN * win + draw
    return dict(
        zip(
            LEAGUE_TABLE_STATS,
            (lit(1), win, draw, loss, scored, conceded, scored - conceded, points),
        )
    )


def aggregate_season_records(matches: DataFrame) -> DataFrame:
    """Aggregate played matches into stats per team and season. Also supports streaming DataFrames."""
    totals = [
        F.sum(increment).alias(name) for name, increment in _stat_increments().items()
    ]
    return (
        explode_team_appearances(matches.filter(is_played()))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(*totals)
    )


def with_league_position(records: DataFrame) -> DataFrame:
    """Rank each season's teams by points, then goal difference, then goals scored."""
    order = [desc("points"), desc("goal_diff"), desc("goals_for"), "team_id"]
    ranked = add_group_row_number(records, ["season_id"], order, "league_position")
    return ranked.select(
        *TEAM_SEASON_KEY, col("league_position").cast("int"), *LEAGUE_TABLE_STATS
    )


def compute_pre_match_records(matches: DataFrame) -> DataFrame:
    """Compute season stats and recent form for both teams in every match, using only strictly earlier results.

    A team's timeline has a kick-off row for each match and a result row for each played one. Kick-offs sort first
    when timestamps tie, so the running totals never leak results between simultaneous matches.
    """
    has_result = col("goals_for").isNotNull() & col("goals_against").isNotNull()
    is_result = col("is_result")
    timeline = add_running_aggregates(
        explode_team_appearances(matches)
        .drop("opponent_id")
        .withColumn(
            "is_result",
            explode(when(has_result, lit([False, True])).otherwise(lit([False]))),
        ),
        TEAM_SEASON_KEY,
        ["match_date", "is_result", "match_id", desc("side")],
        sums={
            name: when(is_result, increment)
            for name, increment in _stat_increments().items()
        },
    )
    lagged_points = timeline.filter(is_result).select(
        *TEAM_SEASON_KEY,
        (col("played") + FORM_MATCHES).alias("played"),
        col("points").alias("points_then"),
    )
    form = col("points") - zeroifnull("points_then")
    return (
        timeline.filter(~is_result)
        .join(lagged_points, [*TEAM_SEASON_KEY, "played"], "left")
        .select(
            "match_id",
            "side",
            "team_id",
            *LEAGUE_TABLE_STATS,
            form.alias("form_points"),
        )
    )


def _get_stored_stats(team_seasons: DataFrame) -> DataFrame:
    filled = team_seasons.withColumns(
        {name: zeroifnull(name).cast("bigint") for name in STANDINGS_STATS}
    )
    return filled.withColumn("played", col("wins") + col("draws") + col("losses"))


def standings_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's stored standings with team and league names, filling null stats with 0."""
    tables = Warehouse(spark, data_dir)
    return (
        _get_stored_stats(tables["team_seasons"])
        .join(tables["teams"], "team_id")
        .join(tables["seasons"], "season_id")
        .select(
            *TEAM_SEASON_KEY,
            "season_year",
            "league_name",
            "team_name",
            "league_position",
            *LEAGUE_TABLE_STATS,
        )
    )


def standings_from_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's standings from the match results."""
    tables = Warehouse(spark, data_dir)
    return (
        with_league_position(aggregate_season_records(tables["league_matches"]))
        .join(tables["teams"], "team_id", "left")
        .select(*TEAM_SEASON_KEY, "team_name", "league_position", *LEAGUE_TABLE_STATS)
    )


def standings_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored standings, which were copied from the site, with the match results."""
    tables = Warehouse(spark, data_dir)
    stat_columns = ("points", "played", "goal_diff")
    stored = col("stored")
    computed = col("computed")
    joined = (
        _get_stored_stats(tables["team_seasons"])
        .select(*TEAM_SEASON_KEY, struct(*stat_columns).alias("stored"))
        .join(
            aggregate_season_records(tables["league_matches"]).select(
                *TEAM_SEASON_KEY, struct(*stat_columns).alias("computed")
            ),
            TEAM_SEASON_KEY,
            "full",
        )
    )
    status = (
        when(computed.isNull(), "stored_only")
        .when(stored.isNull(), "computed_only")
        .when(stored == computed, "agrees")
        .otherwise("differs")
    )
    return joined.select(
        *TEAM_SEASON_KEY,
        *[
            col(source)[name].alias(f"{source}_{name}")
            for source in ("stored", "computed")
            for name in stat_columns
        ],
        (stored.points - computed.points).alias("points_gap"),
        status.alias("status"),
    )


def standing_before_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's season record and points from its last five matches, as of each match's kick-off."""
    return compute_pre_match_records(Warehouse(spark, data_dir)["league_matches"])


def season_table_seed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert zeroed standings rows for teams that have matches in a season but no row. Returns the new rows.

    There are no stats to rank by, so a team's initial position is its rank by id among the season's teams.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    stored = warehouse["team_seasons"]
    season_teams = (
        explode_team_appearances(warehouse["league_matches"])
        .select(*TEAM_SEASON_KEY)
        .distinct()
        .join(warehouse["seasons"], "season_id", "left_semi")
        .join(warehouse["teams"], "team_id", "left_semi")
    )
    missing = (
        add_group_row_number(
            season_teams, ["season_id"], ["team_id"], "league_position"
        )
        .join(stored, TEAM_SEASON_KEY, "left_anti")
        .select(
            *TEAM_SEASON_KEY,
            *[lit(0).alias(name) for name in STANDINGS_STATS],
            col("league_position").cast("int"),
        )
    )
    new_rows = assign_new_ids(missing, stored, "team_season_id", TEAM_SEASON_KEY)
    warehouse.commit(append={"team_seasons": new_rows})
    return new_rows.drop("team_season_id")
