"""Calendar-year seasons for daily picks, and settlement of season-long picks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    create_map,
    expr,
    lit,
    make_date,
    try_element_at,
    when,
)

from touchline.functions.football import ASSIST, GOAL, SEASON_LONG_TYPES
from touchline.functions.time import DUMP_TIME, moment
from touchline.operators.merge import deduplicate_by_key, assign_new_ids
from touchline.operators.ordering import top_n_with_ties
from touchline.plans.game.checks import PICK_ROUTES
from touchline.plans.game.leaderboard import Leaderboard, prediction_totals
from touchline.plans.repeats import distinct_events
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Tables, Warehouse

CALENDAR_SEASON_COLUMNS = ("season_id", "league_id", "start_date", "end_date")

# Each season-long prediction type is decided by either the league table or the count of one event type.
TITLE = "title"
CONTESTS = {
    "season_winner": TITLE,
    "top_scorer": GOAL,
    "golden_boot": GOAL,
    "top_assists": ASSIST,
}


def season_year(timestamp_column: str) -> Column:
    """Return the calendar season label of a timestamp: its year as a string."""
    return F.year(timestamp_column).cast("string")


def resolve_calendar_seasons(years: DataFrame, seasons: DataFrame) -> DataFrame:
    """Return the season for each distinct `season_year`, with `created` true and a new id if none is stored.

    A new season spans its calendar year and uses the lowest league id. The result is small, with one row per year.
    """
    existing = deduplicate_by_key(
        seasons, ["season_year"], ["season_id"], first=CALENDAR_SEASON_COLUMNS
    )
    joined = materialize(
        years.join(existing, "season_year", "left").withColumn(
            "created", col("season_id").isNull()
        )
    )
    year = col("season_year").cast("int")
    new_seasons = joined.filter("created").withColumns(
        {
            "league_id": lit(seasons.agg(F.min("league_id")).first()[0]).cast("bigint"),
            "start_date": make_date(year, lit(1), lit(1)),
            "end_date": make_date(year, lit(12), lit(31)),
        }
    )
    return joined.filter("not created").unionByName(
        assign_new_ids(new_seasons, seasons, "season_id", ["season_year"])
    )


def find_season_leaders(
    team_seasons: DataFrame, matches: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the `leader_id` per `season_id` and `contest`, with multiple rows for ties."""
    event_counts = (
        distinct_events(
            events.filter(
                col("event_type").isin(GOAL, ASSIST) & col("player_id").isNotNull()
            )
        )
        .join(matches.select("match_id", "season_id"), "match_id")
        .groupBy(
            "season_id",
            col("event_type").alias("contest"),
            col("player_id").alias("leader_id"),
        )
        .count()
    )
    top_players = top_n_with_ties(
        event_counts, ["season_id", "contest"], "count", 1, "place"
    )
    champions = team_seasons.filter(col("league_position") == 1).select(
        "season_id", lit(TITLE).alias("contest"), col("team_id").alias("leader_id")
    )
    return champions.unionByName(top_players.select(*champions.columns))


def settle_predictions(predictions: DataFrame, leaders: DataFrame) -> DataFrame:
    """Score open predictions whose contest is in `leaders`. Returns all predictions with a `settled_now` flag."""
    leaders = materialize(leaders)
    decided_contests = materialize(
        leaders.select("season_id", "contest").distinct()
    ).withColumn("decided", lit(True))
    contest_by_type = create_map(
        *[lit(item) for pair in CONTESTS.items() for item in pair]
    )
    predicted_leader_id = when(
        col("contest") == TITLE, col("predicted_team_id")
    ).otherwise(col("predicted_player_id"))
    is_open = col("prediction_type").isin(*CONTESTS) & col("is_correct").isNull()
    settled_now = col("decided").isNotNull()
    is_correct = col("leads").isNotNull()
    open_picks = (
        predictions.filter(is_open)
        .withColumn("contest", try_element_at(contest_by_type, "prediction_type"))
        .withColumn("leader_id", predicted_leader_id)
        .join(decided_contests, ["season_id", "contest"], "left")
        .join(
            leaders.withColumn("leads", lit(True)),
            ["season_id", "contest", "leader_id"],
            "left",
        )
        .withColumn("is_correct", when(settled_now, is_correct))
        .withColumn(
            "points_earned",
            when(settled_now, is_correct.cast("int")).otherwise(col("points_earned")),
        )
        .select(*predictions.columns, settled_now.alias("settled_now"))
    )
    return materialize(open_picks).unionByName(
        predictions.filter(~is_open).withColumn("settled_now", lit(False))
    )


def settle_ended_seasons(tables: Tables, now: str) -> DataFrame:
    """Run `settle_predictions` for the seasons that ended before `now`."""
    ended_seasons = (
        tables["seasons"]
        .filter(col("end_date") < moment(now).cast("date"))
        .select("season_id")
    )
    leaders = find_season_leaders(
        tables["team_seasons"], tables["league_matches"], tables["match_events"]
    )
    return settle_predictions(
        tables["user_predictions"], leaders.join(ended_seasons, "season_id")
    )


def compute_settlement_increments(
    predictions: DataFrame, settled: DataFrame
) -> DataFrame:
    """Compute per-user counter increments between `predictions` and `settled`, the output of `settle_predictions`."""
    previous_points = predictions.filter("is_correct is null").selectExpr(
        "prediction_id", "zeroifnull(points_earned) as had"
    )
    newly_settled = settled.filter("settled_now").join(previous_points, "prediction_id")
    increments = prediction_totals(
        newly_settled.withColumn("points_earned", expr("bigint(points_earned) - had"))
    )
    return increments.withColumn("total_predictions", lit(0))


def season_get_or_create(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Get or create the calendar season for each year with picks. New seasons are returned with a null id."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    years = (
        warehouse["api_requests"]
        .filter(col("route").isin(*PICK_ROUTES))
        .groupBy(season_year("received_at").alias("season_year"))
        .agg(count_distinct("request_id").alias("n_picks"))
    )
    seasons = resolve_calendar_seasons(years, warehouse["seasons"])
    warehouse.commit(append={"seasons": seasons.filter("created")})
    existing_id = when(~col("created"), col("season_id"))
    return seasons.withColumn("season_id", existing_id).select(
        "season_year", *CALENDAR_SEASON_COLUMNS, "created", "n_picks"
    )


def season_picks_settle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: str = DUMP_TIME,
) -> DataFrame:
    """Settle open champion, top scorer and top assists picks for seasons that ended before `now`.

    If the stored leaderboard is up to date, the new points are added to it as well.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    settled = settle_ended_seasons(warehouse, now)
    board = Leaderboard(warehouse) if "leaderboard" in warehouse else None
    tables = {"user_predictions": settled.drop("settled_now")}
    progress = {}
    if board and board.is_stored:
        tables["leaderboard"] = board.after(
            compute_settlement_increments(warehouse["user_predictions"], settled)
        )
        progress = board.progress
    warehouse.commit(replace=tables, progress=progress)
    return settled.filter(col("prediction_type").isin(*SEASON_LONG_TYPES)).select(
        "prediction_id",
        "user_id",
        "season_id",
        "prediction_type",
        "settled_now",
        "is_correct",
        "points_earned",
    )
