"""Cross-table consistency checks and repairs for the match tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    sequence,
    when,
    year,
    zeroifnull,
)

from touchline.functions.football import GOAL, is_played, total_goals
from touchline.plans.by_season import by_season
from touchline.plans.repeats import deduplicate_events
from touchline.sources.schemas import EVENT_NATURAL_KEY
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse, as_table


def find_enclosing_seasons(days: DataFrame, seasons: DataFrame) -> DataFrame:
    """For each distinct `league_id` and `day`, return the count and lowest id of the seasons containing that day.

    Both sides are reduced to distinct dates before joining on league and year, so the join size per league is bounded
    by the number of calendar dates, however many matches and seasons it has.
    """
    periods = (
        seasons.filter(col("start_date") <= col("end_date"))
        .groupBy("league_id", "start_date", "end_date")
        .agg(count("*").alias("n_seasons"), F.min("season_id").alias("season_id"))
        .withColumn("year", explode(sequence(year("start_date"), year("end_date"))))
    )
    return (
        days.select("league_id", "day")
        .distinct()
        .withColumn("year", year("day"))
        .join(periods, ["league_id", "year"])
        .filter(col("day").between(col("start_date"), col("end_date")))
        .groupBy("league_id", "day")
        .agg(
            F.sum("n_seasons").alias("n_candidates"),
            F.min("season_id").alias("first_season_id"),
        )
    )


def event_dedupe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the event table and overwrite it with the result."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    deduplicated = materialize(deduplicate_events(warehouse["match_events"]))
    warehouse.commit(
        replace=by_season(
            warehouse,
            {"match_events": as_table("match_events", deduplicated)},
            arrange=False,
        )
    )
    return deduplicated


def match_season_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each match's season from its date, and flag matches assigned to a different season of the league."""
    tables = Warehouse(spark, data_dir)
    seasons = tables["seasons"]
    matches = (
        tables["league_matches"]
        .select("match_id", "season_id", col("match_date").cast("date").alias("day"))
        .join(seasons, "season_id", "left")
    )
    is_in_season = col("league_id").isNotNull() & col("day").between(
        col("start_date"), col("end_date")
    )
    status = (
        when(is_in_season, "agrees")
        .when(col("first_season_id").isNotNull(), "other_season")
        .otherwise("no_season")
    )
    return matches.join(
        materialize(find_enclosing_seasons(matches, seasons)),
        ["league_id", "day"],
        "left",
    ).select(
        "match_id",
        "season_id",
        when(is_in_season, col("season_id"))
        .otherwise(col("first_season_id"))
        .alias("derived_season_id"),
        zeroifnull("n_candidates").alias("n_candidates"),
        status.alias("status"),
    )


def score_event_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each played match's score with its goal events to find duplicate and missing goals."""
    tables = Warehouse(spark, data_dir)
    is_goal = col("event_type") == GOAL
    goal_key = [
        when(is_goal, col(column)).alias(column) for column in EVENT_NATURAL_KEY[1:]
    ]
    goal_counts = (
        tables["match_events"]
        .groupBy("match_id", *goal_key)
        .count()
        .groupBy("match_id")
        .agg(
            F.sum(when(is_goal, col("count"))).alias("raw"),
            count_if(is_goal).alias("distinct"),
        )
    )
    score_goals = total_goals()
    raw_goals = zeroifnull("raw")
    distinct_goals = zeroifnull("distinct")
    status = (
        when(raw_goals == score_goals, "agrees")
        .when(distinct_goals == score_goals, "doubled")
        .when(col("distinct").isNull(), "no_events")
        .when(distinct_goals < score_goals, "missing")
        .otherwise("surplus")
    )
    return (
        tables["league_matches"]
        .filter(is_played())
        .join(goal_counts, "match_id", "left")
        .select(
            "match_id",
            score_goals.alias("score_goals"),
            raw_goals.alias("raw_goals"),
            distinct_goals.alias("distinct_goals"),
            status.alias("status"),
        )
    )
