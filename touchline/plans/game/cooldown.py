"""Rate limiting: at most one accepted pick per user and prediction type every 24 hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when

from touchline.functions.football import DAILY_TYPES, MATCH_OUTCOME, SEASON_PERFORMANCE
from touchline.functions.time import DUMP_TIME, add_one_day, moment
from touchline.operators.cooldown import apply_cooldown
from touchline.plans.game.checks import OK, PICK_MATCH, PICK_ROUTES, validate_requests
from touchline.plans.requests import get_active_user_ids
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Tables, Warehouse

COOLDOWN_KEY = ["user_id", "prediction_type"]


def _filter_timestamped_daily_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.filter(
        col("prediction_type").isin(*DAILY_TYPES) & col("created_at").isNotNull()
    )


def get_valid_picks(validated: DataFrame) -> DataFrame:
    """Return the picks that passed `validate_requests`, with their `prediction_type`."""
    prediction_type = when(col("route") == PICK_MATCH, MATCH_OUTCOME).otherwise(
        SEASON_PERFORMANCE
    )
    return (
        validated.filter(col("status") == OK)
        .withColumn("prediction_type", prediction_type)
        .drop("route", "status")
    )


def get_last_prediction_times(predictions: DataFrame) -> DataFrame:
    """Return the latest stored prediction timestamp per user and daily prediction type, as `clock`."""
    return (
        _filter_timestamped_daily_predictions(predictions)
        .groupBy(*COOLDOWN_KEY)
        .agg(F.max("created_at").alias("clock"))
    )


def judge_picks(picks: DataFrame, predictions: DataFrame) -> DataFrame:
    """Apply the cooldown to valid picks, adding `accepted` and `next_available`. `picks` should be materialized."""
    return apply_cooldown(picks, get_last_prediction_times(predictions), COOLDOWN_KEY)


def pick_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject every valid pick based on the cooldown, and report when the user may pick again."""
    tables = Warehouse(spark, data_dir)
    validated = validate_requests(
        tables["api_requests"], PICK_ROUTES, tables["teams"], tables["app_users"]
    )
    decisions = judge_picks(
        materialize(get_valid_picks(validated)), tables["user_predictions"]
    )
    return decisions.select(
        "request_id", *COOLDOWN_KEY, "received_at", "accepted", "next_available"
    )


def compute_eligibility(tables: Tables, now: str) -> DataFrame:
    """Return the latest stored prediction and cooldown status at `now` per active user and daily prediction type."""
    latest = (
        _filter_timestamped_daily_predictions(tables["user_predictions"])
        .groupBy(*COOLDOWN_KEY)
        .agg(F.max(struct("created_at", "prediction_id")).alias("last"))
    )
    cooldown_end = add_one_day(col("last.created_at"))
    next_available = when(cooldown_end > moment(now), cooldown_end)
    return (
        get_active_user_ids(tables["app_users"])
        .withColumn("prediction_type", explode(lit(list(DAILY_TYPES))))
        .join(latest, COOLDOWN_KEY, "left")
        .select(
            *COOLDOWN_KEY,
            col("last.prediction_id").alias("last_prediction_id"),
            col("last.created_at").alias("last_created_at"),
            next_available.isNull().alias("can_submit"),
            next_available.alias("next_available"),
        )
    )


def pick_eligibility(
    spark: SparkSession, data_dir: str, now: str = DUMP_TIME
) -> DataFrame:
    """Report, per active user and daily prediction type, whether they may pick at `now` and, if not, when."""
    return compute_eligibility(Warehouse(spark, data_dir), now)
