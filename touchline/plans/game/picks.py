"""The two daily games, in which a user earns a point for agreeing with the model, regardless of the actual result."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from touchline.functions.football import (
    most_likely_outcome,
    mismatch_override,
    season_pick_is_close,
)
from touchline.models.match import MatchModel
from touchline.models.season import SeasonModel
from touchline.operators.joins import union_all
from touchline.operators.merge import assign_new_ids
from touchline.plans.forecasts.training import (
    MATCH_SPEC,
    MATCH_PREDICTION_COLUMNS,
    SEASON_SPEC,
    SEASON_PREDICTION_COLUMNS,
    get_model_folder,
)
from touchline.plans.game.checks import OK, PICK_MATCH, PICK_SEASON, validate_requests
from touchline.plans.game.cooldown import COOLDOWN_KEY, judge_picks, get_valid_picks
from touchline.plans.game.leaderboard import Leaderboard, prediction_totals
from touchline.plans.game.seasons import resolve_calendar_seasons, season_year
from touchline.plans.requests import RequestLedger
from touchline.plans.training.features import (
    match_features_from_request,
    season_features_from_request,
)
from touchline.sources.schemas import REQUEST_ORDER
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse

COOLING_DOWN = "cooling_down"

# Request columns required by each game.
MATCH_PICK_COLUMNS = ("team_id", "predicted_outcome", "team_stats", "away_stats")
SEASON_PICK_COLUMNS = (
    "team_id",
    "predicted_points",
    "predicted_position",
    "team_stats",
)

_PICK_OUTPUT_COLUMNS = (
    "request_id",
    "user_id",
    "created_at",
    "season_year",
    "predicted_team_id",
)


def _as_predictions(scored: DataFrame, *detail_columns: str) -> DataFrame:
    return scored.select(
        "request_id",
        *COOLDOWN_KEY,
        col("received_at").alias("created_at"),
        col("team_id").alias("predicted_team_id"),
        *detail_columns,
        "is_correct",
        col("is_correct").cast("int").alias("points_earned"),
    )


def score_match_picks(model: MatchModel, picks: DataFrame) -> DataFrame:
    """Score match picks and return them as prediction rows. `picks` should be materialized.

    When one team has a large points lead, model scoring is skipped and fixed probabilities are used instead.
    """
    override = mismatch_override(col("team_stats.points"), col("away_stats.points"))
    is_mismatch = override["overridden"].eqNullSafe(True)
    model_scored = model.score(
        picks.filter(~is_mismatch).select("*", *match_features_from_request())
    )
    scored = (
        union_all([model_scored, picks.filter(is_mismatch)])
        .withColumns(override)
        .withColumn("model_outcome", most_likely_outcome())
        .withColumn("is_correct", col("predicted_outcome") == col("model_outcome"))
    )
    return _as_predictions(
        scored, "predicted_outcome", "overridden", *MATCH_PREDICTION_COLUMNS
    )


def score_season_picks(model: SeasonModel, picks: DataFrame) -> DataFrame:
    """Score season picks and return them as prediction rows."""
    is_close = season_pick_is_close(
        *map(
            col, ("predicted_points", "predicted_position", *SEASON_PREDICTION_COLUMNS)
        )
    )
    scored = model.score(
        picks.select("*", *season_features_from_request())
    ).withColumns({"is_correct": is_close, "predicted_value": col("predicted_points")})
    return _as_predictions(
        scored,
        "predicted_value",
        "predicted_points",
        "predicted_position",
        *SEASON_PREDICTION_COLUMNS,
    )


def assign_ids_and_seasons(
    scored: DataFrame, predictions: DataFrame, seasons: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign new ids and calendar seasons to scored picks. Returns the picks and any newly created seasons."""
    new_predictions = assign_new_ids(
        materialize(scored), predictions, "prediction_id", ["created_at", "request_id"]
    )
    new_predictions = new_predictions.withColumn(
        "season_year", season_year("created_at")
    )
    calendar_seasons = resolve_calendar_seasons(
        new_predictions.select("season_year").distinct(), seasons
    )
    # Safe to broadcast: one row per calendar year, regardless of table size.
    return new_predictions.join(
        broadcast(calendar_seasons.select("season_year", "season_id")), "season_year"
    ), calendar_seasons.filter("created")


def _process_picks(
    warehouse: Warehouse,
    route: str,
    columns: Sequence[str],
    score: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Validate, rate-limit, score and store a route's new picks, updating the leaderboard in the same commit."""
    ledger = RequestLedger(warehouse, route)
    board = Leaderboard(warehouse)
    users = warehouse["app_users"]
    predictions = warehouse["user_predictions"]
    validated = materialize(
        validate_requests(ledger.unseen(), [route], warehouse["teams"], users, columns)
    )
    decisions = materialize(judge_picks(get_valid_picks(validated), predictions))
    new_predictions, new_seasons = assign_ids_and_seasons(
        score(decisions.filter("accepted")), predictions, warehouse["seasons"]
    )
    rate_limited = decisions.filter("not accepted").withColumn(
        "status", lit(COOLING_DOWN)
    )
    rejected = union_all([rate_limited, validated.filter(col("status") != OK)])
    ledger.commit(
        new_predictions,
        rejected.select(*REQUEST_ORDER, "user_id", "status", "next_available"),
        append={"user_predictions": new_predictions, "seasons": new_seasons},
        replace={"leaderboard": board.after(prediction_totals(new_predictions))},
        progress=board.progress,
    )
    return ledger.accepted()


def match_pick_game(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process match picks, awarding a point for the model's most likely outcome. Returns the accepted picks."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    score = partial(
        score_match_picks, get_model_folder(MATCH_SPEC, spark, model_dir).model()
    )
    detail_columns = ("predicted_outcome", "overridden", *MATCH_PREDICTION_COLUMNS)
    return _process_picks(warehouse, PICK_MATCH, MATCH_PICK_COLUMNS, score).select(
        *_PICK_OUTPUT_COLUMNS, *detail_columns, "is_correct", "points_earned"
    )


def season_pick_game(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process season picks, awarding a point if close to the models' points and position. Returns the accepted picks."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    score = partial(
        score_season_picks, get_model_folder(SEASON_SPEC, spark, model_dir).model()
    )
    detail_columns = (
        "predicted_points",
        "predicted_position",
        *SEASON_PREDICTION_COLUMNS,
    )
    accepted_picks = _process_picks(warehouse, PICK_SEASON, SEASON_PICK_COLUMNS, score)
    return accepted_picks.select(
        *_PICK_OUTPUT_COLUMNS, *detail_columns, "is_correct", "points_earned"
    )
