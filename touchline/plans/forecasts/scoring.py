"""Batch scoring of requests, unplayed matches and league tables with the saved models.

`model_dir` is the directory of a trained model. A job fails if it contains no model of the required type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, struct

from touchline.functions.features import serving_xg_features
from touchline.functions.football import PROBABILITIES
from touchline.functions.time import DUMP_TIME, moment
from touchline.models.boosting import Boosting
from touchline.models.season import SeasonModel
from touchline.operators.ordering import add_group_row_number
from touchline.plans.by_season import by_season
from touchline.plans.forecasts.training import (
    MATCH_SPEC,
    MATCH_PREDICTION_COLUMNS,
    SEASON_SPEC,
    SEASON_PREDICTION_COLUMNS,
    train_season_model,
    get_model_folder,
)
from touchline.plans.game.checks import (
    OK,
    PREDICT_MATCH,
    PREDICT_SEASON,
    validate_requests,
)
from touchline.plans.ingest.season import ingest
from touchline.plans.stages import StageTracker
from touchline.plans.training.extracts import (
    build_team_season_dataset,
    with_season_stats,
)
from touchline.plans.training.features import (
    build_season_examples,
    match_features_from_request,
    season_features_from_request,
    home_away_features,
)
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Tables, Warehouse


def _validate_requests(
    warehouse: Warehouse, route: str, *keep: str
) -> tuple[DataFrame, DataFrame]:
    """Split a route's requests into valid and rejected DataFrames."""
    validated = materialize(
        validate_requests(
            warehouse["api_requests"], [route], warehouse["teams"], keep=keep
        )
    )
    return validated.filter(col("status") == OK), validated.filter(col("status") != OK)


def match_outcome_scoring(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every valid match prediction request with the match model and write the predictions."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    model = get_model_folder(MATCH_SPEC, spark, model_dir).model()
    valid, rejected = _validate_requests(
        warehouse, PREDICT_MATCH, "team_id", "away_team_id", "team_stats", "away_stats"
    )
    features = valid.select(
        "request_id",
        col("team_id").alias("home_team_id"),
        "away_team_id",
        *match_features_from_request(),
    )
    predictions = model.score(features).select(
        "request_id", "home_team_id", "away_team_id", *MATCH_PREDICTION_COLUMNS
    )
    warehouse.commit(
        replace={"match_answers": predictions, "match_answers_refused": rejected}
    )
    return warehouse["match_answers"]


def season_outlook_scoring(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every valid season prediction request with the season models and write the predictions."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    model = get_model_folder(SEASON_SPEC, spark, model_dir).model()
    valid, rejected = _validate_requests(
        warehouse, PREDICT_SEASON, "team_id", "team_stats"
    )
    features = valid.select("request_id", "team_id", *season_features_from_request())
    predictions = model.score(features).select(
        "request_id", "team_id", *SEASON_PREDICTION_COLUMNS
    )
    warehouse.commit(
        replace={"season_answers": predictions, "season_answers_refused": rejected}
    )
    return warehouse["season_answers"]


def match_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    now: str = DUMP_TIME,
) -> DataFrame:
    """Score all unplayed matches whose teams have season stats, and store the probabilities in `forecast`.

    Returns all forecasts, refreshed or not. Existing scoreline predictions are kept, since this model produces none.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    model = get_model_folder(MATCH_SPEC, spark, model_dir).model()
    matches = warehouse["league_matches"]
    unplayed = with_season_stats(
        matches.filter("home_score is null and away_score is null"),
        warehouse["team_seasons"],
    )
    feature_cols = [
        *home_away_features(),
        *serving_xg_features(col("home_xg"), col("away_xg")),
    ]
    forecast = struct(
        moment(now).alias("predicted_at"),
        "forecast.score_home",
        "forecast.score_away",
        *[col(name).cast("decimal(5,4)").alias(name) for name in PROBABILITIES],
    )
    new_forecasts = model.score(
        unplayed.select("match_id", "forecast", *feature_cols)
    ).select("match_id", forecast.alias("fresh"))
    merged = matches.join(materialize(new_forecasts), "match_id", "left")
    merged = merged.withColumn("forecast", coalesce("fresh", "forecast"))
    forecasts = merged.filter("forecast is not null").select(
        "match_id", col("fresh").isNotNull().alias("refreshed"), "forecast.*"
    )
    tables = {"league_matches": merged.drop("fresh"), "match_forecasts": forecasts}
    warehouse.commit(replace=by_season(warehouse, tables, arrange=False))
    return warehouse["match_forecasts"].drop("score_home", "score_away")


def predicted_tables(tables: Tables, model: SeasonModel, tie_break: str) -> DataFrame:
    """Predict `model_points` for each team and season, and add its rank within the season as `table_position`."""
    keys = ("season_id", "team_id", "ext_id")
    scored = model.score(
        build_season_examples(build_team_season_dataset(tables, *keys), *keys, "team")
    )
    scored = materialize(
        scored.select(*keys, col("team").alias("team_name"), "points", "model_points")
    )
    ranked = add_group_row_number(
        scored, ["season_id"], [desc("model_points"), tie_break], "table_position"
    )
    return ranked.withColumn("table_position", col("table_position").cast("int"))


def predicted_league_table(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the predicted final standings of every season, with teams ranked by predicted points."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    predictions = predicted_tables(
        warehouse,
        get_model_folder(SEASON_SPEC, spark, model_dir).model(),
        tie_break="team_id",
    )
    warehouse.commit(replace={"predicted_tables": predictions})
    return warehouse["predicted_tables"].drop("ext_id", "points")


def pages_to_predicted_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Run the full pipeline: ingest pages, export the training set, train the season models, publish predicted tables.

    A rerun on the same input resumes after the last completed stage.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    stages = StageTracker(
        warehouse, "pages_to_predicted_tables", f"{ingest(warehouse).inputs} {boosting}"
    )
    training_set = "ingest/season_training_set"
    model_dir = f"{warehouse.output_dir}/models"
    if stages.due("export"):
        stages.finish(
            "export",
            export={
                training_set: build_team_season_dataset(warehouse, "team_season_id")
            },
        )
    if stages.due("train"):
        train_season_model(spark, warehouse.paths(training_set)[0], model_dir, boosting)
        stages.finish("train")
    if stages.due("predict"):
        predictions = predicted_tables(
            warehouse,
            get_model_folder(SEASON_SPEC, spark, model_dir).model(),
            tie_break="ext_id",
        )
        stages.finish("predict", replace={"ingest/predicted_tables": predictions})
    warehouse.commit(link={"predicted_tables": ["ingest/predicted_tables"]})
    return (
        warehouse["predicted_tables"]
        .drop("team_id")
        .withColumnRenamed("ext_id", "team_ext_id")
    )
