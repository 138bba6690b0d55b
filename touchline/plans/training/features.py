"""Model input tables: feature engineering, the train/test split and feature scaling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, lit, posexplode, zeroifnull

from touchline.functions.features import (
    MATCH_FEATURES,
    TeamRecord,
    season_descriptors,
    season_model_features,
    serving_xg_features,
    standing_features,
    training_xg_features,
)
from touchline.functions.football import outcome_label
from touchline.operators.scaling import Scaling
from touchline.operators.splits import add_holdout_flag
from touchline.plans.game.checks import MATCH_ROUTES, OK, validate_requests
from touchline.plans.training.extracts import match_outcomes, build_team_season_dataset
from touchline.sources.schemas import STANDINGS_STATS
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse


def home_away_features() -> list[Column]:
    """Derive standings features from prefixed columns such as `home_points` and `away_gd`."""
    return standing_features(TeamRecord.prefixed("home_"), TeamRecord.prefixed("away_"))


def build_match_examples(outcomes: DataFrame) -> DataFrame:
    """Build match training examples with `match_id`, `result` and the 23 features."""
    xg = training_xg_features(col("home_xg"), col("away_xg"))
    return outcomes.select("match_id", "result", *home_away_features(), *xg)


def build_season_examples(team_seasons: DataFrame, *keys: str) -> DataFrame:
    """Build season training examples with `keys`, the 16 features, three descriptors and the two labels."""
    record = TeamRecord.of(*STANDINGS_STATS)
    position = col("position")
    return team_seasons.select(
        *keys,
        *season_model_features(record),
        *season_descriptors(record, position),
        zeroifnull("points").alias("points"),
        zeroifnull(position).alias("league_position"),
    )


def match_features_from_request() -> list[Column]:
    """Derive match features from a request's `team_stats` and `away_stats`."""
    standing = standing_features(
        TeamRecord.prefixed("team_stats."), TeamRecord.prefixed("away_stats.")
    )
    return [*standing, *serving_xg_features(col("team_stats.xg"), col("away_stats.xg"))]


def season_features_from_request() -> list[Column]:
    """Derive season features from a request's `team_stats`."""
    return season_model_features(TeamRecord.prefixed("team_stats."))


def match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 23 features and the label used to train the match model."""
    return build_match_examples(match_outcomes(Warehouse(spark, data_dir)))


def match_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match model's features for every valid match pick and prediction request."""
    tables = Warehouse(spark, data_dir)
    validated = validate_requests(
        tables["api_requests"],
        MATCH_ROUTES,
        tables["teams"],
        tables["app_users"],
        keep=["team_stats", "away_stats"],
    )
    return validated.filter(col("status") == OK).select(
        "request_id", *match_features_from_request()
    )


def season_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the features and labels used to train the season models."""
    return build_season_examples(
        build_team_season_dataset(Warehouse(spark, data_dir), "team_season_id"),
        "team_season_id",
    )


def match_stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an 80/20 train/test split of the match dataset, stratified by result, with results encoded as labels."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    labelled = match_outcomes(warehouse).withColumn(
        "label", outcome_label(col("result"))
    )
    split = materialize(add_holdout_flag(labelled, "match_id", strata=["result"]))
    warehouse.commit(
        replace={
            "match_training_set": split.filter("not is_test"),
            "match_test_set": split.filter("is_test"),
        }
    )
    return split.select("match_id", "result", "label", "is_test")


def match_feature_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write standard scaling parameters for the match features. Returns scaled values per match and feature."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    examples = materialize(build_match_examples(match_outcomes(warehouse)))
    scaler = Scaling.fit(examples, MATCH_FEATURES)
    scaler_params = {
        "feature": scaler.features,
        "feature_mean": scaler.means,
        "feature_scale": scaler.scales,
    }
    param_columns = [
        get(lit(values), "pos").alias(name) for name, values in scaler_params.items()
    ]
    feature_indices = spark.range(len(MATCH_FEATURES), numPartitions=1).selectExpr(
        "int(id) as pos"
    )
    warehouse.commit(
        replace={"match_feature_scaling": feature_indices.select(*param_columns)}
    )
    scaled = examples.select(
        "match_id", posexplode(array(*scaler.scaled())).alias("pos", "scaled_value")
    )
    return scaled.select("match_id", *param_columns, "scaled_value")
