"""Evaluation reports for the models and stored forecasts. Models are evaluated on their held-out test sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    struct,
)

from touchline.functions.football import (
    AWAY_WIN,
    DRAW,
    HOME_WIN,
    OUTCOMES,
    PROBABILITIES,
    is_played,
    most_likely_outcome,
    match_result,
)
from touchline.operators.joins import union_all
from touchline.operators.metrics import classification_report
from touchline.operators.ordering import page
from touchline.plans.forecasts.training import (
    MATCH_SPEC,
    SEASON_SPEC,
    load_models,
    evaluate_match_model,
    evaluate_season_model,
    get_model_folder,
)
from touchline.sources.warehouse import Warehouse

FEATURES_SHOWN = {"match": 15, "points": 10, "position": 10}
EXTREMES_SHOWN = 5


def match_model_report(spark: SparkSession, model_dir: str) -> DataFrame:
    """Report the match model's confusion matrix, precision, recall, F1 and accuracy on the test set."""
    return evaluate_match_model(
        get_model_folder(MATCH_SPEC, spark, model_dir).predictions().filter("is_test")
    )


def season_model_report(spark: SparkSession, model_dir: str) -> DataFrame:
    """Report the test-set errors of the points and position models."""
    return evaluate_season_model(
        get_model_folder(SEASON_SPEC, spark, model_dir).predictions()
    )


def season_best_worst(spark: SparkSession, model_dir: str) -> DataFrame:
    """Return the five test-set teams with the smallest absolute position error, and the five with the largest."""
    test_predictions = (
        get_model_folder(SEASON_SPEC, spark, model_dir)
        .predictions()
        .filter("is_test")
        .select(
            "team_season_id",
            col("team").alias("team_name"),
            "points",
            F.round("model_points", 1).alias("model_points"),
            F.abs(col("points") - col("model_points")).alias("points_diff"),
            "league_position",
            F.round("model_position", 1).alias("model_position"),
            F.abs(col("league_position") - col("model_position")).alias(
                "position_diff"
            ),
        )
    )
    return union_all(
        page(
            test_predictions,
            [direction("position_diff"), "team_season_id"],
            0,
            EXTREMES_SHOWN,
            "place",
        ).select(
            lit(list_name).alias("list_name"),
            col("place").cast("int"),
            *test_predictions.columns,
        )
        for list_name, direction in (("best", asc), ("worst", desc))
    )


def model_feature_importance(spark: SparkSession, model_dir: str) -> DataFrame:
    """Return the top features of the match, points and position models, ranked by share of total split gain."""
    match_model, season_model = load_models(model_dir, spark)
    importances = {
        "match": match_model.importances(),
        **{target: season_model.importances(target) for target in season_model.labels},
    }
    top_features = [
        struct(lit(model), lit(rank), lit(feature), lit(importances[model][feature]))
        for model, top_n in FEATURES_SHOWN.items()
        for rank, feature in enumerate(
            sorted(
                importances[model], key=lambda name: (-importances[model][name], name)
            )[:top_n],
            1,
        )
    ]
    return (
        spark.range(1)
        .select(inline(array(*top_features)))
        .toDF("model", "feature_rank", "feature", "importance")
    )


def forecasts_with_results(matches: DataFrame) -> DataFrame:
    """Return played matches that have all three forecast probabilities, with their `result` and `predicted` outcome."""
    return (
        matches.filter(is_played())
        .select("season_id", "home_score", "away_score", "forecast.*")
        .dropna(subset=PROBABILITIES)
        .withColumns({"result": match_result(), "predicted": most_likely_outcome()})
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome accuracy, exact-score count and Brier score of the stored forecasts per season."""
    result = col("result")
    is_correct = col("predicted") == result
    errors = [
        col(prob_col).cast("double") - (result == outcome).cast("double")
        for prob_col, outcome in zip(PROBABILITIES, (HOME_WIN, DRAW, AWAY_WIN))
    ]
    return (
        forecasts_with_results(Warehouse(spark, data_dir)["league_matches"])
        .groupBy("season_id")
        .agg(
            count("*").alias("n_matches"),
            count_if(is_correct).alias("n_hits"),
            count_if(expr("score_home = home_score and score_away = away_score")).alias(
                "n_exact_scores"
            ),
            avg(is_correct.cast("int")).alias("hit_rate"),
            avg(sum(error * error for error in errors)).alias("brier"),
        )
    )


def forecast_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the confusion matrix, precision, recall, F1 and accuracy of the stored forecasts."""
    return classification_report(
        forecasts_with_results(Warehouse(spark, data_dir)["league_matches"]),
        "result",
        "predicted",
        OUTCOMES,
    )
