"""Model training and lookup of trained models for scoring jobs.

One `model_dir` can hold both model types. Jobs never train a model implicitly.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from touchline.functions.features import (
    STANDING_FEATURES,
    TeamRecord,
    standing_features,
)
from touchline.functions.football import (
    OUTCOMES,
    PROBABILITIES,
    is_played,
    match_result,
)
from touchline.functions.time import moment
from touchline.models.boosting import BoostedModel, Boosting
from touchline.models.match import MatchModel
from touchline.models.season import TARGETS, SeasonModel
from touchline.models.versions import ModelFolder
from touchline.operators.metrics import classification_report, regression_metrics
from touchline.operators.ordering import add_row_number
from touchline.operators.splits import add_holdout_flag
from touchline.plans.league.standings import compute_pre_match_records
from touchline.plans.training.extracts import (
    MATCH_OUTCOMES_SCHEMA,
    TEAM_SEASONS_SCHEMA,
    match_outcomes,
    build_team_season_dataset,
)
from touchline.plans.training.features import (
    build_match_examples,
    build_season_examples,
)
from touchline.session import map_concurrently
from touchline.sources import files
from touchline.sources.csv_files import read_csv, write_csv
from touchline.sources.schemas import STANDINGS_STATS
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MATCH_PREDICTION_COLUMNS = (*PROBABILITIES, "model_outcome")
SEASON_PREDICTION_COLUMNS = ("model_points", "model_position")


def evaluate_match_model(scored: DataFrame) -> DataFrame:
    """Return the classification report of predicted outcomes against actual results."""
    return classification_report(scored, "result", "model_outcome", OUTCOMES)


def evaluate_season_model(scored: DataFrame) -> DataFrame:
    """Return one row per target with the train and test row counts and the holdout regression metrics."""
    per_target = [
        struct(
            lit(target).alias("target"),
            count_if(~col("is_test")).alias("n_train"),
            count_if("is_test").alias("n_test"),
            *regression_metrics(
                when(col("is_test"), col(label)), col(f"model_{target}")
            ),
        )
        for target, label in TARGETS.items()
    ]
    return scored.agg(array(*per_target).alias("targets")).select(inline("targets"))


def _train(
    model_type: type[BoostedModel],
    examples: DataFrame,
    model_dir: str,
    boosting: Boosting,
    evaluate: Callable[[DataFrame], Mapping[str, DataFrame]],
) -> DataFrame:
    """Fit and save a model on the training split, and publish it once the reloaded copy has scored all examples."""
    spark = examples.sparkSession
    examples = materialize(examples)
    folder = ModelFolder(spark, model_type, model_dir)
    version = folder.new_version()
    model_type.fit(examples.filter("not is_test"), boosting).save(spark, version)
    model = model_type.load(spark, version)
    model.score(examples).drop(*model.scaling.features).write.parquet(
        f"{version}/predictions"
    )
    predictions = spark.read.parquet(f"{version}/predictions")
    for name, report in evaluate(predictions).items():
        report.write.parquet(f"{version}/{name}")
        log.info("%s of the %s model: %s", name, model_type.kind, report.collect())
    folder.publish(version)
    return predictions


def _match_reports(scored: DataFrame) -> Mapping[str, DataFrame]:
    return {
        "result_counts": scored.groupBy("result").count(),
        "evaluation": evaluate_match_model(scored.filter("is_test")),
    }


def _season_reports(scored: DataFrame) -> Mapping[str, DataFrame]:
    return {"evaluation": evaluate_season_model(scored)}


def train_match_model(
    spark: SparkSession,
    training_file: str,
    model_dir: str,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train, save and evaluate the match model on a 26-column CSV file or folder. Returns all rows, scored.

    Uses a 20% holdout, stratified by result.
    """
    examples = add_holdout_flag(
        build_match_examples(read_csv(spark, training_file, MATCH_OUTCOMES_SCHEMA)),
        "match_id",
        ["result"],
    )
    return _train(MatchModel, examples, model_dir, boosting, _match_reports)


def _read_season_file(spark: SparkSession, path: str) -> DataFrame:
    if spark.read.csv(path, header=True, multiLine=True).columns[0] == "team_season_id":
        return read_csv(spark, path, f"team_season_id bigint, {TEAM_SEASONS_SCHEMA}")
    df = read_csv(spark, path, TEAM_SEASONS_SCHEMA)
    return add_row_number(df, df.columns, "team_season_id")


def train_season_model(
    spark: SparkSession,
    training_file: str,
    model_dir: str,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train, save and evaluate both season models on a 12-column CSV file or folder. Returns all rows, scored.

    Row ids are generated unless the first column is `team_season_id`. Both targets share the same 20% holdout.
    """
    examples = build_season_examples(
        _read_season_file(spark, training_file), "team_season_id", "team"
    )
    scored = _train(
        SeasonModel,
        add_holdout_flag(examples, "team_season_id"),
        model_dir,
        boosting,
        _season_reports,
    )
    return scored.select(
        "team_season_id", *TARGETS.values(), "is_test", *SEASON_PREDICTION_COLUMNS
    )


class TrainingSpec(NamedTuple):
    """A model type with the functions that build its training set and train it on the exported file."""

    model_type: type[BoostedModel]
    training_set: Callable[[Warehouse], DataFrame]
    train: Callable[[SparkSession, str, str, Boosting], DataFrame]


MATCH_SPEC = TrainingSpec(MatchModel, match_outcomes, train_match_model)
SEASON_SPEC = TrainingSpec(
    SeasonModel,
    lambda tables: build_team_season_dataset(tables, "team_season_id"),
    train_season_model,
)


def _export_and_train(
    recipe: TrainingSpec, tables: Warehouse, model_dir: str, boosting: Boosting
) -> DataFrame:
    training_file = files.make_unique_path(f"{model_dir}/training_sets")
    write_csv(recipe.training_set(tables), training_file)
    return recipe.train(tables.spark, training_file, model_dir, boosting)


def get_model_folder(
    recipe: TrainingSpec, spark: SparkSession, model_dir: str
) -> ModelFolder:
    """Return a model type's versioned folder in `model_dir`. Loading raises `ModelNotFound` if it has no version."""
    return ModelFolder(spark, recipe.model_type, model_dir)


def load_models(model_dir: str, spark: SparkSession) -> list[BoostedModel]:
    """Load the match model and the season model concurrently."""
    return map_concurrently(
        spark,
        lambda recipe: get_model_folder(recipe, spark, model_dir).model(),
        [MATCH_SPEC, SEASON_SPEC],
    )


def match_model_train(
    spark: SparkSession, data_dir: str, model_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Export the match training set and train the match model on it. Returns every match with its probabilities."""
    return _export_and_train(
        MATCH_SPEC, Warehouse(spark, data_dir), model_dir, boosting
    )


def season_model_train(
    spark: SparkSession, data_dir: str, model_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Export the season training set and train both season models on it. Returns every row with its predictions."""
    return _export_and_train(
        SEASON_SPEC, Warehouse(spark, data_dir), model_dir, boosting
    )


def build_pre_match_examples(matches: DataFrame) -> DataFrame:
    """Return played matches with their `result` and point-in-time features built only from data before kick-off."""
    stats = (*STANDINGS_STATS, "form_points")
    pivot_exprs = [
        F.max(when(col("side") == code, col(stat))).alias(f"{side}_{stat}")
        for side, code in (("home", "H"), ("away", "A"))
        for stat in stats
    ]
    played = matches.filter(is_played())
    records = compute_pre_match_records(played).groupBy("match_id").agg(*pivot_exprs)
    home, away = (
        TeamRecord.of(*[f"{side}_{stat}" for stat in STANDINGS_STATS])
        for side in ("home", "away")
    )
    return played.join(records, "match_id").select(
        "match_id",
        "match_date",
        match_result().alias("result"),
        *standing_features(home, away),
        *[col(f"{side}_form_points").cast("double") for side in ("home", "away")],
    )


def match_model_point_in_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: str = "2024-07-01",
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Backtest the match model on standings at kick-off: train on matches before `test_from` and score the rest.

    The regular model uses season stats that already include the match, so target leakage inflates its metrics.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    examples = materialize(build_pre_match_examples(warehouse["league_matches"]))
    is_test = col("match_date") >= moment(test_from)
    model = MatchModel.fit(
        examples.filter(~is_test),
        boosting,
        [*STANDING_FEATURES, "home_form_points", "away_form_points"],
    )
    scored = materialize(
        model.score(examples.filter(is_test)).select(
            "match_id", "result", *MATCH_PREDICTION_COLUMNS
        )
    )
    warehouse.commit(replace={"point_in_time_quality": evaluate_match_model(scored)})
    log.info(
        "accuracy from %s on: %.4f",
        test_from,
        warehouse["point_in_time_quality"].first().accuracy,
    )
    return scored
