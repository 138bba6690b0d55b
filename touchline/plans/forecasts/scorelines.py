"""Forecasting scores from what was known at kick-off.

A side's goals are explained by its own and its opponent's earlier goals and expected goals, for and against, by what
that side usually scores in the league, and by playing at home. Old matches fade, and a short history is filled up with
usual matches. Histories are running sums over range slices, so no team or league has to fit in one task.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    datediff,
    floor,
    greatest,
    inline,
    least,
    lit,
    nullifzero,
    struct,
    when,
)

from touchline.functions.football import PROBABILITIES
from touchline.functions.time import DUMP_TIME, moment
from touchline.models.scoreline import (
    MAX_GOALS,
    BASELINE_GOALS,
    ScorelineModel,
    poisson_deviance,
)
from touchline.models.versions import ModelFolder
from touchline.operators.joins import join_lookup
from touchline.operators.ordering import add_running_aggregates
from touchline.plans.by_season import by_season
from touchline.plans.league.matches import SIDES
from touchline.session import run_concurrently
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Tables, Warehouse

log = logging.getLogger(__name__)

TEST_FROM = "2024-07-01"

HALF_LIFE_DAYS = 365
# Every history starts with this many usual matches.
PRIOR_MATCHES = 6

_FORM_METRICS = ("goals", "conceded", "xg", "xg_conceded")
FEATURES = (
    "is_home",
    "league_goals",
    *[f"{whose}_{figure}" for whose in ("own", "opponent") for figure in _FORM_METRICS],
)

# Weights double with every half-life from 2000 on. The bound keeps those of absurd dates finite.
_MAX_DOUBLINGS = 400


def _has_result() -> Column:
    return ((col("home_score") >= 0) & (col("away_score") >= 0)).eqNullSafe(True)


def _is_unplayed() -> Column:
    return col("home_score").isNull() & col("away_score").isNull()


def _matches_with_league(tables: Tables) -> DataFrame:
    return tables["league_matches"].join(
        tables["seasons"].select("season_id", "league_id"), "season_id", "left"
    )


def _explode_sides(matches: DataFrame) -> DataFrame:
    """Two rows per match, with the `_FORM` figures of that side if the match has a result."""

    def side(own: str, other: str) -> Column:
        figures = [
            col(name)
            for name in (f"{own}_score", f"{other}_score", f"{own}_xg", f"{other}_xg")
        ]
        believable = [
            when(_has_result() & (one >= 0), least(one, lit(float(MAX_GOALS))))
            for one in figures
        ]
        return struct(
            lit(float(own == "home")).alias("is_home"),
            col(f"{own}_team_id").alias("own_id"),
            col(f"{other}_team_id").alias("opponent_id"),
            *[figure.alias(name) for name, figure in zip(_FORM_METRICS, believable)],
        )

    sides = matches.select(
        "match_id",
        "match_date",
        "league_id",
        inline(array(side(*SIDES), side(*SIDES[::-1]))),
    )
    return sides.withColumn("league_side", struct("league_id", "is_home"))


def _log_decayed_means(
    sides: DataFrame, key: str, figures: Mapping[str, str]
) -> DataFrame:
    """For each `key` and `match_date`, the logarithm of each figure's faded mean over strictly earlier matches."""
    doublings = datediff("match_date", lit("2000-01-01")) / HALF_LIFE_DAYS
    weight = F.pow(
        2.0, least(greatest(doublings, lit(-_MAX_DOUBLINGS)), lit(_MAX_DOUBLINGS))
    )
    folds = {
        f"{fold.__name__}_{name}": fold(figure)
        for name, figure in figures.items()
        for fold in (F.sum, F.count)
    }
    moments = materialize(
        sides.groupBy(key, "match_date").agg(
            *[fold.alias(name) for name, fold in folds.items()]
        )
    )
    earlier = add_running_aggregates(
        moments,
        [key],
        ["match_date"],
        sums={name: col(name) * weight for name in folds},
    )

    def mean(name: str) -> Column:
        total = col(f"sum_{name}") / weight
        count = col(f"count_{name}") / weight
        return (total + PRIOR_MATCHES * BASELINE_GOALS) / (count + PRIOR_MATCHES)

    return earlier.select(
        key, "match_date", *[F.log(mean(name)).alias(name) for name in figures]
    )


def build_side_examples(matches: DataFrame) -> DataFrame:
    """Both sides of all `matches`, which have a `league_id`, with the `FEATURES` and, after a result, the `goals`."""
    sides = materialize(_explode_sides(matches))
    of_teams, of_leagues = run_concurrently(
        matches.sparkSession,
        lambda: _log_decayed_means(
            sides, "own_id", {f"own_{figure}": figure for figure in _FORM_METRICS}
        ),
        lambda: _log_decayed_means(sides, "league_side", {"league_goals": "goals"}),
    )
    of_opponents = of_teams.toDF(
        *[name.replace("own_", "opponent_") for name in of_teams.columns]
    )
    for history in (of_teams, of_opponents, of_leagues):
        sides = sides.join(history, history.columns[:2])
    return materialize(sides.select("match_id", "match_date", "goals", *FEATURES))


def predict_scorelines(examples: DataFrame, model: ScorelineModel) -> DataFrame:
    """Each match's mean goals for both sides, and the likeliest score, which is these rounded down."""
    rates = [
        F.max(when(col("is_home") == float(side == "home"), model.rate()))
        for side in SIDES
    ]
    return examples.groupBy("match_id").agg(
        *[rate.alias(f"{side}_rate") for side, rate in zip(SIDES, rates)],
        *[
            floor(rate).cast("int").alias(f"score_{side}")
            for side, rate in zip(SIDES, rates)
        ],
    )


def _with_league_means(matches: DataFrame, training: DataFrame) -> DataFrame:
    """Add `base_home` and `base_away`: the side's mean goals in the league, or where that is missing or 0 in all."""
    means = {
        f"base_{side}": avg(f"{side}_score").alias(f"base_{side}") for side in SIDES
    }
    overall = training.agg(*means.values()).first()
    based = join_lookup(
        matches,
        training.groupBy("league_id").agg(*means.values()),
        ["league_id"],
        spread_by="match_id",
    )
    return based.withColumns(
        {name: coalesce(nullifzero(name), lit(overall[name])) for name in means}
    )


def evaluate_scorelines(predictions: DataFrame) -> DataFrame:
    """The number of test matches, and the mean deviance per side of the model's rates and of the league means."""

    def deviance(column: str) -> Column:
        return avg(
            sum(
                poisson_deviance(col(f"{side}_score"), col(column.format(side)))
                for side in SIDES
            )
            / 2
        )

    return predictions.filter("is_test").agg(
        F.count("*").alias("n_test"),
        deviance("{}_rate").alias("model"),
        deviance("base_{}").alias("league_means"),
    )


def _store_scores(warehouse: Warehouse, scores: DataFrame, now: str) -> None:
    """Put the `scores` of matches into their `forecast`, beside any stored chances."""
    chances = [f"forecast.{name}" for name in PROBABILITIES]
    fresh = struct(
        moment(now).alias("predicted_at"), "score_home", "score_away", *chances
    )
    matches = warehouse["league_matches"]
    merged = matches.join(
        scores.select("match_id", "score_home", "score_away"), "match_id", "left"
    )
    merged = merged.withColumn(
        "forecast",
        when(col("score_home").isNotNull(), fresh).otherwise(col("forecast")),
    )
    warehouse.commit(
        replace=by_season(
            warehouse,
            {"league_matches": merged.select(*matches.columns)},
            arrange=False,
        )
    )


def scoreline_model_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    test_from: str = TEST_FROM,
    now: str = DUMP_TIME,
) -> DataFrame:
    """Fit the model of goals on the results before `test_from`, and store the likeliest score of each unplayed match.

    Returns the saved model's rates, beside the league means, for the later results and the unplayed matches. The model,
    these predictions and their `evaluation` go to `model_dir`, by default `models` in the output folder.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    folder = ModelFolder(
        spark, ScorelineModel, model_dir or f"{warehouse.output_dir}/models"
    )
    matches = _matches_with_league(warehouse)
    is_early = col("match_date") < moment(test_from)
    version = folder.new_version()
    examples = build_side_examples(matches)
    ScorelineModel.fit(examples.filter(is_early).dropna(subset="goals"), FEATURES).save(
        spark, version
    )

    scored = predict_scorelines(examples, ScorelineModel.load(spark, version))
    wanted = matches.filter(_is_unplayed() | _has_result() & ~is_early).withColumn(
        "is_test", _has_result()
    )
    shown = ["match_id", "is_test", *scored.columns[1:], "base_home", "base_away"]
    predictions = _with_league_means(
        wanted, matches.filter(_has_result() & is_early)
    ).join(scored, "match_id")
    predictions.select(*shown, "home_score", "away_score").write.parquet(
        f"{version}/predictions"
    )
    predictions = spark.read.parquet(f"{version}/predictions")
    evaluate_scorelines(predictions).write.parquet(f"{version}/evaluation")
    log.info(
        "test deviance of the scoreline model: %s",
        spark.read.parquet(f"{version}/evaluation").first(),
    )
    folder.publish(version)
    _store_scores(warehouse, predictions.filter("not is_test"), now)
    return predictions.select(*shown)


def scoreline_model_report(spark: SparkSession, model_dir: str) -> DataFrame:
    """Report the mean Poisson deviance of the saved model and of the league means on the test matches."""
    return evaluate_scorelines(
        ModelFolder(spark, ScorelineModel, model_dir).predictions()
    )


def scoreline_refresh(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    now: str = DUMP_TIME,
) -> DataFrame:
    """Store the likeliest score of each unplayed match by the saved model and the latest results. Returns these."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    model = ModelFolder(spark, ScorelineModel, model_dir).model()
    matches = _matches_with_league(warehouse)
    unplayed = build_side_examples(matches).join(
        matches.filter(_is_unplayed()), "match_id", "left_semi"
    )
    scores = materialize(predict_scorelines(unplayed, model))
    _store_scores(warehouse, scores, now)
    return scores
