"""Poisson regression for the number of goals a team scores in a match."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar, Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
)

from touchline.sources import files
from touchline.sources.scratch import materialize

# Default goal rate per team when no data is available, and the bounds for predicted rates.
BASELINE_GOALS = 1.35
MIN_RATE, MAX_GOALS = 0.01, 15

# A small L2 penalty keeps the fit well defined when features are constant or identical.
_RIDGE = 1e-3


def poisson_deviance(goals: Column, rate: Column) -> Column:
    """Return the Poisson deviance between the observed `goals` and the predicted `rate`."""
    return 2 * (
        when(goals > 0, goals * log(try_divide(goals, rate))).otherwise(0)
        - goals
        + rate
    )


@dataclass(frozen=True)
class ScorelineModel:
    """A log-linear model of a team's goals: log(mean goals) = `intercept` + dot(features, `weights`)."""

    kind: ClassVar[str] = "scoreline"

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> Self:
        """Fit the model to the `goals` label. Values above `MAX_GOALS` are treated as data errors and capped.

        Returns an intercept-only model if the training set is empty or the label is constant.
        """
        label = least("goals", lit(MAX_GOALS)).cast("double").alias("label")
        prepared_df = materialize(
            train_df.select(array_to_vector(array(*features)).alias("features"), label)
        )
        min_label, max_label = prepared_df.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return cls(
                math.log(
                    BASELINE_GOALS if max_label is None else max(max_label, MIN_RATE)
                ),
                {},
            )
        glm = GeneralizedLinearRegression(
            family="poisson", regParam=_RIDGE, tol=1e-4
        ).fit(prepared_df)
        return cls(
            glm.intercept, dict(zip(features, glm.coefficients.toArray().tolist()))
        )

    def rate(self) -> Column:
        """Return the mean goals predicted from the feature columns, clipped to [`MIN_RATE`, `MAX_GOALS`]."""
        log_rate = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return least(greatest(exp(log_rate), lit(MIN_RATE)), lit(float(MAX_GOALS)))

    def save(self, spark: SparkSession, folder: str) -> None:
        files.Journal(spark, f"{folder}/description").add(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(**files.Journal(spark, f"{folder}/description").latest())
