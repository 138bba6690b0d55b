"""Match outcome model that predicts home win, draw and away win probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from touchline.functions.features import MATCH_FEATURES
from touchline.functions.football import (
    AWAY_WIN,
    HOME_WIN,
    OUTCOMES,
    most_likely_outcome,
)
from touchline.models.boosting import BoostedModel, Boosting
from touchline.models.estimators import BoostedClassifier


class MatchModel(BoostedModel):
    """A three-class model built from two classifiers, since Spark's boosted trees support only binary labels.

    The first predicts P(home win) and the second P(away win | no home win). The combined probabilities sum to 1 by
    construction, at about half the cost of one-vs-rest.
    """

    kind = "match"
    labels = OUTCOMES
    estimator_type = BoostedClassifier
    ensemble_type = GBTClassificationModel

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        boosting: Boosting = Boosting(),
        features: Sequence[str] = MATCH_FEATURES,
    ) -> MatchModel:
        """Fit the model to the `result` label. Each row must have a unique `match_id`."""
        result = col("result")
        away_win = result == AWAY_WIN
        # The second classifier needs training rows even if every match is a home win.
        if not train_df.filter(result != HOME_WIN).isEmpty():
            away_win = when(result != HOME_WIN, away_win)
        targets = {"home_win": result == HOME_WIN, "away_win": away_win}
        return cls._fit(train_df, "match_id", features, targets, boosting)

    @staticmethod
    def _output_columns(name: str) -> dict[str, str]:
        return {
            "predictionCol": "",
            "rawPredictionCol": f"_margin_{name}",
            "probabilityCol": f"_p_{name}",
        }

    def score(self, df: DataFrame) -> DataFrame:
        """Add `p_home`, `p_draw`, `p_away` and `model_outcome` to a DataFrame of model features."""
        p_home, p_away_given_not_home = (
            vector_to_array(col(f"_p_{name}"))[1] for name in ("home_win", "away_win")
        )
        probabilities = {
            "p_home": p_home,
            "p_draw": (1 - p_home) * (1 - p_away_given_not_home),
            "p_away": (1 - p_home) * p_away_given_not_home,
        }
        scored_df = self._transform(df).select(
            *df.columns, *[prob.alias(name) for name, prob in probabilities.items()]
        )
        return scored_df.withColumn("model_outcome", most_likely_outcome())
