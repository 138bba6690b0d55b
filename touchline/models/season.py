"""Season models that predict a team's final points and league position."""

from __future__ import annotations

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.functions.features import SEASON_FEATURES
from touchline.models.boosting import BoostedModel, Boosting
from touchline.models.estimators import BoostedRegressor

# Maps each target to its label column.
TARGETS = {"points": "points", "position": "league_position"}


class SeasonModel(BoostedModel):
    """One regressor per target. Points per match is a feature, so the points model largely reproduces its input."""

    kind = "season"
    labels = tuple(TARGETS)
    estimator_type = BoostedRegressor
    ensemble_type = GBTRegressionModel

    @classmethod
    def fit(cls, train_df: DataFrame, boosting: Boosting = Boosting()) -> SeasonModel:
        """Fit the points and position regressors. Each row must have a unique `team_season_id`."""
        targets = {target: col(label) for target, label in TARGETS.items()}
        return cls._fit(train_df, "team_season_id", SEASON_FEATURES, targets, boosting)

    @staticmethod
    def _output_columns(name: str) -> dict[str, str]:
        return {"predictionCol": f"model_{name}"}

    def score(self, df: DataFrame) -> DataFrame:
        """Add `model_points` and `model_position`, neither rounded nor clipped, to a DataFrame of model features."""
        return self._transform(df).select(*df.columns, "model_points", "model_position")
