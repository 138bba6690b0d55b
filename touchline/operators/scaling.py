"""Standard scaling using the population standard deviation. Spark ML's scaler uses the sample standard deviation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, posexplode, stddev_pop, when


@dataclass(frozen=True)
class Scaling:
    """The mean and scale of each feature, in feature order."""

    features: list[str]
    means: list[float]
    scales: list[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaling:
        """Compute all means and scales in one pass. A constant feature gets scale 1, so it scales to exactly 0."""
        has_variance = F.min("col") < F.max("col")
        mean = when(has_variance, avg("col")).otherwise(F.min("col"))
        scale = when(has_variance, stddev_pop("col")).otherwise(1.0)
        stats_df = (
            df.select(posexplode(array(*features))).groupBy("pos").agg(mean, scale)
        )
        means = [0.0] * len(features)
        scales = [1.0] * len(features)
        for index, *stats in stats_df.collect():
            means[index], scales[index] = stats
        return cls(list(features), means, scales)

    def scaled(self) -> list[Column]:
        """Return a standardised column expression for each feature."""
        return [
            (col(name) - mean) / scale
            for name, mean, scale in zip(self.features, self.means, self.scales)
        ]
