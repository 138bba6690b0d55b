"""Shared base for the match and season models: hyperparameters, scaling, concurrent training and persistence."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import lru_cache
from typing import ClassVar, Self

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from touchline.operators.scaling import Scaling
from touchline.operators.splits import SEED
from touchline.session import map_concurrently, shuffle_partitions
from touchline.sources import files
from touchline.sources.scratch import materialize

# Each level of each tree runs as a Spark job, so partitions must be large to amortise the scheduling overhead.
EXAMPLES_PER_PARTITION = 50_000
TREES_PER_CHECKPOINT = 4
MODELS_KEPT_LOADED = 4


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters, applied to each ensemble."""

    trees: int = 200
    depth: int = 6
    learning_rate: float = 0.1
    seed: int = SEED


@dataclass(frozen=True)
class BoostedModel:
    """A set of boosted ensembles trained on the same standardised features. Subclasses define the targets."""

    kind: ClassVar[str]
    labels: ClassVar[Sequence[str]]
    estimator_type: ClassVar[type]
    ensemble_type: ClassVar[type]

    scaling: Scaling
    ensembles: Mapping[str, object]
    boosting: Boosting

    @classmethod
    def _fit(
        cls,
        train_df: DataFrame,
        key: str,
        features: Sequence[str],
        targets: Mapping[str, Column],
        boosting: Boosting,
    ) -> Self:
        """Fit one ensemble per target concurrently, each on the rows where its target is not null."""
        n_examples = train_df.count()
        if not n_examples:
            raise ValueError(f"there are no examples to train the {cls.kind} model on")
        # Partition and sort independently of the input file layout so that the scaling and trees are reproducible.
        n_partitions = _choose_partition_count(train_df.sparkSession, n_examples)
        train_df = materialize(
            train_df.repartition(n_partitions, key).sortWithinPartitions(key)
        )
        scaling = Scaling.fit(train_df, features)
        label_cols = [
            target.cast("double").alias(f"_{name}") for name, target in targets.items()
        ]
        prepared_df = materialize(
            train_df.select(_feature_vector(scaling).alias("_features"), *label_cols)
        )

        def fit_ensemble(name: str):
            estimator = cls.estimator_type(
                featuresCol="_features",
                labelCol=f"_{name}",
                maxIter=boosting.trees,
                maxDepth=boosting.depth,
                stepSize=boosting.learning_rate,
                seed=boosting.seed,
                checkpointInterval=TREES_PER_CHECKPOINT,
            )
            return estimator.fit(prepared_df.dropna(subset=f"_{name}"))

        return cls(
            scaling,
            dict(
                zip(
                    targets,
                    map_concurrently(train_df.sparkSession, fit_ensemble, targets),
                )
            ),
            boosting,
        )

    @staticmethod
    def _output_columns(name: str) -> dict[str, str]:
        """Return an ensemble's output column names, keyed by Spark ML parameter."""
        raise NotImplementedError

    def _transform(self, rows: DataFrame) -> DataFrame:
        """Apply all ensembles. Feature columns missing from `rows` default to 0."""
        missing_cols = {
            feature: lit(0.0)
            for feature in set(self.scaling.features) - set(rows.columns)
        }
        scored_df = (
            rows.withColumns(missing_cols) if missing_cols else rows
        ).withColumn("_features", _feature_vector(self.scaling))
        for name, ensemble in self.ensembles.items():
            param_map = {
                ensemble.getParam(param): column
                for param, column in self._output_columns(name).items()
            }
            scored_df = ensemble.transform(scored_df, param_map)
        return scored_df

    def importances(self, *names: str) -> dict[str, float]:
        """Return normalised, gain-based feature importances across the named ensembles (all by default)."""
        gains = sum(
            self.ensembles[name].featureImportances.toArray()
            for name in names or self.ensembles
        )
        return dict(zip(self.scaling.features, (gains / (gains.sum() or 1)).tolist()))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the ensembles, scaling parameters, feature order and label order to a new folder."""
        map_concurrently(
            spark,
            lambda name: self.ensembles[name].save(f"{folder}/{name}"),
            self.ensembles,
        )
        files.Journal(spark, f"{folder}/description").add(
            {
                "labels": self.labels,
                "ensembles": list(self.ensembles),
                "scaling": asdict(self.scaling),
                "boosting": asdict(self.boosting),
            }
        )

    @classmethod
    @lru_cache(maxsize=MODELS_KEPT_LOADED)
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by `save`. Saved models are immutable, so the result is cached per session."""
        metadata = files.Journal(spark, f"{folder}/description").latest()
        ensembles = map_concurrently(
            spark,
            lambda name: cls.ensemble_type.load(f"{folder}/{name}"),
            metadata["ensembles"],
        )
        return cls(
            Scaling(**metadata["scaling"]),
            dict(zip(metadata["ensembles"], ensembles)),
            Boosting(**metadata["boosting"]),
        )


def _choose_partition_count(spark: SparkSession, n_examples: int) -> int:
    """Cap the partition count at one wave of tasks, since extra tasks only add overhead across thousands of stages."""
    cores = spark.sparkContext.defaultParallelism
    return min(
        math.ceil(n_examples / EXAMPLES_PER_PARTITION), shuffle_partitions(spark), cores
    )


def _feature_vector(scaling: Scaling) -> Column:
    return array_to_vector(array(*scaling.scaled()))
