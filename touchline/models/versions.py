"""Versioned model storage. Each training run creates a version, and the most recently published one is active."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.models.boosting import BoostedModel
from touchline.models.scoreline import ScorelineModel
from touchline.sources import files

Model = BoostedModel | ScorelineModel


class ModelNotFound(FileNotFoundError):
    """Raised when a model folder has no published model of the requested kind."""


class ModelFolder:
    """A folder of model versions, each holding a model, its training set `predictions` and their `evaluation`."""

    def __init__(self, spark: SparkSession, model_type: type[Model], path: str):
        self._spark = spark
        self._model_type = model_type
        self.path = files.qualify_path(spark, path)
        self._versions = files.Journal(
            spark, f"{self.path}/_{model_type.kind}_versions"
        )

    def new_version(self) -> str:
        return files.make_unique_path(self.path)

    def publish(self, version_path: str) -> None:
        self._versions.add({"version": version_path.rpartition("/")[2]})

    def has_model(self) -> bool:
        return len(self._versions) > 0

    def current_version(self) -> str:
        if not self.has_model():
            kind = self._model_type.kind
            raise ModelNotFound(
                f"{self.path} holds no {kind} model; train one with {kind}_model_train"
            )
        return f"{self.path}/{self._versions.latest()['version']}"

    def model(self) -> Model:
        return self._model_type.load(self._spark, self.current_version())

    def predictions(self) -> DataFrame:
        return self._spark.read.parquet(f"{self.current_version()}/predictions")
