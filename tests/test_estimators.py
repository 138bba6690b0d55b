"""Check that blockwise training produces the same models as Spark ML's built-in fit."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql.functions import array, col, expr, greatest, lit, rand, randn

from touchline.models import estimators
from touchline.models.match import MatchModel
from touchline.models.season import SeasonModel
from touchline.sources.scratch import materialize

ESTIMATOR_PARAMS = {"maxIter": 4, "maxDepth": 3, "stepSize": 0.1, "seed": 42}


def make_training_df(spark, n_examples, label_expr, seed=0):
    """Generate labeled rows with five features: two continuous, one constant, one low-cardinality and one sparse."""
    sparse_feature = greatest(randn(seed + 20), lit(1)) - 1
    features = [randn(seed), rand(seed + 10), lit(0.0), col("id") % 5, sparse_feature]
    raw_df = spark.range(0, n_examples, 1, 7).select(
        array(*features).alias("x"), randn(seed + 30).alias("noise")
    )
    return materialize(
        raw_df.select(
            array_to_vector("x").alias("features"),
            expr(f"double({label_expr}) as label"),
        )
    )


def fit_in_blocks(monkeypatch, model_type, train_df, **param_overrides):
    with monkeypatch.context() as patcher:
        patcher.setattr(
            JavaEstimator,
            "_fit_java",
            lambda *_: pytest.fail("fitted example by example"),
        )
        return model_type.estimator_type(**{**ESTIMATOR_PARAMS, **param_overrides}).fit(
            train_df
        )


def collect_predictions(model, df, column):
    return np.array(
        [prediction for (prediction,) in model.transform(df).select(column).collect()]
    )


@pytest.mark.parametrize(
    ("model_type", "spark_ml", "label", "answer"),
    [
        (
            MatchModel,
            GBTClassifier,
            "x[0] * x[1] + x[3] / 4 + x[4] + noise > 0.8",
            "probability",
        ),
        (
            SeasonModel,
            GBTRegressor,
            "50 + 9 * x[0] * x[1] + x[3] + 5 * x[4] + noise",
            "prediction",
        ),
    ],
    ids=["match", "season"],
)
def test_blockwise_fit_matches_spark_ml_on_large_dataset(
    spark, monkeypatch, tmp_path, model_type, spark_ml, label, answer
):
    monkeypatch.setattr(estimators, "EXAMPLES_PER_TASK", 1_000)
    monkeypatch.setattr(estimators, "TREES_PER_BLOCK_CHECKPOINT", 2)
    train_df = make_training_df(spark, 30_000, label)
    test_df = make_training_df(spark, 2_000, label, seed=100)
    expected = spark_ml(**ESTIMATOR_PARAMS).fit(train_df)
    fit_in_blocks(monkeypatch, model_type, train_df).save(str(tmp_path / "model"))
    model = model_type.ensemble_type.load(str(tmp_path / "model"))
    assert (model.treeWeights, model.totalNumNodes) == (
        expected.treeWeights,
        expected.totalNumNodes,
    )
    assert collect_predictions(model, test_df, answer) == pytest.approx(
        collect_predictions(expected, test_df, answer), abs=1e-9
    )
    assert model.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray(), abs=1e-9
    )


def test_constant_labels_produce_trees_without_splits(spark, monkeypatch):
    train_df = make_training_df(spark, 5, "0.1")
    model = fit_in_blocks(monkeypatch, SeasonModel, train_df, maxIter=2)
    assert model.totalNumNodes == 2
    assert collect_predictions(model, train_df, "prediction") == pytest.approx(
        [0.1] * 5
    )
