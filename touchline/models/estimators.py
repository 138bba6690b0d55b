"""Spark ML gradient-boosted tree estimators with faster training on multi-partition datasets.

Spark ML processes each example as a separate object at every level of every tree. These estimators bin the examples
once and cache them in blocks, which tasks aggregate with NumPy. Thresholds, losses and the split criterion match
Spark ML, so the trees are identical apart from rounding and tie-breaking. The result is a standard Spark ML model.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from touchline.models.histograms import (
    Node,
    grow_tree,
    compute_histograms,
    route_to_nodes,
    build_routing_table,
)
from touchline.sources import files
from touchline.sources.scratch import get_scratch_dir

# Aggregating this many examples takes about as long as launching a task.
EXAMPLES_PER_TASK = 400_000
ARROW_BATCHES_PER_BLOCK = 5
TREES_PER_BLOCK_CHECKPOINT = 20

# Bin indices (features x examples), labels, and margins (the ensemble's current raw predictions).
Block = tuple[np.ndarray, np.ndarray, np.ndarray]
ResidualFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

_SUPPORTED_PARAMS = {
    "featuresCol",
    "labelCol",
    "maxIter",
    "maxDepth",
    "stepSize",
    "seed",
    "checkpointInterval",
}
_SAVED_NODE_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double,
    leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


def _labels_themselves(labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
    return labels


def _squared_loss_residuals(labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
    return 2 * (labels - margins)


def _log_loss_residuals(labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
    return 4 * labels / (1 + np.exp(2 * labels * margins))


def _binned(
    thresholds: Sequence[Sequence[float]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row of packed bin indices and labels for each Arrow batch of features and labels."""
    for batch in batches:
        values = batch.column(0).flatten().to_numpy().reshape(-1, len(thresholds))
        bins = np.array(
            [
                np.searchsorted(bin_edges, column)
                for bin_edges, column in zip(thresholds, values.T)
            ],
            np.uint8,
        )
        yield pa.record_batch(
            {"bins": [bins.tobytes()], "labels": [batch.column(1).to_numpy().tobytes()]}
        )


def _blocks(n_features: int, packed: Iterable[Row]) -> Iterator[Block]:
    packed = iter(packed)
    while chunk := list(islice(packed, ARROW_BATCHES_PER_BLOCK)):
        bins = np.hstack(
            [np.frombuffer(row.bins, np.uint8).reshape(n_features, -1) for row in chunk]
        )
        yield bins, np.hstack([np.frombuffer(row.labels) for row in chunk]), np.zeros(
            bins.shape[1]
        )


def _with_tree(
    tree_routes: np.ndarray, depth: int, steps: np.ndarray, block: Block
) -> Block:
    bins, labels, margins = block
    return bins, labels, margins + steps.take(route_to_nodes(bins, tree_routes, depth))


def _measure(
    blocks: RDD,
    residuals: ResidualFunction,
    n_bins: int,
    tree_routes: np.ndarray,
    level: int,
    nodes: list[int],
) -> np.ndarray:
    """Aggregate histograms across all blocks for the given `nodes` of one tree level."""
    node_to_group = np.full(tree_routes.shape[1], -1)
    node_to_group[nodes] = range(len(nodes))

    def compute_block_histograms(block: Block) -> np.ndarray:
        group_ids = node_to_group.take(route_to_nodes(block[0], tree_routes, level))
        selected_indices = np.flatnonzero(group_ids >= 0)
        bins, labels, margins, group_ids = (
            array.take(selected_indices, axis=-1) for array in (*block, group_ids)
        )
        return compute_histograms(
            bins, residuals(labels, margins), group_ids, len(nodes), n_bins
        )

    return blocks.map(compute_block_histograms).treeReduce(np.add)


def _fit_boosted_trees(
    blocks: RDD,
    residuals: ResidualFunction,
    n_bins: int,
    depth: int,
    weights: Sequence[float],
) -> list[list[Node]]:
    """Fit one tree per weight: the first to the labels, and each later one to the residuals of the preceding trees."""
    trees, cached_rdds = [], []
    try:
        for weight in weights:
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if trees and len(trees) % TREES_PER_BLOCK_CHECKPOINT == 0:
                blocks.checkpoint()
            tree = grow_tree(
                partial(
                    _measure, blocks, residuals if trees else _labels_themselves, n_bins
                ),
                depth,
            )
            trees.append(tree)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            steps = np.array([weight * node.mean for node in tree])
            blocks = blocks.map(
                partial(_with_tree, build_routing_table(tree), depth, steps)
            )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees


def _serialise_node(
    node_id: int, node: Node, thresholds: Sequence[Sequence[float]]
) -> tuple:
    """Serialise a node in Spark ML's format. Variance is left as NaN because scoring and importances do not use it."""
    children = (-1, -1) if node.is_leaf else (node.left, node.left + 1)
    split = (
        node.feature,
        [] if node.is_leaf else [thresholds[node.feature][node.cut]],
        -1,
    )
    return (
        node_id,
        node.mean,
        math.nan,
        [node.count, node.total, math.nan],
        int(node.count),
        node.gain,
        *children,
        split,
    )


class _FittedInBlocks:
    """Block-based training that falls back to Spark ML for single-partition datasets or unsupported parameters."""

    model_type: ClassVar[type]
    residuals: ClassVar[ResidualFunction]

    def _label(self) -> Column:
        return col(self.getLabelCol()).cast("double")

    def _fit(self, dataset: DataFrame):
        n_partitions = dataset.rdd.getNumPartitions()
        if (
            n_partitions == 1
            or not {param.name for param in self.params if self.isSet(param)}
            <= _SUPPORTED_PARAMS
        ):
            return super()._fit(dataset)
        spark = dataset.sparkSession
        scratch_dir = get_scratch_dir(spark)
        thresholds, n_examples = self._thresholds(dataset)
        blocks = (
            dataset.select(vector_to_array(self.getFeaturesCol()), self._label())
            .mapInArrow(partial(_binned, thresholds), "bins binary, labels binary")
            .repartition(min(n_partitions, math.ceil(n_examples / EXAMPLES_PER_TASK)))
            .rdd.mapPartitions(partial(_blocks, len(thresholds)))
        )
        weights = [1.0, *[self.getStepSize()] * (self.getMaxIter() - 1)]
        trees = _fit_boosted_trees(
            blocks,
            self.residuals,
            max(map(len, thresholds)) + 1,
            self.getMaxDepth(),
            weights,
        )
        with files.temporary_path(spark, scratch_dir) as folder:
            self._save(spark, folder, trees, weights, thresholds)
            return self.model_type.load(folder)

    def _thresholds(self, dataset: DataFrame) -> tuple[list[list[float]], int]:
        """Return Spark ML's candidate split thresholds for each feature, and the number of examples.

        Spark ML exposes this step only on the JVM.
        """
        jvm = dataset.sparkSession._jvm

        def get_scala_object(name: str):
            return getattr(getattr(jvm, f"org.apache.spark.{name}$"), "MODULE$")

        self._transfer_params_to_java()
        num_classes = jvm.scala.Option.empty()
        instances = get_scala_object("ml.util.DatasetUtils").extractInstances(
            self._java_obj, dataset._jdf, num_classes
        )
        strategy = get_scala_object(
            "mllib.tree.configuration.Strategy"
        ).defaultStrategy("Regression")
        metadata = get_scala_object("ml.tree.impl.DecisionTreeMetadata").buildMetadata(
            instances, strategy
        )
        splits = get_scala_object("ml.tree.impl.RandomForest").findSplits(
            instances, metadata, self.getSeed()
        )
        return [
            [split.threshold() for split in feature_splits] for feature_splits in splits
        ], metadata.numExamples()

    def _save(
        self,
        spark: SparkSession,
        folder: str,
        trees: Sequence[Sequence[Node]],
        weights: Sequence[float],
        thresholds: Sequence[Sequence[float]],
    ) -> None:
        """Write the trees in Spark ML's model persistence format."""

        def build_metadata_json(class_name: str, params: dict, **extra_metadata) -> str:
            header = {
                "class": f"org.apache.spark.ml.{class_name}",
                "timestamp": 0,
                "sparkVersion": spark.version,
            }
            return json.dumps(
                {
                    **header,
                    "uid": self.uid,
                    "paramMap": params,
                    "defaultParamMap": {},
                    **extra_metadata,
                }
            )

        class_name = f"{self.model_type.__module__.rpartition('.')[2]}.{self.model_type.__name__}"
        params = {param.name: value for param, value in self.extractParamMap().items()}
        ensemble_metadata = build_metadata_json(
            class_name, params, numFeatures=len(thresholds), numTrees=len(trees)
        )
        spark.range(0, 1, 1, 1).select(lit(ensemble_metadata)).write.text(
            f"{folder}/metadata"
        )
        tree_metadata = build_metadata_json(
            "regression.DecisionTreeRegressionModel", {}
        )
        tree_rows = [
            (tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)
        ]
        spark.createDataFrame(tree_rows, "_1 int, _2 string, _3 double").write.parquet(
            f"{folder}/treesMetadata"
        )
        node_rows = [
            (tree_id, _serialise_node(node_id, node, thresholds))
            for tree_id, tree in enumerate(trees)
            for node_id, node in enumerate(tree)
        ]
        spark.createDataFrame(node_rows, _SAVED_NODE_SCHEMA).write.parquet(
            f"{folder}/data"
        )


class BoostedClassifier(_FittedInBlocks, GBTClassifier):
    """Gradient-boosted tree classifier for binary (0/1) labels, using logistic loss."""

    model_type = GBTClassificationModel
    residuals = staticmethod(_log_loss_residuals)

    def _label(self) -> Column:
        return 2 * super()._label() - 1


class BoostedRegressor(_FittedInBlocks, GBTRegressor):
    """Gradient-boosted tree regressor using squared loss."""

    model_type = GBTRegressionModel
    residuals = staticmethod(_squared_loss_residuals)
