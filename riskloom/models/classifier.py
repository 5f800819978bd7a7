"""An estimator that fits MLlib's gradient-boosted tree model without caching JVM objects for every row.

MLlib's training loop caches several objects per row and runs two tasks per input partition at every tree level. Here
MLlib only selects the candidate split thresholds and stores the fitted model, while `histograms` runs the training
passes. PySpark exposes neither threshold selection nor the tree constructors, so both are called through Py4J.
"""

import json
import math
from collections.abc import Iterator, Sequence

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models.histograms import (
    BinnedTree,
    binned_blocks,
    child_positions,
    grow_trees,
    variance,
)
from riskloom.schema import FEATURES
from riskloom.session import run_concurrently

# Every task emits results on every pass, so use only as many tasks as the row count requires.
_BINNED_ROWS_PER_TASK = 500_000


class BinnedBoosting(GBTClassifier):
    """An estimator that fits the same trees as `GBTClassifier`, reading the ten features from separate columns."""

    def __init__(
        self,
        *,
        labelCol: str,
        weightCol: str,
        maxIter: int,
        maxDepth: int,
        stepSize: float,
        maxBins: int,
        seed: int,
    ):
        super().__init__(
            labelCol=labelCol,
            weightCol=weightCol,
            maxIter=maxIter,
            maxDepth=maxDepth,
            stepSize=stepSize,
            maxBins=maxBins,
            seed=seed,
        )

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, GBTClassificationModel]]:
        """Fit one model per param map. If the maps set only `maxDepth`, the rows are binned once and reused."""
        if any(param != self.maxDepth for params in paramMaps for param in params):
            return super().fitMultiple(dataset, paramMaps)
        return enumerate(
            self._fit_on_same_bins(dataset, [self.copy(params) for params in paramMaps])
        )

    def _fit(self, dataset: DataFrame) -> GBTClassificationModel:
        return self._fit_on_same_bins(dataset, [self])[0]

    def _fit_on_same_bins(
        self, dataset: DataFrame, estimators: Sequence[GBTClassifier]
    ) -> list[GBTClassificationModel]:
        spark = dataset.sparkSession
        self._transfer_params_to_java()
        if self.getMaxIter() < 1:
            raise ValueError("a model needs at least one tree")
        thresholds, row_count = self._thresholds(dataset)
        tree_weights = [1.0] + [self.getStepSize()] * (self.getMaxIter() - 1)
        columns = [
            F.col(name).cast("double")
            for name in (self.getLabelCol(), self.getWeightCol(), *FEATURES)
        ]
        blocks = binned_blocks(
            dataset.select(columns),
            thresholds,
            math.ceil(row_count / _BINNED_ROWS_PER_TASK),
        )

        def fit_model(estimator: GBTClassifier) -> GBTClassificationModel:
            trees = grow_trees(
                blocks,
                max(map(len, thresholds)) + 1,
                tree_weights,
                estimator.getMaxDepth(),
            )
            return estimator._copyValues(
                self._create_model(
                    self._assemble(spark, trees, tree_weights, thresholds)
                )
            )

        blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            return run_concurrently(spark, fit_model, estimators)
        finally:
            blocks.unpersist()

    def _thresholds(self, dataset: DataFrame) -> tuple[list[np.ndarray], int]:
        """Return MLlib's candidate split thresholds for each feature, and the row count."""
        jvm = dataset.sparkSession._jvm

        def get_ml_object(name: str) -> JavaObject:
            return getattr(getattr(jvm, f"org.apache.spark.ml.{name}$"), "MODULE$")

        # Produces the same values as the feature assembler without boxing each one.
        dense = dataset.withColumn(
            self.getFeaturesCol(), array_to_vector(F.array(*FEATURES))
        )
        instances = get_ml_object("util.DatasetUtils").extractInstances(
            self._java_obj, dense._jdf, jvm.scala.Some(2)
        )
        strategy = (
            jvm.org.apache.spark.mllib.tree.configuration.Strategy.defaultStrategy(
                "Regression"
            )
        )
        strategy.setMaxBins(self.getMaxBins())
        metadata = get_ml_object("tree.impl.DecisionTreeMetadata").buildMetadata(
            instances, strategy
        )
        splits = get_ml_object("tree.impl.RandomForest").findSplits(
            instances, metadata, self.getSeed()
        )
        # Fetch the splits as one JSON string, since thousands of Py4J calls would take longer than a small fit.
        splits_json = (
            jvm.com.google.gson.GsonBuilder()
            .serializeSpecialFloatingPointValues()
            .create()
            .toJson(splits)
        )
        thresholds = [
            np.array([split["threshold"] for split in feature])
            for feature in json.loads(splits_json)
        ]
        return thresholds, metadata.numExamples()

    def _assemble(
        self,
        spark: SparkSession,
        trees: Sequence[BinnedTree],
        weights: list[float],
        thresholds: Sequence[np.ndarray],
    ) -> JavaObject:
        """Build a JVM `GBTClassificationModel` from the trees."""
        jvm, new_array = spark._jvm, self._new_java_array
        ml, double = jvm.org.apache.spark.ml, jvm.double
        leaf_cls = ml.tree.LeafNode
        internal_cls = ml.tree.InternalNode
        split_cls = ml.tree.ContinuousSplit
        tree_cls = ml.regression.DecisionTreeRegressionModel
        calculator_cls = jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator

        def build_node(tree: BinnedTree, position: int) -> JavaObject:
            node = tree[position]
            *moments, row_count = node.sums.tolist()
            impurity = float(variance(node.sums))
            stats = calculator_cls(new_array(moments, double), int(row_count))
            if node.feature is None:
                return leaf_cls(node.value, impurity, stats)
            split = split_cls(
                node.feature, float(thresholds[node.feature][node.last_left_bin])
            )
            left, right = (
                build_node(tree, child) for child in child_positions(position)
            )
            return internal_cls(
                node.value, impurity, node.gain, left, right, split, stats
            )

        java_trees = new_array(
            [tree_cls(build_node(tree, 0), len(FEATURES)) for tree in trees], tree_cls
        )
        return ml.classification.GBTClassificationModel(
            self.uid, java_trees, new_array(weights, double), len(FEATURES), 2
        )
