"""Train the fraud model as an MLlib pipeline with gradient-boosted trees.

The fitted pipeline is exported as a `FraudModel`, so new and old versions are stored and served in
the same way.
"""

import math
from collections import ChainMap, defaultdict
from collections.abc import Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.balances import FeatureStep
from riskloom.functions.measures import is_fraud
from riskloom.functions.values import all_finite, sum_counts, sql_double
from riskloom.models.classifier import BinnedBoosting
from riskloom.models.trees import FraudModel, Split, Tree
from riskloom.operators.cleaning import filter_labelled_rows
from riskloom.operators.features import (
    BalanceFeatures,
    feature_assembler,
    with_model_inputs,
)
from riskloom.schema import FEATURES, RAW_FEATURES
from riskloom.session import run_concurrently
from riskloom.workspace import materialize, new_folder

# Transaction columns required for training.
EXAMPLE_COLUMNS = (*RAW_FEATURES, "isFraud")

# Binning scans the rows several times, so partitions should be neither tiny nor too large to cache.
_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 1_000_000
_MAX_SMALL_TASKS = 256
_MAX_CONCURRENT_FITS = 12
# Training caches each row twice, as raw values and as bins, using about 80 bytes in total.
_CACHED_ROWS_PER_CORE = 6_000_000

# MLlib requires finite features, so values are clipped to this magnitude and missing ones are imputed as its negative.
_MAX_FEATURE_VALUE = 1e300


@dataclass(frozen=True)
class BoostingConfig:
    """Training configuration for gradient-boosted trees.

    `balance_classes` gives fraud and non-fraud rows the same total weight. `learn_missing` includes
    rows with missing or infinite features in training, which lets a split isolate missing values.
    """

    trees: int = 10
    max_depth: int = 3
    learning_rate: float = 0.3
    max_bins: int = 256
    seed: int = 42
    balance_classes: bool = False
    learn_missing: bool = False
    feature_step: FeatureStep = FeatureStep()


@dataclass(frozen=True)
class FitResult:
    """A fitted model and its training metadata.

    `offered_rows` counts input rows, and `left_out_rows` counts those excluded for a missing or infinite feature.
    """

    model: FraudModel
    pipeline: PipelineModel
    settings: BoostingConfig
    offered_rows: int
    left_out_rows: int
    fraud_weight: float

    def params(self) -> dict[str, object]:
        """Return the parameters to log for this training run."""
        row_counts = {
            "offered_rows": self.offered_rows,
            "left_out_rows": self.left_out_rows,
        }
        return asdict(self.settings) | row_counts | {"fraud_weight": self.fraud_weight}


def prepare_examples(history: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialize the labelled rows as training examples with raw features, the label and `extra_cols`.

    Rows are deduplicated, with the occurrence count in `copies`. The result can be reused across fits.
    """
    deduplicated = (
        filter_labelled_rows(history)
        .groupBy(*EXAMPLE_COLUMNS, *extra_cols)
        .agg(F.count("*").alias("copies"))
    )
    return materialize(deduplicated, "examples")


def fit_boosted_trees(
    history: DataFrame, config: BoostingConfig = BoostingConfig()
) -> FitResult:
    """Train the model to predict `isFraud` from labelled transactions."""
    return fit_examples(prepare_examples(history), config)


def _build_sentinel_imputer() -> SQLTransformer:
    limit = sql_double(_MAX_FEATURE_VALUE)
    imputed = [
        f"least(greatest(nanvl(double({name}), NULL), -{limit}), {limit}) AS {name}"
        for name in FEATURES
    ]
    return SQLTransformer(
        statement=f"SELECT * EXCEPT ({', '.join(FEATURES)}), {', '.join(imputed)} FROM __THIS__"
    )


def fit_examples(
    examples: DataFrame, config: BoostingConfig = BoostingConfig()
) -> FitResult:
    """Fit the model on the output of `prepare_examples`, or a subset of it."""
    return _fit_depths(examples, config, [config.max_depth])[0]


def _fit_depths(
    examples: DataFrame, config: BoostingConfig, depths: Sequence[int]
) -> list[FitResult]:
    """Fit one model per depth, counting, repartitioning and binning the rows only once."""
    spark = examples.sparkSession
    is_usable = F.lit(True) if config.learn_missing else all_finite(FEATURES)
    flagged = with_model_inputs(examples, config.feature_step).withColumn(
        "usable", is_usable
    )
    counts = flagged.agg(
        sum_counts("copies").alias("offered"),
        sum_counts("copies", where=is_fraud()).alias("frauds"),
        sum_counts("copies", where=~F.col("usable")).alias("left_out"),
        F.count_if("usable").alias("distinct_usable"),
    ).first()
    if not counts.distinct_usable:
        raise ValueError(
            f"none of the {counts.offered} labelled rows has ten finite features to fit on"
        )
    non_frauds = counts.offered - counts.frauds
    fraud_weight = (
        non_frauds / counts.frauds
        if config.balance_classes and counts.frauds and non_frauds
        else 1.0
    )

    weight = F.col("copies") * F.when(is_fraud(), fraud_weight).otherwise(1.0)
    training_data = flagged.filter("usable").select(
        *EXAMPLE_COLUMNS, weight.alias("weight")
    )
    classifier = BinnedBoosting(
        labelCol="isFraud",
        weightCol="weight",
        maxIter=config.trees,
        maxDepth=config.max_depth,
        stepSize=config.learning_rate,
        maxBins=config.max_bins,
        seed=config.seed,
    )
    imputer_stages = [_build_sentinel_imputer()] if config.learn_missing else []
    stages = [
        BalanceFeatures(config.feature_step),
        *imputer_stages,
        feature_assembler(),
    ]
    param_grid = [{classifier.maxDepth: depth} for depth in depths]
    with _cache_with_deterministic_layout(
        training_data, counts.distinct_usable
    ) as cached:
        gbt_models = classifier.fit(PipelineModel(stages).transform(cached), param_grid)
    pipelines = [PipelineModel([*stages, gbt_model]) for gbt_model in gbt_models]
    models = run_concurrently(
        spark, lambda pipeline: export_model(spark, pipeline), pipelines
    )
    return [
        FitResult(
            model,
            pipeline,
            replace(config, max_depth=depth),
            counts.offered,
            counts.left_out,
            fraud_weight,
        )
        for model, pipeline, depth in zip(models, pipelines, depths, strict=True)
    ]


def fit_variants(
    examples: DataFrame, variants: Mapping[Hashable, tuple[Column, BoostingConfig]]
) -> dict[Hashable, FitResult]:
    """Fit one model per variant, given as a filter condition on the examples and a training config.

    Variants that use the same filter object and differ only in depth share their binned rows.
    A small fit leaves most cores idle, so fits run concurrently, limited by cache capacity.
    """
    spark = examples.sparkSession
    cache_slots = (
        spark.sparkContext.defaultParallelism
        * _CACHED_ROWS_PER_CORE
        // max(examples.count(), 1)
    )
    groups = defaultdict(list)
    for key, (condition, config) in variants.items():
        groups[id(condition), replace(config, max_depth=0)].append(key)

    def fit_group(keys: list[Hashable]) -> dict[Hashable, FitResult]:
        condition, config = variants[keys[0]]
        depths = [variants[key][1].max_depth for key in keys]
        return dict(
            zip(
                keys,
                _fit_depths(examples.filter(condition), config, depths),
                strict=True,
            )
        )

    results = ChainMap(
        *run_concurrently(
            spark,
            fit_group,
            groups.values(),
            threads=max(1, min(cache_slots, _MAX_CONCURRENT_FITS)),
        )
    )
    return {key: results[key] for key in variants}


@contextmanager
def _cache_with_deterministic_layout(
    rows: DataFrame, count: int
) -> Iterator[DataFrame]:
    """Cache the rows, partitioned and sorted deterministically by value.

    MLlib samples by row position, so a fixed layout makes training reproducible across clusters.
    """
    min_partitions = min(math.ceil(count / _MIN_ROWS_PER_TASK), _MAX_SMALL_TASKS)
    num_partitions = max(min_partitions, math.ceil(count / _MAX_ROWS_PER_TASK))
    cached = (
        rows.repartition(num_partitions, *rows.columns)
        .sortWithinPartitions(F.xxhash64(*rows.columns))
        .persist()
    )
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def export_model(spark: SparkSession, pipeline: PipelineModel) -> FraudModel:
    """Export the pipeline as a plain-data `FraudModel` that gives identical scores for complete rows.

    If the pipeline imputes missing values, they take the left branch, as in training. Otherwise MLlib saw no
    missing values, and each split sends them to the child with more distinct training rows.
    """
    feature_stage, *imputer_stages, _, classifier = pipeline.stages
    # PySpark has no accessor for tree nodes, but saves them as a small Parquet table.
    model_path = new_folder(spark, "classifier")
    classifier.save(model_path)
    nodes = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{model_path}/data").collect()
    }

    def export_node(tree_id: int, node: Row, scale: float) -> Tree:
        if node.leftChild < 0:
            return scale * node.prediction
        left = nodes[tree_id, node.leftChild]
        right = nodes[tree_id, node.rightChild]
        return Split(
            feature=FEATURES[node.split.featureIndex],
            # MLlib branches left on value <= threshold, while `Split` uses value < threshold.
            threshold=math.nextafter(node.split.leftCategoriesOrThreshold[0], math.inf),
            missing_left=bool(imputer_stages) or left.rawCount >= right.rawCount,
            left=export_node(tree_id, left, scale),
            right=export_node(tree_id, right, scale),
        )

    # MLlib's margin is half the log-odds.
    trees = [
        export_node(tree_id, nodes[tree_id, 0], 2 * weight)
        for tree_id, weight in enumerate(classifier.treeWeights)
    ]
    return FraudModel(
        base_margin=0.0, trees=tuple(trees), feature_step=feature_stage.feature_step()
    )
