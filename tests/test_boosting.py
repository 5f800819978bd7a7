"""Tests that boosting over binned blocks matches MLlib's trees at a low cost per row and tree level."""

import uuid
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from riskloom.jobs.experiments import tune_by_cross_validation
from riskloom.models.boosting import (
    BoostingConfig,
    fit_examples,
    fit_variants,
    prepare_examples,
)
from riskloom.models.histograms import binned_blocks
from riskloom.operators.scoring import score
from riskloom.schema import MONEY_FIELDS
from riskloom.sources.registry import ModelRegistry

NUM_ROWS = 90_000


@pytest.fixture(scope="module")
def examples(spark):
    """Synthetic transactions with some duplicates, exceeding the sample size MLlib uses for split thresholds."""
    money_exprs = [
        f"pmod(xxhash64(id, '{name}'), 1000000) / 100 AS {name}"
        for name in MONEY_FIELDS
    ]
    label_expr = "int(amount > 8 * oldbalanceOrg OR id % 97 = 0) AS isFraud"
    ids_df = spark.range(NUM_ROWS + 10_000).selectExpr(f"id % {NUM_ROWS} AS id")
    return prepare_examples(
        ids_df.selectExpr("int(id % 700) AS step", *money_exprs, label_expr)
    )


@pytest.fixture(scope="module")
def level_cost(spark, examples):
    return measure_tree_level_cost(spark, examples)


def measure_tree_level_cost(spark, examples):
    """Return the tasks, input bytes and result bytes added by fitting one more tree level."""
    sc = spark.sparkContext

    def measure_fit_cost(depth):
        job_group, metrics = uuid.uuid4().hex, Counter()
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            fit_examples(examples, BoostingConfig(trees=1, max_depth=depth))
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        store = sc._jsc.sc().statusStore()
        stages = {
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        }
        for stage in map(store.lastStageAttempt, filter(tracker.getStageInfo, stages)):
            metrics.update(
                tasks=stage.numCompleteTasks(),
                read=stage.inputBytes(),
                returned=stage.resultSize(),
            )
        return metrics

    # Skip model export: saving a larger tree also adds tasks, but does not scan the rows.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("riskloom.models.boosting.export_model", lambda *_: None)
        return measure_fit_cost(2) - measure_fit_cost(1)


def test_binned_boosting_matches_mllib(examples, monkeypatch):
    config = BoostingConfig(trees=3, balance_classes=True)
    monkeypatch.setattr("riskloom.models.classifier._BINNED_ROWS_PER_TASK", 25_000)
    binned_fit = fit_examples(examples, config)
    monkeypatch.setattr("riskloom.models.boosting.BinnedBoosting", GBTClassifier)
    mllib_fit = fit_examples(examples, config)

    scored_df = score(
        score(examples, binned_fit.model).withColumnRenamed("score", "binned"),
        mllib_fit.model,
    )
    assert scored_df.selectExpr("max(abs(score - binned))").first()[0] < 1e-12
    actual, expected = (
        fit.pipeline.stages[-1].featureImportances.toArray()
        for fit in (binned_fit, mllib_fit)
    )
    assert actual == pytest.approx(expected)


def test_tree_level_reads_few_bytes_per_row(level_cost):
    assert 10 * NUM_ROWS < level_cost["read"] < 40 * NUM_ROWS


def test_tree_level_uses_minimum_number_of_tasks(level_cost):
    assert level_cost["tasks"] == 1
    assert level_cost["returned"] < 15_000


def test_multi_task_tree_level_does_not_send_histograms_to_driver(
    spark, examples, monkeypatch
):
    monkeypatch.setattr(
        "riskloom.models.classifier._BINNED_ROWS_PER_TASK", NUM_ROWS // 2
    )
    # A single histogram takes over 80,000 bytes.
    assert 0 < measure_tree_level_cost(spark, examples)["returned"] < 30_000


def test_model_is_unchanged_when_parent_nodes_span_multiple_passes(
    examples, monkeypatch
):
    config = BoostingConfig(trees=1, max_depth=5)
    monkeypatch.setattr(
        "riskloom.models.classifier._BINNED_ROWS_PER_TASK", NUM_ROWS // 2
    )
    level_wise_fit = fit_examples(examples, config)
    monkeypatch.setattr("riskloom.models.histograms._NODES_PER_PASS", 3)
    assert fit_examples(examples, config).model == level_wise_fit.model


def test_tuning_bins_once_per_fold_and_once_for_best_model(
    spark, examples, monkeypatch, tmp_path
):
    binning_spy = Mock(wraps=binned_blocks)
    monkeypatch.setattr("riskloom.models.classifier.binned_blocks", binning_spy)
    registry = ModelRegistry(spark, str(tmp_path))
    tune_by_cross_validation(
        examples.drop("copies"),
        registry,
        depths=(1, 2, 3),
        tree_counts=(1,),
        fold_count=2,
    )
    assert len(binning_spy.call_args_list) == 2 + 1


def test_fit_variants_matches_standalone_fits(examples):
    is_early = F.col("step") < 350
    is_late = F.col("step") >= 350
    variants = {
        "deep": (is_early, BoostingConfig(trees=2, max_depth=3)),
        "late": (is_late, BoostingConfig(trees=2, max_depth=1)),
        "balanced": (
            is_early,
            BoostingConfig(trees=2, max_depth=1, balance_classes=True),
        ),
        "shallow": (is_early, BoostingConfig(trees=2, max_depth=1)),
    }
    fits = fit_variants(examples, variants)
    assert list(fits) == list(variants)
    for key, (predicate, config) in variants.items():
        standalone_fit = fit_examples(examples.filter(predicate), config)
        assert (fits[key].model, fits[key].params()) == (
            standalone_fit.model,
            standalone_fit.params(),
        )
        assert fits[key].pipeline.stages[-1].getMaxDepth() == config.max_depth
