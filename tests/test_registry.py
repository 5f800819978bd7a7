from dataclasses import replace
from datetime import datetime

import pytest

from riskloom.functions.balances import FeatureStep
from riskloom.models.logistic import Calibration
from riskloom.plans.steps import run_metrics_sink
from riskloom.sources.registry import ModelRegistry, UnknownModelError
from riskloom.sources.runs import Run, RunLog
from tests.made_up import MODELS, NOON, write_tables


def test_alias_resolves_to_latest_assignment_not_highest_version(registry):
    assert registry.aliases() == {"produccion": 2, "challenger": 7, "baseline": 2}
    assert registry.load() == MODELS[2]
    assert registry.load_all() == MODELS


def test_timeline_starts_with_model_active_at_given_time(registry):
    assert [model.version for _, model in registry.timeline(since=NOON)] == [7, 2]
    assert registry.timeline(since=datetime(2000, 1, 1)) == registry.timeline()


def test_register_persists_feature_step_and_preserves_existing_versions(
    spark, registry, tmp_path
):
    registry_copy = registry.copy_to(str(tmp_path))
    model = replace(MODELS[1], feature_step=FeatureStep(1.0, 2.0), version=None)
    registry_copy.set_alias("produccion", registry_copy.register(model).version)

    reopened = ModelRegistry(spark, str(tmp_path))
    assert reopened.load() == replace(model, version=8)
    assert reopened.load("baseline") == registry.load() == MODELS[2]
    assert [model.version for _, model in reopened.timeline()] == [1, 2, 7, 2, 8]


def test_named_models_have_independent_versions_and_aliases(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path / "first"))
    for name, versions in (("daily", (1, 2)), ("live", (7,))):
        for version in versions:
            registry.set_alias(
                f"{name}@produccion",
                registry.named(name).register(MODELS[version]).version,
            )
    registry.set_alias("daily@challenger", 1)

    registry = registry.copy_to(str(tmp_path / "second"))
    assert registry.names() == ["daily", "live"]
    assert registry.load("daily@produccion") == replace(MODELS[2], name="daily")
    assert registry.load("live@produccion") == replace(
        MODELS[7], version=1, name="live"
    )
    assert [model.version for _, model in registry.timeline("daily@produccion")] == [
        1,
        2,
    ]
    for model_ref in ("live@challenger", "weekly@produccion", "produccion"):
        with pytest.raises(UnknownModelError):
            registry.load(model_ref)
    with pytest.raises(ValueError, match="model name"):
        registry.load("../first@produccion")


def test_set_alias_overrides_future_dated_assignment(spark, tmp_path):
    future_change = {
        "change_id": 5,
        "alias_name": "produccion",
        "version": 1,
        "set_at": datetime(2999, 1, 1),
    }
    registry = ModelRegistry(
        spark, write_tables(tmp_path, model_aliases=[future_change])
    ).copy_to(str(tmp_path / "copy"))
    registry.set_alias("produccion", 7)
    assert registry.aliases() == {"produccion": 7}


def test_empty_registry_raises_unknown_model_error(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    for operation in (
        registry.load,
        registry.load_all,
        registry.timeline,
        lambda: registry.set_alias("produccion", 1),
    ):
        with pytest.raises(UnknownModelError):
            operation()
    assert registry.moves() == []


def test_returns_latest_calibration_for_each_version(registry, tmp_path):
    registry = registry.copy_to(str(tmp_path / "first"))
    registry.set_calibration(7, Calibration(2.0, -1.0))
    registry.set_calibration(7, Calibration(0.5, 0.25))
    registry_copy = registry.copy_to(str(tmp_path / "second"))
    assert (registry_copy.calibration(7), registry_copy.calibration(2)) == (
        Calibration(0.5, 0.25),
        Calibration(1.0, 0.0),
    )


def test_runs_accumulate_per_experiment(spark, tmp_path):
    run_log, other_run_log = (
        RunLog(spark, str(tmp_path / "runs"), name) for name in ("one", "other")
    )
    for log, value in ((run_log, 0.5), (other_run_log, 0.6), (run_log, 0.7)):
        log.record([Run("trial", 1, {"trees": 10}, {"recall_custom": value})])
    stored = run_log.read().sort("metric_value").collect()
    assert [(row.metric_value, row.params) for row in stored] == [
        (0.5, {"trees": "10"}),
        (0.7, {"trees": "10"}),
    ]
    assert stored[0].run_id != stored[1].run_id


def test_evaluation_stores_confusion_matrix_consistent_with_metrics(spark, odd_dir):
    stored = {row.metric: row for row in run_metrics_sink(spark, odd_dir).collect()}
    assert set(stored) == {"f2_score_custom", "auc_pr_custom", "recall_custom"}
    assert len({row.run_id for row in stored.values()}) == 1
    (_, fp), (fn, tp) = stored["f2_score_custom"].confusion_matrix
    assert stored["f2_score_custom"].metric_value == 5 * tp / (5 * tp + 4 * fn + fp)
