"""Test model training, evaluating on held-out data against a baseline that flags full-balance transactions."""

from collections import defaultdict
from datetime import date
from statistics import fmean

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from riskloom.functions.values import all_finite
from riskloom.jobs.experiments import backtest_weekly, tune_by_cross_validation
from riskloom.jobs.training import promote_if_better, train_and_promote
from riskloom.models.boosting import BoostingConfig, fit_boosted_trees
from riskloom.models.trees import trees_from_nodes
from riskloom.operators.cleaning import filter_dated_rows, filter_labelled_rows
from riskloom.operators.evaluation import classifier_summary
from riskloom.operators.features import training_matrix
from riskloom.operators.scoring import score
from riskloom.plans import steps, training
from riskloom.schema import FEATURES, MONEY_FIELDS
from riskloom.sources.inputs import Inputs
from riskloom.sources.registry import ModelRegistry
from riskloom.sources.runs import RunLog
from tests.by_hand import average_precision
from tests.made_up import with_file_metadata, make_df, theft, transaction

FAST_BOOSTING_PARAMS = BoostingConfig(trees=2, max_depth=2)


@pytest.fixture
def large(spark, large_sample_dir):
    return Inputs(spark, large_sample_dir)


@pytest.fixture
def runs(spark, tmp_path):
    return RunLog(spark, str(tmp_path / "runs"))


def predict_baseline(df):
    is_full_balance = F.coalesce(
        (F.col("amount") == F.col("oldbalanceOrg")).cast("int"), F.lit(0)
    )
    return (
        filter_labelled_rows(df)
        .select("isFraud", is_full_balance.alias("prediction"))
        .collect()
    )


def assert_beats_baseline(predictions_df, input_df):
    scored_rows = predictions_df.select("isFraud", "probability").collect()
    assert len(scored_rows) == input_df.count()
    assert all(0 <= probability <= 1 for _, probability in scored_rows)
    assert average_precision(scored_rows) >= 1.2 * average_precision(
        predict_baseline(input_df)
    )


def test_exported_model_scores_match_fitted_pipeline(spark, sample_dir):
    history_df = Inputs(spark, sample_dir).history()
    fit = fit_boosted_trees(history_df)
    scored_df = score(
        fit.pipeline.transform(history_df).filter(all_finite(FEATURES)), fit.model
    )
    assert (
        scored_df.agg(
            F.max(F.abs(vector_to_array("probability")[1] - F.col("score")))
        ).first()[0]
        < 1e-12
    )


def test_fit_is_independent_of_row_order_and_partitioning(odd):
    shuffled_df = odd.history().orderBy(F.rand(1)).repartition(5)
    assert (
        fit_boosted_trees(shuffled_df, FAST_BOOSTING_PARAMS).model
        == fit_boosted_trees(odd.history(), FAST_BOOSTING_PARAMS).model
    )


def test_fit_on_large_dataset_is_independent_of_parallelism(spark, monkeypatch):
    money_exprs = [
        f"pmod(xxhash64(id, '{name}'), 1000000) / 100 AS {name}"
        for name in MONEY_FIELDS
    ]
    label_expr = "int(amount > 8 * oldbalanceOrg) AS isFraud"
    history_df = spark.range(110_000).selectExpr(
        "int(id % 700) AS step", *money_exprs, label_expr
    )
    sample_df, scores = history_df.limit(2000), []
    for parallelism in (2, 8):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        scores.append(
            [
                row.score
                for row in score(
                    sample_df, fit_boosted_trees(history_df, FAST_BOOSTING_PARAMS).model
                ).collect()
            ]
        )
    assert scores[0] == pytest.approx(scores[1], abs=1e-12)


def test_learned_missing_value_handling_matches_between_training_and_serving(odd):
    fit = fit_boosted_trees(odd.history(), BoostingConfig(trees=4, learn_missing=True))
    scored_df = fit.pipeline.transform(score(odd.history(), fit.model))
    assert (
        fit.left_out_rows
        == 0
        < training_matrix(odd.history()).filter("NOT is_complete").count()
    )
    assert (
        scored_df.agg(
            F.max(F.abs(vector_to_array("probability")[1] - F.col("score")))
        ).first()[0]
        < 1e-12
    )


def test_named_runs_are_versioned_per_model_and_traceable(spark, odd):
    first_run, trial_run, repeat_run = (
        training.named_training_runs(spark, odd.folder).sort("run_number").collect()
    )
    assert [
        (*run[:5], run.version, run.in_production)
        for run in (first_run, trial_run, repeat_run)
    ] == [
        (1, "weekly", "routine", "daily", 3, 1, False),
        (2, "trials", "deeper", "live", 4, 1, True),
        (3, "weekly", "routine", "daily", 3, 2, True),
    ]
    assert len({first_run.run_id, trial_run.run_id, repeat_run.run_id}) == 3
    assert first_run[8:] == repeat_run[8:]
    assert first_run.tp + first_run.fn == odd.history().filter("isFraud = 1").count()
    assert first_run.f2_score_custom == 5 * first_run.tp / (
        5 * first_run.tp + 4 * first_run.fn + first_run.fp
    )


@pytest.mark.parametrize(("copied_step", "missing_left"), [(1, False), (99, True)])
def test_missing_values_follow_branch_with_most_distinct_rows(
    spark, copied_step, missing_left
):
    rows = [transaction(step=copied_step, isFraud=1)] * 50 + [
        transaction(step=step) for step in range(10, 15)
    ]
    (tree,) = fit_boosted_trees(
        make_df(spark, "training_transactions", with_file_metadata(rows)),
        BoostingConfig(trees=1),
    ).model.trees
    assert (tree.feature, tree.missing_left) == ("step", missing_left)


def test_fit_accepts_single_class_but_raises_without_usable_rows(spark):
    legitimate_df = make_df(
        spark, "training_transactions", with_file_metadata([transaction()] * 3)
    )
    fit = fit_boosted_trees(
        legitimate_df, BoostingConfig(trees=1, balance_classes=True)
    )
    assert fit.fraud_weight == 1.0
    assert score(legitimate_df, fit.model).first().score < 0.5
    invalid_rows = with_file_metadata(
        [transaction(amount=None), transaction(isFraud=None)]
    )
    with pytest.raises(ValueError, match="none of the 1 labelled rows"):
        fit_boosted_trees(make_df(spark, "training_transactions", invalid_rows))


def test_default_model_has_ten_trees_of_depth_three(spark, odd_dir):
    nodes = steps.fit_model(spark, odd_dir).collect()
    assert len(trees_from_nodes(nodes)) == 10
    assert 7 <= max(node.node for node in nodes) <= 14


def test_training_logs_run_and_updates_only_production_alias(odd, runs, tmp_path):
    registry = odd.registry.copy_to(str(tmp_path / "registry"))
    model = train_and_promote(odd.history(), registry, runs, FAST_BOOSTING_PARAMS)
    assert registry.load() == model
    assert registry.aliases() == {"produccion": 8, "challenger": 7, "baseline": 2}

    features_df = training_matrix(odd.history())
    run = runs.read().first()
    assert (run.version, run.params["trees"]) == (8, "2")
    assert (
        int(run.params["left_out_rows"])
        == features_df.filter("NOT is_complete").count()
        > 0
    )
    assert sum(map(sum, run.confusion_matrix)) == features_df.count()
    logged_metrics = dict(runs.read().select("metric", "metric_value").collect())
    expected_metrics = (
        classifier_summary(score(odd.history(), model))
        .drop("row_count")
        .first()
        .asDict()
    )
    assert set(logged_metrics) == {
        "f2_score_custom",
        "auc_pr_custom",
        "recall_custom",
        *expected_metrics,
    }
    assert {name: logged_metrics[name] for name in expected_metrics} == pytest.approx(
        expected_metrics
    )


def test_alias_is_unchanged_when_model_registration_fails(
    odd, runs, tmp_path, monkeypatch
):
    def failing_register(_):
        raise OSError("disk full")

    registry = odd.registry.copy_to(str(tmp_path / "registry"))
    monkeypatch.setattr(registry, "register", failing_register)
    with pytest.raises(OSError):
        train_and_promote(odd.history(), registry, runs, FAST_BOOSTING_PARAMS)
    assert registry.load().version == 2


def test_promoted_model_beats_baseline(spark, large):
    result_df = training.train_and_promote(spark, large.folder)
    assert_beats_baseline(result_df, filter_labelled_rows(large.history()))
    assert result_df.select("version").distinct().collect() == [
        (max(large.registry.load_all()) + 1,)
    ]


def test_model_beats_baseline_on_out_of_time_holdout(spark, large):
    assert_beats_baseline(training.holdout_scoring(spark, large.folder), large.silver())


def test_class_weighting_meets_baseline_recall(spark, large):
    rows = filter_labelled_rows(
        training.class_weighted_training(spark, large.folder)
    ).collect()
    baseline_recall = fmean(
        row.prediction for row in predict_baseline(large.silver()) if row.isFraud
    )
    assert fmean(row.prediction for row in rows if row.isFraud) >= baseline_recall
    assert fmean(row.isFraud for row in rows if row.prediction) >= 5 * fmean(
        row.isFraud for row in rows
    )
    class_counts = dict(large.history().groupBy("isFraud").count().collect())
    assert rows[0].fraud_weight == class_counts[0] / class_counts[1]


def test_cross_validation_flags_best_hyperparameters(spark, large):
    rows = training.cross_validated_tuning(spark, large.folder).collect()
    folds_by_params = defaultdict(list)
    for row in rows:
        folds_by_params[row.max_depth, row.trees].append(row)
        assert 0.25 <= row.test_rows / row.labelled_rows <= 0.42
    assert len(rows) == 18
    assert {
        sum(row.test_rows for row in folds) for folds in folds_by_params.values()
    } == {filter_labelled_rows(large.history()).count()}
    mean_scores = {
        params: fmean(row.average_precision for row in folds)
        for params, folds in folds_by_params.items()
    }
    assert {(row.max_depth, row.trees) for row in rows if row.is_best} == {
        max(sorted(mean_scores), key=mean_scores.get)
    }
    assert max(mean_scores.values()) >= 1.2 * average_precision(
        predict_baseline(large.history())
    )


def test_cross_validation_refits_and_registers_smallest_model_on_tie(spark, tmp_path):
    rows = [
        make_row(step=step) for make_row in (transaction, theft) for step in range(20)
    ]
    history_df = make_df(spark, "training_transactions", with_file_metadata(rows))
    registry = ModelRegistry(spark, str(tmp_path))
    cv_results = tune_by_cross_validation(
        history_df, registry, depths=(2, 1), tree_counts=(2, 1), fold_count=2
    ).collect()
    assert {row.average_precision for row in cv_results} == {1.0}
    assert {(row.max_depth, row.trees) for row in cv_results if row.is_best} == {(1, 1)}
    assert [len(model.trees) for model in registry.load_all().values()] == [1]


def test_weekly_retraining_beats_baseline(spark, large):
    result_df = training.weekly_retrain_backtest(spark, large.folder).join(
        large.silver(), "row_id"
    )
    assert_beats_baseline(result_df, large.silver())
    weekly_counts_df = result_df.groupBy("week_start", "available_rows").agg(
        F.count_if(F.col("isFraud").isin(0, 1))
    )
    labelled_count = filter_labelled_rows(large.history()).count()
    for week_start, available_count, new_label_count in sorted(
        weekly_counts_df.collect()
    ):
        assert (week_start.weekday(), available_count) == (0, labelled_count)
        labelled_count += new_label_count


def test_backtest_does_not_leak_current_or_future_week_labels(odd):
    monday = date(2026, 3, 9)
    flipped_label = F.when(
        F.col("batch_date") >= monday, 1 - F.col("isFraud")
    ).otherwise(F.col("isFraud"))
    original_df = backtest_weekly(odd.history(), odd.silver(), FAST_BOOSTING_PARAMS)
    flipped_df = backtest_weekly(
        odd.history(),
        odd.silver().withColumn("isFraud", flipped_label),
        FAST_BOOSTING_PARAMS,
    )
    assert {row.week_start for row in original_df.exceptAll(flipped_df).collect()} == {
        date(2026, 4, 13)
    }


@pytest.mark.parametrize(("incumbent", "promoted"), [(1, True), (2, False)])
def test_promotes_candidate_only_if_strictly_better(
    spark, registry, runs, tmp_path, incumbent, promoted
):
    registry = registry.copy_to(str(tmp_path / "registry"))
    registry.set_alias("produccion", incumbent)
    daily_rows = [theft(), transaction(), transaction()]
    recent_data = (
        with_file_metadata(daily_rows, "2026_03_01.parquet")
        + with_file_metadata(daily_rows, "2026_03_02.parquet")
        + with_file_metadata(daily_rows, "2026_03_08.parquet")
    )
    recent_data = filter_dated_rows(
        make_df(
            spark,
            "daily_transactions",
            recent_data
            + with_file_metadata([theft(isFraud=None)], "2026_03_20.parquet"),
        )
    )

    outcome = promote_if_better(
        make_df(spark, "training_transactions", with_file_metadata(daily_rows)),
        recent_data,
        registry,
        runs,
        FAST_BOOSTING_PARAMS,
    )

    assert (outcome.test_rows, outcome.test_frauds, outcome.candidate_f2) == (6, 2, 1.0)
    assert (outcome.promoted, outcome.production_version) == (
        promoted,
        8 if promoted else incumbent,
    )
    assert 8 in registry.load_all()
    params_by_run = {row.run_name: row.params for row in runs.read().collect()}
    assert (set(params_by_run), params_by_run["candidate"]["offered_rows"]) == (
        {"incumbent", "candidate"},
        "6",
    )


def test_retrained_candidate_f2_is_comparable_to_incumbent(spark, large):
    (outcome,) = training.gated_promotion(spark, large.folder).collect()
    assert outcome.candidate_f2 >= 0.7 * outcome.incumbent_f2 > 0


def test_batch_stream_and_decision_scores_match(spark, sample_dir):
    high_risk_df = steps.validate_transactions(spark, sample_dir).filter(
        "type IN ('TRANSFER', 'CASH_OUT')"
    )
    rows = (
        training.train_then_serve(spark, sample_dir)
        .join(high_risk_df, "request_id", "full")
        .collect()
    )
    for row in rows:
        assert row.stream_probability == row.batch_probability
        assert row.decision_probability == round(row.batch_probability, 6)
        assert (row.decision == "FRAUD") == (row.decision_probability > 0.5)
    mean_full_balance_score = fmean(
        row.batch_probability for row in rows if row.amount == row.oldbalanceOrg
    )
    assert mean_full_balance_score > fmean(
        row.batch_probability for row in rows if row.amount != row.oldbalanceOrg
    )
