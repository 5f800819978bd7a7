"""Tests for results with no SQL equivalent, checked against brute force or their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import investigation, sketches
from riskloom.operators.anomalies import rank_unflagged_anomalies
from riskloom.operators.cleaning import filter_dated_rows, filter_labelled_rows
from riskloom.operators.scoring import score, with_model_scores
from riskloom.plans import evaluation, monitoring
from riskloom.plans.investigation import audit_sample, unlabelled_anomaly_scores
from riskloom.schema import FEATURES
from riskloom.sources.inputs import Inputs
from tests import by_hand
from tests.made_up import MODELS, with_file_metadata, make_df, theft, transaction


@pytest.fixture(params=["odd_dir", "sample_dir"])
def inputs(spark, request):
    return Inputs(spark, request.getfixturevalue(request.param))


def test_approx_quantiles_are_observed_values_within_rank_error(spark, inputs):
    rows = [by_hand.compute_features(row) for row in inputs.silver().collect()]
    sorted_values = {
        name: sorted(row[name] for row in rows if not math.isnan(row[name]))
        for name in FEATURES[:8]
    }
    estimates = monitoring.approx_feature_quantiles(spark, inputs.folder).collect()
    assert len(estimates) == 8 * 99
    for feature, percentile, count, estimate in estimates:
        first = bisect_left(sorted_values[feature], estimate) + 1
        last = bisect_right(sorted_values[feature], estimate)
        tolerance = 0.001 * count + 1
        assert count == len(sorted_values[feature])
        assert (
            first <= last
            and first - tolerance <= percentile * count / 100 <= last + tolerance
        )


def test_approx_distinct_accounts_are_within_five_percent(spark, inputs):
    silver_pdf = inputs.scored_silver().toPandas()
    estimates = monitoring.approx_distinct_accounts(spark, inputs.folder).collect()
    assert len(estimates) == 2 * silver_pdf.batch_date.nunique()
    for row in estimates:
        age_days = row.batch_date.toordinal() - silver_pdf.batch_date.map(
            date.toordinal
        )
        window = silver_pdf[age_days.between(0, row.span_days - 1)]
        exact = (
            window.nameOrig.nunique(),
            window.nameDest.nunique(),
            window.nameDest[window.score > 0.5].nunique(),
        )
        assert row.row_count == len(window)
        assert (row.senders, row.receivers, row.alerted_receivers) == pytest.approx(
            exact, rel=0.05, abs=2
        )


def assert_finds_heavy_receivers(estimates, df):
    counts_df = df.dropna(subset="nameDest").groupBy("nameDest").count()
    total = counts_df.agg(F.sum("count")).first()[0]
    candidates = dict(counts_df.where(F.col("count") >= 0.0005 * total).collect())
    assert {name for name in candidates if candidates[name] >= 0.001 * total} <= {
        row.nameDest for row in estimates
    }
    for name, estimate, total_rows in estimates:
        assert (
            abs(estimate - candidates[name]) <= 0.0005 * total and total_rows == total
        )


def test_finds_heavy_hitter_receivers(spark, inputs):
    assert_finds_heavy_receivers(
        monitoring.approx_heavy_receivers(spark, inputs.folder).collect(),
        inputs.daily(),
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    account_expr = "CASE WHEN id % 3 = 0 THEN 'huge' WHEN id % 1500 IN (1, 751) THEN 'just enough' ELSE string(id) END"
    df = spark.range(0, 600_000, numPartitions=70).selectExpr(
        f"{account_expr} AS nameDest"
    )
    estimates = sketches.heavy_hitter_receivers(df).collect()
    assert {row.nameDest for row in estimates} == {"huge", "just enough"}
    assert_finds_heavy_receivers(estimates, df)


def test_confidence_intervals_match_row_level_bootstrap(spark, inputs):
    models = inputs.registry.load_aliases("produccion", "challenger")
    scored_df = with_model_scores(filter_labelled_rows(inputs.silver()), models).select(
        "isFraud", *models
    )
    outcomes = np.array(scored_df.collect()) > 0.5

    def compute_f2(rows):
        labels, *predictions = rows.T
        production, challenger = (
            5 * (labels & pred).sum() / (4 * labels.sum() + pred.sum())
            for pred in predictions
        )
        return production, challenger, challenger - production

    rng = np.random.default_rng(0)
    bounds = np.percentile(
        [compute_f2(rng.choice(outcomes, len(outcomes))) for _ in range(1500)],
        [2.5, 97.5],
        axis=0,
    ).T
    result = evaluation.metric_confidence_intervals(spark, inputs.folder).collect()
    assert [row.measure for row in result] == [
        "production_f2",
        "challenger_f2",
        "f2_gain",
    ]
    for row, observed, (lower, upper) in zip(
        result, compute_f2(outcomes), bounds, strict=True
    ):
        assert row.observed == pytest.approx(observed)
        assert (row.lower_bound, row.upper_bound) == pytest.approx(
            (lower, upper), abs=(upper - lower) / 10
        )
    assert (
        evaluation.metric_confidence_intervals(spark, inputs.folder).collect() == result
    )


def test_permutation_importance_matches_mean_over_all_row_pairs(spark, odd):
    rows = [
        (by_hand.compute_features(row), row.isFraud)
        for row in filter_labelled_rows(odd.silver()).collect()
    ]

    def log_loss(x, label):
        return -math.log(
            by_hand.sigmoid(by_hand.margin(MODELS[2], x) * (1 if label else -1))
        )

    baseline_loss = fmean(log_loss(*row) for row in rows)
    result = evaluation.permutation_importance(spark, odd.folder).collect()
    assert sorted(row.feature for row in result) == sorted(FEATURES)
    for feature, splits, base_log_loss, increase in result:
        permuted_loss = fmean(
            log_loss(x | {feature: other[feature]}, label)
            for x, label in rows
            for other, _ in rows
        )
        assert (base_log_loss, increase) == pytest.approx(
            (baseline_loss, permuted_loss - baseline_loss), abs=1e-12
        )
        assert splits == (
            feature in ("is_account_empty", "amount", "errorBalanceDest", "step")
        )


def test_audit_sample_covers_every_stratum_with_exact_weights(spark, inputs):
    unflagged = inputs.scored_silver().where("score <= 0.5").collect()
    stratum_by_row_id = {
        row.row_id: (row.batch_date, math.floor(10 * row.score)) for row in unflagged
    }
    stratum_sizes = Counter(stratum_by_row_id.values())
    sample = audit_sample(spark, inputs.folder).collect()
    expected_draws = [
        (*stratum, draw + 1)
        for stratum, size in stratum_sizes.items()
        for draw in range(min(size, 20))
    ]
    assert sorted(row[:3] for row in sample) == sorted(expected_draws)
    assert len({row.row_id for row in sample}) == len(sample)
    for row in sample:
        size = stratum_sizes[row.batch_date, row.band]
        assert (stratum_by_row_id[row.row_id], row.stratum_rows, row.weight) == (
            row[:2],
            size,
            size / min(size, 20),
        )


def test_audit_sample_is_deterministic_per_seed_and_uniform(spark):
    batch_date_expr = "date_from_unix_date(int(id / 100)) AS batch_date"
    df = spark.range(20_000).selectExpr("id AS row_id", batch_date_expr, "0D AS score")

    def sample_row_ids(df, seed):
        return {
            row.row_id for row in investigation.audit_sample(df, seed=seed).collect()
        }

    sampled_ids = sample_row_ids(df, 42)
    assert (
        sample_row_ids(df.orderBy(F.rand(1)), 42)
        == sampled_ids
        != sample_row_ids(df, 43)
    )
    decile_counts = Counter(row_id % 100 // 10 for row_id in sampled_ids)
    assert list(decile_counts.values()) == pytest.approx([400] * 10, abs=70)


def test_injected_anomaly_is_ranked_first_and_explained(spark):
    normal_rows = [transaction(step=step) for step in range(200)]
    daily_rows = [
        transaction(step=999),
        transaction(oldbalanceDest=5e8, newbalanceDest=5e8 + 100),
        theft(),
    ]
    scored_df = score(
        filter_dated_rows(
            make_df(spark, "daily_transactions", with_file_metadata(daily_rows))
        ),
        MODELS[2],
    )
    history_df = make_df(
        spark, "training_transactions", with_file_metadata(normal_rows)
    ).drop("isFraud", "isFlaggedFraud")
    outlier, inlier = (
        rank_unflagged_anomalies(scored_df, history_df).sort("place").collect()
    )
    assert (outlier.row_id, inlier.row_id) == (2, 1)
    assert outlier.rarest_trait == "receiver_size"
    assert outlier.anomaly_score > inlier.anomaly_score == 0


def test_top_anomalies_have_high_lift_for_missed_fraud(spark, large_sample_dir):
    unflagged_df = filter_labelled_rows(
        Inputs(spark, large_sample_dir).scored_silver().where("score <= 0.5")
    )
    top_df = unflagged_df.join(
        unlabelled_anomaly_scores(spark, large_sample_dir).where("place <= 50"),
        "row_id",
        "left_semi",
    )
    assert (
        top_df.agg(F.avg("isFraud")).first()[0]
        > 5 * unflagged_df.agg(F.avg("isFraud")).first()[0]
    )


def test_top_anomalies_have_lift_for_missed_fraud_on_held_out_data(spark, sample_dir):
    unflagged_df = filter_labelled_rows(
        Inputs(spark, sample_dir).scored_silver().where("score <= 0.5")
    )
    top_df = unflagged_df.join(
        unlabelled_anomaly_scores(spark, sample_dir).where("place <= 50"),
        "row_id",
        "left_semi",
    )
    assert (
        top_df.agg(F.avg("isFraud")).first()[0]
        > 2 * unflagged_df.agg(F.avg("isFraud")).first()[0]
    )


def test_every_unflagged_row_is_ranked_within_its_day(spark, sample_dir, as_if_large):
    scores_df = unlabelled_anomaly_scores(spark, sample_dir)
    ranked = scores_df.sort("batch_date", F.desc("anomaly_score"), "row_id").collect()
    unflagged = (
        Inputs(spark, sample_dir)
        .scored_silver()
        .where("score <= 0.5")
        .select("row_id")
        .collect()
    )
    assert sorted(row.row_id for row in ranked) == sorted(
        row.row_id for row in unflagged
    )
    daily_counts = Counter(row.batch_date for row in ranked)
    assert [row.place for row in ranked] == [
        i + 1 for count in daily_counts.values() for i in range(count)
    ]


def test_estimates_handle_empty_input(spark, empty_dir):
    assert monitoring.approx_heavy_receivers(spark, empty_dir).collect() == []
    assert monitoring.approx_distinct_accounts(spark, empty_dir).collect() == []
    assert [
        row[2:]
        for row in monitoring.approx_feature_quantiles(spark, empty_dir).collect()
    ] == [(0, None)] * 792
    assert [
        row[1:]
        for row in evaluation.metric_confidence_intervals(spark, empty_dir).collect()
    ] == [(0, 0, 0)] * 3
    assert [
        row[2:] for row in evaluation.permutation_importance(spark, empty_dir).collect()
    ] == [(None, None)] * 10
