"""Both losses are convex, so a fit is optimal if and only if its gradient (computed here with NumPy) is zero."""

import numpy as np
import pytest

from riskloom.models.logistic import Calibration, fit_calibration, odds_ratios
from riskloom.operators.cleaning import filter_labelled_rows
from riskloom.plans.training import logistic_baseline, sigmoid_recalibration
from riskloom.schema import FEATURES
from riskloom.session import create_small_dataframe
from riskloom.sources.inputs import Inputs
from tests import by_hand
from tests.made_up import with_file_metadata, make_df, theft, transaction


def make_margins_df(spark, rows):
    return create_small_dataframe(spark, rows, "margin double, isFraud int")


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_baseline_converges_to_regularised_optimum(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = filter_labelled_rows(Inputs(spark, data_dir).history()).collect()
    matrix = np.array(
        [[*by_hand.compute_features(row).values(), row.isFraud] for row in rows]
    )
    x, y = np.split(matrix[np.isfinite(matrix).all(axis=1)], [-1], axis=1)
    x = np.sign(x) * np.log1p(np.abs(x))
    x = np.divide(
        x - x.mean(axis=0), x.std(axis=0), out=np.zeros_like(x), where=x.std(axis=0) > 0
    )

    report = {row.term: row for row in logistic_baseline(spark, data_dir).collect()}
    weights = np.log([report[name].odds_ratio for name in FEATURES])
    residual = (
        1 / (1 + np.exp(-x @ weights) / report["intercept"].odds_ratio) - y.ravel()
    )
    assert (
        np.abs([*(x.T @ residual / len(y) + 0.001 * weights), residual.mean()]).max()
        < 1e-10
    )
    assert {row.fitted_rows for row in report.values()} == {len(y)}


def test_constant_feature_has_odds_ratio_of_one(spark):
    history_df = make_df(
        spark,
        "training_transactions",
        with_file_metadata([transaction(step=7), theft(step=7)] * 3),
    )
    assert odds_ratios(history_df).filter(
        "term = 'step'"
    ).first().odds_ratio == pytest.approx(1.0)


def test_odds_ratios_are_null_without_both_classes(spark):
    history_df = make_df(
        spark,
        "training_transactions",
        with_file_metadata([transaction(), theft(amount=None)]),
    )
    assert odds_ratios(history_df).drop("term").collect() == [(None, 1)] * 11


def test_calibration_converges_to_optimum(spark, sample_dir):
    silver_df = (
        Inputs(spark, sample_dir).scored_silver().select("row_id", "isFraud", "margin")
    )
    labelled_df = filter_labelled_rows(
        sigmoid_recalibration(spark, sample_dir).join(silver_df, "row_id")
    )
    label, margin, calibrated = np.array(
        labelled_df.select("isFraud", "margin", "calibrated").collect()
    ).T
    num_positives = label.sum()
    num_negatives = len(label) - label.sum()
    residual = calibrated - np.where(
        label, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    assert np.abs([residual.mean(), (residual * margin).mean()]).max() < 1e-10


def test_separable_classes_are_calibrated_to_smoothed_targets(spark):
    calibration = fit_calibration(
        make_margins_df(spark, [(-40.0, 0)] * 98 + [(55.0, 1)] * 2)
    )
    calibrated = [
        by_hand.sigmoid(calibration.slope * margin + calibration.intercept)
        for margin in (-40, 55)
    ]
    assert calibrated == pytest.approx([0.01, 0.75])


@pytest.mark.parametrize("rows", [[], [(1.0, 0), (1.0, 1), (2.0, None)]])
def test_calibration_is_identity_with_fewer_than_two_distinct_labelled_margins(
    spark, rows
):
    assert fit_calibration(make_margins_df(spark, rows)) == Calibration(
        slope=1.0, intercept=0.0
    )
