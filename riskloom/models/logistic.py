"""Logistic regression with few coefficients, used for the linear baseline and Platt scaling.

Models are fitted with Newton's method. Each iteration is one aggregation that returns the gradient and
the Hessian. It converges to machine precision in about ten iterations, whereas a quasi-Newton solver
would need a hundred passes over the data.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.measures import is_fraud, logistic_loss
from riskloom.functions.values import all_finite, sum_counts, signed_log, sql_double
from riskloom.functions.verdicts import sigmoid
from riskloom.operators.cleaning import filter_labelled_rows
from riskloom.operators.columns import with_columns_no_pushdown
from riskloom.operators.features import with_model_inputs
from riskloom.schema import FEATURES
from riskloom.session import create_small_dataframe
from riskloom.workspace import materialize

_MAX_ITERATIONS = 200

# Once the predicted loss reduction falls below this tolerance, one final step reaches the optimum.
_CONVERGENCE_TOLERANCE = 1e-13


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    initial_coefs: Sequence[float],
    l2: float = 0.0,
) -> list[float]:
    """Fit a logistic regression to the `target` column and return the feature coefficients, then the intercept.

    Minimises the mean cross-entropy, weighted by the `weight` column, plus `l2` / 2 times the sum of
    squared coefficients. The intercept is not penalised. `df` is scanned once per iteration.
    """
    terms = [*features, "1D"]
    upper_indices = np.triu_indices(len(terms))
    penalty = np.diag([l2] * len(features) + [0.0])
    weight = F.col("weight")
    target = F.col("target")
    prediction = sigmoid("_z")
    row_exprs = {
        "_loss": weight * logistic_loss(F.col("_z"), target),
        "_residual": weight * (prediction - target),
        "_curvature": weight * prediction * (1 - prediction),
    }
    agg_exprs = [
        "sum(weight)",
        "sum(_loss)",
        *(f"sum(_residual * {term})" for term in terms),
        *(
            f"sum(_curvature * {terms[i]} * {terms[j]})"
            for i, j in zip(*upper_indices, strict=True)
        ),
    ]

    def evaluate_objective(coefs: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        z = " + ".join(
            f"{sql_double(value)} * {term}"
            for value, term in zip(coefs.tolist(), terms, strict=True)
        )
        total_weight, *totals = (
            with_columns_no_pushdown(df.withColumn("_z", F.expr(z)), row_exprs)
            .selectExpr(*agg_exprs)
            .first()
        )
        loss, gradient, upper_triangle = np.split(
            np.array(totals) / total_weight, [1, 1 + len(terms)]
        )
        hessian = np.zeros_like(penalty)
        hessian[upper_indices] = hessian.T[upper_indices] = upper_triangle
        return (
            loss.item() + coefs @ penalty @ coefs / 2,
            gradient + penalty @ coefs,
            hessian + penalty,
        )

    best_coefs = np.array(initial_coefs, dtype=float)
    best_loss = math.inf
    step = np.zeros(len(terms))
    for _ in range(_MAX_ITERATIONS):
        loss, gradient, hessian = evaluate_objective(best_coefs + step)
        if loss > best_loss + _CONVERGENCE_TOLERANCE:
            step /= 2
            continue
        best_coefs, best_loss = best_coefs + step, loss
        step = -np.linalg.lstsq(hessian, gradient)[0]
        if -gradient @ step < _CONVERGENCE_TOLERANCE:
            return (best_coefs + step).tolist()
    raise RuntimeError(f"the logistic fit did not converge in {_MAX_ITERATIONS} passes")


def odds_ratios(history: DataFrame, l2: float = 0.001) -> DataFrame:
    """Fit a linear baseline and return odds ratios for the ten features and the intercept.

    Features are signed-log transformed and standardised, so each ratio is the effect of one standard
    deviation. Only complete labelled rows are used. Ratios are null unless both classes are present.
    """
    complete_rows = with_model_inputs(filter_labelled_rows(history)).filter(
        all_finite(FEATURES)
    )
    log_features = [signed_log(name).alias(name) for name in FEATURES]
    df = materialize(
        complete_rows.select(F.col("isFraud").alias("target"), *log_features),
        "baseline-rows",
    )
    stat_exprs = [
        F.array(F.avg(name), F.stddev_pop(name), F.max(name) - F.min(name))
        for name in FEATURES
    ]
    row_count, frauds, *feature_stats = df.agg(
        F.count("*"), sum_counts("target"), *stat_exprs
    ).first()

    terms = [*FEATURES, "intercept"]
    ratios = [None] * len(terms)
    if 0 < frauds < row_count:
        standardised = {
            name: (
                (F.col(name) - mean) / stddev if value_range and stddev else F.lit(0.0)
            )
            for name, (mean, stddev, value_range) in zip(
                FEATURES, feature_stats, strict=True
            )
        }
        initial_coefs = [0.0] * len(FEATURES) + [
            math.log(frauds / (row_count - frauds))
        ]
        coefs = fit_logistic(
            df.withColumns(standardised | {"weight": F.lit(1.0)}),
            FEATURES,
            initial_coefs,
            l2,
        )
        ratios = [math.exp(coef) for coef in coefs]
    report = [
        (term, ratio, row_count) for term, ratio in zip(terms, ratios, strict=True)
    ]
    return create_small_dataframe(
        history.sparkSession,
        report,
        "term string, odds_ratio double, fitted_rows bigint",
    )


@dataclass(frozen=True)
class Calibration:
    """An affine transform of a model's margins that calibrates its scores to observed fraud rates."""

    slope: float = 1.0
    intercept: float = 0.0

    def probability(self, margin_col: str = "margin") -> Column:
        """Return the calibrated fraud probability for a scored row."""
        return sigmoid(self.slope * F.col(margin_col) + self.intercept)


def fit_calibration(scored: DataFrame) -> Calibration:
    """Fit Platt scaling (Platt, 1999) on the labelled rows.

    Return the identity calibration if there are fewer than two distinct margins.
    """
    margin_counts = (
        filter_labelled_rows(scored)
        .groupBy("margin", "isFraud")
        .agg(F.count("*").alias("weight"))
    )
    margin_counts = materialize(margin_counts, "margins")
    frauds, non_frauds, min_margin, max_margin = margin_counts.agg(
        sum_counts("weight", where=is_fraud()),
        sum_counts("weight", where=~is_fraud()),
        F.min("margin"),
        F.max("margin"),
    ).first()
    if min_margin == max_margin:
        return Calibration()
    # Label smoothing keeps the optimum finite even if the classes are perfectly separated.
    target = F.when(is_fraud(), (frauds + 1) / (frauds + 2)).otherwise(
        1 / (non_frauds + 2)
    )
    initial_coefs = [0.0, math.log((frauds + 1) / (non_frauds + 1))]
    return Calibration(
        *fit_logistic(
            margin_counts.withColumn("target", target), ["margin"], initial_coefs
        )
    )
