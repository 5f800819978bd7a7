"""Classification metrics. Fraud is the positive class, and division by zero returns 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.values import ColumnOrName, as_column, safe_divide

CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")

_MIN_PROBABILITY = 1e-15


def is_fraud() -> Column:
    return F.col("isFraud") == 1


def is_legitimate() -> Column:
    return F.col("isFraud") == 0


def is_labelled() -> Column:
    """Return whether `isFraud` is 0 or 1. Never null."""
    return F.coalesce(F.col("isFraud").isin(0, 1), F.lit(False))


def confusion_counts(is_flagged: Column) -> list[Column]:
    """Return aggregate expressions for `tp`, `fp`, `fn` and `tn`. Unlabelled rows are excluded."""
    return [
        F.count_if(is_fraud() & is_flagged).alias("tp"),
        F.count_if(is_legitimate() & is_flagged).alias("fp"),
        F.count_if(is_fraud() & ~is_flagged).alias("fn"),
        F.count_if(is_legitimate() & ~is_flagged).alias("tn"),
    ]


def precision(tp: ColumnOrName = "tp", fp: ColumnOrName = "fp") -> Column:
    """Return the fraction of alerts that are fraud."""
    return safe_divide(tp, as_column(tp) + as_column(fp))


def recall(tp: ColumnOrName = "tp", fn: ColumnOrName = "fn") -> Column:
    """Return the fraction of fraudulent transactions that raise an alert."""
    return safe_divide(tp, as_column(tp) + as_column(fn))


def f_beta(
    tp: ColumnOrName = "tp",
    fp: ColumnOrName = "fp",
    fn: ColumnOrName = "fn",
    beta: float = 2.0,
) -> Column:
    """Return the F-beta score. The default, F2, weights a false negative four times as much as a false positive."""
    weighted_tp = (1 + beta**2) * as_column(tp)
    return safe_divide(
        weighted_tp, weighted_tp + beta**2 * as_column(fn) + as_column(fp)
    )


def classification_metrics() -> dict[str, Column]:
    """Return `precision`, `recall` and `f2`, computed from the confusion count columns."""
    return {"precision": precision(), "recall": recall(), "f2": f_beta()}


def weighted_metrics() -> dict[str, Column]:
    """Return accuracy and support-weighted precision, recall and F1. All are null if there are no rows."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COUNTS)

    def weighted_average(positive_metric: Column, negative_metric: Column) -> Column:
        return F.try_divide(
            positive_metric * (tp + fn) + negative_metric * (tn + fp), tp + fp + fn + tn
        )

    return {
        "accuracy": F.try_divide(tp + tn, tp + fp + fn + tn),
        "weighted_precision": weighted_average(precision(tp, fp), precision(tn, fn)),
        "weighted_recall": weighted_average(recall(tp, fn), recall(tn, fp)),
        "weighted_f1": weighted_average(
            f_beta(tp, fp, fn, beta=1), f_beta(tn, fn, fp, beta=1)
        ),
    }


def log_loss(probability: Column) -> Column:
    """Return the log loss given the predicted probability of the true class, clipped to stay finite."""
    return -F.log(F.greatest(probability, F.lit(_MIN_PROBABILITY)))


def logistic_loss(margin: Column, target: Column) -> Column:
    """Return the numerically stable cross-entropy of sigmoid(margin) against a target in [0, 1]."""
    return (
        F.greatest(margin, F.lit(0.0))
        - target * margin
        + F.log1p(F.exp(-F.abs(margin)))
    )
