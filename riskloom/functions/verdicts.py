"""Expressions that convert a model's margin into a score, an alert flag and a verdict."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.values import ColumnOrName, as_column
from riskloom.schema import KNOWN_TYPES

# Business rules. Callers of the decision service depend on the exact text of SAFE_TYPE_NOTE.
ALERT_THRESHOLD = 0.5
VERDICT_DECIMALS = 6
RISKY_TYPES = ("TRANSFER", "CASH_OUT")
SAFE_TYPE_NOTE = "Tipo de transacción inherentemente segura según reglas de negocio"


def sigmoid(margin: ColumnOrName) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1.0 / (1.0 + F.exp(-as_column(margin)))


def is_alert(
    score: ColumnOrName = "score", threshold: float = ALERT_THRESHOLD
) -> Column:
    """Return whether the score is strictly above the threshold."""
    return as_column(score) > threshold


def predicted_class(score: ColumnOrName = "score") -> Column:
    """Return 1 for an alert, else 0."""
    return is_alert(score).cast("int")


def is_risky_type() -> Column:
    """Return whether `type` exactly matches one of `RISKY_TYPES`. Never null."""
    return F.coalesce(F.col("type").isin(*RISKY_TYPES), F.lit(False))


def type_group() -> Column:
    """Return `type` if it is one of `KNOWN_TYPES`, else "OTHER"."""
    return F.when(F.col("type").isin(*KNOWN_TYPES), F.col("type")).otherwise("OTHER")


def mask_score_by_type(score: ColumnOrName = "score") -> Column:
    """Return the score for risky transaction types and 0 for all others."""
    return F.when(is_risky_type(), as_column(score)).otherwise(0.0)


def rounded_probability(score: ColumnOrName = "score") -> Column:
    """Round the score to the six decimal places reported in verdicts, using half-even rounding."""
    return F.bround(score, VERDICT_DECIMALS)


def decision_label(probability: ColumnOrName) -> Column:
    """Return the verdict label for an already rounded probability."""
    return F.when(is_alert(probability), "FRAUD").otherwise("NOT FRAUD")
