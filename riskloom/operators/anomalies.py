"""Unsupervised anomaly detection for transactions.

Uses the histogram-based outlier score (Goldstein and Dengel, 2012), with separate histograms for
each transaction type: the rarer a row's feature values are within its type, the higher it scores.
The features describe how each side's balance changed relative to the amount, and the magnitudes
of the amount and both balances.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.values import signed_log
from riskloom.functions.verdicts import is_alert, type_group
from riskloom.operators.columns import with_columns_no_pushdown
from riskloom.operators.ordering import running_totals
from riskloom.workspace import materialize

_BALANCE_TOLERANCE = 0.015

# Amounts and balances are correlated, so the three magnitudes share the weight of one feature.
_MAGNITUDE_COLUMNS = {
    "amount_size": "amount",
    "sender_size": "oldbalanceOrg",
    "receiver_size": "oldbalanceDest",
}

# Additive smoothing, so that an unseen feature value has a small but nonzero probability.
_SMOOTHING = 0.5


def _classify_balance_change(before_col: str, after_col: str) -> Column:
    """Categorize a balance change relative to the amount. Return null if any input is null."""
    before = F.col(before_col)
    after = F.col(after_col)
    amount = F.col("amount")
    is_debited = F.abs(before - amount - after) < _BALANCE_TOLERANCE
    is_emptied = after < _BALANCE_TOLERANCE
    return (
        F.when(F.isnull(before + after + amount), None)
        .when((before == 0) & (after == 0), "stayed at zero")
        .when(before == after, "unchanged")
        .when(is_debited & is_emptied, "paid out exactly")
        .when(is_debited, "paid")
        .when(F.abs(before + amount - after) < _BALANCE_TOLERANCE, "received")
        .when(is_emptied, "overdrawn")
        .otherwise("unrelated to the amount")
    )


def _categorical_features() -> dict[str, Column]:
    """Build the low-cardinality features. `step` is excluded because every new hour would look anomalous."""
    return {
        "sender_movement": _classify_balance_change("oldbalanceOrg", "newbalanceOrig"),
        "receiver_movement": _classify_balance_change(
            "oldbalanceDest", "newbalanceDest"
        ),
        **{
            name: F.floor(signed_log(field)).cast("string")
            for name, field in _MAGNITUDE_COLUMNS.items()
        },
    }


def fit_anomaly_baseline(history_df: DataFrame) -> DataFrame:
    """Return one row per `type_group`, with a value-to-count map for each feature.

    The result is at most six small rows, regardless of the size of the history.
    """
    features = _categorical_features()
    return (
        history_df.withColumns(features | {"type_group": type_group()})
        .unpivot("type_group", list(features), "trait", "value")
        .dropna()
        .groupBy("type_group", "trait", "value")
        .count()
        .groupBy("type_group")
        .pivot("trait", list(features))
        .agg(F.map_from_entries(F.collect_list(F.struct("value", "count"))))
    )


def with_anomaly_score(df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Add `anomaly_score` and `rarest_trait`, the feature that contributes most to it.

    The score sums, per feature, the log ratio of the mode's frequency to that of the row's value.
    Null features contribute zero: missing values are a data quality issue, not anomalous behaviour.
    """
    features = _categorical_features()
    value_cols = {f"_own_{name}": value for name, value in features.items()}
    rarity_cols = {}
    for name in features:
        value = F.col(f"_own_{name}")
        mode_count = F.array_max(F.map_values(name))
        value_count = F.zeroifnull(F.col(name)[value])
        rarity = F.log((mode_count + _SMOOTHING) / (value_count + _SMOOTHING))
        rarity_cols[name] = F.zeroifnull(
            F.when(
                value.isNotNull(),
                (
                    rarity / len(_MAGNITUDE_COLUMNS)
                    if name in _MAGNITUDE_COLUMNS
                    else rarity
                ),
            )
        )
    rarest = F.greatest(
        *[
            F.struct(F.col(name).alias("rarity"), F.lit(name).alias("trait"))
            for name in rarity_cols
        ]
    )
    return (
        with_columns_no_pushdown(df, value_cols | {"type_group": type_group()})
        .join(F.broadcast(baseline_df), "type_group", "left")
        .withColumns(rarity_cols)
        .withColumns(
            {
                "anomaly_score": F.expr(" + ".join(rarity_cols)),
                "rarest_trait": rarest["trait"],
            }
        )
        .drop("type_group", *value_cols, *rarity_cols)
    )


def rank_unflagged_anomalies(scored_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Rank each day's unflagged transactions by descending anomaly score, with the rank in `place`."""
    columns = ["row_id", "type", "amount", "score", "anomaly_score", "rarest_trait"]
    unflagged_df = with_anomaly_score(
        scored_df.filter(~is_alert()), fit_anomaly_baseline(history_df)
    )
    unflagged_df = materialize(
        unflagged_df.select("batch_date", *columns), "anomaly-scores"
    )
    ranked_df = running_totals(
        unflagged_df,
        ["batch_date"],
        [F.desc("anomaly_score"), "row_id"],
        {"place": F.lit(1)},
    )
    return ranked_df.select("batch_date", "place", *columns)
