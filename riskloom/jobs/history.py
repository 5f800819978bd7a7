"""Point-in-time features from the prior activity of each transaction's accounts.

Features only use history with a strictly lower step, which prevents look-ahead leakage and
training/serving skew. To handle hot keys, rows are pre-aggregated per account and step before any
window (at most one row per account per hour), and the joins back to the transactions are salted.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.functions.values import nan_to_null
from riskloom.operators.skew import find_hot_keys, salted_join
from riskloom.workspace import materialize

RECENT_STEPS = 24

_CONTACT_COLUMNS = ("nameOrig", "nameDest", "step")
_IS_CONTACT = "nameOrig IS NOT NULL AND nameDest IS NOT NULL AND step IS NOT NULL"


def _lookback_window(account_col: str, steps: int | None = None) -> WindowSpec:
    return (
        Window.partitionBy(account_col)
        .orderBy("step")
        .rangeBetween(-steps if steps else Window.unboundedPreceding, -1)
    )


def _sender_features(df: DataFrame) -> DataFrame:
    hourly = (
        df.dropna(subset=["nameOrig", "step"])
        .groupBy("nameOrig", "step")
        .agg(
            F.count("*").alias("sent"),
            F.count("amount").alias("amounts"),
            F.sum("amount").alias("amount"),
            F.max_by("newbalanceOrig", "row_id").alias("balance"),
        )
    )
    lookback = _lookback_window("nameOrig")
    lag_window = Window.partitionBy("nameOrig").orderBy("step")
    return hourly.select(
        "nameOrig",
        "step",
        F.zeroifnull(F.sum("sent").over(lookback)).alias("sent_before"),
        F.zeroifnull(
            F.sum("sent").over(_lookback_window("nameOrig", RECENT_STEPS))
        ).alias(f"sent_{RECENT_STEPS}h"),
        nan_to_null(
            F.try_divide(
                F.sum("amount").over(lookback), F.sum("amounts").over(lookback)
            )
        ).alias("mean_amount_before"),
        (F.col("step") - F.lag("step").over(lag_window)).alias("steps_since_last"),
        F.lag("balance").over(lag_window).alias("last_balance"),
    )


def _first_contacts(df: DataFrame) -> DataFrame:
    """Return the earliest step for each sender-receiver pair.

    The result is filtered and partitioned on its join keys, so `_receiver_features` reuses the same shuffle.
    """
    earliest = df.groupBy("nameOrig", "nameDest").agg(F.min("step").alias("step"))
    return earliest.filter(_IS_CONTACT).repartition(*_CONTACT_COLUMNS)


def _receiver_features(df: DataFrame, first_contacts: DataFrame) -> DataFrame:
    """Count each receiver's distinct prior senders as a running sum of first contacts (one per sender)."""
    new_senders = first_contacts.selectExpr("nameDest", "step", "1 AS newcomers")
    hourly = new_senders.union(df.selectExpr("nameDest", "step", "0").dropna()).groupBy(
        "nameDest", "step"
    )
    sender_count = F.zeroifnull(
        F.sum("newcomers").over(_lookback_window("nameDest"))
    ).alias("receiver_senders")
    return hourly.agg(F.sum("newcomers").alias("newcomers")).select(
        "nameDest", "step", sender_count
    )


def build_account_history(transactions: DataFrame) -> DataFrame:
    """Compute per `row_id` the sender's prior activity, the receiver's prior sender count and a first-contact flag.

    `balance_jump` is the change in the sender's balance since its previous transaction (the latest by step,
    then `row_id`). A feature is null if the step or an account it depends on is null.
    """
    columns = ["row_id", F.col("step").cast("bigint"), "nameOrig", "nameDest", "amount"]
    df = materialize(
        transactions.select(*columns, "oldbalanceOrg", "newbalanceOrig"), "transactions"
    )
    receiver_key = ["nameDest", "step"]
    sender_key = ["nameOrig", "step"]
    hot_contacts, hot_receivers, hot_senders = find_hot_keys(
        df, _CONTACT_COLUMNS, receiver_key, sender_key
    )
    first_contacts = _first_contacts(df)

    joined = salted_join(
        df,
        first_contacts.withColumn("is_first", F.lit(True)),
        _CONTACT_COLUMNS,
        "left",
        hot_contacts,
    )
    joined = joined.withColumn(
        "new_receiver", F.when(F.expr(_IS_CONTACT), F.col("is_first").isNotNull())
    )
    joined = salted_join(
        joined.drop("is_first"),
        _receiver_features(df, first_contacts),
        receiver_key,
        "left",
        hot_receivers,
    )
    joined = salted_join(
        joined.drop("nameDest"), _sender_features(df), sender_key, "left", hot_senders
    )
    return joined.select(
        "row_id",
        "sent_before",
        f"sent_{RECENT_STEPS}h",
        "mean_amount_before",
        "steps_since_last",
        nan_to_null(F.col("oldbalanceOrg") - F.col("last_balance")).alias(
            "balance_jump"
        ),
        "receiver_senders",
        "new_receiver",
    )


def write_account_history(transactions: DataFrame, path: str) -> DataFrame:
    """Write the `build_account_history` features (no label) to the new directory `path` and read them back."""
    features = build_account_history(transactions)
    features.write.parquet(path)
    return transactions.sparkSession.read.schema(features.schema).parquet(path)
