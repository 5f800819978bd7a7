"""Review queues and account context for analysts investigating scored transactions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.values import sum_amounts, nan_to_null, sum_subtotals
from riskloom.functions.verdicts import is_alert, predicted_class
from riskloom.operators.skew import salted_join
from riskloom.workspace import materialize

# Partition each receiver's history into time blocks this many windows long, so no single task processes all of it.
_WINDOWS_PER_BLOCK = 32


def review_queue(alerts: DataFrame, size: int = 50) -> DataFrame:
    """Return each day's top `size` alerts by expected loss (score times amount).

    Spark keeps only the top rows of each task before the shuffle, so high-volume days do not cause skew.
    """
    loss_window = Window.partitionBy("batch_date").orderBy(
        F.desc("expected_loss"), "row_id"
    )
    return (
        alerts.filter(F.col("amount") > 0)
        .withColumn("expected_loss", F.col("score") * F.col("amount"))
        .withColumn("place", F.row_number().over(loss_window))
        .filter(F.col("place") <= size)
        .select(
            "batch_date",
            "place",
            "row_id",
            "nameOrig",
            "nameDest",
            "amount",
            "score",
            "expected_loss",
        )
    )


def audit_sample(scored: DataFrame, size: int = 20, seed: int = 42) -> DataFrame:
    """Return a random sample of unflagged rows, stratified by day and score band of width 0.1.

    `weight` is the number of rows that each sampled row represents. Sampling uses a seeded hash of
    `row_id`, so it does not depend on the order or the partitioning of the input.
    """
    strata_cols = ["batch_date", "band"]
    band = F.floor(F.col("score") * 10).cast("int").alias("band")
    unflagged = materialize(
        scored.filter(~is_alert()).select("batch_date", band, "row_id"), "unflagged"
    )
    sampling_window = Window.partitionBy(*strata_cols).orderBy(
        F.xxhash64(F.lit(seed), "row_id"), "row_id"
    )
    sampled = unflagged.withColumn("draw", F.row_number().over(sampling_window)).filter(
        F.col("draw") <= size
    )
    counts = unflagged.groupBy(*strata_cols).agg(F.count("*").alias("stratum_rows"))
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))
    return sampled.join(counts, strata_cols).select(
        *strata_cols, "draw", "row_id", "stratum_rows", weight.alias("weight")
    )


def receiver_activity(scored: DataFrame, hours: int = 24) -> DataFrame:
    """For each alert, total its receiver's inbound activity over the trailing `hours` steps, including its own.

    Rows are pre-aggregated by receiver and step, so a high-volume merchant adds only one row per hour.
    """
    activity = materialize(
        scored.select(
            "row_id", "nameDest", "step", "amount", is_alert().alias("alert")
        ),
        "activity",
    )
    hourly = (
        activity.dropna(subset=["nameDest", "step"])
        .groupBy("nameDest", "step")
        .agg(
            F.count("*").alias("received"),
            F.count_if("alert").alias("alerts"),
            F.sum("amount").alias("amount"),
        )
    )
    hour = F.col("step").cast("bigint")
    current_block = F.floor(hour / (hours * _WINDOWS_PER_BLOCK))
    last_overlapping_block = F.floor((hour + hours - 1) / (hours * _WINDOWS_PER_BLOCK))
    trailing_window = (
        Window.partitionBy("nameDest", "block").orderBy(hour).rangeBetween(1 - hours, 0)
    )
    rolling_totals = (
        hourly.withColumn(
            "block", F.explode(F.sequence(current_block, last_overlapping_block))
        )
        .select(
            "nameDest",
            "step",
            ((F.col("block") == current_block) & (F.col("alerts") > 0)).alias("needed"),
            F.sum("received").over(trailing_window).alias(f"received_{hours}h"),
            F.sum("alerts").over(trailing_window).alias(f"alerts_{hours}h"),
            nan_to_null(F.zeroifnull(F.sum("amount").over(trailing_window))).alias(
                f"amount_{hours}h"
            ),
        )
        .filter("needed")
    )
    alerts = activity.filter("alert").select("row_id", "nameDest", "step")
    metric_cols = [f"{name}_{hours}h" for name in ("received", "alerts", "amount")]
    return salted_join(alerts, rolling_totals, ["nameDest", "step"], "left").select(
        *alerts.columns, *metric_cols
    )


def transfer_cashout_pairs(scored: DataFrame, max_steps: int = 24) -> DataFrame:
    """Match each transfer to its receiver's first cash-out of the same amount within `max_steps`.

    Unmatched transfers are dropped. Cash-outs are deduplicated by account, amount and step, since only
    the first can match, and the range join is binned into blocks of steps. A transfer therefore joins to
    at most one candidate per step across two blocks, regardless of the account's volume.
    """
    is_transfer = F.col("type") == "TRANSFER"
    legs = scored.filter(F.col("type").isin("TRANSFER", "CASH_OUT")).select(
        is_transfer.alias("is_transfer"),
        F.when(is_transfer, F.col("nameDest"))
        .otherwise(F.col("nameOrig"))
        .alias("account"),
        "amount",
        F.col("step").cast("bigint"),
        "row_id",
        predicted_class().alias("alerted"),
    )
    legs = materialize(legs.dropna(), "legs").withColumn(
        "block", F.floor(F.col("step") / (max_steps + 1))
    )

    join_keys = ["account", "amount", "block"]
    cashouts = (
        legs.filter(~F.col("is_transfer"))
        .groupBy(*join_keys, "step")
        .agg(
            F.min("row_id").alias("row_id"),
            F.min_by("alerted", "row_id").alias("alerted"),
        )
        .select(*join_keys, F.struct("step", "row_id", "alerted").alias("cashout"))
    )
    transfers = legs.filter("is_transfer").withColumn(
        "block", F.explode(F.array("block", F.col("block") + 1))
    )
    steps_apart = F.col("cashout.step") - F.col("step")
    return (
        salted_join(transfers, cashouts, join_keys)
        .filter(steps_apart.between(0, max_steps))
        .groupBy("row_id", "account", "amount", "step", "alerted")
        .agg(F.min("cashout").alias("cashout"))
        .select(
            F.col("row_id").alias("transfer_row_id"),
            F.col("cashout.row_id").alias("cashout_row_id"),
            "account",
            "amount",
            steps_apart.cast("int").alias("steps_apart"),
            (F.col("alerted") + F.col("cashout.alerted")).alias("alerted_legs"),
        )
    )


def receiver_profiles(scored: DataFrame) -> DataFrame:
    """Aggregate transaction counts, alert metrics and the active date range for each receiving account."""
    return (
        scored.filter(F.col("nameDest").isNotNull())
        .groupBy("nameDest")
        .agg(
            F.count("*").alias("transactions"),
            F.count_if(is_alert()).alias("alerts"),
            sum_amounts("amount", where=is_alert()).alias("alert_amount"),
            F.max("score").alias("max_score"),
            F.min("batch_date").alias("first_date"),
            F.max("batch_date").alias("last_date"),
            F.max(F.when(is_alert(), F.col("batch_date"))).alias("last_alert_date"),
        )
    )


def merge_profiles(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge the `receiver_profiles` of two disjoint datasets into one profile per receiver."""
    return (
        left.unionByName(right)
        .groupBy("nameDest")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("alerts").alias("alerts"),
            sum_subtotals("alert_amount").alias("alert_amount"),
            F.max("max_score").alias("max_score"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.max("last_alert_date").alias("last_alert_date"),
        )
    )
