"""Streaming jobs that aggregate alerts into cases, bursts and escalations for analysts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.days import ntz_to_utc_timestamp
from riskloom.functions.values import row_hash, sum_subtotals
from riskloom.functions.verdicts import is_alert
from riskloom.models.trees import FraudModel
from riskloom.operators.messages import parse_valid_messages
from riskloom.operators.scoring import score
from riskloom.operators.skew import salted_join, tiled_join
from riskloom.schema import (
    ACCOUNT_FIELDS,
    MESSAGE_ID,
    MESSAGE_ID_SCHEMA,
    UNLABELLED_FIELDS,
)
from riskloom.session import column_names
from riskloom.sources import files
from riskloom.sources.lake import DailyPartitionedTable
from riskloom.sources.sinks import TableSpec, ParquetTable
from riskloom.sources.topics import Topic
from riskloom.sources.upserts import UpsertTable
from riskloom.streaming.runner import StreamRun, with_cached_batch

ESCALATION_SCHEMA = (
    "transfer_partition bigint, transfer_offset bigint, cashout_partition bigint, cashout_offset bigint, "
    "account string, transfer_amount double, cashout_amount double"
)
_LEGS_SPEC = TableSpec(
    f"{MESSAGE_ID_SCHEMA}, leg string, account string, amount double, sent_at timestamp_ntz, batch_id bigint, "
    "batch_date date"
)


def _read_scored_stream(topic: Topic, model: FraudModel, run: StreamRun) -> DataFrame:
    return score(
        parse_valid_messages(run.subscribe(topic), optional=ACCOUNT_FIELDS), model
    )


def _read_alert_stream(
    topic: Topic, model: FraudModel, run: StreamRun, *extra_cols: Column | str
) -> DataFrame:
    alerts = _read_scored_stream(topic, model, run).filter(is_alert())
    return alerts.select(
        *MESSAGE_ID, "sent_at", "batch_date", "nameDest", "amount", "score", *extra_cols
    )


def _time_bucket(length: timedelta) -> Column:
    return F.floor(
        F.unix_seconds(ntz_to_utc_timestamp("sent_at")) / length.total_seconds()
    )


def case_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the output table for `start_cases`."""
    schema = (
        f"case_id string, {MESSAGE_ID_SCHEMA}, first_sent_at timestamp_ntz, last_sent_at timestamp_ntz, "
        "copies bigint, nameDest string, amount double, prediction_proba double, step int"
    )
    return UpsertTable(spark, path, schema, ["case_id"], sorted_by=["step"])


def start_cases(
    topic: Topic, model: FraudModel, table: UpsertTable, run: StreamRun
) -> StreamingQuery:
    """Merge alerts for the same transaction into one case, regardless of the time between them.

    A case references its earliest message, even if it arrives out of order. `case_id` is stable.
    """
    alerts = _read_alert_stream(
        topic, model, run, "step", row_hash(UNLABELLED_FIELDS).alias("case_id")
    )

    @with_cached_batch
    def upsert_cases(batch: DataFrame, batch_id: int) -> None:
        initial_stats = {
            "first_sent_at": F.col("sent_at"),
            "last_sent_at": F.col("sent_at"),
            "copies": F.lit(1),
        }
        new_cases = (
            batch.withColumns(initial_stats)
            .withColumnRenamed("score", "prediction_proba")
            .select(table.columns)
        )
        # Duplicates of a transaction have the same step, so this filter prunes most stored cases.
        step_filter = F.isnull("step") | F.col("step").between(
            *batch.agg(F.min("step"), F.max("step")).first()
        )
        cases = (
            new_cases.union(
                table.read(among=batch.select("case_id").distinct(), where=step_filter)
            )
            .groupBy("case_id", "step")
            .agg(
                F.min(
                    F.struct("first_sent_at", *MESSAGE_ID, "nameDest", "amount")
                ).alias("first"),
                F.max("last_sent_at").alias("last_sent_at"),
                F.sum("copies").alias("copies"),
                F.max("prediction_proba").alias("prediction_proba"),
            )
        )
        table.upsert(batch_id, cases.select("*", "first.*"))

    return run.count_into(table, alerts, upsert_cases)


def burst_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the output table for `start_bursts`."""
    schema = (
        "nameDest string, first_sent_at timestamp_ntz, last_sent_at timestamp_ntz, alerts bigint, "
        "total_amount double, max_score double"
    )
    return UpsertTable(
        spark, path, schema, ["nameDest", "first_sent_at"], sorted_by=["last_sent_at"]
    )


def _aggregate_bursts(partial_bursts: DataFrame, group_col: str) -> DataFrame:
    aggregated = partial_bursts.groupBy("nameDest", group_col).agg(
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("last_sent_at").alias("last_sent_at"),
        F.sum("alerts").alias("alerts"),
        sum_subtotals("total_amount").alias("total_amount"),
        F.max("max_score").alias("max_score"),
    )
    return aggregated.drop(group_col)


def _merge_adjacent_bursts(partial_bursts: DataFrame, max_gap: timedelta) -> DataFrame:
    window = Window.partitionBy("nameDest").orderBy("first_sent_at")
    previous_end = F.max("last_sent_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_bursts.withColumn(
        "is_start", F.col("first_sent_at") > previous_end + F.lit(max_gap)
    )
    return _aggregate_bursts(
        flagged.withColumn("burst", F.count_if("is_start").over(window)), "burst"
    )


def start_bursts(
    topic: Topic,
    model: FraudModel,
    table: UpsertTable,
    run: StreamRun,
    max_gap: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Sessionize each recipient's alerts into bursts separated by gaps longer than `max_gap`.

    Spark's session windows emit a session only after the watermark closes it. This table also stores
    open bursts and merges each micro-batch into them, so a late alert can merge two bursts.
    Alerts in the same `max_gap`-sized time bucket always belong to one burst and are pre-aggregated,
    so a hot account contributes only one row per bucket.
    """

    @with_cached_batch
    def upsert_bursts(batch: DataFrame, batch_id: int) -> None:
        single_alerts = batch.select(
            "nameDest",
            _time_bucket(max_gap).alias("slot"),
            F.col("sent_at").alias("first_sent_at"),
            F.col("sent_at").alias("last_sent_at"),
            F.lit(1).alias("alerts"),
            F.zeroifnull("amount").alias("total_amount"),
            F.col("score").alias("max_score"),
        )
        cutoff = batch.agg((F.min("sent_at") - F.lit(max_gap)).cast("string")).first()[
            0
        ]
        lookback_filter = F.col("last_sent_at") >= F.lit(cutoff).cast("timestamp_ntz")
        existing = table.read(
            among=batch.select("nameDest").distinct(), where=lookback_filter
        )
        bursts = _merge_adjacent_bursts(
            _aggregate_bursts(single_alerts, "slot").unionByName(existing), max_gap
        )
        table.upsert(batch_id, bursts, delete=existing)

    return run.count_into(
        table,
        _read_alert_stream(topic, model, run).filter(F.isnotnull("nameDest")),
        upsert_bursts,
    )


def _join_legs(
    transfer_legs: DataFrame, cashout_legs: DataFrame, within: timedelta
) -> DataFrame:
    """Join transfers to cash-outs on account and time bucket, to avoid comparing messages far apart in time."""
    bucket = _time_bucket(within)

    def select_leg(leg_type: str, df: DataFrame, bucket_col: Column) -> DataFrame:
        return df.filter(F.col("leg") == leg_type).select(
            "account",
            bucket_col.alias("slot"),
            F.col("topic_partition").alias(f"{leg_type}_partition"),
            F.col("topic_offset").alias(f"{leg_type}_offset"),
            F.col("amount").alias(f"{leg_type}_amount"),
            F.col("sent_at").alias(f"{leg_type}_time"),
        )

    transfers = select_leg(
        "transfer", transfer_legs, F.explode(F.array(bucket, bucket + 1))
    )
    in_window = F.col("cashout_time").between(
        F.col("transfer_time"), F.col("transfer_time") + F.lit(within)
    )
    pairs = tiled_join(
        transfers, select_leg("cashout", cashout_legs, bucket), ["account", "slot"]
    ).filter(in_window)
    return pairs.select(column_names(ESCALATION_SCHEMA))


def _find_candidate_legs(
    legs: ParquetTable, batch: DataFrame, within: timedelta
) -> DataFrame:
    """Return stored legs that share an account with a leg in `batch` and are in the same or an adjacent time bucket."""
    start_date, end_date = (
        F.to_date(F.col("sent_at") + F.lit(offset)) for offset in (-within, within)
    )
    days = {
        day
        for (day,) in batch.select(F.explode(F.sequence(start_date, end_date)))
        .distinct()
        .collect()
    }
    table = DailyPartitionedTable(batch.sparkSession, legs.path, legs.layout.schema)
    bucket = _time_bucket(within)
    join_keys = batch.select(
        "account", F.explode(F.sequence(bucket - 1, bucket + 1)).alias("slot")
    ).distinct()
    stored_legs = table.read_days(days.intersection(table.days())).withColumn(
        "slot", bucket
    )
    return salted_join(stored_legs, join_keys, ["account", "slot"])


def start_escalations(
    topic: Topic,
    model: FraudModel,
    path: str,
    run: StreamRun,
    within: timedelta = timedelta(hours=2),
) -> StreamingQuery:
    """Match each alerted transfer to every cash-out its recipient makes in the following `within` interval.

    The two legs may arrive in either order and arbitrarily late. Both are stored in the checkpoint
    directory, partitioned by day, and each micro-batch writes the pairs it completes to a partition
    of `path`. The join for a hot account is spread across multiple tasks.
    """
    is_transfer = (F.col("type") == "TRANSFER") & is_alert()
    is_cashout = F.col("type") == "CASH_OUT"
    leg_cols = {
        "leg": F.when(is_transfer, "transfer").when(is_cashout, "cashout"),
        "account": F.when(is_transfer, F.col("nameDest")).when(
            is_cashout, F.col("nameOrig")
        ),
    }
    messages = (
        _read_scored_stream(topic, model, run)
        .withColumns(leg_cols)
        .filter(F.isnotnull("account"))
    )
    spark = messages.sparkSession
    if files.find(spark, path, "batch_id=*"):
        run.require_progress(spark, path)
    legs = ParquetTable(spark, f"{run.checkpoint}/legs", _LEGS_SPEC)

    @with_cached_batch
    def write_pairs(candidates: DataFrame, batch_id: int) -> None:
        new = candidates.filter(F.col("batch_id") == batch_id)
        old = candidates.filter(F.col("batch_id") < batch_id)
        pairs = _join_legs(new, candidates, within).union(_join_legs(old, new, within))
        partition_path = f"{path}/batch_id={batch_id}"
        if files.exists(spark, partition_path):
            pairs = pairs.exceptAll(
                files.read_or_empty(spark, partition_path, ESCALATION_SCHEMA)
            )
        pairs.write.mode("append").parquet(partition_path)

    @with_cached_batch
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        legs.add(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        write_pairs(_find_candidate_legs(legs, batch, within), batch_id)

    return run.for_each_batch(
        messages.select(*MESSAGE_ID, *leg_cols, "amount", "sent_at", "batch_date"),
        write_batch,
    )
