"""Streaming monitoring metrics, aggregated by event time (`sent_at`).

Each micro-batch upserts only the windows it affects, so a late message updates its original window.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.days import utc_timestamp_to_ntz, ntz_to_utc_timestamp
from riskloom.functions.measures import (
    CONFUSION_COUNTS,
    confusion_counts,
    classification_metrics,
)
from riskloom.functions.values import sum_amounts, safe_divide, sum_subtotals
from riskloom.functions.verdicts import is_alert
from riskloom.models.trees import FraudModel
from riskloom.operators.cleaning import filter_labelled_rows
from riskloom.operators.messages import parse_valid_messages, route_messages
from riskloom.operators.scoring import score
from riskloom.schema import MESSAGE_ID
from riskloom.sources.topics import Topic
from riskloom.sources.upserts import UpsertTable
from riskloom.streaming.runner import StreamRun, with_cached_batch


def hourly_traffic_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the output table for `start_hourly_traffic`."""
    schema = (
        "hour_start timestamp_ntz, messages bigint, corrupt bigint, alerts bigint, "
        "alert_amount double, alert_rate double"
    )
    return UpsertTable(spark, path, schema, ["hour_start"])


def start_hourly_traffic(
    topic: Topic, model: FraudModel, table: UpsertTable, run: StreamRun
) -> StreamingQuery:
    """Count messages, corrupt messages and alerts per clock hour. The alert rate excludes corrupt messages."""
    routed = route_messages(run.subscribe(topic), model).select(
        *MESSAGE_ID, "sent_at", "batch_date", "route", "amount"
    )
    is_alert_route = F.col("route") == "alert"

    def aggregate_by_hour(messages: DataFrame) -> DataFrame:
        hourly_counts = messages.groupBy(
            F.window(ntz_to_utc_timestamp("sent_at"), "1 hour")
        ).agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("route") == "corrupt").alias("corrupt"),
            F.count_if(is_alert_route).alias("alerts"),
            sum_amounts("amount", where=is_alert_route).alias("alert_amount"),
        )
        return hourly_counts.withColumn(
            "hour_start", utc_timestamp_to_ntz("window.start")
        ).drop("window")

    @with_cached_batch
    def upsert_totals(hourly_counts: DataFrame, batch_id: int) -> None:
        totals = (
            hourly_counts.unionByName(
                table.read(among=hourly_counts.select("hour_start")).drop("alert_rate")
            )
            .groupBy("hour_start")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("messages", "corrupt", "alerts")
                ],
                sum_subtotals("alert_amount").alias("alert_amount"),
            )
        )
        table.upsert(
            batch_id,
            totals.withColumn(
                "alert_rate",
                safe_divide("alerts", F.col("messages") - F.col("corrupt")),
            ),
        )

    return run.count_into(
        table,
        routed,
        lambda batch, batch_id: upsert_totals(aggregate_by_hour(batch), batch_id),
    )


def live_quality_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the output table for `start_live_quality`."""
    schema = (
        "window_start timestamp_ntz, tp bigint, fp bigint, fn bigint, tn bigint, "
        "precision double, recall double, f2 double"
    )
    return UpsertTable(spark, path, schema, ["window_start"])


def start_live_quality(
    topic: Topic,
    model: FraudModel,
    table: UpsertTable,
    run: StreamRun,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Compute the model's classification metrics on labelled messages over sliding windows."""
    scored = score(
        filter_labelled_rows(
            parse_valid_messages(run.subscribe(topic), optional=["isFraud"])
        ),
        model,
    )
    scored = scored.select(*MESSAGE_ID, "sent_at", "batch_date", "isFraud", "score")

    def aggregate_by_window(messages: DataFrame) -> DataFrame:
        counts = messages.groupBy(
            F.window(ntz_to_utc_timestamp("sent_at"), length, slide)
        ).agg(*confusion_counts(is_alert()))
        return counts.withColumn(
            "window_start", utc_timestamp_to_ntz("window.start")
        ).drop("window")

    @with_cached_batch
    def upsert_totals(counts: DataFrame, batch_id: int) -> None:
        totals = (
            counts.unionByName(
                table.read(among=counts.select("window_start")).select(counts.columns)
            )
            .groupBy("window_start")
            .agg(*[F.sum(name).alias(name) for name in CONFUSION_COUNTS])
        )
        table.upsert(batch_id, totals.withColumns(classification_metrics()))

    return run.count_into(
        table,
        scored,
        lambda batch, batch_id: upsert_totals(aggregate_by_window(batch), batch_id),
    )
