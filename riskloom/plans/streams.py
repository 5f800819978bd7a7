"""Streaming jobs, each run as a backfill over an entire input table."""

from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession

from riskloom.jobs.publishing import publish_transactions
from riskloom.jobs.recovery import RECOVERIES, alert_outcomes, recover_rejects
from riskloom.plans.outputs import (
    new_backfill_run,
    new_alert_outputs,
    new_table,
    new_topic,
)
from riskloom.schema import CORE_FIELDS
from riskloom.session import create_small_dataframe
from riskloom.sources.files import read_or_empty
from riskloom.sources.inputs import Inputs
from riskloom.streaming import alerts, decisions, incidents, monitors, tables
from riskloom.streaming.alerts import start_alerts
from riskloom.workspace import new_folder


def stream_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the entire topic with the production model and return the alert table."""
    inputs = Inputs(spark, data_dir)
    outputs = new_alert_outputs(spark)
    start_alerts(
        inputs.topic(), inputs.registry, outputs, new_backfill_run(spark)
    ).awaitTermination()
    return outputs.alerts.read().select(*alerts.SCORED_COLUMNS, "batch_id")


def legitimate_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten distinct unflagged messages from the alert stream's preview."""
    preview_rows: list[Row] = []

    def capture_preview(rows: list[Row], batch_id: int) -> None:
        alerts.log_preview(rows, batch_id)
        preview_rows.extend(
            [row for row in rows if row not in preview_rows][
                : alerts.PREVIEW_ROWS - len(preview_rows)
            ]
        )

    inputs = Inputs(spark, data_dir)
    outputs = replace(new_alert_outputs(spark), preview=capture_preview)
    start_alerts(
        inputs.topic(), inputs.registry, outputs, new_backfill_run(spark)
    ).awaitTermination()
    numbered_rows = [
        (row_number, *row) for row_number, row in enumerate(preview_rows, start=1)
    ]
    return create_small_dataframe(
        spark, numbered_rows, f"shown_as int, {alerts.SCORED_SCHEMA}"
    )


def replay_files_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily files through the publisher and alert stream, and return the resulting alerts."""
    inputs = Inputs(spark, data_dir)
    outputs = new_alert_outputs(spark)
    topic = new_topic(spark)
    publish_transactions(inputs.daily(), topic)
    start_alerts(
        topic, inputs.registry, outputs, new_backfill_run(spark)
    ).awaitTermination()
    return outputs.alerts.read().select(*CORE_FIELDS, "prediction_proba")


def recover_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess rejects with the lenient request validation rules and return all alerts and corrupt messages."""
    inputs = Inputs(spark, data_dir)
    outputs = new_alert_outputs(spark)
    start_alerts(
        inputs.topic(), inputs.registry, outputs, new_backfill_run(spark)
    ).awaitTermination()
    recoveries_table = new_table(spark, "recoveries", RECOVERIES)
    for _ in ("run", "retry"):
        recover_rejects(outputs, recoveries_table, inputs.production)
    return alert_outcomes(outputs.alerts.read(), recoveries_table.read())


def stream_archive_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic to bronze by day, keeping accounts and labels, for batch scoring and training."""
    bronze = new_table(spark, "bronze", tables.ARCHIVE_SPEC)
    rejects = new_table(spark, "rejects", alerts.REJECTS)
    topic = Inputs(spark, data_dir).topic()
    tables.start_archive(
        topic, bronze, rejects, new_backfill_run(spark)
    ).awaitTermination()
    return bronze.read().drop("row_id")


def stream_files_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table incrementally as daily files arrive, instead of in a daily batch."""
    inputs = Inputs(spark, data_dir)
    run = new_backfill_run(spark)
    gold = new_table(spark, "gold", tables.GOLD_SPEC)
    quarantine = new_table(spark, "quarantine", tables.UNDATED_SPEC)
    stream_df = inputs.stream("daily_transactions")
    tables.start_files_to_gold(
        stream_df, inputs.registry, gold, quarantine, run
    ).awaitTermination()
    return gold.read().drop("fingerprint")


def stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each parseable message with the model version that was in production when it was sent."""
    inputs = Inputs(spark, data_dir)
    run = new_backfill_run(spark)
    scores_table = new_table(spark, "scores", tables.SCORES_SPEC)
    tables.start_scoring_as_sent(
        inputs.topic(), inputs.registry, scores_table, run
    ).awaitTermination()
    return scores_table.read().drop("batch_date")


def stream_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the decision stream over all requests and return counts and amounts by day and outcome."""
    inputs = Inputs(spark, data_dir)
    run = new_backfill_run(spark)
    outputs = decisions.DecisionOutputs.in_folder(spark, new_folder(spark, "decisions"))
    decisions.start_decisions(
        inputs.stream("decision_requests"), inputs.registry, outputs, run
    ).awaitTermination()
    return outputs.daily_outcomes.read()


def stream_hourly_alert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, corrupt messages and alerts by the hour they were sent."""
    inputs = Inputs(spark, data_dir)
    run = new_backfill_run(spark)
    traffic_table = monitors.hourly_traffic_table(
        spark, new_folder(spark, "hourly-traffic")
    )
    monitors.start_hourly_traffic(
        inputs.topic(), inputs.production, traffic_table, run
    ).awaitTermination()
    return traffic_table.read()


def stream_live_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's precision, recall and F2 over one-day windows sliding every six hours."""
    inputs = Inputs(spark, data_dir)
    run = new_backfill_run(spark)
    quality_table = monitors.live_quality_table(
        spark, new_folder(spark, "live-quality")
    )
    monitors.start_live_quality(
        inputs.topic(), inputs.production, quality_table, run
    ).awaitTermination()
    return quality_table.read()


def stream_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one case per flagged transaction, deduplicating republished messages."""
    inputs = Inputs(spark, data_dir)
    run = new_backfill_run(spark)
    cases_table = incidents.case_table(spark, new_folder(spark, "cases"))
    incidents.start_cases(
        inputs.topic(), inputs.production, cases_table, run
    ).awaitTermination()
    return cases_table.read().drop("case_id", "step")


def stream_alert_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize alerts by destination account with a one-hour gap, so that each attack is a single incident."""
    inputs = Inputs(spark, data_dir)
    run = new_backfill_run(spark)
    bursts_table = incidents.burst_table(spark, new_folder(spark, "bursts"))
    incidents.start_bursts(
        inputs.topic(), inputs.production, bursts_table, run
    ).awaitTermination()
    return bursts_table.read()


def stream_transfer_cashout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join flagged transfers to cash-outs made by the destination account within two hours."""
    inputs = Inputs(spark, data_dir)
    path = new_folder(spark, "escalations")
    incidents.start_escalations(
        inputs.topic(), inputs.production, path, new_backfill_run(spark)
    ).awaitTermination()
    return read_or_empty(spark, path, incidents.ESCALATION_SCHEMA)
