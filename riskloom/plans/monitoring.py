"""Data quality reports covering completeness, consistency and drift from the training history."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import drift, quality, sketches
from riskloom.operators.cleaning import filter_dated_rows
from riskloom.operators.messages import parse_valid_messages, route_messages
from riskloom.operators.requests import validate_requests
from riskloom.sources.inputs import Inputs


def daily_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a calendar of daily files to identify missing dates."""
    return quality.file_calendar(Inputs(spark, data_dir).daily())


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, NaNs, distinct values and ranges for every column of every input file."""
    return quality.column_profile(Inputs(spark, data_dir).read("daily_transactions"))


def cross_day_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions duplicated in a later file. Deduplication is per day, so these duplicates reach gold."""
    return quality.cross_day_duplicates(Inputs(spark, data_dir).silver())


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions that remain after deduplication because their labels conflict."""
    return quality.label_conflicts(filter_dated_rows(Inputs(spark, data_dir).daily()))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts and amounts across bronze, silver and gold."""
    inputs = Inputs(spark, data_dir)
    return quality.expected_layers(filter_dated_rows(inputs.daily()), inputs.production)


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges of messages that were never consumed and therefore never scored."""
    return quality.offset_gaps(Inputs(spark, data_dir).messages())


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and alerts exceeding each lateness threshold to show when hourly aggregates are final."""
    inputs = Inputs(spark, data_dir)
    return quality.late_message_counts(
        route_messages(inputs.messages(), inputs.production), inputs.arrivals()
    )


def late_filed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's rows and alerts that reached the batch job days after their event date."""
    return quality.filing_delays(Inputs(spark, data_dir).scored_silver())


def daily_request_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation errors by date and reason to detect when a client starts sending invalid requests."""
    return quality.request_error_counts(
        validate_requests(Inputs(spark, data_dir).requests())
    )


def stream_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the transactions and alerts per hour that appear only in the daily files or only in the stream."""
    inputs = Inputs(spark, data_dir)
    return quality.reconcile_paths(
        filter_dated_rows(inputs.daily()),
        parse_valid_messages(inputs.messages()),
        inputs.production,
    )


def feature_report_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down errors, flags and alerts by transaction type and label as evidence for the safe-type rule."""
    return quality.feature_report(Inputs(spark, data_dir).scored_silver())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's daily drift from the training history."""
    inputs = Inputs(spark, data_dir)
    return drift.feature_drift(inputs.silver(), inputs.history())


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily score drift from the training history as an early warning that needs no labels."""
    inputs = Inputs(spark, data_dir)
    return drift.score_drift(inputs.scored_silver(), inputs.scored_history())


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the continuous features for split candidates and monitoring baselines."""
    return sketches.feature_percentiles(Inputs(spark, data_dir).silver())


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct senders, receivers and alerted receivers per day and trailing week."""
    return sketches.active_accounts(Inputs(spark, data_dir).scored_silver())


def approx_heavy_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receivers that account for at least 0.1% of all input rows."""
    return sketches.heavy_hitter_receivers(Inputs(spark, data_dir).daily())
