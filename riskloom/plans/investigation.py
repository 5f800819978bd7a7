"""Reports for analysts investigating fraud alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs.profiles import ReceiverProfiles
from riskloom.operators import anomalies, explanation, graphs, investigation
from riskloom.operators.cleaning import filter_dated_rows
from riskloom.operators.scoring import score
from riskloom.sources.inputs import Inputs
from riskloom.workspace import materialize, new_folder


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 alerts per day by expected loss."""
    return investigation.review_queue(Inputs(spark, data_dir).silver_alerts())


def alert_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three features per alert that raise its score the most relative to their medians."""
    inputs = Inputs(spark, data_dir)
    medians = explanation.feature_medians(inputs.history(), inputs.production)
    return explanation.reason_codes(inputs.silver_alerts(), inputs.production, medians)


def alert_receiver_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with its receiver's inbound activity over the trailing 24 hours."""
    return investigation.receiver_activity(Inputs(spark, data_dir).scored_silver())


def transfer_cashout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers cashed out in full within a day, and count how many of the two legs the model flagged."""
    return investigation.transfer_cashout_pairs(Inputs(spark, data_dir).scored_silver())


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Draw a weighted random sample of unflagged transactions to estimate false negatives by manual review."""
    return investigation.audit_sample(
        Inputs(spark, data_dir).scored_silver(), seed=seed
    )


def receiver_risk_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build receiver profiles from all earlier days, then upsert the latest day twice to simulate a retry."""
    scored_df = (
        Inputs(spark, data_dir)
        .scored_silver()
        .select("batch_date", "nameDest", "amount", "score")
    )
    scored_df = materialize(scored_df, "scored")
    is_latest = F.col("batch_date") == scored_df.agg(F.max("batch_date")).first()[0]
    profiles = ReceiverProfiles(spark, new_folder(spark, "receiver-profiles"))
    for batch_filter in (~is_latest, is_latest, is_latest):
        profiles.merge(scored_df.filter(batch_filter))
    return profiles.read()


def alert_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by alerts into rings (connected components) so they can be investigated together."""
    return graphs.alert_rings(Inputs(spark, data_dir).silver_alerts())


def fraud_money_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all accounts that funds from confirmed fraud could have reached through subsequent transfers."""
    return graphs.trace_fraud(Inputs(spark, data_dir).silver())


def account_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every account involved in a risky payment by propagating risk from its alerted senders."""
    inputs = Inputs(spark, data_dir)
    # Duplicate rows produce the same edges, so there is no need to deduplicate first.
    return graphs.propagate_risk(
        score(filter_dated_rows(inputs.daily()), inputs.production)
    )


def unlabelled_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's unflagged transactions by anomaly score, using the history as the baseline."""
    inputs = Inputs(spark, data_dir)
    return anomalies.rank_unflagged_anomalies(inputs.scored_silver(), inputs.history())
