"""Individual job steps, each run in isolation on its usual input.

Use them to inspect a row at any stage of the pipeline, for example to debug an unexpected
verdict.
"""

from dataclasses import replace

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import balances, measures, verdicts
from riskloom.functions.values import nan_to_null
from riskloom.jobs import daily
from riskloom.jobs.training import evaluate_aliases
from riskloom.models.boosting import fit_boosted_trees
from riskloom.models.trees import NODE_SCHEMA, trees_to_nodes
from riskloom.operators import cleaning, evaluation, features, messages
from riskloom.operators.requests import with_verdicts, validate_requests
from riskloom.operators.scoring import score
from riskloom.plans.outputs import (
    new_backfill_run,
    new_alert_outputs,
    new_lake,
    new_run_log,
    new_table,
)
from riskloom.schema import CORE_FIELDS, MESSAGE_ID, MESSAGE_SCHEMA
from riskloom.session import create_small_dataframe
from riskloom.sources.inputs import Inputs
from riskloom.sources.registry import PRODUCTION
from riskloom.sources.sinks import JdbcTable, TableSpec, create_embedded_database
from riskloom.streaming import alerts, tables

# Spark config key for the JDBC URL used by `jdbc_alert_sink`.
ALERT_DATABASE_SETTING = "spark.riskloom.alerts.url"


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incoming rows with the declared schema."""
    return Inputs(spark, data_dir).daily()


def batch_date_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each incoming row's batch date from its file name."""
    return cleaning.with_batch_date(Inputs(spark, data_dir).daily()).select(
        "row_id", "file_name", "batch_date"
    )


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the dated rows within each day, keeping the label columns."""
    return Inputs(spark, data_dir).silver()


def strip_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the label columns from the incoming rows."""
    return cleaning.strip_labels(Inputs(spark, data_dir).daily())


def inference_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's inference timestamp, which is constant within a run."""
    inputs = Inputs(spark, data_dir)
    return daily.build_gold(inputs.silver(), inputs.production).select(
        "row_id", "batch_date", "inference_timestamp"
    )


def gold_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold table and read back all columns, including the score, model version and run."""
    inputs = Inputs(spark, data_dir)
    lake = new_lake(spark)
    daily.write_silver(cleaning.filter_dated_rows(inputs.daily()), lake)
    daily.write_gold(lake, lake.silver.days(), inputs.production)
    return lake.gold.read()


def scored_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and return the prediction count it reports for each day."""
    inputs = Inputs(spark, data_dir)
    lake = new_lake(spark)
    prediction_counts = daily.run_daily(
        lake, inputs.registry, daily.write_bronze(inputs.daily(), lake)
    )
    return create_small_dataframe(
        spark, prediction_counts.items(), "batch_date date, predictions bigint"
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the columns that must not be used as features from the training data."""
    return features.drop_non_features(Inputs(spark, data_dir).history())


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw features and label of each labelled training row."""
    return features.training_frame(Inputs(spark, data_dir).history())


def origin_balance_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discrepancy between each incoming row's amount and its origin balance change."""
    error = balances.origin_balance_error()
    return (
        Inputs(spark, data_dir)
        .daily()
        .select("row_id", error.alias("errorBalanceOrig"))
    )


def destination_balance_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discrepancy between each incoming row's amount and its destination balance change."""
    error = balances.destination_balance_error()
    return (
        Inputs(spark, data_dir)
        .daily()
        .select("row_id", error.alias("errorBalanceDest"))
    )


def account_empty_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming rows that leave the origin account empty."""
    flag = balances.FeatureStep().account_empty_flag()
    return (
        Inputs(spark, data_dir).daily().select("row_id", flag.alias("is_account_empty"))
    )


def suspicious_destination_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming rows where a suspiciously large part of the amount was not credited to the destination."""
    flag = balances.FeatureStep().suspicious_destination_flag()
    return (
        Inputs(spark, data_dir)
        .daily()
        .select("row_id", flag.alias("is_error_destiny_suspicious"))
    )


def feature_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the MLlib feature vector for each training row and return it as an array."""
    features_df = features.BalanceFeatures().transform(
        Inputs(spark, data_dir).history()
    )
    assembled_df = features.feature_assembler().transform(features_df)
    return assembled_df.select(
        "row_id",
        F.transform(vector_to_array("features"), nan_to_null).alias("features"),
    )


def fit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training data and return one row per tree node, in the registry's storage format."""
    nodes = trees_to_nodes(
        fit_boosted_trees(Inputs(spark, data_dir).history()).model.trees
    )
    return create_small_dataframe(
        spark, [tuple(node.values()) for node in nodes], NODE_SCHEMA
    )


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production model's margin and fraud probability for each silver row."""
    return (
        Inputs(spark, data_dir)
        .scored_silver()
        .selectExpr("row_id", "margin", "score AS probability")
    )


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production model's predicted class for each silver row."""
    prediction = verdicts.predicted_class().alias("prediction_isfraud")
    return Inputs(spark, data_dir).scored_silver().select("row_id", prediction)


def _history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Inputs(spark, data_dir)
        .scored_history()
        .agg(*measures.confusion_counts(verdicts.is_alert()))
    )


def recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's recall on the training data."""
    return _history_counts(spark, data_dir).select(
        "tp", "fn", measures.recall().alias("recall")
    )


def fbeta(spark: SparkSession, data_dir: str, beta: float = 2.0) -> DataFrame:
    """Compute the production model's F-beta score on the training data."""
    return _history_counts(spark, data_dir).select(
        "tp", "fp", "fn", measures.f_beta(beta=beta).alias("f_beta")
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's average precision on the training data."""
    return evaluation.model_quality(Inputs(spark, data_dir).scored_history()).select(
        "average_precision"
    )


def run_metrics_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the production model once and return the resulting run log."""
    inputs = Inputs(spark, data_dir)
    run_log = new_run_log(spark)
    evaluate_aliases(inputs.history(), inputs.registry, run_log, [PRODUCTION])
    return run_log.read().withColumn("params", F.to_json("params"))


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed fields of the requests that pass validation."""
    return (
        validate_requests(Inputs(spark, data_dir).requests())
        .filter("is_valid")
        .select("request_id", *CORE_FIELDS)
    )


def _scored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return score(
        validate_transactions(spark, data_dir), Inputs(spark, data_dir).production
    )


def round_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's score before and after rounding."""
    rounded_score = verdicts.rounded_probability()
    return _scored_requests(spark, data_dir).select(
        "request_id", "score", rounded_score.alias("probability")
    )


def type_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's score before and after masking low-risk transaction types."""
    masked_score = verdicts.mask_score_by_type()
    return _scored_requests(spark, data_dir).select(
        "request_id", "type", "score", masked_score.alias("gated_score")
    )


def decision_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's final probability, prediction and decision."""
    decisions_df = with_verdicts(
        validate_transactions(spark, data_dir), Inputs(spark, data_dir).production
    )
    return decisions_df.select("request_id", "probability", "prediction", "decision")


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each incoming row to the JSON payload that the publisher would send."""
    return (
        Inputs(spark, data_dir)
        .daily()
        .select("row_id", messages.encode_payload().cast("string").alias("json"))
    )


def message_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return the distinct messages received."""
    received_table = new_table(spark, "received", TableSpec(MESSAGE_SCHEMA))
    run = new_backfill_run(spark)
    stream_df = run.subscribe(Inputs(spark, data_dir).topic())
    run.for_each_batch(
        stream_df, lambda batch_df, _: received_table.add(batch_df)
    ).awaitTermination()
    return received_table.read()


def payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each delivered message's payload to a string."""
    return (
        Inputs(spark, data_dir)
        .messages()
        .select(*MESSAGE_ID, messages.decode_payload().alias("text"))
    )


def json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered message's parse status and transaction struct (null if unparseable)."""
    transaction = F.when(messages.is_parseable(), F.struct(*CORE_FIELDS)).alias(
        "transaction"
    )
    return messages.parse_messages(Inputs(spark, data_dir).messages()).select(
        *MESSAGE_ID, "status", transaction
    )


def struct_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each parseable message's transaction into the model's input columns."""
    return messages.parse_valid_messages(Inputs(spark, data_dir).messages()).select(
        *MESSAGE_ID, *CORE_FIELDS
    )


def alert_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered message's fields, score and alert flag. All are null for corrupt messages."""
    inputs = Inputs(spark, data_dir)
    return messages.route_messages(inputs.messages(), inputs.production).select(
        alerts.SCORED_COLUMNS
    )


def filter_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered messages flagged as fraud."""
    return alert_flag(spark, data_dir).filter(F.col("is_fraud_alert"))


def filter_legitimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered messages that are parseable and not flagged as fraud."""
    return alert_flag(spark, data_dir).filter(~F.col("is_fraud_alert"))


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each parseable message in a streaming query."""
    inputs = Inputs(spark, data_dir)
    scores_table = new_table(spark, "scores", tables.SCORES_SPEC)
    tables.start_scoring(
        inputs.topic(), inputs.registry, scores_table, new_backfill_run(spark)
    ).awaitTermination()
    return scores_table.read().drop("batch_date")


def microbatch_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert stream and return each message's route and delivery count."""
    inputs = Inputs(spark, data_dir)
    outputs = new_alert_outputs(spark, receipts=True)
    alerts.start_alerts(
        inputs.topic(), inputs.registry, outputs, new_backfill_run(spark)
    ).awaitTermination()
    return (
        outputs.receipts.read()
        .groupBy(*MESSAGE_ID, "route")
        .agg(F.sum("deliveries").alias("deliveries"))
    )


def jdbc_alert_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write alerts to a JDBC table and read them back. Local sessions use embedded Derby if no URL is set."""
    url = spark.conf.get(ALERT_DATABASE_SETTING, None) or create_embedded_database(
        spark
    )
    jdbc_table = JdbcTable(spark, url, alerts.ALERT_TABLE, alerts.ALERTS)
    inputs = Inputs(spark, data_dir)
    outputs = replace(new_alert_outputs(spark), alerts=jdbc_table)
    alerts.start_alerts(
        inputs.topic(), inputs.registry, outputs, new_backfill_run(spark)
    ).awaitTermination()
    return outputs.alerts.read().select(alerts.SCORED_COLUMNS)
