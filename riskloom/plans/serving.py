"""Serving queries that produce features, scores, decisions and messages for entire tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.days import end_of_day
from riskloom.functions.verdicts import is_alert, is_risky_type, predicted_class
from riskloom.jobs.decisions import decide_requests
from riskloom.jobs.history import write_account_history
from riskloom.jobs.publishing import publish_transactions
from riskloom.models.trees import FraudModel
from riskloom.operators import messages, requests
from riskloom.operators.features import BalanceFeatures
from riskloom.operators.scoring import score, score_as_of
from riskloom.plans.outputs import new_backfill_run, new_table
from riskloom.schema import (
    ACCOUNT_FIELDS,
    ALL_FIELDS,
    CORE_FIELDS,
    DERIVED_FEATURES,
    LABEL_FIELDS,
    MESSAGE_ID,
)
from riskloom.sources.inputs import Inputs
from riskloom.sources.registry import CHALLENGER, PRODUCTION, ModelRegistry
from riskloom.sources.topics import FolderTopic
from riskloom.streaming.tables import SCORES_SPEC, start_scoring
from riskloom.workspace import new_folder


def balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four balance-consistency features for every input row."""
    return (
        BalanceFeatures()
        .transform(Inputs(spark, data_dir).daily())
        .select("row_id", *DERIVED_FEATURES)
    )


def account_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features from the prior activity of each silver row's sender and receiver."""
    return write_account_history(
        Inputs(spark, data_dir).silver(), new_folder(spark, "account-history")
    )


def score_with_alias(
    spark: SparkSession, data_dir: str, alias: str = CHALLENGER
) -> DataFrame:
    """Predict the fraud probability and class of every input row using the model version `alias` points to."""
    inputs = Inputs(spark, data_dir)
    model = inputs.registry.load(alias)
    return score(inputs.daily(), model).select(
        "row_id",
        F.lit(model.version).cast("bigint").alias("version"),
        F.col("score").alias("probability"),
        predicted_class().alias("prediction"),
    )


def _daily_serving_stats(
    path: str, scored_df: DataFrame, model: FraudModel, is_flagged: Column
) -> DataFrame:
    return scored_df.groupBy(
        F.lit(path).alias("path"), F.col("batch_date").alias("item_date")
    ).agg(
        F.lit(model.name).alias("model_name"),
        F.lit(model.version).cast("bigint").alias("version"),
        F.count("*").alias("scored"),
        F.avg("score").alias("mean_score"),
        F.count_if(is_flagged).alias("flagged"),
    )


def serve_named_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily scoring stats per serving path, with the stream using a separate model in the same registry."""
    inputs = Inputs(spark, data_dir)
    registry = ModelRegistry(spark, new_folder(spark, "registry"))
    versions = list(inputs.registry.load_all().values())
    aliases = inputs.registry.aliases()
    for name, models, alias in (
        ("daily", versions, PRODUCTION),
        ("live", versions[::-1], CHALLENGER),
    ):
        registered_models = {
            model.version: registry.named(name).register(model) for model in models
        }
        registry.set_alias(
            f"{name}@{PRODUCTION}", registered_models[aliases[alias]].version
        )
    daily_model = registry.load(f"daily@{PRODUCTION}")
    live_model = registry.load(f"live@{PRODUCTION}")

    risky_df = requests.validate_requests(inputs.requests()).filter(
        F.col("is_valid") & is_risky_type()
    )
    decisions_df = score(
        requests.with_verdicts(risky_df, daily_model), daily_model
    ).withColumn("batch_date", F.to_date("received_at"))
    sink = new_table(spark, "scores", SCORES_SPEC)
    start_scoring(
        inputs.topic(), registry, sink, new_backfill_run(spark), f"live@{PRODUCTION}"
    ).awaitTermination()
    scored_messages_df = sink.read().withColumnRenamed("prediction_proba", "score")
    return (
        _daily_serving_stats(
            "batch", score(inputs.silver(), daily_model), daily_model, is_alert()
        )
        .union(
            _daily_serving_stats(
                "decision", decisions_df, daily_model, F.col("prediction") == 1
            )
        )
        .union(
            _daily_serving_stats("stream", scored_messages_df, live_model, is_alert())
        )
    )


def score_as_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver row's point-in-time and current predictions for auditing.

    The point-in-time prediction uses the model that was in production at the end of the row's batch date.
    """
    inputs = Inputs(spark, data_dir)
    current_df = inputs.scored_silver().withColumn("prediction_now", predicted_class())
    return score_as_of(
        current_df, inputs.registry.timeline(), end_of_day("batch_date")
    ).select(
        "row_id",
        "batch_date",
        "version",
        F.col("score").alias("score_then"),
        predicted_class().alias("prediction_then"),
        "prediction_now",
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation status and all of its validation errors."""
    validated_df = requests.validate_requests(Inputs(spark, data_dir).requests())
    return validated_df.select("request_id", "is_valid", "errors")


def decide_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a decision for every valid request. Invalid requests are quarantined with their errors."""
    inputs = Inputs(spark, data_dir)
    return decide_requests(
        inputs.requests(), inputs.registry, new_folder(spark, "decisions")
    ).verdicts


def decision_path_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and how often the decision path and the alert stream would disagree on the same payload."""
    inputs = Inputs(spark, data_dir)
    return requests.compare_with_stream(inputs.requests(), inputs.production)


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct message with its typed fields, or the reason it failed to parse."""
    parsed_df = messages.parse_messages(Inputs(spark, data_dir).messages())
    return parsed_df.select(*MESSAGE_ID, "status", *CORE_FIELDS).distinct()


def message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every input row as a JSON message, then read the topic back and parse it."""
    topic = FolderTopic(spark, new_folder(spark, "topic"))
    publish_transactions(Inputs(spark, data_dir).daily(), topic)
    return messages.parse_messages(
        topic.read(), optional=(*ACCOUNT_FIELDS, *LABEL_FIELDS)
    ).select(*ALL_FIELDS)
