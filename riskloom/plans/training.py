"""Model training on labelled historical data. New versions are registered in a copy of the registry."""

from dataclasses import astuple, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.verdicts import is_risky_type, predicted_class
from riskloom.jobs import experiments, training
from riskloom.models.boosting import BoostingConfig, fit_boosted_trees
from riskloom.models.logistic import fit_calibration, odds_ratios
from riskloom.operators import features
from riskloom.operators.cleaning import filter_labelled_rows
from riskloom.operators.messages import encode_payload
from riskloom.operators.requests import with_verdicts, validate_requests
from riskloom.operators.scoring import score
from riskloom.plans.outputs import (
    new_backfill_run,
    new_run_log,
    new_table,
    new_topic,
    copy_registry,
)
from riskloom.schema import CORE_FIELDS
from riskloom.session import create_small_dataframe
from riskloom.sources.inputs import Inputs
from riskloom.sources.registry import PRODUCTION, ModelRegistry
from riskloom.streaming.tables import SCORES_SPEC, start_scoring
from riskloom.workspace import materialize, new_folder


def _with_prediction(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumns(
        {"probability": F.col("score"), "prediction": predicted_class()}
    )


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and the ten features, in their fixed order, for each labelled training row."""
    return features.training_matrix(Inputs(spark, data_dir).history())


def train_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and promote a model, then score the labelled training data through the production alias."""
    inputs = Inputs(spark, data_dir)
    registry = copy_registry(inputs)
    training.train_and_promote(inputs.history(), registry, new_run_log(spark))
    model = registry.load(PRODUCTION)
    version = F.lit(model.version).cast("bigint").alias("version")
    scored_df = _with_prediction(score(filter_labelled_rows(inputs.history()), model))
    return scored_df.select("row_id", "isFraud", version, "probability", "prediction")


def named_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return version-to-run lineage for two routine runs of one model and a deeper-tree trial of another."""
    history_df = Inputs(spark, data_dir).history()
    run_log = new_run_log(spark)
    registry = ModelRegistry(spark, new_folder(spark, "registry"))
    routine_run = ("weekly", "routine", "daily", 3)
    trial_run = ("trials", "deeper", "live", 4)
    for experiment, run_name, model_name, depth in (
        routine_run,
        trial_run,
        routine_run,
    ):
        experiment_log = replace(run_log, experiment=experiment)
        config = BoostingConfig(max_depth=depth)
        training.train_and_promote(
            history_df,
            registry,
            experiment_log,
            config,
            f"{model_name}@{PRODUCTION}",
            run_name=run_name,
        )
    return training.get_version_lineage(registry, run_log)


def holdout_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the silver rows as a holdout set, using a model trained only on earlier data."""
    inputs = Inputs(spark, data_dir)
    scored_df = experiments.score_holdout(
        inputs.history(), inputs.silver(), new_run_log(spark)
    )
    return _with_prediction(scored_df).drop("score")


def class_weighted_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with balanced class weights, trading precision for recall, and score the silver rows."""
    inputs = Inputs(spark, data_dir)
    fit_result = fit_boosted_trees(
        inputs.history(), BoostingConfig(balance_classes=True)
    )
    fraud_weight = F.lit(fit_result.fraud_weight).alias("fraud_weight")
    scored_df = _with_prediction(score(inputs.silver(), fit_result.model))
    return scored_df.select(
        "row_id", "isFraud", fraud_weight, "probability", "prediction"
    )


def cross_validated_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate tree depth and tree count, returning the held-out average precision per fold."""
    registry = ModelRegistry(spark, new_folder(spark, "registry"))
    return experiments.tune_by_cross_validation(
        Inputs(spark, data_dir).history(), registry
    )


def weekly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly retraining by scoring the silver rows as if the model were retrained every Monday."""
    inputs = Inputs(spark, data_dir)
    return experiments.backtest_weekly(inputs.history(), inputs.silver())


def gated_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote a retrained model if it outperforms production on the latest labelled week; return the outcome."""
    inputs = Inputs(spark, data_dir)
    registry = copy_registry(inputs)
    outcome = training.promote_if_better(
        inputs.history(), inputs.silver(), registry, new_run_log(spark)
    )
    schema = (
        "test_rows bigint, test_frauds bigint, incumbent_version bigint, candidate_version bigint, "
        "incumbent_f2 double, candidate_f2 double, promoted boolean, production_version bigint"
    )
    return create_small_dataframe(spark, [astuple(outcome)], schema)


def train_then_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a new model's batch, streaming and decision outputs on risky requests as a pre-release check."""
    inputs = Inputs(spark, data_dir)
    registry_path = new_folder(spark, "registry")
    registry = ModelRegistry(spark, registry_path)
    registry.set_alias(
        PRODUCTION, registry.register(fit_boosted_trees(inputs.history()).model).version
    )
    risky_df = validate_requests(inputs.requests()).filter(
        F.col("is_valid") & is_risky_type()
    )
    risky_df = materialize(
        risky_df.select("request_id", "received_at", *CORE_FIELDS), "risky-requests"
    )

    # Each serving path uses its own registry instance, as it would in a separate process.
    batch_scores_df = score(
        risky_df, ModelRegistry(spark, registry_path).load()
    ).withColumnRenamed("score", "batch_probability")
    decisions_df = with_verdicts(
        batch_scores_df, ModelRegistry(spark, registry_path).load()
    )

    topic = new_topic(spark)
    scores_table = new_table(spark, "scores", SCORES_SPEC)
    messages_df = risky_df.withColumns(
        {
            "topic_partition": F.lit(0).cast("bigint"),
            "payload": encode_payload(CORE_FIELDS),
        }
    )
    topic.deliver(
        messages_df.withColumnsRenamed(
            {"request_id": "topic_offset", "received_at": "sent_at"}
        )
    )
    start_scoring(
        topic,
        ModelRegistry(spark, registry_path),
        scores_table,
        new_backfill_run(spark),
    ).awaitTermination()
    stream_scores_df = scores_table.read().selectExpr(
        "topic_offset AS request_id", "prediction_proba AS stream_probability"
    )

    return decisions_df.join(stream_scores_df, "request_id", "left").selectExpr(
        "request_id",
        "batch_probability",
        "stream_probability",
        "probability AS decision_probability",
        "decision",
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression as an interpretable baseline for the trees and return each feature's odds ratio."""
    return odds_ratios(Inputs(spark, data_dir).history())


def sigmoid_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver row's score before and after calibration to the fraud rates in the daily data."""
    inputs = Inputs(spark, data_dir)
    registry = copy_registry(inputs)
    version = inputs.production.version
    scored_df = materialize(
        inputs.scored_silver().select("row_id", "isFraud", "margin", "score"), "scored"
    )
    registry.set_calibration(version, fit_calibration(scored_df))
    return scored_df.select(
        "row_id",
        "score",
        registry.calibration(version).probability().alias("calibrated"),
    )
