"""Evaluation reports for registered models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.verdicts import is_risky_type
from riskloom.jobs.training import evaluate_aliases
from riskloom.operators import comparison, evaluation, explanation
from riskloom.plans.outputs import new_run_log
from riskloom.schema import RAW_FEATURES
from riskloom.sources.inputs import Inputs
from riskloom.sources.registry import CHALLENGER, PRODUCTION


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's confusion matrix on the labelled history."""
    return evaluation.confusion_matrix(Inputs(spark, data_dir).scored_history())


def classifier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production model's standard training metrics as a single row."""
    return evaluation.classifier_summary(Inputs(spark, data_dir).scored_history())


def run_metrics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log F2, average precision and recall on the history for every alias, and return the runs table."""
    inputs = Inputs(spark, data_dir)
    run_log = new_run_log(spark)
    evaluate_aliases(inputs.history(), inputs.registry, run_log)
    return run_log.read().selectExpr(
        "params['alias'] AS alias_name", "metric", "version", "metric_value", "run_id"
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full precision-recall and ROC curves for the production and challenger models on silver."""
    inputs = Inputs(spark, data_dir)
    return comparison.threshold_curves(
        inputs.silver(), inputs.registry.load_aliases(PRODUCTION, CHALLENGER)
    )


def best_f2_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the alert threshold with the highest F2 for each risky type, and its gain over a threshold of 0.5."""
    return evaluation.best_thresholds(
        Inputs(spark, data_dir).scored_silver().filter(is_risky_type()), ["type"]
    )


def cheapest_alert_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cost per alert, find the threshold with the lowest total cost of missed fraud and alert handling."""
    return evaluation.min_cost_thresholds(Inputs(spark, data_dir).scored_silver())


def alert_budget_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraud cases and amounts captured by reviewing only the top-scoring fraction of transactions."""
    return evaluation.budget_gains(Inputs(spark, data_dir).scored_silver())


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check calibration by comparing the mean score with the observed fraud rate in ten bins."""
    return evaluation.calibration_bins(Inputs(spark, data_dir).scored_silver())


def daily_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute production model metrics per day and trailing week to show when retraining is needed."""
    return evaluation.daily_quality(Inputs(spark, data_dir).scored_silver())


def detector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the model's gain over the upstream flag and the performance lost to the transaction type rule."""
    return evaluation.compare_detectors(Inputs(spark, data_dir).scored_silver())


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the challenger's loss per boosting round on training and later data to show where it stops improving."""
    inputs = Inputs(spark, data_dir)
    training_df = inputs.history().select(
        F.lit("training").alias("data_set"), *RAW_FEATURES, "isFraud"
    )
    daily_df = inputs.silver().select(
        F.lit("daily").alias("data_set"), *RAW_FEATURES, "isFraud"
    )
    return comparison.learning_curve(
        training_df.union(daily_df), inputs.registry.load(CHALLENGER), by="data_set"
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest all registered versions on the labelled silver rows and rank them by F2."""
    inputs = Inputs(spark, data_dir)
    return comparison.leaderboard(inputs.silver(), inputs.registry.load_all())


def approx_daily_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ROC AUC per version to track model decay. The result is exact, as counting by score is cheap."""
    inputs = Inputs(spark, data_dir)
    return comparison.daily_roc_auc(inputs.silver(), inputs.registry.load_all())


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the challenger in shadow mode and report its daily disagreement with the production model."""
    inputs = Inputs(spark, data_dir)
    models = inputs.registry.load_aliases(PRODUCTION, CHALLENGER)
    return comparison.daily_disagreement(
        inputs.silver(), models[PRODUCTION], models[CHALLENGER]
    )


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for production F2, challenger F2 and the gain, to assess its significance."""
    inputs = Inputs(spark, data_dir)
    models = inputs.registry.load_aliases(PRODUCTION, CHALLENGER)
    return comparison.f2_intervals(
        inputs.silver(), models[PRODUCTION], models[CHALLENGER]
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in production model performance when each feature is permuted."""
    inputs = Inputs(spark, data_dir)
    return explanation.permutation_importance(inputs.silver(), inputs.production)
