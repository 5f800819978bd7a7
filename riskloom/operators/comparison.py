"""Model comparison on a shared dataset. The input is scanned once, regardless of the number of models."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import measures
from riskloom.functions.measures import CONFUSION_COUNTS, is_fraud
from riskloom.functions.values import sum_counts, safe_divide
from riskloom.functions.verdicts import is_alert, sigmoid
from riskloom.models.trees import FraudModel
from riskloom.operators.cleaning import filter_labelled_rows
from riskloom.operators.evaluation import model_quality, score_curve
from riskloom.operators.scoring import with_model_scores, score_with_each, with_leaves
from riskloom.session import create_small_dataframe


def quality_by_version(df: DataFrame, models: Mapping[int, FraudModel]) -> DataFrame:
    """Compute `model_quality` per version on the labelled rows. Every version gets a row, even with no labels."""
    metrics_df = model_quality(
        score_with_each(filter_labelled_rows(df), models, "version"), ["version"]
    )
    versions_df = create_small_dataframe(
        df.sparkSession, [(version,) for version in models], "version bigint"
    )
    zero_fill_cols = [
        *CONFUSION_COUNTS,
        *measures.classification_metrics(),
        "average_precision",
    ]
    return versions_df.join(metrics_df.drop("unlabelled"), "version", "left").fillna(
        0, zero_fill_cols
    )


def leaderboard(df: DataFrame, models: Mapping[int, FraudModel]) -> DataFrame:
    """Rank model versions by F2, breaking ties in favour of the newer version."""
    ranking = F.sort_array(
        F.collect_list(F.struct("f2", "version", F.struct("*").alias("entry"))),
        asc=False,
    )
    return (
        quality_by_version(df, models)
        .agg(ranking.alias("one_per_version"))
        .select(F.posexplode("one_per_version.entry"))
        .select("col.*", (F.col("pos") + 1).alias("place"))
        .select(
            "version",
            "place",
            *CONFUSION_COUNTS,
            "recall",
            "f2",
            "average_precision",
            "roc_auc",
        )
    )


def daily_roc_auc(df: DataFrame, models: Mapping[int, FraudModel]) -> DataFrame:
    """Compute ROC AUC per model version for each day that has labels."""
    metrics_df = model_quality(
        score_with_each(filter_labelled_rows(df), models, "version"),
        ["version", "batch_date"],
    )
    return metrics_df.select(
        F.col("version").cast("bigint"),
        "batch_date",
        (F.col("tp") + F.col("fn")).alias("frauds"),
        (F.col("fp") + F.col("tn")).alias("others"),
        "roc_auc",
    )


def threshold_curves(df: DataFrame, models: Mapping[str, FraudModel]) -> DataFrame:
    """Compute the full precision-recall and ROC curves per model alias, with one point per distinct margin."""
    curve_df = score_curve(
        score_with_each(filter_labelled_rows(df), models, "alias_name"),
        ["alias_name"],
        "margin",
    )
    return curve_df.select(
        "alias_name",
        "point",
        sigmoid("margin").alias("threshold"),
        "tp",
        "fp",
        measures.precision().alias("precision"),
        safe_divide("tp", "tp_all").alias("recall"),
        safe_divide("fp", "fp_all").alias("false_positive_rate"),
    )


def daily_disagreement(
    df: DataFrame, production: FraudModel, challenger: FraudModel
) -> DataFrame:
    """Compute the daily alert overlap and absolute score difference of two models. Requires no labels."""
    scored_df = with_model_scores(
        df, {"production": production, "challenger": challenger}
    )
    production_alert = is_alert("production")
    challenger_alert = is_alert("challenger")
    score_diff = F.abs(F.col("production") - F.col("challenger"))
    return scored_df.groupBy("batch_date").agg(
        F.count_if(production_alert & challenger_alert).alias("both_flag"),
        F.count_if(production_alert & ~challenger_alert).alias("production_only"),
        F.count_if(~production_alert & challenger_alert).alias("challenger_only"),
        F.count_if(~production_alert & ~challenger_alert).alias("neither_flags"),
        F.avg(score_diff).alias("mean_gap"),
        F.max(score_diff).alias("max_gap"),
    )


def learning_curve(df: DataFrame, model: FraudModel, by: str) -> DataFrame:
    """Compute log loss and F2 per group at each boosting iteration, from zero `trees` to the full ensemble."""
    # Rows that reach the same leaves have the same margin at every iteration, so pre-aggregate them.
    leaf_counts_df = (
        with_leaves(filter_labelled_rows(df), model)
        .groupBy(by, "isFraud", "leaves")
        .count()
    )
    margins = F.aggregate(
        "leaves",
        F.array(F.lit(model.base_margin)),
        lambda acc, leaf: F.array_append(acc, F.element_at(acc, -1) + leaf),
    )
    staged_df = leaf_counts_df.select(
        by, "isFraud", "count", F.posexplode(margins).alias("trees", "margin")
    )
    score = sigmoid("margin")
    loss = measures.log_loss(F.when(is_fraud(), score).otherwise(1 - score))
    return staged_df.groupBy(by, "trees").agg(
        (F.sum(loss * F.col("count")) / F.sum("count")).alias("log_loss"),
        measures.f_beta(
            tp=sum_counts("count", where=is_fraud() & is_alert(score)),
            fp=sum_counts("count", where=~is_fraud() & is_alert(score)),
            fn=sum_counts("count", where=is_fraud() & ~is_alert(score)),
        ).alias("f2"),
    )


def _f2_metrics(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Compute both F2 scores and the gain from counts indexed by [..., label, production alert, challenger alert]."""

    def compute_f2(confusion: np.ndarray) -> np.ndarray:
        weighted_tp = 5 * confusion[..., 1, 1]
        return weighted_tp / np.maximum(
            weighted_tp + 4 * confusion[..., 1, 0] + confusion[..., 0, 1], 1
        )

    production_f2 = compute_f2(counts.sum(axis=-1))
    challenger_f2 = compute_f2(counts.sum(axis=-2))
    return {
        "production_f2": production_f2,
        "challenger_f2": challenger_f2,
        "f2_gain": challenger_f2 - production_f2,
    }


def f2_intervals(
    df: DataFrame,
    production: FraudModel,
    challenger: FraudModel,
    num_resamples: int = 50_000,
    seed: int = 42,
) -> DataFrame:
    """Compute paired bootstrap 95% confidence intervals for the F2 of two models and their difference.

    F2 depends only on each row's label and which models flag it. Resampling the rows is therefore
    equivalent to a multinomial draw over an eight-cell contingency table, which takes a single
    aggregation pass over the data.
    """
    scored_df = with_model_scores(
        filter_labelled_rows(df), {"production": production, "challenger": challenger}
    )
    contingency_df = scored_df.groupBy(
        "isFraud", is_alert("production"), is_alert("challenger")
    ).count()
    counts = np.zeros((2, 2, 2), dtype=np.int64)
    for *cell, count in contingency_df.collect():
        counts[tuple(map(int, cell))] = count

    probabilities = counts.ravel() / max(counts.sum(), 1)
    draws = np.random.default_rng(seed).multinomial(
        counts.sum(), probabilities, size=num_resamples
    )
    bootstrap_metrics = _f2_metrics(draws.reshape(-1, 2, 2, 2))
    intervals = [
        (
            metric,
            float(observed),
            *np.percentile(bootstrap_metrics[metric], [2.5, 97.5]).tolist(),
        )
        for metric, observed in _f2_metrics(counts).items()
    ]
    schema = "measure string, observed double, lower_bound double, upper_bound double"
    return create_small_dataframe(df.sparkSession, intervals, schema)
