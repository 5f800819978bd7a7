"""Model explanations based on perturbing one feature at a time.

A feature is perturbed after the derived features are computed, so the other nine are unchanged.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.measures import logistic_loss
from riskloom.functions.values import sql_double
from riskloom.models.trees import FraudModel
from riskloom.operators.cleaning import filter_labelled_rows
from riskloom.operators.features import unpivot_features, with_model_inputs
from riskloom.operators.ordering import exact_quantiles
from riskloom.operators.scoring import with_margins_of_inputs
from riskloom.schema import FEATURES
from riskloom.session import create_small_dataframe
from riskloom.workspace import materialize


def _with_perturbed_margin(perturbations_df: DataFrame, model: FraudModel) -> DataFrame:
    """Add `altered_margin`: the margin with the feature named in `feature` set to `substitute`."""
    perturbed_cols = {
        name: F.when(F.col("feature") == name, F.col("substitute")).otherwise(
            F.col(name)
        )
        for name in FEATURES
    }
    return with_margins_of_inputs(
        perturbations_df.withColumns(perturbed_cols), {"altered_margin": model}
    )


def feature_medians(
    history_df: DataFrame, model: FraudModel
) -> dict[str, float | None]:
    """Return the exact lower median of each feature, or None if the feature is always null."""
    medians_df = exact_quantiles(
        unpivot_features(history_df, model.feature_step), ["feature"], parts=2
    )
    return dict.fromkeys(FEATURES) | {
        row.feature: row.value for row in medians_df.collect()
    }


def reason_codes(
    alerts_df: DataFrame,
    model: FraudModel,
    baseline_values: Mapping[str, float | None],
    max_reasons: int = 3,
) -> DataFrame:
    """Return the features that lower each scored alert's `margin` most when set to their baseline value."""
    perturbations = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("feature"),
            F.col(name).alias("feature_value"),
            F.lit(baseline_values[name]).cast("double").alias("substitute"),
        )
        for position, name in enumerate(FEATURES)
    ]
    inputs_df = with_model_inputs(alerts_df, model.feature_step).select(
        "*", F.inline(F.array(*perturbations))
    )
    rank_window = Window.partitionBy("batch_date", "row_id").orderBy(
        F.desc("margin_drop"), "position"
    )
    return (
        _with_perturbed_margin(inputs_df, model)
        .withColumn("margin_drop", F.col("margin") - F.col("altered_margin"))
        .filter(F.col("margin_drop") > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= max_reasons)
        .select("row_id", "place", "feature", "feature_value", "margin_drop")
    )


def _snap_to_thresholds(feature: str, thresholds: Sequence[float]) -> Column:
    """Round the value down to the nearest threshold by binary search. This changes no split decision."""

    def build_search_sql(bounds: Sequence[float]) -> str:
        mid = len(bounds) // 2
        pivot = sql_double(bounds[mid])
        return (
            f"if({feature} < {pivot}, {build_search_sql(bounds[:mid])}, {build_search_sql(bounds[mid:])})"
            if mid
            else pivot
        )

    return F.when(
        F.col(feature).isNotNull(), F.expr(build_search_sql([-math.inf, *thresholds]))
    )


def permutation_importance(df: DataFrame, model: FraudModel) -> DataFrame:
    """Compute the expected increase in log loss when each feature is randomly permuted across rows.

    The expectation is exact, not sampled. The model only depends on which threshold interval a
    value falls in, so rows are counted per combination of intervals. Each combination is then
    rescored with every interval of the feature, weighted by that interval's frequency.
    """
    snapped_cols = [
        _snap_to_thresholds(name, model.thresholds(name)).alias(name)
        for name in FEATURES
    ]
    inputs_df = with_model_inputs(filter_labelled_rows(df), model.feature_step).select(
        "isFraud", *snapped_cols
    )
    counts_df = inputs_df.groupBy("isFraud", *FEATURES).count()
    scored_df = materialize(
        with_margins_of_inputs(counts_df, {"margin": model}), "importance-cases"
    )

    # Safe to broadcast: at most one row per model threshold, plus two per feature.
    intervals_df = (
        scored_df.unpivot("count", list(FEATURES), "feature", "substitute")
        .groupBy("feature", "substitute")
        .agg(F.sum("count").cast("double").alias("donors"))
    )
    perturbations_df = scored_df.withColumn(
        "feature", F.explode(F.lit(list(FEATURES)))
    ).join(F.broadcast(intervals_df), "feature")
    weight = F.col("count") * F.col("donors")
    base_loss = logistic_loss(F.col("margin"), F.col("isFraud"))
    perturbed_loss = logistic_loss(F.col("altered_margin"), F.col("isFraud"))
    losses_df = (
        _with_perturbed_margin(perturbations_df, model)
        .groupBy("feature")
        .agg(
            (F.sum(weight * base_loss) / F.sum(weight)).alias("base_log_loss"),
            (F.sum(weight * (perturbed_loss - base_loss)) / F.sum(weight)).alias(
                "loss_increase"
            ),
        )
    )
    split_counts = model.split_counts()
    features_df = create_small_dataframe(
        df.sparkSession,
        [(name, split_counts[name]) for name in FEATURES],
        "feature string, splits int",
    )
    return features_df.join(losses_df, "feature", "left")
