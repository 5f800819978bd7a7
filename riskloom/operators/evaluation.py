"""Evaluation of model scores against labels.

These functions expect `score` and `isFraud` columns. Ranking metrics are exact: rows are first
aggregated to counts per distinct score, and only those counts are sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import measures
from riskloom.functions.measures import (
    CONFUSION_COUNTS,
    confusion_counts,
    f_beta,
    is_fraud,
    classification_metrics,
)
from riskloom.functions.values import (
    all_finite,
    sum_counts,
    sum_amounts,
    nan_to_null,
    safe_divide,
)
from riskloom.functions.verdicts import is_alert, is_risky_type
from riskloom.operators.cleaning import filter_labelled_rows
from riskloom.operators.ordering import running_totals, explode_trailing_window
from riskloom.session import create_small_dataframe
from riskloom.workspace import materialize

BUDGETS_PER_MILLE = (1, 2, 5, 10, 20, 50, 100, 200, 500, 1000)
ALERT_COSTS = (100.0, 1_000.0, 10_000.0, 100_000.0)


def confusion_matrix(scored_df: DataFrame) -> DataFrame:
    """Return all four confusion matrix cells, including empty ones, with their share of the actual class."""
    stack_sql = "stack(4, 0, 0, tn, tn + fp, 0, 1, fp, tn + fp, 1, 0, fn, fn + tp, 1, 1, tp, fn + tp)"
    return (
        filter_labelled_rows(scored_df)
        .agg(*confusion_counts(is_alert()))
        .selectExpr(f"{stack_sql} AS (actual, predicted, row_count, class_rows)")
        .select(
            "actual",
            "predicted",
            "row_count",
            safe_divide("row_count", "class_rows").alias("share_of_actual"),
        )
    )


def score_curve(
    scored_df: DataFrame, by: Sequence[str] = (), rank_by: str = "score"
) -> DataFrame:
    """Return cumulative label counts per group and distinct `rank_by` value, so that ties share one point.

    `frauds`, `others` and `unlabelled` count the rows at that value. `tp` and `fp` are running
    totals of the first two in descending order, `tp_all` and `fp_all` are the group totals, and
    `point` is the value's descending rank.
    """
    counts_df = scored_df.groupBy(*by, rank_by).agg(
        F.count_if(is_fraud()).alias("frauds"),
        F.count_if(measures.is_legitimate()).alias("others"),
        F.count_if(~measures.is_labelled()).alias("unlabelled"),
    )
    totals = {"tp": F.col("frauds"), "fp": F.col("others"), "point": F.lit(1)}
    return running_totals(counts_df, by, [F.desc(rank_by)], totals)


def model_quality(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, classification metrics, average precision, ROC AUC and log loss per group.

    Average precision is the step-wise sum, not MLlib's trapezoidal `areaUnderPR`. ROC AUC counts
    ties as half and is null if either class is absent.
    """
    positives = F.col("frauds")
    negatives = F.col("others")
    score = F.col("score")
    negatives_below = F.col("fp_all") - F.col("fp") + negatives / 2
    loss = positives * measures.log_loss(score) + negatives * measures.log_loss(
        1 - score
    )
    summary_df = (
        score_curve(scored_df, by)
        .groupBy(*by)
        .agg(
            sum_counts("unlabelled").alias("unlabelled"),
            sum_counts(positives, where=is_alert()).alias("tp"),
            sum_counts(negatives, where=is_alert()).alias("fp"),
            sum_counts(positives, where=~is_alert()).alias("fn"),
            sum_counts(negatives, where=~is_alert()).alias("tn"),
            safe_divide(
                F.sum(positives * measures.precision()), F.sum(positives)
            ).alias("average_precision"),
            F.try_divide(
                F.sum(positives * negatives_below),
                F.sum(positives) * 1.0 * F.sum(negatives),
            ).alias("roc_auc"),
            F.try_divide(F.sum(loss), F.sum(positives + negatives)).alias("log_loss"),
        )
    )
    return summary_df.withColumns(classification_metrics())


def classifier_summary(scored_df: DataFrame) -> DataFrame:
    """Return one row with accuracy, class-weighted precision, recall and F1, log loss and ROC AUC."""
    metrics = {"row_count": F.expr("tp + fp + fn + tn")} | measures.weighted_metrics()
    return (
        model_quality(filter_labelled_rows(scored_df))
        .withColumns(metrics)
        .select(*metrics, "log_loss", "roc_auc")
    )


def daily_quality(scored_df: DataFrame) -> DataFrame:
    """Compute metrics per `batch_date`, plus `f2_7d`, the F2 of the counts summed over a trailing 7-day window."""
    daily_metrics = F.struct(
        "unlabelled", *CONFUSION_COUNTS, *classification_metrics(), "average_precision"
    )
    return (
        explode_trailing_window(model_quality(scored_df, ["batch_date"]), F.lit(7))
        .groupBy("batch_date")
        .agg(
            F.first(F.when(F.col("is_own_day"), daily_metrics), ignorenulls=True).alias(
                "own"
            ),
            f_beta(F.sum("tp"), F.sum("fp"), F.sum("fn")).alias("f2_7d"),
        )
        .filter(F.isnotnull("own"))
        .select("batch_date", "own.*", "f2_7d")
    )


def best_thresholds(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the inclusive score threshold that maximizes F2 per group, alongside the default threshold's F2.

    Every distinct score is a candidate. Ties go to the highest threshold, which raises the fewest alerts.
    """
    curve_df = score_curve(filter_labelled_rows(scored_df), by).withColumn(
        "fn", F.col("tp_all") - F.col("tp")
    )
    candidate = F.struct(
        f_beta().alias("f2"), F.col("score").alias("threshold"), "tp", "fp", "fn"
    )
    default_f2 = f_beta(
        tp=sum_counts("frauds", where=is_alert()),
        fp=sum_counts("others", where=is_alert()),
        fn=sum_counts("frauds", where=~is_alert()),
    )
    best_df = curve_df.groupBy(*by).agg(
        F.max(candidate).alias("best"), default_f2.alias("default_f2")
    )
    return best_df.select(
        *by, "best.threshold", "best.tp", "best.fp", "best.fn", "best.f2", "default_f2"
    )


def min_cost_thresholds(
    scored_df: DataFrame, alert_costs: Sequence[float] = ALERT_COSTS
) -> DataFrame:
    """Find the exclusive score threshold that minimizes total cost, for each per-alert handling cost.

    A missed fraud costs its amount, if that is positive and finite. Zero and every distinct score
    are candidates, and ties go to the highest threshold.
    """
    loss = F.when(
        is_fraud() & (F.col("amount") > 0) & all_finite(["amount"]), F.col("amount")
    )
    zero_df = create_small_dataframe(
        scored_df.sparkSession, [(0.0, 0, 0.0)], "score double, count int, loss double"
    )
    per_score_df = (
        zero_df.union(filter_labelled_rows(scored_df).select("score", F.lit(1), loss))
        .groupBy("score")
        .agg(F.sum("count").alias("count"), sum_amounts("loss").alias("loss"))
    )
    curve_df = running_totals(
        per_score_df,
        (),
        ["score"],
        {"passed": F.col("count"), "missed_amount": F.col("loss")},
    )
    alert_count = F.col("passed_all") - F.col("passed")
    candidate = F.struct(
        (alert_count * F.col("alert_cost") + F.col("missed_amount")).alias(
            "total_cost"
        ),
        alert_count.alias("alerts"),
        F.col("score").alias("threshold"),
        "missed_amount",
    )
    return (
        curve_df.withColumn("alert_cost", F.explode(F.lit(list(alert_costs))))
        .groupBy("alert_cost")
        .agg(F.min(candidate).alias("best"))
        .select(
            "alert_cost",
            "best.threshold",
            "best.alerts",
            "best.missed_amount",
            "best.total_cost",
        )
    )


def budget_gains(
    scored_df: DataFrame, budgets: Sequence[int] = BUDGETS_PER_MILLE
) -> DataFrame:
    """Compute cumulative gains for each review budget, given in per mille of the labelled rows.

    Rows are ranked by descending score, then ascending `row_id`, so a cutoff may fall within a tie.
    Only the rows in those ties are sorted individually; all others are aggregated per score.
    """
    fraud_amount = F.when(is_fraud(), F.zeroifnull("amount")).otherwise(0.0)
    labelled_df = materialize(
        filter_labelled_rows(scored_df).select(
            "score", "row_id", "isFraud", fraud_amount.alias("stolen")
        ),
        "labelled",
    )

    def compute_gains(tie_break: Column) -> DataFrame:
        counts_df = labelled_df.groupBy("score", tie_break.alias("tie_break")).agg(
            F.count("*").alias("size"),
            F.sum("isFraud").alias("frauds"),
            F.sum("stolen").alias("stolen"),
        )
        totals = {
            "reviewed": F.col("size"),
            "frauds_caught": F.col("frauds"),
            "amount_caught": F.col("stolen"),
        }
        return running_totals(counts_df, (), [F.desc("score"), "tie_break"], totals)

    def filter_budgets(cutoff_predicate: str) -> Column:
        budgets_sql = ", ".join(map(str, budgets))
        return F.expr(
            f"filter(array({budgets_sql}), budget -> (reviewed_all * budget + 999) div 1000 {cutoff_predicate})"
        )

    has_cutoff = (
        F.size(filter_budgets("BETWEEN reviewed - size + 1 AND reviewed - 1")) > 0
    )
    cutoff_scores = [
        score
        for (score,) in compute_gains(F.lit("none"))
        .filter(has_cutoff)
        .select("score")
        .collect()
    ]
    ranked_df = compute_gains(
        F.when(F.col("score").isin(cutoff_scores), F.col("row_id"))
    )
    cutoffs_df = ranked_df.withColumn(
        "budget_per_mille", F.explode(filter_budgets("= reviewed"))
    )
    budgets_df = create_small_dataframe(
        scored_df.sparkSession,
        [(budget,) for budget in budgets],
        "budget_per_mille int",
    )
    return budgets_df.join(cutoffs_df, "budget_per_mille", "left").select(
        "budget_per_mille",
        F.zeroifnull("reviewed").alias("reviewed"),
        F.col("score").alias("lowest_score"),
        F.zeroifnull("frauds_caught").alias("frauds_caught"),
        nan_to_null(F.zeroifnull("amount_caught")).alias("amount_caught"),
        safe_divide("frauds_caught", "reviewed").alias("precision"),
        safe_divide("frauds_caught", "frauds_caught_all").alias("recall"),
    )


def calibration_bins(scored_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the mean score, observed fraud rate and Brier score per equal-width score bin."""
    bin_index = F.least(F.floor(F.col("score") * num_bins), F.lit(num_bins - 1)).cast(
        "int"
    )
    observed_df = (
        filter_labelled_rows(scored_df)
        .groupBy(bin_index.alias("band"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_fraud()).alias("frauds"),
            F.avg("score").alias("mean_score"),
            F.avg("isFraud").alias("fraud_rate"),
            F.avg((F.col("score") - F.col("isFraud")) ** 2).alias("brier"),
        )
    )
    bins_df = create_small_dataframe(
        scored_df.sparkSession, [(i,) for i in range(num_bins)], "band int"
    )
    return bins_df.join(observed_df, "band", "left").fillna(0, ["row_count", "frauds"])


def compare_detectors(scored_df: DataFrame) -> DataFrame:
    """Compare the model, upstream flag and type rule variants by classification metrics and missed fraud amount."""
    upstream_flag = F.col("isFlaggedFraud").eqNullSafe(1)
    detectors = {
        "model": is_alert(),
        "model_with_type_rule": is_alert() & is_risky_type(),
        "upstream_flag": upstream_flag,
        "model_or_upstream": is_alert() | upstream_flag,
    }
    results = [
        F.struct(
            F.lit(name).alias("detector"),
            *confusion_counts(is_flagged),
            sum_amounts("amount", where=is_fraud() & ~is_flagged).alias(
                "missed_amount"
            ),
        )
        for name, is_flagged in detectors.items()
    ]
    results_df = (
        filter_labelled_rows(scored_df)
        .agg(F.array(*results).alias("results"))
        .select(F.inline("results"))
    )
    return results_df.withColumns(classification_metrics()).select(
        "detector", *CONFUSION_COUNTS, *classification_metrics(), "missed_amount"
    )
