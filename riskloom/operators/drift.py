"""Daily feature and score drift relative to the training history. No labels are required."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.values import sum_counts, sql_double
from riskloom.functions.verdicts import is_alert
from riskloom.operators.features import unpivot_features, with_model_inputs
from riskloom.operators.ordering import exact_quantiles, running_totals
from riskloom.schema import FEATURES

_DECILES = 10
_MISSING_BIN = _DECILES
_BINS = _DECILES + 1

# Added to every bin count to avoid log(0) for empty bins.
_SMOOTHING = 0.5


def _decile_bins(history_df: DataFrame) -> dict[str, Column]:
    """Build each feature's bin index: the number of exact historical deciles strictly below the value."""
    edges = defaultdict(list)
    for row in exact_quantiles(
        unpivot_features(history_df), ["feature"], _DECILES
    ).collect():
        edges[row.feature].append(row.value)
    bin_index_sql = {
        name: " + ".join(
            [
                "0",
                *(f"int({name} > {sql_double(edge)})" for edge in sorted(edges[name])),
            ]
        )
        for name in FEATURES
    }
    return {
        name: F.expr(f"if({name} IS NULL, {_MISSING_BIN}, {bin_index_sql[name]})")
        for name in FEATURES
    }


def _build_histograms(
    df: DataFrame, bins: dict[str, Column], by: list[str], output_col: str
) -> DataFrame:
    binned_df = (
        with_model_inputs(df)
        .withColumns(bins)
        .unpivot(by, list(FEATURES), "feature", "bin")
    )
    counts = F.array(
        *[F.count_if(F.col("bin") == bin_index) for bin_index in range(_BINS)]
    )
    return binned_df.groupBy(*by, "feature").agg(counts.alias(output_col))


def _smoothed_proportions(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda acc, count: acc + count)
    return F.transform(
        counts, lambda count: (count + _SMOOTHING) / (total + _BINS * _SMOOTHING)
    )


def feature_drift(df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) against the history, per day and feature.

    The bins are the history's deciles, plus one for missing values.
    """
    bins = _decile_bins(history_df)
    expected = F.coalesce("expected", F.array_repeat(F.lit(0).cast("bigint"), _BINS))
    psi_terms = F.zip_with(
        _smoothed_proportions(F.col("actual")),
        _smoothed_proportions(expected),
        lambda a, b: (a - b) * F.log(a / b),
    )
    expected_df = _build_histograms(history_df, bins, [], "expected")
    return (
        _build_histograms(df, bins, ["batch_date"], "actual")
        .join(F.broadcast(expected_df), "feature", "left")
        .select(
            "batch_date",
            "feature",
            F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term).alias(
                "psi"
            ),
            F.col("actual")[_MISSING_BIN].alias("missing_rows"),
        )
    )


def score_drift(scored_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Compute the daily mean score, alert rate and exact Kolmogorov-Smirnov distance to the baseline.

    Between a day's consecutive scores only the baseline CDF increases, so the maximum difference
    occurs at or just below one of the day's scores. The baseline CDF is therefore looked up at
    those scores instead of being replicated for every day.
    """
    counts_df = (
        scored_df.select("batch_date", "score")
        .unionByName(baseline_df.select("score"), allowMissingColumns=True)
        .groupBy("batch_date", "score")
        .count()
    )
    is_baseline = F.col("batch_date").isNull()
    per_score_df = counts_df.groupBy("score").agg(
        sum_counts("count", where=is_baseline).alias("baseline"),
        F.collect_list(F.when(~is_baseline, F.struct("batch_date", "count"))).alias(
            "one_per_day"
        ),
    )
    baseline_cumulative_df = running_totals(
        per_score_df, (), ["score"], {"baseline_upto": F.col("baseline")}
    )
    daily_df = baseline_cumulative_df.select("*", F.inline("one_per_day")).drop(
        "one_per_day"
    )
    daily_cumulative_df = running_totals(
        daily_df, ["batch_date"], ["score"], {"upto": F.col("count")}
    )

    def cdf_distance(daily_count: Column, baseline_count: Column) -> Column:
        return F.abs(
            daily_count / F.col("upto_all")
            - F.try_divide(baseline_count, "baseline_upto_all")
        )

    distance_at_score = cdf_distance(F.col("upto"), F.col("baseline_upto"))
    distance_below_score = cdf_distance(
        F.col("upto") - F.col("count"), F.col("baseline_upto") - F.col("baseline")
    )
    return daily_cumulative_df.groupBy("batch_date").agg(
        F.sum("count").alias("row_count"),
        (F.sum(F.col("score") * F.col("count")) / F.sum("count")).alias("mean_score"),
        (sum_counts("count", where=is_alert()) / F.sum("count")).alias("alert_rate"),
        F.max(F.greatest(distance_at_score, distance_below_score)).alias("ks_distance"),
    )
