"""Approximate aggregations using mergeable, bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.verdicts import is_alert
from riskloom.operators.features import with_model_inputs
from riskloom.operators.ordering import explode_trailing_window
from riskloom.schema import ERROR_FEATURES, RAW_FEATURES
from riskloom.session import create_small_dataframe

# 2**14 registers give a standard error of about 0.8%.
_HLL_PRECISION = 14

# Sketches are pre-aggregated into this many groups so that no single task has to merge all of them.
_MERGE_GROUPS = 64


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)


def feature_percentiles(df: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate percentiles 1 to 99 of each continuous feature.

    Each estimate is an observed value within `rank_error` of the target rank.
    """
    features = [*RAW_FEATURES, *ERROR_FEATURES]
    percentiles = range(1, 100)
    ranks = F.expr(
        f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    )
    # A KLL sketch of size k has rank error below 3 / k with 99% confidence. Doubling k makes the risk negligible.
    sketch_size = math.ceil(6 / rank_error)
    quantiles_df = (
        _with_merge_group(
            with_model_inputs(df).unpivot([], features, "feature", "value").dropna()
        )
        .groupBy("feature", "merge_group")
        .agg(
            F.count("*").alias("count"),
            F.kll_sketch_agg_double("value", sketch_size).alias("sketch"),
        )
        .groupBy("feature")
        .agg(
            F.sum("count").alias("value_count"),
            F.kll_sketch_get_quantile_double(
                F.kll_merge_agg_double("sketch", sketch_size), ranks
            ).alias("estimates"),
        )
    )
    grid = [(feature, percentile) for feature in features for percentile in percentiles]
    return (
        create_small_dataframe(df.sparkSession, grid, "feature string, percentile int")
        .join(quantiles_df, "feature", "left")
        .select(
            "feature",
            "percentile",
            F.zeroifnull("value_count").alias("value_count"),
            F.element_at("estimates", F.col("percentile")).alias("estimate"),
        )
    )


def _account_sketch(account: Column) -> Column:
    # Hash the account name first because the HLL sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(account.isNotNull(), F.xxhash64(account)), _HLL_PRECISION
    )


def active_accounts(scored_df: DataFrame, windows: Sequence[int] = (1, 7)) -> DataFrame:
    """Estimate distinct senders, receivers and alerted receivers over trailing windows ending on each day.

    `windows` gives the window lengths in days. Each day is sketched once, and longer windows merge
    the daily sketches.
    """
    accounts = {
        "senders": F.col("nameOrig"),
        "receivers": F.col("nameDest"),
        "alerted_receivers": F.when(is_alert(), F.col("nameDest")),
    }
    daily_df = (
        _with_merge_group(scored_df)
        .groupBy("batch_date", "merge_group")
        .agg(
            F.count("*").alias("row_count"),
            *[_account_sketch(accounts[name]).alias(name) for name in accounts],
        )
        .groupBy("batch_date")
        .agg(
            F.sum("row_count").alias("row_count"),
            *[F.hll_union_agg(name).alias(name) for name in accounts],
        )
    )
    return (
        explode_trailing_window(
            daily_df.withColumn("span_days", F.explode(F.lit(list(windows)))),
            F.col("span_days"),
        )
        .groupBy("batch_date", "span_days")
        .agg(
            F.some("is_own_day").alias("day_has_rows"),
            F.sum("row_count").alias("row_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in accounts
            ],
        )
        .filter("day_has_rows")
        .drop("day_has_rows")
    )


def heavy_hitter_receivers(df: DataFrame, share: float = 0.001) -> DataFrame:
    """Find the most frequent receivers in one pass, without shuffling by account.

    Every account with at least `share` of the rows is returned, and none with less than half of
    that. The frequent-items sketch is sized to keep the frequency error within a quarter of `share`.
    """
    sketch_size = math.ceil(14 / share)
    partial_df = (
        _with_merge_group(df.filter(F.col("nameDest").isNotNull()))
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(nameDest, {sketch_size}) AS sketch"),
            F.count("*").alias("count"),
        )
    )
    # Spark cannot combine zero sketches. Group by a constant so that empty input produces no rows instead.
    merged_df = partial_df.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
        F.sum("count").alias("total_rows"),
    )
    top_receivers = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / share)})")
    return merged_df.select(
        F.inline(top_receivers).alias("nameDest", "estimated_rows"), "total_rows"
    ).filter(F.col("estimated_rows") >= 0.75 * share * F.col("total_rows"))
