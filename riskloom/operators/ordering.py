"""Exact running totals and quantiles for groups that are too large for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.values import ColumnOrName, signed_log
from riskloom.workspace import materialize

# Bins are about 1.6% wide, so fewer than 100,000 cover the full range of doubles.
_BINS_PER_LOG_UNIT = 64


def running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum per group, including the current row, for each entry in `values`.

    `NAME_all` holds the group total. Values must not be null, and `order` must be unique
    within each group.
    """
    return _cumulative_aggregate(rows, by, order, values, F.sum)


def running_maxima(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative maximum per group for each entry in `values`. See `running_totals`."""
    return _cumulative_aggregate(rows, by, order, values, F.max)


def _cumulative_aggregate(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    values: Mapping[str, Column],
    agg_func: Callable[[ColumnOrName], Column],
) -> DataFrame:
    """Compute a cumulative aggregate without sorting a whole group in one task.

    Rows are split into range partitions of roughly equal size. Each partition is aggregated independently,
    starting from a prepended carry row that holds the aggregate of all preceding partitions. The
    partitions are materialized first, because Spark would pick different boundaries on recomputation.
    """
    keys = {"_group": F.struct(F.lit(0), *by), "_range": F.spark_partition_id()}
    partitioned = materialize(
        rows.repartitionByRange(*by, *order).withColumns(keys), "ranges"
    ).withColumns(values)

    # These two windows only process one row per range partition.
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_rows = (
        partitioned.groupBy(*keys)
        .agg(
            *[agg_func(name).alias(name) for name in values],
            F.lit(True).alias("_carried"),
        )
        .withColumns(
            {f"{name}_all": agg_func(name).over(group_window) for name in values}
        )
        .withColumns({name: agg_func(name).over(preceding_window) for name in values})
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("_carried"), *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    output_cols = {name: agg_func(name).over(window) for name in values}
    output_cols |= {
        f"{name}_all": F.first(f"{name}_all").over(window) for name in values
    }
    return (
        partitioned.unionByName(carry_rows, allowMissingColumns=True)
        .repartitionById(len(partitioned.inputFiles()) + 1, "_range")
        .withColumns(output_cols)
        .filter(F.isnull("_carried"))
        .drop(*keys, "_carried")
    )


def explode_trailing_window(daily: DataFrame, span: Column) -> DataFrame:
    """Replicate each daily row for every `batch_date` whose trailing window of `span` days includes it.

    `is_own_day` marks the original row. Grouping by `batch_date` then gives a rolling total.
    """
    exploded = daily.withColumn("_age", F.explode(F.sequence(F.lit(0), span - 1)))
    shifted_cols = {
        "batch_date": F.date_add("batch_date", "_age"),
        "is_own_day": F.col("_age") == 0,
    }
    return exploded.withColumns(shifted_cols).drop("_age")


def exact_quantiles(values: DataFrame, by: Sequence[str], parts: int) -> DataFrame:
    """Compute the exact quantiles that split each group's `value` column into `parts` equal parts, ignoring nulls.

    Returns `by` (which must not be null), `part` from 1 to parts - 1, and `value`: the value at rank
    ceil(part * n / parts) among the group's n values in ascending order. `parts=2` gives the lower median.

    The first pass builds a logarithmic histogram to find the bin containing each target rank.
    The second pass sorts only the distinct values in those bins, so most of the data is never shuffled.
    """
    binned = values.filter(F.col("value").isNotNull()).withColumn(
        "_bin", F.floor(signed_log("value") * _BINS_PER_LOG_UNIT)
    )
    bin_keys = [*by, "_bin"]
    group_window = Window.partitionBy(*by)
    target_bins = (
        binned.groupBy(*bin_keys)
        .count()
        .withColumn(
            "_below", F.sum("count").over(group_window.orderBy("_bin")) - F.col("count")
        )
        .withColumn("_size", F.sum("count").over(group_window))
        .withColumn("part", F.explode(F.sequence(F.lit(1), F.lit(parts - 1))))
        .withColumn(
            "_position", F.expr(f"(part * _size + {parts - 1}) div {parts} - _below")
        )
        .filter(F.col("_position").between(1, F.col("count")))
    )
    target_bins = materialize(
        target_bins.select(*bin_keys, "part", "_position"), "quantile-bins"
    )

    value_counts = (
        binned.join(target_bins, bin_keys, "left_semi")
        .groupBy(*bin_keys, "value")
        .count()
    )
    return (
        running_totals(value_counts, bin_keys, ["value"], {"_reached": F.col("count")})
        .join(target_bins, bin_keys)
        .filter(
            F.col("_position").between(
                F.col("_reached") - F.col("count") + 1, F.col("_reached")
            )
        )
        .select(*by, "part", "value")
    )
