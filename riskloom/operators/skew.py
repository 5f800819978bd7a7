"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys with fewer rows than this are small enough for a single task.
HOT_KEY_ROWS = 1_000

# No key outside the top 100 can hold over 1% of the rows. AQE skew join handling covers those keys.
_MAX_HOT_KEYS = 100
_SKETCH_SIZE = 2_000

# Maximum number of input files whose sketches are merged in one task. Larger inputs use a two-level merge.
_MAX_SKETCHES_PER_MERGE = 256

# Salt buckets hash to arbitrary partitions, so they must be much smaller than a partition to balance the load.
_SALT_BUCKETS_PER_PARTITION = 32


def _compute_salt_buckets(
    rows: DataFrame, key_counts: Iterable[tuple[int, int]], total: int
) -> dict[int, int]:
    total_buckets = _SALT_BUCKETS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets_by_key = {
        key: count * total_buckets // total
        for key, count in key_counts
        if count >= HOT_KEY_ROWS
    }
    return {
        key: num_buckets
        for key, num_buckets in buckets_by_key.items()
        if num_buckets > 1
    }


def find_hot_keys(
    rows: DataFrame, on: Sequence[str], *extra_keys: Sequence[str]
) -> dict[int, int] | list[dict[int, int]]:
    """Return a mapping from each hot key's hash to its number of salt buckets.

    The key columns are sketched in one pass without shuffling the rows. Join keys in `extra_keys` are
    sketched in the same pass; if any are given, the result is a list with one mapping per join.
    """
    hashes = {
        f"key_{i}": F.xxhash64(*key_cols)
        for i, key_cols in enumerate([on, *extra_keys])
    }
    keys_df = rows.select(
        *[expr.alias(name) for name, expr in hashes.items()],
        F.spark_partition_id().alias("task"),
    )
    if len(rows.inputFiles()) <= _MAX_SKETCHES_PER_MERGE:
        top_k_exprs = [
            F.expr(f"approx_top_k({name}, {_MAX_HOT_KEYS}, {_SKETCH_SIZE}) AS {name}")
            for name in hashes
        ]
        stats = keys_df.agg(*top_k_exprs, F.count("*").alias("total")).first()
    else:
        sketches = [
            F.expr(f"approx_top_k_accumulate({name}, {_SKETCH_SIZE}) AS {name}")
            for name in hashes
        ]
        partial_df = keys_df.groupBy(F.col("task") % _MAX_SKETCHES_PER_MERGE).agg(
            *sketches, F.count("*").alias("count")
        )
        top_k_exprs = [
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine({name}, {_SKETCH_SIZE}), {_MAX_HOT_KEYS}) AS {name}"
            )
            for name in hashes
        ]
        # Spark cannot combine zero sketches. Group by a constant so that empty input produces no rows instead.
        stats = (
            partial_df.groupBy(F.lit("all"))
            .agg(*top_k_exprs, F.sum("count").alias("total"))
            .first()
        )
    hot_keys_per_join = [
        _compute_salt_buckets(rows, stats[name], stats.total) if stats else {}
        for name in hashes
    ]
    return hot_keys_per_join if extra_keys else hot_keys_per_join[0]


def hot_keys_from_counts(
    counts_df: DataFrame, on: Sequence[str], count_col: str
) -> dict[int, int]:
    """Find hot keys like `find_hot_keys`, using a materialized table of row counts per key."""
    candidates_df = counts_df.filter(F.col(count_col) >= HOT_KEY_ROWS)
    top_keys = (
        candidates_df.orderBy(F.desc(count_col))
        .select(F.xxhash64(*on), count_col)
        .take(_MAX_HOT_KEYS)
    )
    return (
        _compute_salt_buckets(
            counts_df, top_keys, counts_df.agg(F.sum(count_col)).first()[0]
        )
        if top_keys
        else {}
    )


def _lookup_by_key_hash(values: Mapping[int, int], on: Sequence[str]) -> Column:
    return F.coalesce(
        F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))[
            F.xxhash64(*on)
        ],
        F.lit(1),
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_keys: Mapping[int, int] | None = None,
) -> DataFrame:
    """Inner- or left-join distinct `rows` to a `lookup_df` with few rows per key, salting the hot keys.

    Each hot key's rows are split into salt buckets, and its lookup rows are replicated to every bucket.
    The choice of hot keys affects only load balancing, never the result. Pass `hot_keys` if known;
    otherwise detecting them takes an extra scan of `rows`, so it should be materialized.
    """
    hot_keys = find_hot_keys(rows, on) if hot_keys is None else hot_keys
    if not hot_keys:
        return rows.join(lookup_df, list(on), how)
    num_buckets = _lookup_by_key_hash(hot_keys, on)
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), num_buckets))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner-join two DataFrames of distinct rows that may both be skewed. Each input is scanned twice.

    Each hot key's cross product is split into a grid of roughly square tiles. Every record is replicated
    across one row or column of tiles, so each matching pair is produced exactly once.
    """
    count_dfs = [
        df.groupBy(*on).agg(F.count("*").alias(name))
        for name, df in (("_rows", left), ("_columns", right))
    ]
    pair_counts_df = (
        count_dfs[0]
        .join(count_dfs[1], list(on))
        .withColumn("_pairs", F.expr("double(_rows) * _columns"))
    )
    candidates_df = pair_counts_df.filter(F.col("_pairs") >= HOT_KEY_ROWS).orderBy(
        F.desc("_pairs")
    )
    hot_keys = candidates_df.select(F.xxhash64(*on), "_rows", "_columns").take(
        _MAX_HOT_KEYS
    )
    if not hot_keys:
        return left.join(right, list(on))

    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_size = max(
        1.0,
        sum(n_left * n_right for _, n_left, n_right in hot_keys)
        / (num_partitions * _SALT_BUCKETS_PER_PARTITION),
    )

    def count_buckets(row_count: int, other_row_count: int) -> int:
        return math.ceil(
            row_count * min(other_row_count, math.sqrt(tile_size)) / tile_size
        )

    buckets = {
        "_row": _lookup_by_key_hash(
            {key: count_buckets(n_left, n_right) for key, n_left, n_right in hot_keys},
            on,
        ),
        "_column": _lookup_by_key_hash(
            {key: count_buckets(n_right, n_left) for key, n_left, n_right in hot_keys},
            on,
        ),
    }

    def assign_tiles(df: DataFrame, salt_col: str, other_col: str) -> DataFrame:
        salted_df = df.withColumn(
            salt_col, F.pmod(F.hash(*df.columns), buckets[salt_col])
        )
        # Pin the partition count, because Spark would size partitions for the small input and not the large output.
        return salted_df.withColumn(
            other_col, F.explode(F.sequence(F.lit(0), buckets[other_col] - 1))
        ).repartition(num_partitions, *on, *buckets)

    return (
        assign_tiles(left, "_row", "_column")
        .join(assign_tiles(right, "_column", "_row"), [*on, *buckets])
        .drop(*buckets)
    )
