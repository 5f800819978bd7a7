"""Control over where expensive columns are evaluated in the query plan."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like `withColumns`, but downstream filters reuse the values instead of recomputing them.

    Predicate pushdown moves a filter below a projection by inlining the column's expression at
    every reference, which would parse the same JSON or traverse the same trees many times. Passing
    the values through a single-row generator prevents that. Filters on other columns are still
    pushed down to the scan.
    """
    temp_names = {name: f"_once_{name}" for name in columns}
    values_struct = F.struct(*[F.col(temp_names[name]).alias(name) for name in columns])
    # A generator tracks its inputs by ordinal. Put them first, because nested column pruning shifts
    # the ordinals after a pruned struct column without updating the generator.
    staged_df = df.select(
        *[column.alias(temp_names[name]) for name, column in columns.items()], "*"
    )
    return (
        staged_df.drop(*columns)
        .select("*", F.inline(F.array(values_struct)))
        .drop(*temp_names.values())
    )
