"""Common column helpers. NaN is treated as null, and empty sums and ratios default to 0."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.schema import MONEY_FIELDS

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def sql_double(value: float) -> str:
    """Format a float as a SQL double literal without losing precision."""
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, because Spark sorts NaN above every number and groups it separately from null."""
    return F.nanvl(value, F.lit(None).cast("double"))


def all_finite(columns: Sequence[str]) -> Column:
    """Return true if none of the columns is null, NaN or infinite. Never null."""
    predicate = " AND ".join(f"abs(double({name})) < double('inf')" for name in columns)
    return F.expr(f"coalesce({predicate}, false)")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_amounts(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the non-null amounts, optionally filtered by `where`. Return 0 if there are none."""
    filtered_amount = (
        as_column(amount) if where is None else F.when(where, as_column(amount))
    )
    return nan_to_null(F.coalesce(F.sum(filtered_amount), F.lit(0.0)))


def sum_subtotals(subtotal: ColumnOrName) -> Column:
    """Sum `sum_amounts` results. A null subtotal represents inf + -inf and propagates to the total."""
    return sum_amounts(F.coalesce(subtotal, F.lit(float("nan"))))


def sum_counts(count: ColumnOrName, where: Column | None = None) -> Column:
    """Sum partial counts, optionally filtered by `where`. Return 0 if there are none."""
    filtered_count = (
        as_column(count) if where is None else F.when(where, as_column(count))
    )
    return F.coalesce(F.sum(filtered_count), F.lit(0))


def signed_log(value: ColumnOrName) -> Column:
    """Return sign(x) * ln(1 + |x|), which compresses long-tailed amounts while preserving their order."""
    return F.signum(value) * F.log1p(F.abs(value))


def row_hash(columns: Sequence[str]) -> Column:
    """Return a SHA-256 hex digest of the columns. Conformed rows with equal values get the same hash."""
    # Adding zero normalizes -0.0 to 0.0; the two compare equal but serialize differently.
    values = [
        (F.col(name) + 0.0).alias(name) if name in MONEY_FIELDS else name
        for name in columns
    ]
    return F.sha2(F.to_json(F.struct(*values)), 256)
