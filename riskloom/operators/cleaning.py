"""Cleaning of incoming rows: type casting, batch dates, deduplication and label removal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.days import parse_file_date
from riskloom.functions.values import nan_to_null
from riskloom.operators.columns import with_columns_no_pushdown
from riskloom.schema import ALL_FIELDS, FIELD_TYPES, LABEL_FIELDS, MONEY_FIELDS


def _cast_to_declared_type(name: str, source_type: str) -> Column:
    declared_type = FIELD_TYPES[name]
    if name in MONEY_FIELDS:
        return nan_to_null(F.col(name).try_cast("double"))
    if declared_type == "int" and source_type != declared_type:
        double_value = F.col(name).try_cast("double")
        return F.when(
            double_value == F.rint(double_value), double_value.try_cast("int")
        )
    return (
        nan_to_null(name) if source_type in ("float", "double") else F.col(name)
    ).cast(declared_type)


def conform_to_schema(df: DataFrame) -> DataFrame:
    """Cast the transaction fields to their declared types.

    Missing fields and NaN become null. So do values that the declared type cannot represent, such
    as a label of 0.7, which is never rounded. Use `unfit_values` to find those values.
    """
    source_types = dict(df.dtypes)
    casts = {}
    for name, declared_type in FIELD_TYPES.items():
        if name not in source_types:
            casts[name] = F.lit(None).cast(declared_type)
        elif name in MONEY_FIELDS or source_types[name] != declared_type:
            casts[name] = _cast_to_declared_type(name, source_types[name])
    return df.withColumns(casts)


def unfit_values(df: DataFrame) -> Column:
    """Return a map of field name to raw string value for each value that `conform_to_schema` cannot cast."""
    failures = F.create_map().cast("map<string, string>")
    for name, source_type in df.dtypes:
        if FIELD_TYPES.get(name, source_type) != source_type:
            raw_value = F.col(name).cast("string")
            invalid = F.when(
                F.isnull(_cast_to_declared_type(name, source_type))
                & (raw_value != "NaN"),
                raw_value,
            )
            failures = F.map_concat(
                failures,
                F.map_filter(
                    F.create_map(F.lit(name), invalid), lambda _, v: v.isNotNull()
                ),
            )
    return failures


def with_batch_date(incoming_df: DataFrame) -> DataFrame:
    """Add `batch_date`, parsed from `file_name`. It is null if the name contains no date."""
    return with_columns_no_pushdown(
        incoming_df, {"batch_date": parse_file_date("file_name")}
    )


def filter_dated_rows(incoming_df: DataFrame) -> DataFrame:
    """Keep the rows whose file name contains a date, and add that date as `batch_date`."""
    return with_batch_date(incoming_df).filter(F.col("batch_date").isNotNull())


def drop_daily_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate conformed rows on `batch_date` and all transaction fields, keeping the lowest `row_id`.

    Labels are part of the key when present, so rows that differ only in a label are both kept.
    Uses an aggregation rather than a window ranking so that partial aggregation collapses
    duplicates before the shuffle, however many there are.
    """
    fields = [name for name in ALL_FIELDS if name in df.columns]
    deduplicated_df = df.groupBy("batch_date", *fields).agg(
        F.min("row_id").alias("row_id")
    )
    return deduplicated_df.select("row_id", "batch_date", *fields)


def strip_labels(df: DataFrame) -> DataFrame:
    """Drop any label columns to prevent label leakage downstream."""
    return df.drop(*LABEL_FIELDS)


def filter_labelled_rows(df: DataFrame) -> DataFrame:
    """Keep the rows whose `isFraud` label is 0 or 1."""
    return df.filter(F.col("isFraud").isin(0, 1))
