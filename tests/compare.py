"""Helpers for comparing Spark and DuckDB results as multisets of typed rows."""

import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from riskloom.sources.inputs import TABLE_SCHEMAS

INPUT_TABLES = (*TABLE_SCHEMAS, "model_versions", "model_aliases")


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def _normalise_value(value):
    if isinstance(value, dict):
        return _normalise_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalise_value, value))
    return bytes(value) if isinstance(value, bytearray) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return 1, float(f"{value:.9g}")
    return (0,) if value is None else (1, value)


def _is_close(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float | int):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-14)
    return one == other


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual, expected = (
        sorted(map(_normalise_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _to_spark_type(duckdb_type) -> str:
    type_map = {
        "integer": "int",
        "varchar": "string",
        "blob": "binary",
        "timestamp": "timestamp_ntz",
    }
    spark_type = re.sub(
        r"\b[A-Z]+\b",
        lambda match: type_map.get(match[0].lower(), match[0].lower()),
        str(duckdb_type),
    )
    spark_type = spark_type.replace(", ", ",").translate(
        str.maketrans("() ", "<>:", '"')
    )
    return f"array<{spark_type[:-2]}>" if spark_type.endswith("[]") else spark_type


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    with open_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        assert result.dtypes == list(
            zip(expected.columns, map(_to_spark_type, expected.types), strict=True)
        )
        assert_same_rows(result.collect(), expected.fetchall())
