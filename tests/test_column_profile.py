"""Tests for column profiling: statistics for edge-case values and how much data each task holds in memory."""

import re

from riskloom.operators.quality import column_profile
from riskloom.schema import ACCOUNT_FIELDS, ALL_FIELDS, MONEY_FIELDS
from tests.made_up import INF, NAN, with_file_metadata, make_df, transaction


def collect_profile(spark, rows) -> dict[tuple, tuple]:
    return {
        row[:2]: row[2:]
        for row in column_profile(make_df(spark, "daily_transactions", rows)).collect()
    }


def test_counts_nulls_nans_zeros_and_duplicates_per_file(spark):
    amounts = [0.0, -0.0, NAN, None, INF]
    names = ["", "a", "A", None, "NaN"]
    rows = [
        transaction(amount=amount, nameOrig=name, step=None)
        for amount, name in zip(amounts, names, strict=True)
    ]
    profile = collect_profile(
        spark,
        with_file_metadata(rows, "twice") * 2
        + with_file_metadata([transaction(amount=NAN)], None),
    )
    assert set(profile) == {
        (file, name) for file in ("twice", None) for name in ALL_FIELDS
    }
    assert profile["twice", "amount"] == (10, 2, 2, 2, 0.0, INF)
    assert profile["twice", "nameOrig"] == (10, 2, 0, 4, None, None)
    assert profile["twice", "step"] == (10, 10, 0, 0, None, None)
    assert profile[None, "amount"] == (1, 0, 1, 0, None, None)


def test_empty_input_returns_empty_profile(spark):
    assert collect_profile(spark, []) == {}


def test_scans_each_column_once_and_aggregates_high_cardinality_columns_separately(
    odd, with_settings, capsys
):
    with_settings({"spark.sql.maxMetadataStringLength": "1000"})
    column_profile(odd.read("daily_transactions")).explain()
    plan = capsys.readouterr().out
    scans = [
        re.findall(r"(\w+):", schema)
        for schema in re.findall("ReadSchema: struct<file_name:string,(.*)>", plan)
    ]
    assert sorted(name for scan in scans for name in scan) == sorted(ALL_FIELDS)
    for name in (*MONEY_FIELDS, *ACCOUNT_FIELDS):
        assert [name] in scans
    assert (
        len(
            re.findall(
                r"keys=\[file_name#\d+, [^,]+\], functions=\[partial_count\(1\)\]", plan
            )
        )
        == 7
    )
