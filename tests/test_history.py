"""Tests for account history features: edge-case rows and the number of transaction scans."""

import pytest

from riskloom.jobs.history import build_account_history
from riskloom.operators import skew
from riskloom.session import create_small_dataframe
from tests.compare import assert_same_rows

SCHEMA = (
    "row_id bigint, step int, nameOrig string, nameDest string, "
    "amount double, oldbalanceOrg double, newbalanceOrig double"
)

# Synthetic transactions mapped to their expected features.
EXPECTED_FEATURES = {
    (1, 1, "A", "X", 10.0, 100.0, 90.0): (1, 0, 0, None, None, None, 0, True),
    (2, 1, "A", "X", 30.0, 90.0, 60.0): (2, 0, 0, None, None, None, 0, True),
    (3, 2, "A", "X", None, 65.0, 50.0): (3, 2, 2, 20.0, 1, 5.0, 1, False),
    (3, 3, "", "X", 1.0, 1.0, 0.0): (3, 0, 0, None, None, None, 1, True),
    (4, 4, None, "X", 1.0, 1.0, 0.0): (4, None, None, None, None, None, 2, None),
    (5, 26, "A", None, 5.0, 50.0, 45.0): (5, 3, 1, 20.0, 24, 0.0, None, None),
    (6, None, "A", "Y", 7.0, 7.0, 0.0): (6, None, None, None, None, None, None, None),
    (7, 27, "A", "Y", 1.0, None, 0.0): (7, 4, 1, 15.0, 1, None, 0, True),
    (8, 27, "A", "X", 1.0, 40.0, 0.0): (8, 4, 1, 15.0, 1, -5.0, 2, False),
}


@pytest.fixture(params=["plain", "salted"])
def transactions(request, spark, as_if_large, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1)
    return create_small_dataframe(spark, EXPECTED_FEATURES, SCHEMA)


def test_preserves_rows_with_null_keys_ties_and_duplicate_ids(transactions):
    assert_same_rows(
        build_account_history(transactions).collect(), EXPECTED_FEATURES.values()
    )


def test_empty_input_returns_empty_history(spark):
    assert (
        build_account_history(create_small_dataframe(spark, [], SCHEMA)).collect() == []
    )


def test_scans_transactions_once_per_lookup_and_once_for_joins(transactions, capsys):
    history_df = build_account_history(transactions)
    history_df.collect()
    history_df.explain()
    executed_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert executed_plan.count("FileScan") == 4
