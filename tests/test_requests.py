"""Tests for request validation and decisions. All request bodies, including the malformed ones, are synthetic."""

import json
import math

import pytest

from riskloom.functions.verdicts import SAFE_TYPE_NOTE, rounded_probability
from riskloom.jobs.decisions import decide_requests
from riskloom.models.trees import FraudModel
from riskloom.operators.requests import (
    VERDICT_COLUMNS,
    evaluate_requests,
    validate_requests,
)
from riskloom.schema import CORE_FIELDS
from riskloom.sources.registry import UnknownModelError
from tests.made_up import NAN, make_df, make_request, theft, transaction


def table(spark, bodies):
    return make_df(
        spark,
        "decision_requests",
        [make_request(*indexed) for indexed in enumerate(bodies)],
    )


def test_reports_all_validation_errors_in_field_order(spark):
    cases = [
        (
            transaction(
                step=1.0, amount=" 2.5 ", oldbalanceOrg=-1, newbalanceOrig=NAN, type=""
            ),
            [],
        ),
        (transaction(step="1", type="7", extra={"amount": None}), []),
        (transaction(step=1.5), ["step:wrong_type"]),
        (transaction(step=2**31), ["step:wrong_type"]),
        (transaction(amount=NAN), ["amount:not_positive"]),
        (transaction(amount="1,5"), ["amount:wrong_type"]),
        (
            transaction(newbalanceDest=None, amount="0", type=7),
            ["type:wrong_type", "amount:not_positive", "newbalanceDest:wrong_type"],
        ),
        (json.dumps(transaction()).replace('"amount"', '"Amount"'), ["amount:absent"]),
        ({}, [f"{name}:absent" for name in CORE_FIELDS]),
        *[
            (body, ["body:malformed"])
            for body in (None, "", "[]", "7", json.dumps(transaction())[:-1])
        ],
    ]
    rows = (
        validate_requests(table(spark, [body for body, _ in cases]))
        .sort("request_id")
        .collect()
    )
    assert [(row.errors, row.is_valid) for row in rows] == [
        (errors, not errors) for _, errors in cases
    ]


@pytest.mark.parametrize(
    ("body", "score", "outcome", "verdict"),
    [
        (theft(), 0.5, "NOT FRAUD", ("SUCCESS", "NOT FRAUD", 0.5, 0, None)),
        (theft(), 0.5000004, "NOT FRAUD", ("SUCCESS", "NOT FRAUD", 0.5, 0, None)),
        (
            theft(type="CASH_OUT"),
            0.5000006,
            "FRAUD",
            ("SUCCESS", "FRAUD", 0.500001, 1, None),
        ),
        (
            theft(type="transfer"),
            0.99,
            "SAFE TYPE",
            ("SUCCESS", "NOT FRAUD", 0.0, None, SAFE_TYPE_NOTE),
        ),
        (transaction(amount=0), 0.99, "REJECTED", (None,) * 5),
    ],
)
def test_verdicts_for_boundary_cases(spark, body, score, outcome, verdict):
    constant_model = FraudModel(math.log(score / (1 - score)), ())
    evaluated_df = evaluate_requests(table(spark, [body]), constant_model)
    assert evaluated_df.select("outcome", *VERDICT_COLUMNS).first() == (
        outcome,
        *verdict,
    )


def test_probability_rounds_half_to_even(spark):
    midpoints_df = spark.sql("SELECT explode(array(0.0078125D, 0.0234375D)) AS score")
    assert [row[0] for row in midpoints_df.select(rounded_probability()).collect()] == [
        0.007812,
        0.023438,
    ]


def test_invalid_requests_are_routed_to_rejects_with_errors(spark, registry, tmp_path):
    decisions = decide_requests(
        table(spark, [theft(), "oops"]), registry, str(tmp_path / "decisions")
    )
    assert decisions.verdicts.select("request_id", "decision").collect() == [
        (0, "FRAUD")
    ]
    assert decisions.rejects.collect() == [(1, "oops", ["body:malformed"])]


def test_decide_requests_raises_for_unknown_model_alias(spark, registry, tmp_path):
    with pytest.raises(UnknownModelError, match="retired"):
        decide_requests(
            table(spark, [theft()]),
            registry,
            str(tmp_path / "decisions"),
            alias="retired",
        )
