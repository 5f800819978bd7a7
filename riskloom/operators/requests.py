"""Request evaluation: validate requests, approve safe transaction types by rule and score the rest with the model.

Validation is stricter than the message parser about missing fields and more lenient about quoted numbers.
Evaluation requires no shuffle and also supports streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import verdicts
from riskloom.functions.json import (
    null_unless_string,
    parse_as_map,
    parse_typed,
    is_valid_parse,
)
from riskloom.functions.values import nan_to_null
from riskloom.models.trees import FraudModel
from riskloom.operators.columns import with_columns_no_pushdown
from riskloom.operators.messages import route_messages
from riskloom.operators.scoring import score
from riskloom.schema import CORE_FIELDS, MONEY_FIELDS, to_ddl

VERDICT_COLUMNS = ("status", "decision", "probability", "prediction", "note")

_DECIMAL_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def _parse_field(name: str) -> Column:
    """Return the field's value, or null if its type is invalid. Numeric fields also accept numeric strings."""
    typed_value = F.col("_typed")[name]
    raw_value = F.col("_loose")[name]
    if name == "type":
        return null_unless_string(typed_value, F.col("body"), name)
    number = F.coalesce(
        typed_value,
        F.when(raw_value.rlike(_DECIMAL_PATTERN), raw_value.try_cast("double")),
    )
    return (
        F.when(number == F.rint(number), number.try_cast("int"))
        if name == "step"
        else number
    )


def _field_error(name: str) -> Column:
    is_absent = ~F.map_contains_key("_loose", name)
    error = F.when(is_absent, f"{name}:absent").when(
        F.isnull(name), f"{name}:wrong_type"
    )
    return (
        error.when(~_is_amount_positive(), "amount:not_positive")
        if name == "amount"
        else error
    )


def _is_amount_positive() -> Column:
    return (F.col("amount") > 0) & ~F.isnan("amount")


def _all_present(prefix: str = "") -> Column:
    return F.expr(" AND ".join(f"{prefix}{name} IS NOT NULL" for name in CORE_FIELDS))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse and validate `body`, adding the seven typed fields, an `errors` array and `is_valid`.

    A body that is not a JSON object gets the single error "body:malformed". Otherwise each field has at
    most one error: "absent", "wrong_type" (including null) or, for the amount, "not_positive".
    """
    body = F.col("body")
    parsed = with_columns_no_pushdown(
        requests,
        {"_typed": parse_typed(body, f"step double, {to_ddl(CORE_FIELDS[1:])}")},
    )
    matches_schema = is_valid_parse(F.col("_typed")) & _all_present("_typed.")
    parsed = with_columns_no_pushdown(
        parsed, {"_loose": F.when(~matches_schema, parse_as_map(body))}
    )
    is_object = matches_schema | F.isnotnull("_loose")
    typed = with_columns_no_pushdown(
        parsed,
        {name: _parse_field(name) for name in CORE_FIELDS} | {"_is_object": is_object},
    )

    is_valid = F.col("_is_object") & _all_present() & _is_amount_positive()
    errors = (
        F.when(is_valid, F.array())
        .when(
            F.col("_is_object"),
            F.array_compact(F.array(*map(_field_error, CORE_FIELDS))),
        )
        .otherwise(F.array(F.lit("body:malformed")))
    )
    money_cols = {name: nan_to_null(name) for name in MONEY_FIELDS}
    return typed.withColumns(
        money_cols | {"is_valid": is_valid, "errors": errors}
    ).drop("_typed", "_loose", "_is_object")


def with_verdicts(transactions: DataFrame, model: FraudModel) -> DataFrame:
    """Add the verdict columns to valid transactions.

    The probability is rounded before the threshold is applied, so 0.5000004 is not classified as fraud.
    Safe transaction types get probability 0 and a note instead of a prediction.
    """
    is_risky = verdicts.is_risky_type()
    probability = verdicts.mask_score_by_type(verdicts.rounded_probability())
    scored = (
        score(transactions, model)
        .withColumn("probability", probability)
        .drop("margin", "score")
    )
    return scored.withColumns(
        {
            "status": F.lit("SUCCESS"),
            "decision": verdicts.decision_label("probability"),
            "prediction": F.when(is_risky, verdicts.predicted_class("probability")),
            "note": F.when(~is_risky, verdicts.SAFE_TYPE_NOTE),
        }
    )


def evaluate_requests(requests: DataFrame, model: FraudModel) -> DataFrame:
    """Validate and score each request, adding the verdict columns and an overall `outcome`.

    `outcome` is "REJECTED" (with null verdict columns), "SAFE TYPE", "FRAUD" or "NOT FRAUD".
    """
    is_valid = F.col("is_valid")
    outcome = (
        F.when(~is_valid, "REJECTED")
        .when(~verdicts.is_risky_type(), "SAFE TYPE")
        .otherwise(F.col("decision"))
    )
    verdict_cols = {name: F.when(is_valid, F.col(name)) for name in VERDICT_COLUMNS}
    return with_verdicts(validate_requests(requests), model).withColumns(
        {"outcome": outcome} | verdict_cols
    )


def compare_with_stream(requests: DataFrame, model: FraudModel) -> DataFrame:
    """Count requests by outcome and by the route their body would be assigned as a stream message."""
    messages = evaluate_requests(requests, model).select(
        "request_id", "outcome", F.col("body").alias("payload")
    )
    return (
        route_messages(messages, model)
        .groupBy("outcome", F.col("route").alias("stream_route"))
        .agg(
            F.count("*").alias("requests"),
            F.min("request_id").alias("first_request_id"),
        )
    )
