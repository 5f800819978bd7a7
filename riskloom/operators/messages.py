"""Encode, parse and route JSON transaction messages. All functions also support streaming DataFrames."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.json import (
    null_unless_string,
    parse_as_map,
    parse_typed,
    is_valid_parse,
)
from riskloom.functions.values import ColumnOrName, as_column, nan_to_null
from riskloom.functions.verdicts import is_alert
from riskloom.models.trees import FraudModel
from riskloom.operators.columns import with_columns_no_pushdown
from riskloom.operators.scoring import score
from riskloom.schema import (
    ACCOUNT_FIELDS,
    ALL_FIELDS,
    CORE_FIELDS,
    MONEY_FIELDS,
    to_ddl,
)


def encode_payload(fields: Sequence[str] = ALL_FIELDS) -> Column:
    """Serialize the fields as a UTF-8 JSON object, writing missing values as explicit nulls.

    JSON cannot represent infinity, so it is encoded as a number that overflows a double.
    """
    values = [
        nan_to_null(name).alias(name) if name in MONEY_FIELDS else F.col(name)
        for name in fields
    ]
    json_str = F.to_json(F.struct(*values), {"ignoreNullFields": "false"})
    has_infinity = F.lit(math.inf).isin(
        [F.abs(name) for name in fields if name in MONEY_FIELDS]
    )
    sanitized = F.regexp_replace(
        json_str,
        f'("(?:{"|".join(MONEY_FIELDS)})":)"(?<sign>-?)Infinity"',
        "$1${sign}1e999",
    )
    return F.when(has_infinity, sanitized).otherwise(json_str).cast("binary")


def decode_payload(payload: ColumnOrName = "payload") -> Column:
    """Decode the payload to a string, returning null if it is not valid UTF-8."""
    return F.try_validate_utf8(as_column(payload).cast("string"))


def _field_value(name: str) -> Column:
    value = F.col("_parsed")[name]
    if name in ACCOUNT_FIELDS:
        return null_unless_string(value, decode_payload(), name)
    return nan_to_null(value) if name in MONEY_FIELDS else value


def parse_messages(messages: DataFrame, optional: Sequence[str] = ()) -> DataFrame:
    """Parse `payload`, adding `status`, the seven core fields and any `optional` account or label fields.

    `status` is "empty" for a null or zero-length payload, "malformed" if it is not a JSON object,
    "mistyped" if a core field has the wrong type (such as a quoted number), and otherwise "ok". Fields
    are null unless the status is "ok". Missing keys and optional fields of the wrong type are parsed
    as null and are not treated as errors.
    """
    status = F.when(is_valid_parse(F.col("_parsed")), "ok")
    if optional:
        status = status.when(
            is_valid_parse(parse_typed(decode_payload(), to_ddl(CORE_FIELDS))), "ok"
        )
    status = (
        status.when(F.coalesce(F.octet_length("payload"), F.lit(0)) == 0, "empty")
        .when(parse_as_map(decode_payload()).isNotNull(), "mistyped")
        .otherwise("malformed")
    )
    field_names = (*CORE_FIELDS, *optional)
    parsed = with_columns_no_pushdown(
        messages, {"_parsed": parse_typed(decode_payload(), to_ddl(field_names))}
    )
    field_cols = {
        name: F.when(is_parseable(), _field_value(name)) for name in field_names
    }
    return (
        with_columns_no_pushdown(parsed, {"status": status})
        .withColumns(field_cols)
        .drop("_parsed")
    )


def is_parseable() -> Column:
    """Return whether a message parsed successfully and can be scored. All other messages are corrupt."""
    return F.col("status") == "ok"


def parse_valid_messages(
    messages: DataFrame, optional: Sequence[str] = ()
) -> DataFrame:
    """Parse the messages and drop corrupt records."""
    return parse_messages(messages, optional).filter(is_parseable()).drop("status")


def route_messages(messages: DataFrame, model: FraudModel) -> DataFrame:
    """Parse and score each message, and assign it a `route`: "alert", "legitimate" or "corrupt".

    `prediction_proba` and `is_fraud_alert` are null for corrupt messages.
    """
    scored = score(parse_messages(messages), model)
    probability = F.when(is_parseable(), F.col("score"))
    route = (
        F.when(~is_parseable(), "corrupt")
        .when(is_alert(), "alert")
        .otherwise("legitimate")
    )
    output_cols = {
        "prediction_proba": probability,
        "is_fraud_alert": is_alert(probability),
        "route": route,
    }
    return scored.withColumns(output_cols).drop("margin", "score")


def filter_by_route(routed: DataFrame, route: str) -> DataFrame:
    """Filter the output of `route_messages` to a single route."""
    return routed.filter(F.col("route") == route)
