"""Column names, types and schemas for transaction data."""

from collections.abc import Iterable

# Spellings match the source files: "oldbalanceOrg" has no "i", but "newbalanceOrig" does.
FIELD_TYPES = {
    "step": "int",
    "type": "string",
    "amount": "double",
    "oldbalanceOrg": "double",
    "newbalanceOrig": "double",
    "oldbalanceDest": "double",
    "newbalanceDest": "double",
    "nameOrig": "string",
    "nameDest": "string",
    "isFlaggedFraud": "int",
    "isFraud": "int",
}

MONEY_FIELDS = (
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
)
ACCOUNT_FIELDS = ("nameOrig", "nameDest")
LABEL_FIELDS = ("isFlaggedFraud", "isFraud")

CORE_FIELDS = ("step", "type", *MONEY_FIELDS)
UNLABELLED_FIELDS = (*CORE_FIELDS, *ACCOUNT_FIELDS)
ALL_FIELDS = (*UNLABELLED_FIELDS, *LABEL_FIELDS)

RAW_FEATURES = ("step", *MONEY_FIELDS)
ERROR_FEATURES = ("errorBalanceOrig", "errorBalanceDest")
FLAG_FEATURES = ("is_account_empty", "is_error_destiny_suspicious")
DERIVED_FEATURES = (*ERROR_FEATURES, *FLAG_FEATURES)
FEATURES = (*RAW_FEATURES, *DERIVED_FEATURES)

KNOWN_TYPES = ("TRANSFER", "CASH_OUT", "PAYMENT", "CASH_IN", "DEBIT")

# Partition and offset uniquely identify a message, even across redeliveries.
MESSAGE_ID = ("topic_partition", "topic_offset")


def to_ddl(fields: Iterable[str]) -> str:
    """Build a Spark DDL schema string for the given transaction fields."""
    return ", ".join(f"{name} {FIELD_TYPES[name]}" for name in fields)


MESSAGE_ID_SCHEMA = "topic_partition bigint, topic_offset bigint"
MESSAGE_SCHEMA = f"{MESSAGE_ID_SCHEMA}, sent_at timestamp_ntz, payload binary"
INCOMING_SCHEMA = f"row_id bigint, file_name string, {to_ddl(ALL_FIELDS)}"
HISTORY_SCHEMA = f"row_id bigint, {to_ddl(ALL_FIELDS)}"
REQUEST_SCHEMA = "request_id bigint, received_at timestamp_ntz, body string"
ARRIVAL_SCHEMA = f"arrival_id bigint, {MESSAGE_ID_SCHEMA}, arrived_at timestamp_ntz"
