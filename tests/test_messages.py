"""Tests for message encoding and parsing. All payloads, including the malformed ones, are synthetic."""

import json
import math
from datetime import UTC

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.jobs.publishing import publish_transactions
from riskloom.operators.messages import (
    encode_payload,
    parse_messages,
    parse_valid_messages,
)
from riskloom.operators.scoring import score
from riskloom.plans.steps import json_encode
from riskloom.schema import (
    ACCOUNT_FIELDS,
    ALL_FIELDS,
    CORE_FIELDS,
    FIELD_TYPES,
    LABEL_FIELDS,
    MESSAGE_ID,
)
from riskloom.sources.topics import FolderTopic, from_kafka_records
from tests.compare import assert_same_rows
from tests.made_up import NOON, with_file_metadata, make_df, make_message, transaction

OPTIONAL_FIELDS = (*ACCOUNT_FIELDS, *LABEL_FIELDS)

PAYLOADS_BY_STATUS = {
    "empty": [None, b""],
    "malformed": [
        b" ",
        b"null",
        b"[{}]",
        b'{"step": 1',
        b'{"step": "x", "amount":',
        b"\xff",
        b'{"type": "\xff"}',
    ],
    "mistyped": [
        b'{"step": 1.0}',
        b'{"step": "1"}',
        b'{"step": 3000000000}',
        b'{"step": 1, "amount": "2.5"}',
    ],
    "ok": [
        b"{}",
        b'{"STEP": "x"}',
        b'{"amount": NaN}',
        b'{"step": null}',
        b'{"a": {"step": 1}}',
        b'{"_failed": "x"}',
    ],
}


def parse_payloads(spark, payloads, optional=()):
    messages_df = make_df(
        spark,
        "topic_messages",
        [make_message(*indexed) for indexed in enumerate(payloads)],
    )
    return parse_messages(messages_df, optional).sort("topic_offset").collect()


@pytest.mark.parametrize("optional", [(), OPTIONAL_FIELDS])
@pytest.mark.parametrize("status", PAYLOADS_BY_STATUS)
def test_status_of_payloads_that_parse_to_null_fields(spark, status, optional):
    for row in parse_payloads(spark, PAYLOADS_BY_STATUS[status], optional):
        assert row.status == status, row.payload
        assert all(row[name] is None for name in CORE_FIELDS)


def test_coerces_integer_amount_to_double_and_type_to_string(spark):
    (row,) = parse_payloads(spark, [b'{"type": 7, "amount": 12}'])
    assert (row.status, row.type, row.amount) == ("ok", "7", 12.0)


def test_mistyped_accounts_and_labels_become_null_without_failing_parse(spark):
    mistyped = {
        "isFraud": "1",
        "isFlaggedFraud": 1.0,
        "nameOrig": 12,
        "nameDest": True,
        "step": 3,
    }
    valid = {
        "isFraud": 1,
        "isFlaggedFraud": 0,
        "nameOrig": "12",
        "nameDest": "true",
        "step": 3,
    }
    rows = parse_payloads(spark, [mistyped, valid], OPTIONAL_FIELDS)
    assert [[row[name] for name in mistyped] for row in rows] == [
        [None, None, None, None, 3],
        list(valid.values()),
    ]


def test_infinite_amounts_are_encoded_as_json_numbers(spark):
    row = transaction(
        amount=math.inf,
        oldbalanceOrg=-math.inf,
        type='"amount":"Infinity"',
        nameOrig="Infinity",
    )
    (payload,) = (
        make_df(spark, "daily_transactions", with_file_metadata([row]))
        .select(encode_payload())
        .first()
    )
    assert json.loads(payload, parse_constant=str) == row


def test_parsed_fields_can_be_filtered_and_pruned_around_scoring(odd):
    messages_df = parse_valid_messages(odd.messages(), ACCOUNT_FIELDS)
    alerts_df = score(messages_df.filter("type = 'TRANSFER'"), odd.production).filter(
        "score > 0.5"
    )
    expected = [
        (row.amount, row.nameDest)
        for row in alerts_df.collect()
        if row.nameDest is not None
    ]
    assert_same_rows(
        alerts_df.select("amount", "nameDest").filter("nameDest IS NOT NULL").collect(),
        expected,
    )


STRATEGIES_BY_TYPE = {
    "int": st.integers(-(2**31), 2**31 - 1),
    "double": st.floats(),
    "string": st.text(),
}
any_transaction = st.fixed_dictionaries(
    {name: st.none() | STRATEGIES_BY_TYPE[dtype] for name, dtype in FIELD_TYPES.items()}
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(any_transaction, min_size=20, max_size=40))
def test_transactions_round_trip_through_encoding_and_parsing(spark, rows):
    encoded_df = make_df(spark, "daily_transactions", with_file_metadata(rows)).select(
        "row_id", encode_payload().alias("payload")
    )
    for row, parsed in zip(
        rows,
        parse_messages(encoded_df, OPTIONAL_FIELDS).sort("row_id").collect(),
        strict=True,
    ):
        for name, value in row.items():
            assert parsed[name] == (
                None if isinstance(value, float) and math.isnan(value) else value
            )


def test_payloads_are_standard_json_with_all_fields(spark, sample_dir):
    def reject_constant(constant):
        raise AssertionError(f"{constant} is not JSON")

    for row in json_encode(spark, sample_dir).collect():
        assert tuple(json.loads(row.json, parse_constant=reject_constant)) == ALL_FIELDS


def test_republishing_appends_messages_with_unique_ids(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    duplicates_df = make_df(
        spark, "daily_transactions", with_file_metadata([transaction()] * 10)
    ).repartition(3)
    publish_transactions(duplicates_df, topic)
    publish_transactions(duplicates_df.drop(*LABEL_FIELDS), topic)
    assert (
        topic.read().select(*MESSAGE_ID).distinct().count()
        == topic.read().count()
        == 20
    )


def test_kafka_records_are_converted_to_message_schema(spark):
    record = {
        "partition": pa.array([3], pa.int32()),
        "offset": [9],
        "timestamp": [NOON.replace(tzinfo=UTC)],
    }
    messages_df = from_kafka_records(
        spark.createDataFrame(pa.table(record | {"value": [b"{}"]}))
    )
    assert messages_df.first().asDict() == make_message(9, b"{}", partition=3)
    assert sorted(messages_df.dtypes) == sorted(
        make_df(spark, "topic_messages", []).dtypes
    )
