"""Test data builders. All accounts, amounts and malformed payloads are synthetic."""

import json
import math
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riskloom.models.trees import FraudModel, Split, trees_to_nodes
from riskloom.schema import ALL_FIELDS, CORE_FIELDS, FIELD_TYPES, MONEY_FIELDS
from riskloom.sources.inputs import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf
NOON = datetime(2026, 3, 8, 12)

_ARROW_TYPES = {"int": pa.int32(), "string": pa.string(), "double": pa.float64()}
_FIELDS = {name: _ARROW_TYPES[type_name] for name, type_name in FIELD_TYPES.items()}
_ID, _TIME = pa.int64(), pa.timestamp("us")
_TREE_NODE_TYPE = pa.struct(
    {
        "tree": pa.int32(),
        "node": pa.int32(),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "missing_left": pa.bool_(),
        "leaf": pa.float64(),
    }
)
SCHEMAS = {
    "daily_transactions": {"row_id": _ID, "file_name": pa.string(), **_FIELDS},
    "resent_transactions": {"row_id": _ID, "file_name": pa.string(), **_FIELDS},
    "training_transactions": {"row_id": _ID, **_FIELDS},
    "topic_messages": {
        "topic_partition": _ID,
        "topic_offset": _ID,
        "sent_at": _TIME,
        "payload": pa.binary(),
    },
    "topic_arrivals": {
        "arrival_id": _ID,
        "topic_partition": _ID,
        "topic_offset": _ID,
        "arrived_at": _TIME,
    },
    "decision_requests": {"request_id": _ID, "received_at": _TIME, "body": pa.string()},
    "model_versions": {
        "version": _ID,
        "created_at": _TIME,
        "base_margin": pa.float64(),
        "nodes": pa.list_(_TREE_NODE_TYPE),
    },
    "model_aliases": {
        "change_id": _ID,
        "alias_name": pa.string(),
        "version": _ID,
        "set_at": _TIME,
    },
}

# Version 2 is the production model. Emptying an account triggers an alert for amounts of 1,000 or more,
# and scores exactly 0.5 for smaller amounts.
MODELS = {
    1: FraudModel(-1.0, (Split("amount", 5_000.0, False, -0.5, 1.5),), version=1),
    2: FraudModel(
        -2.0,
        (
            Split(
                "is_account_empty",
                0.5,
                True,
                -1.0,
                Split("amount", 1_000.0, False, 2.0, 3.0),
            ),
            Split(
                "errorBalanceDest",
                0.005,
                True,
                0.0,
                Split("step", 30.0, False, 0.25, -0.125),
            ),
        ),
        version=2,
    ),
    7: FraudModel(
        -0.75,
        (
            Split("is_error_destiny_suspicious", 0.5, False, -0.5, 1.25),
            0.0625,
            Split(
                "errorBalanceOrig",
                0.0,
                True,
                Split("oldbalanceOrg", 100.0, False, 2.0, 0.5),
                -0.25,
            ),
            Split(
                "newbalanceDest",
                0.005,
                False,
                0.375,
                Split("newbalanceOrig", 0.01, True, 1.5, -40.0),
            ),
        ),
        version=7,
    ),
}

# Covers a timestamp tie, a rollback, an update at midnight, and no production model before the second day.
ALIAS_UPDATES = [
    ("produccion", 1, datetime(2026, 3, 8)),
    ("challenger", 7, datetime(2026, 3, 8, 1)),
    ("produccion", 2, NOON),
    ("produccion", 7, NOON),
    ("baseline", 2, datetime(2026, 3, 9)),
    ("produccion", 2, datetime(2026, 3, 9, 5)),
]


def transaction(**changes) -> dict:
    """Build a legitimate payment with consistent balances."""
    values = (1, "PAYMENT", 100.0, 500.0, 400.0, 0.0, 100.0, "C1", "C2", 0, 0)
    return dict(zip(ALL_FIELDS, values, strict=True)) | changes


def theft(**changes) -> dict:
    """Build a fraudulent transfer that empties the sender's account and is flagged by the production model."""
    amounts = {
        "amount": 2_000.0,
        "oldbalanceOrg": 2_000.0,
        "newbalanceOrig": 0.0,
        "newbalanceDest": 2_000.0,
    }
    return transaction(type="TRANSFER", isFraud=1, **amounts) | changes


def with_file_metadata(
    rows: Iterable[Mapping], file_name: str = "2026_03_08.parquet", first_id: int = 1
) -> list[dict]:
    return [
        {"row_id": row_id, "file_name": file_name, **row}
        for row_id, row in enumerate(rows, first_id)
    ]


def make_message(
    offset: int, content: Mapping | bytes | None, minutes: float = 0, partition: int = 0
) -> dict:
    payload = (
        json.dumps(content, ensure_ascii=False).encode()
        if isinstance(content, Mapping)
        else content
    )
    sent_at = NOON + timedelta(minutes=minutes)
    return {
        "topic_partition": partition,
        "topic_offset": offset,
        "sent_at": sent_at,
        "payload": payload,
    }


def arrivals(
    messages: Iterable[Mapping], minutes: Iterable[float | None]
) -> list[dict]:
    timestamps = [
        None if delta is None else NOON + timedelta(minutes=delta) for delta in minutes
    ]
    return [
        {**message, "arrival_id": i, "arrived_at": ts}
        for i, (message, ts) in enumerate(zip(messages, timestamps))
    ]


def make_request(
    request_id: int, content: Mapping | str | None, minutes: float = 0
) -> dict:
    body = json.dumps(content) if isinstance(content, Mapping) else content
    return {
        "request_id": request_id,
        "received_at": NOON + timedelta(minutes=minutes),
        "body": body,
    }


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except registry tables, which use defaults."""
    registry_tables = {
        "model_versions": [
            {
                "version": version,
                "created_at": NOON,
                "base_margin": model.base_margin,
                "nodes": trees_to_nodes(model.trees)[::-1],
            }
            for version, model in MODELS.items()
        ],
        "model_aliases": [
            {
                "change_id": change_id,
                "alias_name": alias,
                "version": version,
                "set_at": set_at,
            }
            for change_id, (alias, version, set_at) in enumerate(ALIAS_UPDATES, 1)
        ][::-1],
    }
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, (registry_tables | tables).get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _make_edge_case_transaction(rng: random.Random) -> dict:
    """Build a random transaction from small value pools, so amounts, accounts and steps often collide."""
    accounts = [
        "C1",
        "C2",
        "C3",
        "C4",
        "C5",
        "M1",
        "M1",
        "M1",
        "c1",
        "C1 ",
        "",
        "Ｃ1",
        "\U0001f4b3",
        None,
    ]
    accounts += [f"C{rng.randrange(100, 160)}" for _ in range(12)]
    amount = rng.choice(
        [50.0, 999.99, 1_000.0, 2_000.0, 10_000.0, 10_000.01, 0.1 + 0.2, 8e9]
    )
    old_balance = rng.choice(
        [amount, amount, amount + 0.01, amount + 0.011, 3 * amount, 0.0]
    )
    row = transaction(
        step=rng.choice([1, 2, 23, 24, 25, 26, 30, 49, 50, 767, 768, 790, -3]),
        type=rng.choice(
            ["TRANSFER", "CASH_OUT"] * 4
            + ["PAYMENT", "CASH_IN", "DEBIT", "transfer", "ALL", "", None]
        ),
        amount=amount,
        oldbalanceOrg=old_balance,
        newbalanceOrig=max(old_balance - amount, 0.0),
        newbalanceDest=rng.choice([0.0, amount]),
        nameOrig=rng.choice(accounts),
        nameDest=rng.choice(accounts),
        isFlaggedFraud=rng.choice([0, 0, 0, 1, None]),
        isFraud=rng.choice([0, 0, 0, 0, 0, 0, 1, None, 2, -1]),
    )
    if rng.random() < 0.3:
        row[rng.choice(MONEY_FIELDS)] = rng.choice(
            [None, None, NAN, NAN, -0.0, 0.0, -5.0, 5e-324, INF, -INF]
        )
    if rng.random() < 0.08:
        row["step"] = rng.choice([None, 2**31 - 1, -(2**31)])
    return row


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Add exact duplicates, relabelled duplicates, and duplicates with equivalent values (null/NaN, 0.0/-0.0)."""

    def to_equivalent_value(value):
        return (
            NAN
            if value is None
            else None if math.isnan(value) else -value if value == 0 else value
        )

    duplicates = rng.choices(rows, k=len(rows) // 8)
    duplicates += [
        row | {"isFraud": rng.choice([0, 1, None])}
        for row in rng.choices(rows, k=len(rows) // 8)
    ]
    duplicates += [
        row | {name: to_equivalent_value(row[name]) for name in MONEY_FIELDS}
        for row in rows[::5]
    ]
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))


def _make_edge_case_payloads() -> list[str]:
    valid = {name: theft()[name] for name in CORE_FIELDS}
    changes = {
        "step": [1.0, 1.5, "1", " 2 ", "x", 2**31, -(2**31), None, NAN, [1], 1e2],
        "type": [7, None, "", " TRANSFER", 'quo"ted\n', True],
        "amount": [
            "2500.5",
            " 2500 ",
            "$5",
            "1,5",
            "",
            "-3",
            0,
            -1.5,
            3000,
            NAN,
            None,
            {"value": 1},
            [],
            1e-7,
            10**30,
        ],
        "oldbalanceDest": [NAN, -5, "1e3", ".5", "0x10", "1d"],
        "nameDest": [12, {"id": "C1"}, None],
        "isFraud": ["1", 1.0, 2**40, 1],
        "extra": [{"step": "x", "amount": -1}, "x" * 70_000],
    }
    payloads = [
        json.dumps(valid | {name: value})
        for name, values in changes.items()
        for value in values
    ]
    payloads += [
        json.dumps({key.upper() if key == name else key: valid[key] for key in valid})
        for name in valid
    ]
    body = json.dumps(valid)
    return payloads + [
        "",
        " ",
        "{}",
        "null",
        "7",
        '"text"',
        f"[{body}]",
        body[:-1],
        body[:25],
        f"\n {body} ",
        "a;b",
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    pool = [_make_edge_case_transaction(rng) for _ in range(260)]

    def make_file_rows(names: list[str]) -> list[dict]:
        rows = [
            row | {"file_name": name}
            for name in names
            for row in _with_duplicates(rng, rng.sample(pool, 40))
        ]
        return rng.sample(with_file_metadata(rows, first_id=2**33), len(rows))

    dated = [
        "2026_03_07",
        "2026_03_08",
        "data_2026_03_08",
        "data_2026_03_09",
        "2026_03_15",
        "2026_04_15",
    ]
    undated = [
        "2026_02_30.parquet",
        "DATA_2026_03_08.parquet",
        "2026_3_8.parquet",
        "2026_03_08.parquet\n",
        "a/ñ%",
        "",
    ]
    daily_rows = make_file_rows([f"{stem}.parquet" for stem in dated] + undated)
    daily_rows += with_file_metadata(
        [transaction(isFraud=None), theft(isFraud=None)], "2026_04_16.parquet"
    )

    payloads = [
        *_with_duplicates(rng, pool[:200]),
        *map(str.encode, _make_edge_case_payloads()),
        None,
        b"\xff\x00",
        b'{"type": "\xff"}',
    ]
    minutes = [
        0,
        0,
        59.5,
        60,
        120,
        120.001,
        181,
        241,
        360,
        -720,
        -720.001,
        -420,
        -390,
        1020,
        3000,
    ]
    messages = [
        make_message(
            2**32 * (i % 3) + i // 3, payload, rng.choice(minutes), partition=i % 3
        )
        for i, payload in zip(
            sorted(rng.sample(range(len(payloads) + 40), len(payloads))),
            payloads,
            strict=True,
        )
    ]
    messages += rng.choices(messages, k=40)
    bodies = [*_with_duplicates(rng, pool[:80]), *_make_edge_case_payloads(), None]
    return {
        "daily_transactions": daily_rows,
        "resent_transactions": make_file_rows(
            ["data_2026_03_08.parquet", "2026_03_10.parquet", "2026_03_09.parquet.tmp"]
        ),
        "training_transactions": with_file_metadata(_with_duplicates(rng, pool[100:])),
        "topic_messages": rng.sample(messages, len(messages)),
        "decision_requests": [
            make_request(i, body, rng.choice(minutes)) for i, body in enumerate(bodies)
        ],
        "topic_arrivals": arrivals(
            [make_message(-1, None), *messages[20:]],
            rng.choices([*minutes, None], k=len(messages)),
        ),
    }
