import random
from itertools import pairwise

import pytest

from riskloom.operators import graphs
from tests.made_up import with_file_metadata, make_df, theft


@pytest.fixture
def saved_tables(monkeypatch) -> list[str]:
    """Record the label of each table a graph job materializes, so tests can count its iterations."""
    labels = []
    original_materialize = graphs.materialize

    def materialize_spy(df, label):
        labels.append(label)
        return original_materialize(df, label)

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    return labels


def make_transfers_df(spark, edges):
    rows = [
        theft(nameOrig=source, nameDest=target, step=step, isFraud=label)
        for source, target, step, label in edges
    ]
    return make_df(spark, "daily_transactions", with_file_metadata(rows))


def test_long_chain_converges_to_one_ring_in_few_iterations(spark, saved_tables):
    chain = [f"C{i:04}" for i in range(1000)]
    edges = [(*pair, 1, 1) for pair in pairwise(chain)] + [
        ("alone", "alone", 1, 1),
        ("no partner", None, 1, 1),
    ]
    rings = graphs.alert_rings(make_transfers_df(spark, edges)).collect()
    assert sorted(rings) == [
        *((account, "C0000", 1000, 999) for account in chain),
        ("alone", "alone", 1, 1),
    ]
    assert saved_tables.count("leaders") < 25


def test_trace_fraud_traverses_long_path_in_few_iterations(spark, saved_tables):
    chain = random.Random(6).sample([f"C{i}" for i in range(1000)], 1000)
    edges = [(*pair, i // 3, int(i == 0)) for i, pair in enumerate(pairwise(chain))]
    reached = graphs.trace_fraud(make_transfers_df(spark, edges)).collect()
    assert sorted(reached) == sorted(
        (receiver, step, 1, bool(label)) for _, receiver, step, label in edges
    )
    assert saved_tables.count("reached") < 25


def test_trace_fraud_traverses_long_path_with_branches_in_few_iterations(
    spark, saved_tables
):
    chain = random.Random(6).sample([f"C{i}" for i in range(1001)], 1001)
    path = [(*pair, 10 * i, int(i == 0)) for i, pair in enumerate(pairwise(chain))]
    inbound = [
        (f"A{delta}{step}", receiver, step + delta, 0)
        for _, receiver, step, _ in path
        for delta in (-1, 1)
    ]
    upstream = [
        (f"B{sender}", sender, step - 5, 0) for sender, _, step, _ in inbound[::2]
    ]
    outbound = [(receiver, f"M{step}", step + 1, 0) for _, receiver, step, _ in path]
    reached = graphs.trace_fraud(
        make_transfers_df(spark, path + inbound + upstream + outbound)
    ).collect()
    assert sorted(reached) == sorted(
        (receiver, step, 1, bool(label)) for _, receiver, step, label in path + outbound
    )
    assert saved_tables.count("reached") < 25


def test_trace_fraud_respects_time_order_and_starts_only_from_fraud(spark):
    edges = [
        ("thief", "mule", 10, 1),
        ("mule", "too early", 9, 0),
        ("mule", "slow", 50, 0),
        ("mule", "fast", 10, None),
    ]
    edges += [
        ("fast", "slow", 11, 0),
        ("slow", "beyond", 12, 0),
        ("loop a", "loop b", 5, 0),
        ("loop b", "loop a", 5, 0),
    ]
    assert sorted(graphs.trace_fraud(make_transfers_df(spark, edges)).collect()) == [
        ("beyond", 12, 1, False),
        ("fast", 10, 1, False),
        ("mule", 10, 1, True),
        ("slow", 11, 2, False),
    ]
