import random
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.functions.balances import FeatureStep
from riskloom.models.trees import FraudModel, Split, trees_from_nodes, trees_to_nodes
from riskloom.operators.scoring import score, score_as_of, with_leaves, with_margins
from riskloom.schema import FEATURES
from riskloom.sources.inputs import Inputs
from tests import by_hand
from tests.made_up import (
    INF,
    MODELS,
    NAN,
    NOON,
    with_file_metadata,
    make_df,
    transaction,
)

THRESHOLDS = [-INF, -5.0, 0.0, 5e-324, 0.01, 0.5, 1.0, 24.0, 1_000.0, 10_000.0, INF]

any_tree = st.recursive(
    st.floats(-5, 5),
    lambda child: st.builds(
        Split,
        st.sampled_from(FEATURES),
        st.sampled_from(THRESHOLDS),
        st.booleans(),
        child,
        child,
    ),
    max_leaves=12,
)


def assert_scores_match_reference(df, model):
    for row in score(df, model).collect():
        expected_margin = by_hand.margin(model, by_hand.compute_features(row))
        assert row.margin == expected_margin
        assert row.score == pytest.approx(by_hand.sigmoid(expected_margin), rel=1e-14)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(base_margin=st.floats(-5, 5), trees=st.lists(any_tree, max_size=6))
def test_raw_row_scores_match_reference_tree_traversal(
    spark, odd_dir, base_margin, trees
):
    assert_scores_match_reference(
        Inputs(spark, odd_dir).read("daily_transactions"),
        FraudModel(base_margin, tuple(trees)),
    )


def test_scores_large_ensemble_with_deep_tree(odd):
    rng = random.Random(1)

    def build_tree(depth):
        if not depth:
            return rng.uniform(-0.1, 0.1)
        return Split(
            rng.choice(FEATURES),
            rng.choice(THRESHOLDS),
            rng.random() < 0.5,
            build_tree(0),
            build_tree(depth - 1),
        )

    assert_scores_match_reference(
        odd.history(),
        FraudModel(0.1, (build_tree(29), *(build_tree(3) for _ in range(300)))),
    )


@settings(database=None, derandomize=True)
@given(trees=st.lists(any_tree, max_size=4))
def test_tree_serialization_round_trips_regardless_of_node_order(trees):
    assert trees_from_nodes(reversed(trees_to_nodes(trees))) == tuple(trees)


def test_invalid_trees_raise_value_error():
    with pytest.raises(ValueError, match="lacks node 2"):
        trees_from_nodes(trees_to_nodes(MODELS[1].trees)[:-1])
    with pytest.raises(ValueError, match="unknown feature"):
        Split("isFraud", 0.5, True, 0.0, 1.0)
    with pytest.raises(ValueError, match="threshold"):
        Split("amount", NAN, True, 0.0, 1.0)


def test_each_model_uses_its_own_feature_step(spark):
    trees = (Split("is_account_empty", 0.5, True, -1.0, 1.0),)
    models = {
        "strict": FraudModel(0.0, trees),
        "loose": FraudModel(0.0, trees, FeatureStep(empty_balance=500.0)),
    }
    row = with_margins(
        make_df(spark, "daily_transactions", with_file_metadata([transaction()])),
        models,
    ).first()
    assert (row.strict, row.loose) == (-1.0, 1.0)


def test_margin_equals_base_margin_plus_leaf_values(odd):
    for row in with_leaves(score(odd.history(), MODELS[7]), MODELS[7]).collect():
        assert sum(row.leaves, MODELS[7].base_margin) == row.margin


def test_alias_assignment_takes_effect_at_its_exact_timestamp(spark, registry):
    microsecond = timedelta(microseconds=1)
    times = [
        datetime(2026, 3, 8) - microsecond,
        datetime(2026, 3, 8),
        NOON - microsecond,
        NOON,
        datetime(2030, 1, 1),
    ]
    time_col = F.explode(
        F.lit([time.isoformat() for time in times]).cast("array<timestamp_ntz>")
    )
    df = make_df(
        spark, "daily_transactions", with_file_metadata([transaction()])
    ).withColumn("at", time_col)
    scored_rows = score_as_of(df, registry.timeline(), F.col("at")).sort("at").collect()
    assert [row.version for row in scored_rows] == [None, 1, 1, 7, 2]
    assert [row.score is None for row in scored_rows] == [
        True,
        False,
        False,
        False,
        False,
    ]
