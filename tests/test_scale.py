"""Tests for cluster performance and reliability: query plans, data skew and the shared workspace."""

import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from riskloom.cli import available_queries
from riskloom.jobs.daily import write_bronze, write_silver
from riskloom.jobs.publishing import publish_transactions
from riskloom.operators import evaluation, skew
from riskloom.operators.investigation import receiver_activity, transfer_cashout_pairs
from riskloom.operators.requests import evaluate_requests
from riskloom.plans import sql
from riskloom.schema import MESSAGE_ID
from riskloom.sources.lake import Lake
from riskloom.sources.topics import FolderTopic
from riskloom.workspace import shared_root
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["score_with_alias", "balance_features", "filter_alerts", "decision_label"]
)
def test_row_level_queries_use_no_shuffle_join_or_python_udf(
    spark, odd_dir, plan_of, name
):
    assert not re.search(
        "Exchange|Join|Python|Pandas|Arrow",
        plan_of(available_queries()[name](spark, odd_dir)),
    )


def test_scoring_prunes_unused_columns(spark, odd_dir, plan_of):
    (read_schema,) = re.findall(
        "ReadSchema: .*",
        plan_of(available_queries()["score_with_alias"](spark, odd_dir)),
    )
    assert not re.search("name|type|Fraud", read_schema)


def test_filters_are_pushed_down_through_scoring_and_cleaning(odd, plan_of):
    assert "EqualTo(type,TRANSFER)" in plan_of(
        odd.scored_silver().where("type = 'TRANSFER'")
    )


def test_outcome_filter_does_not_duplicate_parsing_or_scoring(odd, plan_of):
    evaluated_df = evaluate_requests(odd.requests(), odd.production)
    unfiltered_plan = plan_of(evaluated_df)
    filtered_plan = plan_of(evaluated_df.where("outcome = 'FRAUD'"))
    for expression in ("from_json(", "< 1000.0"):
        assert 0 < filtered_plan.count(expression) <= unfiltered_plan.count(expression)


def nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


def test_layer_reconciliation_uses_single_scan(spark, odd_dir, plan_of):
    plan = plan_of(available_queries()["layer_reconciliation"](spark, odd_dir))
    assert (nodes(plan, "Scan"), nodes(plan, "Exchange")) == (1, 2)


@pytest.mark.parametrize(
    "name",
    ["approx_feature_quantiles", "approx_distinct_accounts", "approx_heavy_receivers"],
)
def test_sketches_use_single_scan_and_two_level_merge(spark, odd_dir, plan_of, name):
    plan = plan_of(available_queries()[name](spark, odd_dir))
    assert nodes(plan, "Scan") == 1
    assert re.search(r"hashpartitioning\(.*merge_group", plan)


def test_hot_keys_match_between_two_level_sketches_and_exact_counts(spark, monkeypatch):
    df = spark.range(0, 90_000, 1, 6).selectExpr("if(id % 3 = 0, -1, id % 500) AS key")
    hot_keys = skew.find_hot_keys(df, ["key"])
    monkeypatch.setattr(type(df), "inputFiles", lambda _: range(10_000))
    assert len(hot_keys) == 1
    assert skew.find_hot_keys(df, ["key"]) == hot_keys
    assert skew.find_hot_keys(df.limit(0), ["key"]) == {}
    assert (
        skew.hot_keys_from_counts(df.groupBy("key").count(), ["key"], "count")
        == hot_keys
    )


@pytest.mark.parametrize("files", [1, 10_000])
def test_hot_keys_are_detected_independently_for_each_key_set(
    spark, monkeypatch, files
):
    df = spark.range(0, 9_000, 1, 3).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS a", "id % 2 AS b", "id % 100 AS c"
    )
    monkeypatch.setattr(type(df), "inputFiles", lambda _: range(files))
    key_sets = ["a"], ["b"], ["b", "c"]
    hot_keys_per_set = skew.find_hot_keys(df, *key_sets)
    assert list(map(len, hot_keys_per_set)) == [1, 2, 0]
    assert hot_keys_per_set == [
        skew.find_hot_keys(df, key_columns) for key_columns in key_sets
    ]
    assert skew.find_hot_keys(df.limit(0), *key_sets) == [{}, {}, {}]


def test_budget_gains_sorts_only_rows_tied_at_budget_cutoffs(spark, monkeypatch):
    sorted_row_counts = []
    original_running_totals = evaluation.running_totals

    def running_totals_spy(df, *args):
        sorted_row_counts.append(df.count())
        return original_running_totals(df, *args)

    monkeypatch.setattr(evaluation, "running_totals", running_totals_spy)
    scored_df = spark.range(10_000).selectExpr(
        "id AS row_id", "id % 100 / 100 AS score", "1 AS isFraud", "1D AS amount"
    )
    gains_df = evaluation.budget_gains(scored_df, [15, 500]).select(
        "budget_per_mille", "frauds_caught"
    )
    assert sorted(gains_df.collect()) == [(15, 150), (500, 5000)]
    assert sorted_row_counts == [100, 199]


def test_daily_top_n_limit_is_applied_before_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(available_queries()["daily_review_queue"](spark, odd_dir))
    assert "row_number(), 50, Partial" in plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, as_if_large, how
):
    skewed_df = spark.range(60_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    salted_df = skew.salted_join(skewed_df, lookup_df, ["key"], how)
    assert (
        sorted(salted_df.collect(), key=lambda row: row.id)
        == skewed_df.join(lookup_df, "key", how).sort("id").collect()
    )
    partition_sizes = [
        count
        for _, count in salted_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


@pytest.mark.parametrize(
    "name",
    [
        "account_history_features",
        "account_risk_spread",
        "alert_budget_gains",
        "alert_receiver_activity",
        "alert_rings",
        "fraud_money_trace",
        "score_drift",
        "stream_transfer_cashout",
        "threshold_curve",
        "topic_offset_gaps",
        "transfer_cashout_pairs",
    ],
)
def test_results_match_sql_with_salted_keys_and_split_groups(
    spark, odd_dir, as_if_large, monkeypatch, name
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
    assert_matches_sql(
        available_queries()[name](spark, odd_dir), odd_dir, sql.load_statement(name)
    )


def test_skewed_date_partition_is_written_by_multiple_tasks(
    spark, with_settings, tmp_path
):
    with_settings(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
        }
    )
    date_expr = "date_from_unix_date(int(if(id % 3 = 0, 0, id % 30))) AS batch_date"
    write_silver(
        spark.range(90_000).selectExpr("id AS row_id", date_expr, "id / 7 AS amount"),
        Lake(spark, str(tmp_path)),
    )
    rows_per_file = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("silver/*/*.parquet")
    ]
    assert (
        sum(rows_per_file) == 90_000
        and max(rows_per_file) < 10_000
        and len(rows_per_file) < 40
    )


def test_high_volume_mule_account_is_matched_without_join_explosion(spark, as_if_large):
    """Match 200,000 incoming transfers against 200,000 cash-outs with the same account and amount within two hours."""
    transactions_df = spark.range(400_000).selectExpr(
        "id AS row_id",
        "if(id % 2 = 0, 'TRANSFER', 'CASH_OUT') AS type",
        "int(id % 2) AS step",
        "'mule' AS nameOrig",
        "'mule' AS nameDest",
        "500D AS amount",
        "0.9D AS score",
    )
    assert transfer_cashout_pairs(transactions_df).groupBy(
        "cashout_row_id"
    ).count().collect() == [(1, 200_000)]
    activity_df = receiver_activity(transactions_df).groupBy("received_24h").count()
    assert sorted(activity_df.collect()) == [(200_000, 200_000), (400_000, 200_000)]


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task's first attempt after it has emitted all of its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_write_task_retries_do_not_lose_or_duplicate_rows(spark, odd, tmp_path):
    df = odd.daily()
    lake = Lake(spark, str(tmp_path / "lake"))
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    failing_df = fail_first_task_attempt(df.repartition(3, "row_id"))
    write_bronze(failing_df, lake)
    publish_transactions(failing_df, topic)

    written_df = (
        lake.bronze.read().drop("batch_date").unionByName(lake.quarantine.read())
    )
    assert_same_rows(written_df.collect(), df.collect())
    assert (
        topic.read().count()
        == topic.read().select(*MESSAGE_ID).distinct().count()
        == df.count()
    )


def make_fake_cluster_session(conf):
    context = SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    assert (
        shared_root(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(make_fake_cluster_session({}))
