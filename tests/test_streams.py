"""Test that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import random
from collections.abc import Callable
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom.jobs.daily import run_daily
from riskloom.plans import sql
from riskloom.plans.steps import filter_legitimate
from riskloom.plans.streams import legitimate_preview
from riskloom.schema import MESSAGE_ID
from riskloom.sources.files import read_or_empty, stream_parquet
from riskloom.sources.inputs import TABLE_SCHEMAS
from riskloom.sources.sinks import ParquetTable
from riskloom.sources.topics import FolderTopic
from riskloom.sources.upserts import UpsertTable
from riskloom.streaming import decisions, incidents, monitors, tables
from riskloom.streaming.runner import StreamRun
from tests.compare import assert_matches_sql
from tests.made_up import (
    MODELS,
    make_arrow_table,
    make_df,
    make_message,
    make_edge_case_tables,
    theft,
    transaction,
)


class StreamHarness:
    """Manage the input directory, output path and checkpoint of a streaming query under test."""

    def __init__(self, spark, root: Path):
        self.inbox = root / "inbox"
        self.inbox.mkdir()
        self.output = str(root / "output")
        self.topic = FolderTopic(spark, str(self.inbox), batch_bytes=1)
        self.run = StreamRun(str(root / "progress"), start="earliest")

    def arrive(self, rows: list[dict], table_name: str = "topic_messages") -> None:
        pq.write_table(
            make_arrow_table(table_name, rows),
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet",
        )

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash between writing and committing a micro-batch."""
        last_commit = max(Path(self.run.checkpoint, "commits").glob("[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()

    def play(self, start_query: Callable, table_name: str = "topic_messages") -> None:
        """Stream an edge-case table in three random micro-batches, with a crash and restart after the second."""
        rows = make_edge_case_tables()[table_name]
        random.Random(5).shuffle(rows)
        self.arrive(rows[0::3], table_name)
        self.arrive(rows[1::3], table_name)
        start_query().awaitTermination()
        self.forget_last_commit()
        self.arrive(rows[2::3], table_name)
        restarted_query = start_query()
        restarted_query.awaitTermination()
        assert [progress.batchId for progress in restarted_query.recentProgress] == [
            1,
            2,
        ]


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def offsets(table) -> list[int]:
    return sorted(row.topic_offset for row in table.read().collect())


@pytest.mark.parametrize(
    ("name", "open_table", "start"),
    [
        (
            "stream_hourly_alert_rate",
            monitors.hourly_traffic_table,
            monitors.start_hourly_traffic,
        ),
        (
            "stream_live_quality",
            monitors.live_quality_table,
            monitors.start_live_quality,
        ),
        ("stream_replay_dedup", incidents.case_table, incidents.start_cases),
        ("stream_alert_bursts", incidents.burst_table, incidents.start_bursts),
    ],
)
def test_state_recovers_after_crash(spark, feed, odd, name, open_table, start):
    table = open_table(spark, feed.output)
    feed.play(lambda: start(feed.topic, odd.production, table, feed.run))
    assert_matches_sql(
        table.read().drop("case_id", "step"), odd.folder, sql.load_statement(name)
    )


def test_escalation_join_handles_out_of_order_events(spark, feed, odd):
    feed.play(
        lambda: incidents.start_escalations(
            feed.topic, odd.production, feed.output, feed.run
        )
    )
    pairs_df = read_or_empty(spark, feed.output, incidents.ESCALATION_SCHEMA)
    assert not pairs_df.isEmpty()
    assert_matches_sql(
        pairs_df, odd.folder, sql.load_statement("stream_transfer_cashout")
    )


def test_streaming_decisions_match_batch_decisions(spark, feed, odd):
    outputs = decisions.DecisionOutputs.in_folder(spark, feed.output)
    requests_df = stream_parquet(
        spark, str(feed.inbox), TABLE_SCHEMAS["decision_requests"], batch_bytes=1
    )
    feed.play(
        lambda: decisions.start_decisions(requests_df, odd.registry, outputs, feed.run),
        "decision_requests",
    )
    assert_matches_sql(
        outputs.daily_outcomes.read(),
        odd.folder,
        sql.load_statement("stream_decisions"),
    )
    assert_matches_sql(
        outputs.verdicts.read().drop("batch_date"),
        odd.folder,
        sql.load_statement("decide_transactions"),
    )
    assert (
        outputs.verdicts.read().count() + outputs.rejects.read().count()
        == odd.requests().count()
    )


def test_running_stream_picks_up_promoted_model(spark, feed, registry, tmp_path):
    registry = registry.copy_to(str(tmp_path / "registry"))
    scores_table = ParquetTable(spark, feed.output, tables.SCORES_SPEC)
    far_future_minutes = 60 * 24 * 365 * 500
    feed.arrive([make_message(0, theft(), far_future_minutes)])
    query = tables.start_scoring_as_sent(
        feed.topic, registry, scores_table, replace(feed.run, every="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        registry.set_alias("produccion", 1)
        feed.topic.deliver(
            make_df(
                spark,
                "topic_messages",
                [
                    make_message(1, theft(), far_future_minutes),
                    make_message(2, theft()),
                ],
            )
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(scores_table.read().select("topic_offset", "version").collect()) == [
        (0, 2),
        (1, 1),
        (2, 7),
    ]


def test_late_alert_merges_two_bursts(spark, feed):
    burst_table = incidents.burst_table(spark, feed.output)
    for messages, expected_sizes in (
        (
            [
                make_message(0, theft(), 0),
                make_message(1, theft(), 120),
                make_message(2, theft(), 180.001),
            ],
            [1, 1, 1],
        ),
        ([make_message(3, theft(), 60)], [3, 1]),
    ):
        feed.arrive(messages)
        incidents.start_bursts(
            feed.topic, MODELS[2], burst_table, feed.run
        ).awaitTermination()
        assert [
            row.alerts for row in burst_table.read().sort("first_sent_at").collect()
        ] == expected_sizes


def test_deduplicates_arbitrarily_late_messages_with_offset_bitmaps(spark, feed):
    hourly_table = monitors.hourly_traffic_table(spark, feed.output)
    minutes_per_year = 365 * 24 * 60
    feed.arrive(
        [make_message(0, theft())] * 30_000
        + [make_message(offset, theft()) for offset in range(-64, 6336, 2)]
    )
    feed.arrive([make_message(10**9, theft(), minutes_per_year)])
    feed.arrive([make_message(offset, theft()) for offset in range(-64, 6336)])
    query = monitors.start_hourly_traffic(feed.topic, MODELS[2], hourly_table, feed.run)
    query.awaitTermination()
    assert [
        row.messages for row in hourly_table.read().sort("hour_start").collect()
    ] == [6400, 1]
    assert query.lastProgress.stateOperators == []
    assert (
        spark.read.parquet(f"{feed.run.checkpoint}/seen_offsets").count()
        == 100 + 1 + 100
    )


def test_no_data_loss_on_crash_between_offset_tracking_and_upsert(
    spark, feed, monkeypatch
):
    def failing_upsert(*_):
        raise OSError("disk full")

    hourly_table = monitors.hourly_traffic_table(spark, feed.output)
    feed.arrive([make_message(0, theft()), make_message(1, theft())])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(UpsertTable, "upsert", failing_upsert)
        monitors.start_hourly_traffic(
            feed.topic, MODELS[2], hourly_table, feed.run
        ).awaitTermination()
    monitors.start_hourly_traffic(
        feed.topic, MODELS[2], hourly_table, feed.run
    ).awaitTermination()
    assert hourly_table.read().first().messages == 2


def test_skewed_join_emits_all_pairs_from_multiple_tasks_across_restart(
    spark, feed, with_settings
):
    with_settings({"spark.sql.shuffle.partitions": "8"})
    cashout = transaction(type="CASH_OUT", nameOrig="C2")
    messages = [
        make_message(offset, cashout if offset % 2 else theft(), offset % 2)
        for offset in range(1000)
    ]
    for batch in (messages[:500], messages):
        feed.arrive(batch)
        query = incidents.start_escalations(
            feed.topic, MODELS[2], feed.output, feed.run
        )
        query.awaitTermination()
    pairs_df = read_or_empty(spark, feed.output, incidents.ESCALATION_SCHEMA)
    assert (
        pairs_df.count()
        == pairs_df.select("transfer_offset", "cashout_offset").distinct().count()
        == 250_000
    )
    assert query.lastProgress.stateOperators == []
    for batch_dir in Path(feed.output).glob("batch_id=*"):
        rows_per_task = [
            pq.read_metadata(path).num_rows for path in batch_dir.glob("*.parquet")
        ]
        assert max(rows_per_task) < 0.2 * sum(rows_per_task)
    with pytest.raises(ValueError, match="progress"):
        incidents.start_escalations(
            feed.topic, MODELS[2], feed.output, StreamRun(f"{feed.run.checkpoint}-lost")
        )


def test_existing_aggregate_table_rejects_query_with_missing_checkpoint(spark, feed):
    hourly_table = monitors.hourly_traffic_table(spark, feed.output)
    hourly_table.upsert(0, hourly_table.read())
    with pytest.raises(ValueError, match="progress"):
        monitors.start_hourly_traffic(feed.topic, MODELS[2], hourly_table, feed.run)


def test_preview_contains_only_legitimate_source_messages(spark, odd_dir):
    preview_df = legitimate_preview(spark, odd_dir)
    assert sorted(row.shown_as for row in preview_df.collect()) == list(range(1, 11))
    assert preview_df.select(*MESSAGE_ID).distinct().count() == 10
    assert (
        preview_df.drop("shown_as")
        .exceptAll(filter_legitimate(spark, odd_dir))
        .isEmpty()
    )
