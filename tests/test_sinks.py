import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from riskloom.jobs.profiles import ReceiverProfiles
from riskloom.operators.investigation import receiver_profiles
from riskloom.schema import MESSAGE_ID_SCHEMA
from riskloom.session import create_small_dataframe
from riskloom.sources.sinks import (
    JdbcTable,
    TableSpec,
    ParquetTable,
    create_embedded_database,
)
from riskloom.sources.upserts import UpsertTable
from tests.compare import assert_same_rows
from tests.made_up import INF

NOTES_LAYOUT = TableSpec("topic_partition bigint, topic_offset bigint, note string")
COUNTERS_SCHEMA = "name string, value bigint"


@pytest.fixture(params=["parquet", "jdbc"])
def notes(request, spark, tmp_path):
    if request.param == "parquet":
        return ParquetTable(spark, str(tmp_path / "notes"), NOTES_LAYOUT)
    return JdbcTable(spark, create_embedded_database(spark), "notes", NOTES_LAYOUT)


@pytest.fixture
def counters(spark, tmp_path):
    return UpsertTable(spark, str(tmp_path / "counters"), COUNTERS_SCHEMA, ["name"])


def test_add_deduplicates_by_key_without_updating_existing_rows(spark, notes):
    assert notes.read().count() == 0
    for rows in (
        [(0, 5, "a"), (0, 5, "a"), (1, 2**40, None)],
        [],
        [(0, 5, "b"), (1, 5, "c"), (1, 2**40, "d")],
    ):
        notes.add(create_small_dataframe(spark, rows, NOTES_LAYOUT.schema))
    assert_same_rows(
        notes.read().collect(), [(0, 5, "a"), (1, 2**40, None), (1, 5, "c")]
    )


def test_jdbc_write_handles_nul_characters_and_infinities(spark):
    spec = TableSpec(f"{NOTES_LAYOUT.schema}, amount double")
    table = JdbcTable(spark, create_embedded_database(spark), "notes", spec)
    table.add(
        create_small_dataframe(
            spark,
            [(0, 1, "a\0b", INF), (0, 2, None, -INF), (0, 3, "", 0.1)],
            spec.schema,
        )
    )
    assert_same_rows(
        table.read().collect(),
        [(0, 1, "a\ufffdb", INF), (0, 2, None, -INF), (0, 3, "", 0.1)],
    )


def test_jdbc_reads_are_partitioned_across_connections(spark, capsys):
    table = JdbcTable(
        spark, create_embedded_database(spark), "notes", NOTES_LAYOUT, connections=4
    )
    df = spark.range(100).selectExpr(
        "id % 3 AS topic_partition", "id AS topic_offset", "'a' AS note"
    )
    table.add(df)
    for stored_df in (table.read(), table.read_near(df)):
        stored_df.explain("formatted")
        assert "numPartitions=4" in capsys.readouterr().out
        assert stored_df.count() == 100


def test_duplicate_lookup_is_limited_to_batch_offset_ranges(spark):
    batch_df = create_small_dataframe(
        spark, [(0, 10, ""), (0, 12, ""), (1, 900, "")], NOTES_LAYOUT.schema
    )
    stored_df = create_small_dataframe(
        spark,
        [(0, 9, ""), (0, 11, "near"), (0, 900, ""), (1, 11, ""), (2, 11, "")],
        NOTES_LAYOUT.schema,
    )
    assert stored_df.filter(NOTES_LAYOUT.surroundings(batch_df)).collect() == [
        (0, 11, "near")
    ]


def test_single_day_batch_is_written_by_multiple_tasks(spark, as_if_large, tmp_path):
    table = ParquetTable(
        spark,
        str(tmp_path / "today"),
        TableSpec(f"{MESSAGE_ID_SCHEMA}, batch_date date"),
    )
    key_exprs = ["id % 20 AS topic_partition", "id AS topic_offset"]
    table.add(
        spark.range(2000).selectExpr(*key_exprs, "DATE '2026-03-08' AS batch_date")
    )
    assert table.read().count() == 2000
    assert len(table.read().inputFiles()) > 4


def test_upserts_and_deletes_match_dict_semantics_across_snapshots(spark, counters):
    rng, expected = random.Random(3), {}
    for revision in (0, 1, 23, 24, 30, 100, 101):
        deleted_keys = rng.sample("abcdefgh", 2)
        updates = dict.fromkeys(rng.sample("abcdefgh", 3), revision)
        deletes_df = create_small_dataframe(
            spark, [(name,) for name in deleted_keys], "name string"
        )
        counters.upsert(
            revision,
            create_small_dataframe(spark, updates.items(), COUNTERS_SCHEMA),
            deletes_df,
        )
        expected = {
            name: value for name, value in expected.items() if name not in deleted_keys
        } | updates
        assert sorted(counters.read().collect()) == sorted(expected.items())
    assert {Path(path).parent.name for path in counters.read().inputFiles()} == {
        "revision=100",
        "revision=101",
    }


@pytest.mark.parametrize("revision", [1, 24])
def test_uncommitted_revision_is_ignored_and_can_be_retried(spark, counters, revision):
    counters.upsert(
        0, create_small_dataframe(spark, [("a", 1), ("b", 1)], COUNTERS_SCHEMA)
    )
    updates_df = create_small_dataframe(spark, [("a", 2)], COUNTERS_SCHEMA)
    counters.upsert(revision, updates_df)
    next(Path(counters.path).glob(f"*/revision={revision}/_SUCCESS")).unlink()
    assert sorted(counters.read().collect()) == [("a", 1), ("b", 1)]
    counters.upsert(revision, updates_df)
    assert sorted(counters.read().collect()) == [("a", 2), ("b", 1)]
    with pytest.raises(ValueError, match=f"already at revision {revision}"):
        counters.upsert(revision, updates_df)


def test_profiles_merge_out_of_order_dates_and_recover_from_failed_merge(
    spark, odd, tmp_path, monkeypatch
):
    scored_df = odd.scored_silver()
    profiles = ReceiverProfiles(spark, str(tmp_path))
    late_date = date(2026, 3, 8)
    profiles.merge(scored_df.filter(F.col("batch_date") != late_date))

    def fail_upsert(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(UpsertTable, "upsert", fail_upsert)
        profiles.merge(scored_df)
    assert profiles.merge(scored_df) == [late_date]
    assert profiles.merge(scored_df) == []
    assert_same_rows(profiles.read().collect(), receiver_profiles(scored_df).collect())
