"""Tests that compaction changes a table's file layout without changing its data."""

from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom import cli
from riskloom.jobs.compaction import compact
from riskloom.jobs.daily import resume_daily
from riskloom.schema import FIELD_TYPES
from riskloom.sources import files
from riskloom.sources.lake import Lake, MissingPartitionError
from riskloom.sources.sinks import ParquetTable
from riskloom.streaming.tables import ARCHIVE_SPEC, UNDATED_SPEC
from tests.made_up import theft

FIRST, SECOND = date(2026, 3, 8), date(2026, 3, 9)


def make_archive_df(spark, day: date, start: int, end: int):
    fields = [
        F.lit(value).cast(FIELD_TYPES[name]).alias(name)
        for name, value in theft().items()
        if name != "step"
    ]
    id_exprs = [
        "id % 3 AS topic_partition",
        "id div 3 AS topic_offset",
        "id AS row_id",
        "int(id) AS step",
    ]
    return spark.range(start, end).select(
        *map(F.expr, id_exprs), F.lit(day).alias("batch_date"), *fields
    )


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def collect_row_ids(df) -> list[int]:
    return sorted(row.row_id for row in df.collect())


@pytest.fixture
def archive(spark, tmp_path) -> ParquetTable:
    """An archive with two date partitions: 100 rows in three files, and 5 rows in one file."""
    table = ParquetTable(spark, f"{tmp_path}/archive", ARCHIVE_SPEC)
    for day, start, end in [
        (FIRST, 0, 10),
        (FIRST, 10, 90),
        (FIRST, 90, 100),
        (SECOND, 100, 105),
    ]:
        make_archive_df(spark, day, start, end).coalesce(1).write.partitionBy(
            "batch_date"
        ).parquet(table.path, "append")
    return table


def test_compacts_partitions_into_fewest_files_with_disjoint_key_ranges(
    archive, as_if_large
):
    rows = sorted(archive.read().collect())
    compactions = archive.as_days().compactions
    second_day_files = compactions.files_of(SECOND)
    assert compact(archive, 7) == {FIRST: (3, 15), SECOND: (1, 1)}
    assert sorted(archive.read().collect()) == rows
    assert compactions.files_of(SECOND) == second_day_files

    rows_by_file = [
        pq.ParquetFile(to_local_path(path)).read().to_pylist()
        for path in compactions.files_of(FIRST).live
    ]
    keys = sorted(
        [(row["topic_partition"], row["topic_offset"]) for row in file_rows]
        for file_rows in rows_by_file
    )
    assert list(map(len, keys)) == [7] * 14 + [2]
    assert all(
        max(prev_keys) < min(next_keys) for prev_keys, next_keys in pairwise(keys)
    )

    paths_before = set(Path(archive.path).rglob("*"))
    assert compact(archive, 7) == {FIRST: (15, 15), SECOND: (1, 1)}
    assert set(Path(archive.path).rglob("*")) == paths_before
    assert compact(archive, 50, [FIRST]) == {FIRST: (15, 2)}
    assert set(Path(archive.path).rglob("*")) > paths_before


def test_deduplication_and_scoring_work_after_superseded_files_expire(
    spark, archive, registry, tmp_path
):
    compact(archive)
    archive.add(
        make_archive_df(spark, FIRST, 95, 100).union(
            make_archive_df(spark, FIRST, 105, 110)
        )
    )
    assert compact(archive)[FIRST].after == 1
    for path in archive.as_days().compactions.superseded(FIRST):
        to_local_path(path).unlink()
    assert len(list(Path(archive.path).rglob("*.parquet"))) == 2

    archive.add(make_archive_df(spark, FIRST, 105, 112))
    assert collect_row_ids(archive.read()) == list(range(112))
    lake = Lake(spark, f"{tmp_path}/lake", bronze=archive.path)
    assert resume_daily(lake, registry, lake.bronze.days()) == {FIRST: 107, SECOND: 5}
    with pytest.raises(ValueError, match="compacted"):
        lake.bronze.replace_days(lake.bronze.read())


@pytest.mark.parametrize("files_until_the_crash", [0, 1, 3])
def test_interrupted_compaction_preserves_data_and_can_be_retried(
    archive, monkeypatch, files_until_the_crash
):
    archive.append(make_archive_df(archive.spark, SECOND, 105, 106))
    original_create, created_paths = files.create, []

    def create_or_fail(spark, path, content):
        if len(created_paths) == files_until_the_crash:
            raise OSError("a crash made up for the test")
        created_paths.append(path)
        original_create(spark, path, content)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(files, "create", create_or_fail)
        compact(archive)
    assert collect_row_ids(archive.read()) == list(range(106))
    assert [counts.after for counts in compact(archive).values()] == [1, 1]
    assert collect_row_ids(archive.read()) == list(range(106))


def test_compaction_preserves_concurrent_writes(spark, archive, monkeypatch):
    original_create = files.create

    def create_after_concurrent_write(*args):
        archive.add(make_archive_df(spark, FIRST, 105, 106))
        original_create(*args)

    monkeypatch.setattr(files, "create", create_after_concurrent_write)
    assert compact(archive)[FIRST] == (3, 2)
    assert (
        collect_row_ids(archive.read())
        == collect_row_ids(spark.read.parquet(archive.path))
        == list(range(106))
    )


def test_compaction_skips_empty_table_and_rejects_invalid_arguments(spark, tmp_path):
    empty_table = ParquetTable(spark, f"{tmp_path}/empty", ARCHIVE_SPEC)
    assert compact(empty_table) == {}
    with pytest.raises(MissingPartitionError):
        compact(empty_table, days=[FIRST])
    with pytest.raises(ValueError, match="at least one row"):
        compact(empty_table, 0)
    with pytest.raises(ValueError, match="not filed by day"):
        compact(ParquetTable(spark, empty_table.path, UNDATED_SPEC))


def test_cli_compacts_and_lists_superseded_files(
    spark, archive, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    original_files = archive.as_days().compactions.files_of(FIRST).live
    cli.main(["compact", "archive", "--output", str(tmp_path)])
    assert capsys.readouterr().out.splitlines() == [
        "2026-03-08 from 3 files to 1",
        "2026-03-09 from 1 files to 1",
    ]
    cli.main(["superseded", "archive", "--output", str(tmp_path)])
    assert capsys.readouterr().out.splitlines() == original_files
