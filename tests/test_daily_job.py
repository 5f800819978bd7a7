from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.jobs.daily import (
    ingest_folder,
    write_bronze,
    rescore_history,
    resume_daily,
    run_daily,
    write_silver,
    find_incomplete_days,
)
from riskloom.operators.cleaning import filter_dated_rows, with_batch_date
from riskloom.operators.quality import reconcile_layers
from riskloom.plans.steps import inference_timestamp
from riskloom.schema import ALL_FIELDS, LABEL_FIELDS
from riskloom.sources.incoming import read_daily_files
from riskloom.sources.lake import Lake, MissingPartitionError, Quarantine
from riskloom.sources.registry import UnknownModelError
from tests.made_up import (
    NAN,
    make_arrow_table,
    with_file_metadata,
    make_df,
    theft,
    transaction,
)

FIRST, SECOND = date(2026, 3, 8), date(2026, 3, 9)


def incoming(spark, rows):
    return make_df(spark, "daily_transactions", rows)


def get_file_mtimes(root: str, pattern: str = "**/*.parquet") -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(root).glob(pattern)}


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def two_days(spark, lake):
    rows = with_file_metadata([theft(), theft(), transaction()]) + with_file_metadata(
        [theft()], "data_2026_03_09.parquet", first_id=4
    )
    return write_bronze(incoming(spark, rows), lake)


def test_batch_date_requires_exact_file_name_pattern_and_valid_date(spark):
    expected = {
        "2024_02_29.parquet": date(2024, 2, 29),
        "data_2026_03_08.parquet": FIRST,
    }
    expected |= dict.fromkeys(
        [
            "2026_02_29.parquet",
            "0000_01_01.parquet",
            "2026_3_8.parquet",
            "2026-03-08.parquet",
        ]
    )
    expected |= dict.fromkeys(
        ["Data_2026_03_08.parquet", "x/2026_03_08.parquet", "2026_03_08.parquet\n", ""]
    )
    rows = [
        row for name in expected for row in with_file_metadata([transaction()], name)
    ]
    assert (
        dict(
            with_batch_date(incoming(spark, rows))
            .select("file_name", "batch_date")
            .collect()
        )
        == expected
    )


def test_cleaning_deduplicates_before_dropping_labels(spark, lake):
    rows = [
        transaction(amount=None),
        transaction(amount=NAN),
        transaction(amount=None, isFraud=1),
    ]
    rows += [
        transaction(amount=0.0),
        transaction(amount=-0.0),
        transaction(amount=0.0, type="payment"),
    ]
    write_silver(filter_dated_rows(incoming(spark, with_file_metadata(rows))), lake)
    assert sorted(row.row_id for row in lake.silver.read().collect()) == [1, 3, 4, 6]
    assert not set(LABEL_FIELDS) & set(spark.read.parquet(lake.silver.path).columns)


def test_cleaning_accepts_input_without_labels(spark, lake):
    write_silver(
        filter_dated_rows(
            incoming(spark, with_file_metadata([theft(), theft(isFraud=0)]))
        ).drop(*LABEL_FIELDS),
        lake,
    )
    assert lake.silver.read().count() == 1


def test_write_bronze_is_idempotent(odd, lake):
    for _ in range(2):
        write_bronze(odd.daily(), lake)
    assert (
        lake.bronze.read().count() + lake.quarantine.read().count()
        == odd.daily().count()
    )


def test_run_daily_returns_prediction_counts_and_uses_one_timestamp(
    lake, registry, two_days
):
    assert run_daily(lake, registry, two_days) == {FIRST: 2, SECOND: 1}
    gold_rows = lake.gold.read().sort("row_id").collect()
    assert [(row.row_id, row.prediction_isfraud) for row in gold_rows] == [
        (1, 1),
        (3, 0),
        (4, 1),
    ]
    assert {row.model_version for row in gold_rows} == {2}
    assert len({row.inference_timestamp for row in gold_rows} - {None}) == 1


def test_rows_scored_together_share_inference_timestamp(spark, odd_dir):
    (timestamp,) = {
        row.inference_timestamp for row in inference_timestamp(spark, odd_dir).collect()
    }
    assert timestamp is not None


def test_corrected_day_overwrites_only_its_partition(spark, lake, registry, two_days):
    run_daily(lake, registry, two_days)
    second_day_mtimes = get_file_mtimes(lake.root, f"*/batch_date={SECOND}/*.parquet")
    write_bronze(
        incoming(spark, with_file_metadata([transaction(step=5)], first_id=9)), lake
    )
    assert find_incomplete_days(lake, two_days) == [FIRST]

    assert run_daily(lake, registry, FIRST) == {FIRST: 1}
    for table in (lake.bronze, lake.silver, lake.gold):
        assert sorted(row.row_id for row in table.read().collect()) == [4, 9]
    assert len(second_day_mtimes) == 3
    assert (
        get_file_mtimes(lake.root, f"*/batch_date={SECOND}/*.parquet")
        == second_day_mtimes
    )


def test_resume_processes_only_incomplete_days(lake, registry, two_days):
    run_daily(lake, registry, FIRST)
    write_silver(lake.bronze.read_day(SECOND), lake)
    reconciliation_df = reconcile_layers(
        lake.bronze.read(), lake.silver.read(), lake.gold.read()
    )
    assert sorted(
        reconciliation_df.select(
            "batch_date", "silver_rows", "predicted_fraud"
        ).collect()
    ) == [
        (FIRST, 2, 1),
        (SECOND, 1, 0),
    ]

    assert resume_daily(lake, registry, two_days) == {SECOND: 1}
    mtimes_before = get_file_mtimes(lake.root)
    assert resume_daily(lake, registry, two_days) == {}
    assert get_file_mtimes(lake.root) == mtimes_before


def test_missing_partition_or_alias_fails_before_writing(lake, registry, two_days):
    with pytest.raises(MissingPartitionError, match="2026-03-10"):
        run_daily(lake, registry, [FIRST, date(2026, 3, 10)])
    with pytest.raises(UnknownModelError, match="retired"):
        run_daily(lake, registry, FIRST, alias="retired")
    assert lake.silver.days() == []


def test_empty_partition_is_treated_as_missing(lake, registry, two_days):
    Path(lake.bronze.path, "batch_date=2026-03-10").mkdir()
    with pytest.raises(MissingPartitionError, match="2026-03-10"):
        lake.bronze.read_day(date(2026, 3, 10))
    with pytest.raises(MissingPartitionError, match="2026-03-10"):
        run_daily(lake, registry, date(2026, 3, 10))


def test_read_day_scans_only_requested_partition(lake, two_days):
    assert {
        Path(path).parent.name for path in lake.bronze.read_day(FIRST).inputFiles()
    } == {f"batch_date={FIRST}"}


def test_rescoring_updates_gold_without_rewriting_silver(
    lake, registry, two_days, tmp_path
):
    registry = registry.copy_to(str(tmp_path / "registry"))
    run_daily(lake, registry, two_days)
    silver_mtimes = get_file_mtimes(lake.silver.path)
    registry.set_alias("produccion", 1)
    changes_df = rescore_history(lake, registry, str(tmp_path / "changes"))
    assert sorted(changes_df.select("row_id", "verdict_change").collect()) == [
        (1, "withdrawn"),
        (4, "withdrawn"),
    ]
    assert (
        lake.gold.read().select("model_version", "prediction_isfraud").collect()
        == [(1, 0)] * 3
    )
    assert get_file_mtimes(lake.silver.path) == silver_mtimes


def test_ingestion_normalizes_files_to_common_schema(spark, lake, tmp_path):
    row = transaction(step=7)
    folder = tmp_path / "in coming"
    input_files = {
        "2026_03_01.parquet": make_arrow_table(
            "training_transactions", with_file_metadata([row])
        ),
        "data_2026_03_02.parquet": pa.Table.from_pylist(
            [dict(reversed(row.items())) | {"__index_level_0__": 0}]
        ),
        "2026_03_03.parquet/part-0.parquet": pa.Table.from_pylist(
            [row | {"step": 7.0, "amount": 100, "isFraud": NAN}]
        ),
        "2026_03_04.parquet": pa.Table.from_pylist([row, row]).drop_columns(
            list(LABEL_FIELDS)
        ),
        "2026_03_05 [1]+.parquet": pa.Table.from_pylist([row]),
    }
    for name, table in input_files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, folder / name)
    (folder / "notes.txt").write_text("not a delivery")
    (folder / "2026_03_06.parquet.part").write_text(
        "PAR1, and the rest is still on its way"
    )
    mtimes_before = get_file_mtimes(folder)

    write_bronze(read_daily_files(spark, str(folder)), lake)

    bronze_df = lake.bronze.read().sort("batch_date")
    unlabelled = row | dict.fromkeys(LABEL_FIELDS)
    expected = [row, row, row | {"isFraud": None}, unlabelled, unlabelled]
    assert [
        bronze_row.asDict() for bronze_row in bronze_df.select(*ALL_FIELDS).collect()
    ] == expected
    assert bronze_df.select("batch_date", "row_id").dropna().distinct().count() == 5
    assert [
        quarantined.file_name for quarantined in lake.quarantine.read().collect()
    ] == ["2026_03_05 [1]+.parquet"]
    assert get_file_mtimes(folder) == mtimes_before


def test_every_incoming_file_is_ingested_quarantined_or_reported(lake, tmp_path):
    undated = ["2026_04_16", "2026_04_17.pq", "latest.parquet"]
    hidden = [".2026_04_19.parquet", "_2026_04_18.parquet"]
    folder = tmp_path / "incoming"
    folder.mkdir()
    for name in ("2026_03_08.parquet", *undated, *hidden):
        pq.write_table(pa.Table.from_pylist([transaction()] * 3), folder / name)
    for name in ("_SUCCESS", ".gone.crc", "notes.txt"):
        (folder / name).write_text("")

    assert ingest_folder(str(folder), lake) == ([FIRST], [*hidden, "notes.txt"])
    assert lake.bronze.read().count() == 3
    assert sorted(row.file_name for row in lake.quarantine.read().collect()) == sorted(
        undated * 3
    )
    assert sorted(row.file_name for row in lake.unreadable_files.read().collect()) == [
        *hidden,
        "notes.txt",
    ]


def test_lossy_casts_are_nulled_and_reported(lake, tmp_path):
    rows = [
        transaction(step=1.5, isFraud=0.7),
        transaction(step=2.0, isFraud=1.2, isFlaggedFraud=2**32),
    ]
    rows += [transaction(step=NAN, isFraud=1.0)]
    (tmp_path / "incoming").mkdir()
    pq.write_table(
        pa.Table.from_pylist(with_file_metadata(rows)),
        tmp_path / "incoming" / "2026_03_08.parquet",
    )
    ingest_folder(str(tmp_path / "incoming"), lake)
    bronze_df = lake.bronze.read().sort("row_id").select("step", *LABEL_FIELDS)
    assert bronze_df.collect() == [(None, 0, None), (2, None, None), (None, 0, 1)]
    assert sorted(lake.unfit_values.read().drop("file_name").collect()) == [
        (1, "isFraud", "0.7"),
        (1, "step", "1.5"),
        (2, "isFlaggedFraud", str(2**32)),
        (2, "isFraud", "1.2"),
    ]


def test_undated_row_filter_is_pushed_down_to_scan(odd, lake, monkeypatch, capsys):
    monkeypatch.setattr(
        Quarantine, "replace_files", lambda _, df: df.explain("formatted")
    )
    write_bronze(odd.daily(), lake)
    assert "In(file_name" in capsys.readouterr().out


def test_corrupt_daily_file_raises(spark, tmp_path):
    (tmp_path / "2026_03_06.parquet").write_text("damaged on purpose for the test")
    with pytest.raises(Exception, match="2026_03_06.parquet"):
        read_daily_files(spark, str(tmp_path))


def test_empty_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no Parquet files"):
        read_daily_files(spark, str(tmp_path))
