"""Tests for late-data reports, using manually calculated expected values."""

from datetime import date

from riskloom.operators.quality import filing_delays
from riskloom.plans.monitoring import late_filed_rows, message_lateness
from riskloom.sources.inputs import Inputs
from tests.made_up import (
    arrivals,
    with_file_metadata,
    make_message,
    theft,
    transaction,
    write_tables,
)

MINUTES_PER_DAY = 24 * 60


def test_partition_lagging_three_days_is_late_even_when_in_order(spark, tmp_path):
    on_time = [
        make_message(offset, transaction(), 3 * MINUTES_PER_DAY + offset)
        for offset in range(2)
    ]
    lagging = [
        make_message(
            offset, theft() if offset < 2 else transaction(), offset, partition=1
        )
        for offset in range(5)
    ]
    unlogged = make_message(9, theft())
    arrival_log = arrivals(
        on_time + lagging + on_time[:1],
        [3 * MINUTES_PER_DAY + minute for minute in range(8)],
    )
    data_dir = write_tables(
        tmp_path,
        topic_messages=[*on_time, *lagging, unlogged],
        topic_arrivals=arrival_log,
    )
    lateness_by_limit = {
        row.limit_minutes: row[1:]
        for row in message_lateness(spark, data_dir).collect()
    }
    assert (
        lateness_by_limit[1] == lateness_by_limit[MINUTES_PER_DAY] == (5, 2, 5 / 7, 1)
    )
    assert lateness_by_limit[4 * MINUTES_PER_DAY] == (0, 0, 0, 1)


def test_simultaneous_arrivals_do_not_make_each_other_late(spark, tmp_path):
    messages = [make_message(0, theft(), MINUTES_PER_DAY), make_message(1, theft(), 0)]
    data_dir = write_tables(
        tmp_path,
        topic_messages=messages,
        topic_arrivals=arrivals(messages, [MINUTES_PER_DAY, MINUTES_PER_DAY]),
    )
    assert {
        row.later_messages for row in message_lateness(spark, data_dir).collect()
    } == {0}


def write_daily_files(tmp_path, counts_by_file_day: dict[int, dict[int, int]]) -> str:
    """Write daily transactions from `{file_day: {event_day: row_count}}`. Days are in March; step 1 is on March 1."""
    rows = [
        transaction(
            step=24 * event_day - hour, file_name=f"2026_03_{file_day:02}.parquet"
        )
        for file_day, counts in counts_by_file_day.items()
        for event_day, count in counts.items()
        for hour in range(count)
    ]
    return write_tables(tmp_path, daily_transactions=with_file_metadata(rows))


def collect_delays(report_df) -> list[tuple]:
    return sorted(
        (row.batch_date.day, row.days_late, row.row_count)
        for row in report_df.collect()
    )


def test_detects_late_rows_when_they_are_the_majority_of_a_file(spark, tmp_path):
    assert collect_delays(
        late_filed_rows(spark, write_daily_files(tmp_path, {9: {8: 6, 9: 5}}))
    ) == [(9, 0, 5), (9, 1, 6)]


def test_detects_fully_late_file_from_other_files_or_explicit_start_date(
    spark, tmp_path
):
    data_dir = write_daily_files(tmp_path, {7: {7: 8, 20: 1}, 10: {8: 9}})
    assert collect_delays(late_filed_rows(spark, data_dir)) == [
        (7, -13, 1),
        (7, 0, 8),
        (10, 2, 9),
    ]
    late_file_df = (
        Inputs(spark, data_dir).scored_silver().filter("day(batch_date) = 10")
    )
    assert collect_delays(filing_delays(late_file_df, date(2026, 3, 1))) == [(10, 2, 9)]
