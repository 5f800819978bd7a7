"""End-to-end tests for the built-in reports, covering parity with reference SQL and empty inputs."""

import duckdb
import pytest

from riskloom.llm import __main__ as command
from riskloom.llm import queries, sql
from riskloom.session import run_concurrently, create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import table

SQL_BY_QUERY = {
    queries.suffix_array_dedup: sql.REPEATED_BYTES_SQL,
    queries.host_quality_rules: sql.HOST_QUALITY_SQL,
    queries.site_line_dedup: sql.TEXT_WITHOUT_BOILERPLATE_SQL,
    queries.warc_round_trip: sql.ARCHIVED_PAGES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_report_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(SQL_BY_QUERY[query])
        actual_df = query(spark, sample_dir)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df.collect(), expected.fetchall())


def test_empty_tables_produce_empty_reports(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_small_dataframe(
        spark, [], "page_id long, url string, html string"
    ).write.parquet(f"{tmp_path}/pages.parquet")
    create_small_dataframe(
        spark, [(1, "an item")], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    reports = run_concurrently(
        spark, lambda query: query(spark, str(tmp_path)).collect(), queries.REPORTS
    )
    assert reports == [[]] * 10


def test_cli_writes_report_to_parquet(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda: spark)
    command.main(
        [
            "benchmark_decontamination",
            "--data",
            sample_dir,
            "--output",
            f"{tmp_path}/report",
        ]
    )
    flagged_ids = {
        row.doc_id
        for row in spark.read.parquet(f"{tmp_path}/report")
        .filter("contaminated")
        .collect()
    }

    items = [
        " ".join(row.text.split())
        for row in queries.read_table(spark, sample_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: " ".join(row.text.split())
        for row in queries.read_table(spark, sample_dir).collect()
    }
    full_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    partial_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        for item in items
        if item[:40] in text or item[-40:] in text
    }
    assert set() < full_match_ids <= flagged_ids <= partial_match_ids
