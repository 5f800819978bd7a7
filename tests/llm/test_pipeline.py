import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.session import create_small_dataframe
from tests.llm.corpus import edge_case_rows, generate_text, table

BENCHMARK_ITEM = generate_text(30, 77, 10**6)
NAV_BOILERPLATE = "Home | About | Contact"


@pytest.fixture
def data_dir(spark, tmp_path):
    create_small_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, data_dir):
    clean_texts = {doc_id: generate_text(300, doc_id) for doc_id in range(20)}
    rows = [
        (doc_id, f"{NAV_BOILERPLATE}\n{text}", "site")
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (30, "too short", "site"),
        (31, clean_texts[3], "mirror"),
        (32, f"{generate_text(200, 32)} {BENCHMARK_ITEM}", "site"),
    ]
    docs_df = table(spark, rows + edge_case_rows(4000)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert name == "packing" or docs_df.dtypes == input_dtypes
        stage_outputs.append(docs_df.collect())
    filtered, line_deduped, deduped, decontaminated, packed = (
        sorted(str(row.doc_id) for row in output) for output in stage_outputs
    )

    retained_ids = [*clean_texts, 9005, -9008, 9010, None, None]
    assert (
        filtered
        == line_deduped
        == sorted(map(str, [*retained_ids, 31, 32, 2**62, 9010]))
    )
    assert {
        row.doc_id: row.text for row in stage_outputs[1]
    }.items() >= clean_texts.items()
    assert all(row.n_chars == len(row.text) for row in stage_outputs[1])
    assert deduped == sorted(map(str, [*retained_ids, 32]))
    assert decontaminated == sorted(map(str, retained_ids))
    assert set(packed) == set(decontaminated)


def test_line_dedup_preserves_null_text(spark, data_dir):
    docs_df = table(spark, [(1, None, None)]).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    assert (
        corpus_pipeline.line_dedup(spark, docs_df, data_dir).collect()
        == docs_df.collect()
    )


def test_returns_no_sequences_when_first_stage_drops_all_documents(spark, data_dir):
    table(spark, [(1, None), (2, "short")]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
