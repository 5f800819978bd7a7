"""Queries that run the daily batch pipeline on the input tables and write to a new lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs.daily import (
    write_bronze,
    rescore_history,
    resume_daily,
    run_daily,
    write_gold,
    write_silver,
)
from riskloom.operators.cleaning import filter_dated_rows
from riskloom.plans.outputs import new_lake, copy_registry
from riskloom.schema import ALL_FIELDS, UNLABELLED_FIELDS
from riskloom.sources.inputs import Inputs
from riskloom.sources.registry import CHALLENGER, PRODUCTION
from riskloom.workspace import new_folder


def daily_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and clean all daily files, score them with the production model and return the gold table."""
    inputs = Inputs(spark, data_dir)
    lake = new_lake(spark)
    run_daily(lake, inputs.registry, write_bronze(inputs.daily(), lake))
    prediction_cols = ["prediction_isfraud", "inference_timestamp"]
    return lake.gold.read().select(
        "row_id", "batch_date", *UNLABELLED_FIELDS, *prediction_cols
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rows into bronze by file date, quarantine undated rows and return all rows with their destination."""
    lake = new_lake(spark)
    write_bronze(Inputs(spark, data_dir).daily(), lake)
    bronze_df = lake.bronze.read().withColumn("destination", F.lit("bronze"))
    quarantine_df = lake.quarantine.read().withColumn(
        "destination", F.lit("quarantine")
    )
    ingested_df = bronze_df.unionByName(quarantine_df, allowMissingColumns=True)
    return ingested_df.select(
        "row_id", "destination", "batch_date", "file_name", *ALL_FIELDS
    )


def daily_partition_scan(
    spark: SparkSession, data_dir: str, day: date = date(2026, 4, 15)
) -> DataFrame:
    """Read one day's raw rows from bronze without scanning other partitions."""
    lake = new_lake(spark)
    write_bronze(Inputs(spark, data_dir).daily(), lake)
    return lake.bronze.read_day(day).drop("file_name")


def silver_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver table, deduplicated within each day and without label columns."""
    lake = new_lake(spark)
    write_silver(filter_dated_rows(Inputs(spark, data_dir).daily()), lake)
    return lake.silver.read()


def daily_rerun_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the daily partitions that have corrected files and return gold with each row's source `delivery`."""
    inputs = Inputs(spark, data_dir)
    lake = new_lake(spark)
    run_daily(lake, inputs.registry, write_bronze(inputs.daily(), lake), run_id="first")
    run_daily(
        lake, inputs.registry, write_bronze(inputs.resent(), lake), run_id="resent"
    )
    delivery = F.col("run_id").alias("delivery")
    return lake.gold.read().select(
        "batch_date", "row_id", delivery, *UNLABELLED_FIELDS, "prediction_isfraud"
    )


def daily_batch_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a mid-run failure with one day in silver but not gold, resume, and count the rows each run wrote."""
    inputs = Inputs(spark, data_dir)
    lake = new_lake(spark)
    days = write_bronze(inputs.daily(), lake)
    midpoint = len(days) // 2
    run_daily(lake, inputs.registry, days[:midpoint], run_id="1")
    write_silver(lake.bronze.read_days(days[midpoint : midpoint + 1]), lake)

    resume_daily(lake, inputs.registry, days, run_id="2")

    silver_counts_df = (
        lake.silver.read().groupBy("batch_date").agg(F.count("*").alias("silver_rows"))
    )
    gold_counts_df = (
        lake.gold.read()
        .groupBy("batch_date", F.col("run_id").cast("int").alias("finished_in_run"))
        .agg(
            F.count("*").alias("gold_rows"),
            F.sum("prediction_isfraud").alias("predicted_fraud"),
        )
    )
    counts_df = silver_counts_df.join(gold_counts_df, "batch_date", "full")
    return counts_df.select(
        "batch_date", "finished_in_run", "silver_rows", "gold_rows", "predicted_fraud"
    )


def promote_and_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the challenger, rescore the history and return the gold predictions that changed."""
    inputs = Inputs(spark, data_dir)
    lake = new_lake(spark)
    registry = copy_registry(inputs)
    write_silver(filter_dated_rows(inputs.daily()), lake)
    write_gold(lake, lake.silver.days(), registry.load(PRODUCTION))
    registry.set_alias(PRODUCTION, registry.load(CHALLENGER).version)
    return rescore_history(lake, registry, new_folder(spark, "verdict-changes"))
