"""Factories for query outputs, each backed by a new directory in the shared workspace."""

from pyspark.sql import SparkSession

from riskloom.sources.inputs import Inputs
from riskloom.sources.lake import Lake
from riskloom.sources.registry import ModelRegistry
from riskloom.sources.runs import RunLog
from riskloom.sources.sinks import TableSpec, ParquetTable
from riskloom.sources.topics import FolderTopic
from riskloom.streaming.alerts import AlertOutputs
from riskloom.streaming.runner import StreamRun
from riskloom.workspace import new_folder


def new_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_folder(spark, "lake"))


def new_run_log(spark: SparkSession) -> RunLog:
    return RunLog(spark, new_folder(spark, "runs"))


def new_topic(spark: SparkSession) -> FolderTopic:
    return FolderTopic(spark, new_folder(spark, "topic"))


def new_table(spark: SparkSession, name: str, layout: TableSpec) -> ParquetTable:
    return ParquetTable(spark, new_folder(spark, name), layout)


def new_alert_outputs(spark: SparkSession, receipts: bool = False) -> AlertOutputs:
    return AlertOutputs.in_folder(spark, new_folder(spark, "alerts"), receipts)


def copy_registry(inputs: Inputs) -> ModelRegistry:
    """Copy the input registry for a query that registers a version or reassigns an alias."""
    return inputs.registry.copy_to(new_folder(inputs.spark, "registry"))


def new_backfill_run(spark: SparkSession) -> StreamRun:
    """Create a streaming run with a fresh checkpoint that processes all available data and then stops."""
    return StreamRun(new_folder(spark, "progress"), start="earliest")
