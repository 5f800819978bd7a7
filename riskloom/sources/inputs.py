"""Readers for a folder of input tables, each stored as `NAME.parquet`."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.verdicts import is_alert
from riskloom.models.trees import FraudModel
from riskloom.operators.cleaning import (
    conform_to_schema,
    filter_dated_rows,
    drop_daily_duplicates,
)
from riskloom.operators.scoring import score
from riskloom.schema import (
    ARRIVAL_SCHEMA,
    HISTORY_SCHEMA,
    INCOMING_SCHEMA,
    MESSAGE_SCHEMA,
    REQUEST_SCHEMA,
)
from riskloom.sources import files
from riskloom.sources.registry import ModelRegistry
from riskloom.sources.topics import FolderTopic

TABLE_SCHEMAS = {
    "daily_transactions": INCOMING_SCHEMA,
    "resent_transactions": INCOMING_SCHEMA,
    "training_transactions": HISTORY_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "topic_arrivals": ARRIVAL_SCHEMA,
    "decision_requests": REQUEST_SCHEMA,
}


@dataclass(frozen=True)
class Inputs:
    """Reads the input tables with their declared schemas and derives the base views used by most reports."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read the table as stored, without transformations."""
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        """Read the table as a file stream."""
        return files.stream_parquet(self.spark, self.path(table), TABLE_SCHEMAS[table])

    def daily(self) -> DataFrame:
        """Read the transactions from the incoming daily files."""
        return conform_to_schema(self.read("daily_transactions"))

    def resent(self) -> DataFrame:
        """Read the transactions from corrected daily files."""
        return conform_to_schema(self.read("resent_transactions"))

    def history(self) -> DataFrame:
        """Read the historical transactions used for training."""
        return conform_to_schema(self.read("training_transactions"))

    def messages(self) -> DataFrame:
        """Read the topic's messages, including duplicate deliveries."""
        return self.read("topic_messages")

    def arrivals(self) -> DataFrame:
        """Read the consumer's log of arrival times, one per delivery."""
        return self.read("topic_arrivals")

    def requests(self) -> DataFrame:
        """Read the logged decision requests."""
        return self.read("decision_requests")

    def topic(self) -> FolderTopic:
        """Return the messages as a topic that a streaming job can subscribe to."""
        return FolderTopic(self.spark, self.path("topic_messages"))

    @cached_property
    def registry(self) -> ModelRegistry:
        return ModelRegistry(self.spark, self.folder)

    @cached_property
    def production(self) -> FraudModel:
        """The production model, loaded on first access and cached."""
        return self.registry.load()

    def silver(self) -> DataFrame:
        """Return the dated, deduplicated daily rows. Unlike the stored silver table, these include labels."""
        return drop_daily_duplicates(filter_dated_rows(self.daily()))

    def scored_history(self) -> DataFrame:
        """Return the training data with the production model's `margin` and `score`."""
        return score(self.history(), self.production)

    def scored_silver(self) -> DataFrame:
        """Return the silver rows with the production model's `margin` and `score`."""
        return score(self.silver(), self.production)

    def silver_alerts(self) -> DataFrame:
        """Return the alerts in `scored_silver`. Duplicates have equal scores, so only alerts need to be shuffled."""
        alerts_df = score(self.daily(), self.production).filter(is_alert())
        return score(
            drop_daily_duplicates(filter_dated_rows(alerts_df)), self.production
        )
