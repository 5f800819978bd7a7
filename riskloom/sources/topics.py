"""Kafka and file-based implementations of the transaction topic. Both produce rows with `MESSAGE_SCHEMA`."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.days import utc_timestamp_to_ntz
from riskloom.schema import MESSAGE_ID, MESSAGE_SCHEMA
from riskloom.sources import files

StartPosition = Literal["earliest", "latest"]

# The default topic name, and producer settings that favour low latency.
TOPIC_NAME = "fraud-transaction-stream"
PRODUCER_OPTIONS = {"kafka.acks": "1", "kafka.linger.ms": "0"}

# When reading a backlog, cap micro-batches at roughly the size that `FolderTopic` uses.
CONSUMER_OPTIONS = {"maxOffsetsPerTrigger": "400000000"}

# `monotonically_increasing_id` stores the row index within each partition in the lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


class Topic(Protocol):
    """The topic interface used by the publisher and the streaming jobs."""

    def publish(self, payloads_df: DataFrame) -> None:
        """Send each row's `payload` as a message without a key. Blocks until all are written, or raises."""

    def subscribe(self, start_position: StartPosition, checkpoint: str) -> DataFrame:
        """Stream the messages. `start_position` is ignored once `checkpoint` contains saved offsets."""


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Rename and cast the columns of Spark's Kafka source."""
    return records_df.select(
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        utc_timestamp_to_ntz("timestamp").alias("sent_at"),
        F.col("value").alias("payload"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's `spark-sql-kafka` package; `options` are passed to that connector."""

    spark: SparkSession
    servers: str
    name: str = TOPIC_NAME
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **PRODUCER_OPTIONS,
            **self.options,
        }

    def reader_options(self, start_position: StartPosition) -> dict[str, str]:
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start_position,
        }
        return {**defaults, **CONSUMER_OPTIONS, **self.options}

    def publish(self, payloads_df: DataFrame) -> None:
        records_df = payloads_df.select(F.col("payload").alias("value"))
        records_df.write.format(self.connector).options(**self.writer_options()).mode(
            "append"
        ).save()

    def subscribe(self, start_position: StartPosition, checkpoint: str) -> DataFrame:
        reader = self.spark.readStream.format(self.connector).options(
            **self.reader_options(start_position)
        )
        return from_kafka_records(reader.load())


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic: a dump of the real topic, or a substitute when no broker is available."""

    spark: SparkSession
    path: str
    batch_bytes: int = files.MICRO_BATCH_BYTES

    def read(self) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        return files.read_or_empty(self.spark, self.path, MESSAGE_SCHEMA)

    def deliver(self, messages_df: DataFrame) -> None:
        """Append messages that already have a partition, offset and timestamp."""
        messages_df.select(*MESSAGE_ID, "sent_at", "payload").write.mode(
            "append"
        ).parquet(self.path)

    def publish(self, payloads_df: DataFrame) -> None:
        """Write one topic partition per task, with offsets above the current maximum. Not safe to run concurrently."""
        first_offset = self.read().agg(F.max("topic_offset") + 1).first()[0] or 0
        metadata_columns = {
            "topic_partition": F.spark_partition_id().cast("bigint"),
            "topic_offset": F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
            + first_offset,
            "sent_at": utc_timestamp_to_ntz(F.current_timestamp()),
        }
        self.deliver(payloads_df.withColumns(metadata_columns))

    def subscribe(self, start_position: StartPosition, checkpoint: str) -> DataFrame:
        messages_df = files.stream_parquet(
            self.spark, self.path, MESSAGE_SCHEMA, self.batch_bytes
        )
        mtime = F.unix_micros("_metadata.file_modification_time")
        # Save the resolved "latest" position in the checkpoint so that a restart does not skip ahead again.
        marker = f"{checkpoint}/subscribed_after"
        has_started = files.exists(self.spark, f"{checkpoint}/offsets") or files.find(
            self.spark, marker, "*.parquet"
        )
        if start_position == "latest" and not has_started:
            existing_df = self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)
            existing_df.agg(
                F.coalesce(F.max(mtime), F.lit(-1)).alias("micros")
            ).write.mode("append").parquet(marker)
        if files.find(self.spark, marker, "*.parquet"):
            return messages_df.filter(
                mtime > self.spark.read.parquet(marker).first().micros
            )
        return messages_df
