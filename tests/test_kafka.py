"""Tests for KafkaTopic, with a fake data source in place of the connector. The broker address is a placeholder."""

import uuid
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)
from riskloom.sources.topics import KafkaTopic
from tests.made_up import transaction


def make_fake_kafka_source(folder: Path) -> type[DataSource]:
    """Build a data source that mimics the Kafka connector's options and schema, storing message values as files."""

    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, topic: str):
            self.topic = topic

        def write(self, rows):
            for (value,) in rows:
                (folder / f"{self.topic}.{uuid.uuid4().hex}").write_bytes(value)
            return WriterCommitMessage()

    class FakeKafkaReader(SimpleDataSourceStreamReader):
        def __init__(self, topic: str, starting_offsets: str):
            self.values = [
                path.read_bytes() for path in sorted(folder.glob(f"{topic}.*"))
            ]
            self.start = {"earliest": 0, "latest": len(self.values)}[starting_offsets]

        def initialOffset(self):
            return {"next": self.start}

        def read(self, start):
            end = {"next": len(self.values)}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            sent_at = datetime(2026, 3, 8, 0, 30, tzinfo=UTC)
            return iter(
                [
                    (None, self.values[offset], 4, offset, sent_at)
                    for offset in range(start["next"], end["next"])
                ]
            )

    class FakeKafkaSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(self.options["topic"])

        def simpleStreamReader(self, schema):
            return FakeKafkaReader(
                self.options["subscribe"], self.options["startingOffsets"]
            )

    return FakeKafkaSource


def test_connector_options_can_be_overridden(spark):
    topic = KafkaTopic(
        spark,
        "broker.invalid:9092",
        options={"kafka.acks": "all", "maxOffsetsPerTrigger": "5"},
    )
    assert topic.writer_options()["kafka.acks"] == "all"
    assert topic.reader_options("latest")["maxOffsetsPerTrigger"] == "5"
    assert (
        topic.writer_options()["topic"]
        == topic.reader_options("latest")["subscribe"]
        == "fraud-transaction-stream"
    )
