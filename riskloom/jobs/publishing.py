"""Publish a table of transactions to a topic."""

from pyspark.sql import DataFrame

from riskloom.operators.cleaning import conform_to_schema
from riskloom.operators.messages import encode_payload
from riskloom.sources.topics import Topic


def publish_transactions(transactions: DataFrame, topic: Topic) -> None:
    """Publish each row as a JSON message with the eleven transaction fields, directly from the executors.

    Blocks until every message is persisted. Any delivery failure fails the job.
    """
    topic.publish(
        conform_to_schema(transactions).select(encode_payload().alias("payload"))
    )
