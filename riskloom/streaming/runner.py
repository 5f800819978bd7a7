"""Streaming query startup, checkpointing and message deduplication."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.sources import files
from riskloom.sources.sinks import TableSpec, ParquetTable
from riskloom.sources.topics import StartPosition, Topic
from riskloom.sources.upserts import UpsertTable

BatchHandler = Callable[[DataFrame, int], None]

# Bitmap with one bit per offset, packed into 64-bit words.
_BITMAP_WORD_KEY = ("topic_partition", "word")
_SEEN_OFFSETS_SPEC = TableSpec(
    "topic_partition bigint, word bigint, bits bigint, batch_id bigint, batch_date date",
    key=_BITMAP_WORD_KEY,
    near=_BITMAP_WORD_KEY,
)


def with_cached_batch(handle: BatchHandler) -> BatchHandler:
    """Cache the micro-batch while `handle` runs, so it is parsed only once even if read repeatedly."""

    def handle_cached(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    return handle_cached


def deduplicate_messages(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Deduplicate messages within and across micro-batches, using an offset bitmap stored at `path`.

    Only this batch's days and offset ranges are read, so the cost does not grow with the age of the
    stream, and duplicates are detected no matter how late they arrive. A replayed batch ignores its
    own bitmap entries, so it returns the same result.
    """
    seen_offsets = ParquetTable(batch.sparkSession, path, _SEEN_OFFSETS_SPEC)
    bit_mask = F.expr("shiftleft(1L, int(topic_offset & 63))")
    batch = batch.withColumn("word", F.shiftright("topic_offset", 6))
    prior_bitmap = seen_offsets.read_near(batch).filter(F.col("batch_id") < batch_id)
    seen_offsets.append(
        batch.groupBy(*_BITMAP_WORD_KEY, "batch_date").agg(
            F.bit_or(bit_mask).alias("bits"), F.expr(f"{batch_id}L AS batch_id")
        )
    )
    return (
        batch.distinct()
        .join(
            prior_bitmap.groupBy(*_BITMAP_WORD_KEY).agg(F.bit_or("bits").alias("bits")),
            list(_BITMAP_WORD_KEY),
            "left",
        )
        .filter(F.zeroifnull("bits").bitwiseAND(bit_mask) == 0)
        .drop("word", "bits")
    )


@dataclass(frozen=True)
class StreamRun:
    """Configuration for one run of a streaming job.

    checkpoint: the directory for offsets and job state. Restarting with the same directory resumes the job.
    start: the starting position in the topic when no checkpoint exists.
    every: the trigger interval, such as "10 seconds". If unset, the job processes the available
        data and then stops.
    """

    checkpoint: str
    start: StartPosition = "latest"
    every: str | None = None

    def subscribe(self, topic: Topic) -> DataFrame:
        """Read the topic as a stream, adding a `batch_date` column derived from `sent_at`."""
        return topic.subscribe(self.start, self.checkpoint).withColumn(
            "batch_date", F.to_date("sent_at")
        )

    def for_each_batch(self, stream: DataFrame, handle: BatchHandler) -> StreamingQuery:
        """Start a `foreachBatch` query. `handle` must be idempotent because micro-batches can be replayed."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(handle).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).start()

    def require_progress(self, spark: SparkSession, output_path: str) -> None:
        """Raise if the checkpoint has no offsets, as batch IDs would restart at 0 and collide with existing output."""
        if not files.exists(spark, f"{self.checkpoint}/offsets"):
            raise ValueError(
                f"{output_path} was not filled with the progress in {self.checkpoint}"
            )

    def upsert_into(
        self, table: UpsertTable, stream: DataFrame, merge: BatchHandler
    ) -> StreamingQuery:
        """Start a query in which `merge` commits each micro-batch as one table revision. Skip committed batches."""
        if table.revisions():
            self.require_progress(table.spark, table.path)

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id not in table.revisions():
                with_cached_batch(merge)(batch, batch_id)

        return self.for_each_batch(stream, write_batch)

    def count_into(
        self, table: UpsertTable, messages: DataFrame, merge: BatchHandler
    ) -> StreamingQuery:
        """Like `upsert_into`, but deduplicate messages first. Requires the message ID columns and `batch_date`."""

        def merge_deduplicated(batch: DataFrame, batch_id: int) -> None:
            merge(
                deduplicate_messages(
                    batch, batch_id, f"{self.checkpoint}/seen_offsets"
                ),
                batch_id,
            )

        return self.upsert_into(table, messages, merge_deduplicated)
