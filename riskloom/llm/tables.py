"""Document column expressions and materialization helpers shared by the corpus operators."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from riskloom.workspace import new_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def document_key() -> Column:
    """Return the document join key: `doc_id`, or a hash of the text if the id is null."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text_or_empty()))


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `docs`, with all columns, whose `document_key` is not in `keys.doc_key`."""
    excluded_keys = materialize(keys.select("doc_key").distinct(), "unwanted")
    return docs.join(
        excluded_keys, document_key() == excluded_keys["doc_key"], "left_anti"
    )


@contextmanager
def _writer_with_shuffle_cleanup(rows: DataFrame) -> Iterator[DataFrameWriter]:
    """Yield a Parquet writer with eager shuffle file cleanup, since the files are not read after the write."""
    conf = rows.sparkSession.conf
    was_disabled = conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
    try:
        # Only the write that enabled the setting resets it, so concurrent writes cannot leave it enabled.
        if was_disabled:
            conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        yield rows.write.format("parquet").option("compression", "zstd")
    finally:
        if was_disabled:
            conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def _write(rows: DataFrame, path: str) -> DataFrame:
    with _writer_with_shuffle_cleanup(rows) as writer:
        writer.save(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to the shared workspace and read it back, so it is computed once and survives executor loss."""
    return _write(rows, new_folder(rows.sparkSession, label))


def materialize_bucketed(rows: DataFrame, key: str, label: str) -> DataFrame:
    """Like `materialize`, but bucketed by `key` so later joins on that key do not shuffle these rows."""
    spark = rows.sparkSession
    table_name = f"riskloom_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    with _writer_with_shuffle_cleanup(rows.repartition(num_buckets, key)) as writer:
        writer.bucketBy(num_buckets, key).saveAsTable(
            table_name, path=new_folder(spark, label)
        )
    # Bucketing requires a catalog entry. The table is external, so it stays readable after the entry is dropped.
    table = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return table


@contextmanager
def stored_briefly(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, for a large table that is deleted on exit. Materialize derived results inside the block."""
    spark = rows.sparkSession
    path = new_folder(spark, label)
    try:
        yield _write(rows, path)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def repartition_and_sort(
    rows: DataFrame, key: str, sort_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Repartition by `key` and sort within partitions, so a task can stream each key's rows in order."""
    return rows.repartition(key).sortWithinPartitions(key, *sort_cols)
