"""File utilities for any file system that Spark supports: local, HDFS or an object store."""

import re
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import column_names, create_small_dataframe

# Keeps micro-batches small enough for the cluster to cache while it catches up on a backlog.
MICRO_BATCH_BYTES = 32 * 2**30


class FileEntry(NamedTuple):
    path: str
    name: str
    is_folder: bool


def literal(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def find(spark: SparkSession, folder: str, pattern: str) -> list[FileEntry]:
    """List the entries under `folder` that match a glob pattern. A missing folder yields an empty list."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{literal(folder)}/{pattern}")
    matches = [
        (status.getPath().toString(), status.isDirectory())
        for status in fs.globStatus(hadoop_path) or []
    ]
    return sorted(
        FileEntry(path, path.rpartition("/")[2], is_folder)
        for path, is_folder in matches
    )


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table with the given schema and column order. A missing path yields an empty DataFrame."""
    if not exists(spark, path):
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path).select(column_names(schema))


def stream_parquet(
    spark: SparkSession, path: str, schema: str, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Stream a single Parquet file, or a folder that may receive new Parquet files."""
    if not exists(spark, path):
        raise FileNotFoundError(f"there is nothing to stream at {path}")
    # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
    parent, separator, name = literal(path.rstrip("/")).rpartition("/")
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(f"{parent}{separator}{{{name}}}")
