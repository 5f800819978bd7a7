"""Read a folder of daily files with inconsistent schemas."""

import logging
import re
from collections import defaultdict
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.days import DAILY_FILE_NAME
from riskloom.operators.cleaning import conform_to_schema, unfit_values
from riskloom.schema import ALL_FIELDS
from riskloom.session import run_concurrently
from riskloom.sources import files

log = logging.getLogger(__name__)

# Markers, temporary directories and checksums that Hadoop writes alongside the data.
_MARKER_FILE_PATTERN = re.compile(r"_SUCCESS|_temporary|\..*\.crc")


class IncomingFiles(NamedTuple):
    """Result of scanning an incoming folder: `rows` from readable files and the names of `unreadable` files."""

    rows: DataFrame
    unreadable: list[str]


def _source_file_name(is_folder: bool) -> Column:
    """Extract the name of a row's source file, or of its folder if the source is a folder of part files."""
    path_suffix = F.substring_index("_metadata.file_path", "/", -2 if is_folder else -1)
    return F.url_decode(
        F.replace(F.substring_index(path_suffix, "/", 1), F.lit("+"), F.lit("%2B"))
    )


def _read_file_schema(spark: SparkSession, entry: files.FileEntry) -> StructType | None:
    """Return the file's schema, or None if it is unreadable. Re-raise if its name matches `DAILY_FILE_NAME`."""
    # Spark ignores files with these prefixes even when their path is given explicitly.
    if entry.name.startswith((".", "_")):
        return None
    try:
        return spark.read.parquet(files.literal(entry.path)).schema
    except (Py4JJavaError, PySparkException):
        if re.fullmatch(DAILY_FILE_NAME, entry.name):
            raise
        return None


def _read_with_schema(
    spark: SparkSession, layout: StructType, is_folder: bool, paths: list[str]
) -> DataFrame:
    raw_df = (
        spark.read.schema(layout)
        .parquet(*paths)
        .withColumn("file_name", _source_file_name(is_folder))
    )
    row_id = F.col("row_id") if "row_id" in layout.names else F.lit(None)
    conformed_df = conform_to_schema(
        raw_df.withColumn("unfit_values", unfit_values(raw_df))
    )
    return conformed_df.select(
        row_id.cast("bigint").alias("row_id"), "file_name", *ALL_FIELDS, "unfit_values"
    )


def scan_incoming_files(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> IncomingFiles:
    """Read the files in `folder` matching `pattern` into rows with `row_id`, `file_name` and the declared fields.

    Each file is read with its own schema and columns are matched by name: mismatched types are cast,
    missing fields are null and unknown columns are dropped. Values that fail the cast become null and
    are preserved in the `unfit_values` map. Files with the same schema share a scan. Rows without a
    `row_id` are assigned a generated one.
    """
    entries = [
        entry
        for entry in files.find(spark, folder, pattern)
        if not _MARKER_FILE_PATTERN.fullmatch(entry.name)
    ]
    paths_by_schema = defaultdict(list)
    unreadable = []
    for entry, schema in zip(
        entries,
        run_concurrently(spark, lambda entry: _read_file_schema(spark, entry), entries),
        strict=True,
    ):
        if schema:
            paths_by_schema[schema, entry.is_folder].append(files.literal(entry.path))
        else:
            log.warning("Spark cannot read %s as Parquet", entry.path)
            unreadable.append(entry.name)
    if not paths_by_schema:
        raise FileNotFoundError(
            f"there are no Parquet files that Spark can read in {folder}, only {unreadable}"
        )
    dfs = [
        _read_with_schema(spark, schema, is_folder, paths)
        for (schema, is_folder), paths in paths_by_schema.items()
    ]
    combined_df = reduce(DataFrame.unionByName, dfs)
    return IncomingFiles(
        combined_df.withColumn(
            "row_id", F.coalesce("row_id", F.monotonically_increasing_id())
        ),
        unreadable,
    )


def read_daily_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Return the rows from `scan_incoming_files`. Files it reports as unreadable are only logged."""
    return scan_incoming_files(spark, folder, pattern).rows
