"""The bronze, silver and gold tables, each stored as Parquet with one partition per day."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.schema import ALL_FIELDS, INCOMING_SCHEMA, UNLABELLED_FIELDS, to_ddl
from riskloom.session import column_names, create_small_dataframe
from riskloom.sources import files
from riskloom.sources.day_files import CompactionLog

BRONZE_SCHEMA = (
    f"row_id bigint, batch_date date, file_name string, {to_ddl(ALL_FIELDS)}"
)
SILVER_SCHEMA = f"row_id bigint, batch_date date, {to_ddl(UNLABELLED_FIELDS)}"
GOLD_SCHEMA = (
    f"{SILVER_SCHEMA}, prediction_isfraud int, inference_timestamp timestamp, "
    "prediction_proba double, model_version bigint, run_id string"
)
CAST_FAILURE_SCHEMA = "row_id bigint, file_name string, field string, value string"


class MissingPartitionError(FileNotFoundError):
    """Raised when a table has no rows for a requested date."""

    def __init__(self, path: str, days: Iterable[date]):
        super().__init__(f"{path} has no rows for {', '.join(map(str, sorted(days)))}")


class PartitionStats(NamedTuple):
    """A daily partition's row count and last write time (microseconds since the epoch)."""

    rows: int
    written_at: int


def _overwrite_partitions(df: DataFrame, path: str, column: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        column
    ).parquet(path)


def collect_batch_dates(df: DataFrame) -> set[date | None]:
    """Return the distinct `batch_date` values. Safe to collect, as there is at most one per calendar day."""
    return {row.batch_date for row in df.select("batch_date").distinct().collect()}


def repartition_by_day(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Rebalance so a date-partitioned write produces few, evenly sized files. Skewed dates are split across tasks."""
    return df.hint("rebalance", "batch_date", *extra_columns)


@dataclass(frozen=True)
class DailyPartitionedTable:
    """A table partitioned by `batch_date`, written and overwritten in whole partitions."""

    spark: SparkSession
    path: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return column_names(self.schema)

    @property
    def compactions(self) -> CompactionLog:
        return CompactionLog(self.spark, self.path)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the partitions for the dates in `df`, leaving other partitions unchanged."""
        if self.compactions.exists():
            raise ValueError(
                f"{self.path} is a stream's compacted table, which can only be appended to"
            )
        _overwrite_partitions(df.select(*self.columns), self.path, "batch_date")

    def days(self) -> list[date]:
        """Return the partition dates in ascending order."""
        partitions = files.find(self.spark, self.path, "batch_date=*")
        partition_days = {
            date.fromisoformat(partition.name.partition("=")[2])
            for partition in partitions
        }
        return sorted(partition_days.union(self.compactions.days()))

    def require(self, days: Iterable[date]) -> list[date]:
        """Return the given dates in ascending order, raising `MissingPartitionError` if any has no partition."""
        requested_days = set(days)
        if missing_days := requested_days.difference(self.days()):
            raise MissingPartitionError(self.path, missing_days)
        return sorted(requested_days)

    def read(self) -> DataFrame:
        """Read all partitions."""
        if self.compactions.exists():
            return self.read_days(self.days())
        return files.read_or_empty(self.spark, self.path, self.schema)

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for the given dates without listing the files of other partitions."""
        requested_days = self.require(days)
        if not requested_days:
            return create_small_dataframe(self.spark, [], self.schema)
        if self.compactions.exists():
            return self.compactions.read(
                map(self.compactions.files_of, requested_days),
                self.schema,
                self.columns,
            )
        partition_paths = [f"{self.path}/batch_date={day}" for day in requested_days]
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*partition_paths).select(*self.columns)

    def read_day(self, day: date) -> DataFrame:
        """Read one daily partition, raising `MissingPartitionError` if it is missing or empty."""
        df = self.read_days([day])
        if df.isEmpty():
            raise MissingPartitionError(self.path, [day])
        return df

    def inventory(self) -> dict[date, PartitionStats]:
        """Return the statistics of each partition. Only Parquet footers are read."""
        if not files.exists(self.spark, self.path):
            return {}
        columns = [
            "batch_date",
            F.unix_micros("_metadata.file_modification_time").alias("written_at"),
        ]
        if self.compactions.exists():
            metadata_df = self.compactions.read(
                map(self.compactions.files_of, self.days()), self.schema, columns
            )
        else:
            metadata_df = (
                self.spark.read.schema(self.schema).parquet(self.path).select(columns)
            )
        stats_df = metadata_df.groupBy("batch_date").agg(
            F.count("*"), F.max("written_at")
        )
        return {
            day: PartitionStats(row_count, written_at)
            for day, row_count, written_at in stats_df.collect()
        }


@dataclass(frozen=True)
class Quarantine:
    """Records that failed ingestion, stored by `file_name` until the source file is fixed or discarded."""

    spark: SparkSession
    path: str
    schema: str = INCOMING_SCHEMA

    def replace_files(self, df: DataFrame) -> None:
        """Write the rows, overwriting any existing rows from the same source files."""
        # The file names are not safe to use in a path, so partition by their hash.
        keyed_df = df.select(
            *column_names(self.schema), F.sha1("file_name").alias("file_key")
        )
        _overwrite_partitions(keyed_df, self.path, "file_key")

    def read(self) -> DataFrame:
        return files.read_or_empty(
            self.spark, self.path, f"{self.schema}, file_key string"
        ).drop("file_key")


class Lake:
    """The daily job's tables under one storage root. `bronze` may point to another source, such as a stream archive.

    In addition to the three layers, quarantine tables hold rows from files with no valid date in their
    name, values that failed type casting, and the names of unreadable files.
    """

    def __init__(self, spark: SparkSession, root: str, bronze: str | None = None):
        self.spark = spark
        self.root = root
        self.bronze = DailyPartitionedTable(
            spark, bronze or f"{root}/bronze", BRONZE_SCHEMA
        )
        self.silver = DailyPartitionedTable(spark, f"{root}/silver", SILVER_SCHEMA)
        self.gold = DailyPartitionedTable(spark, f"{root}/gold", GOLD_SCHEMA)
        self.quarantine = Quarantine(spark, f"{root}/quarantine")
        self.unfit_values = Quarantine(
            spark, f"{root}/unfit_values", CAST_FAILURE_SCHEMA
        )
        self.unreadable_files = Quarantine(
            spark, f"{root}/unreadable_files", "file_name string"
        )
