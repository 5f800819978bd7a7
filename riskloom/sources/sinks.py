"""Idempotent sinks: writing the same rows again leaves the table unchanged.

This makes them safe against micro-batch retries after a failure, duplicate delivery by the broker,
and a full replay after a stream loses its checkpoint.
"""

import math
import operator
import sys
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.schema import MESSAGE_ID
from riskloom.session import column_names, create_small_dataframe
from riskloom.sources import files
from riskloom.sources.lake import (
    DailyPartitionedTable,
    collect_batch_dates,
    repartition_by_day,
)
from riskloom.workspace import is_local_mode

# Above this limit, groups share a range. That widens the lookup but does not affect correctness.
_MAX_RANGES = 64

# Builds a `TableSpec.surroundings` filter lazily, because computing one requires a scan of the rows.
LookupFilter = Callable[[], Column]


@dataclass(frozen=True)
class TableSpec:
    """The schema and unique key of an append-only table.

    Duplicate lookups read only the existing rows within the incoming rows' min/max range of the
    `near` columns. `lane` optionally names an integer clustering column, with a separate lookup
    range for each of its values. The defaults suit a table of messages.
    """

    schema: str
    key: Sequence[str] = MESSAGE_ID
    near: Sequence[str] = MESSAGE_ID
    lane: str | None = "topic_partition"

    @property
    def columns(self) -> list[str]:
        return column_names(self.schema)

    def surroundings(self, df: DataFrame) -> Column:
        """Build a range predicate that covers all rows of `df` and can be pushed down to Parquet or a database."""
        if not self.near:
            return F.lit(True)
        bucket = F.pmod(self.lane, F.lit(_MAX_RANGES)) if self.lane else F.lit("all")
        min_max_exprs = [
            F.struct(F.min(name), F.max(name)).alias(name) for name in self.near
        ]
        range_filters = [
            reduce(
                operator.and_,
                (F.col(name).between(*bounds[name]) for name in self.near),
            )
            for bounds in df.groupBy(bucket).agg(*min_max_exprs).collect()
        ]
        return reduce(operator.or_, range_filters, F.lit(False))


class AppendOnlyTable(ABC):
    """A table with one row per key. Writes are deduplicated against the table, so no streaming state is needed."""

    layout: TableSpec

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows that are known to be new, without checking for duplicates."""

    def read_near(
        self, df: DataFrame, lookup_filter: LookupFilter | None = None
    ) -> DataFrame:
        """Read a pruned subset of the table that includes every existing duplicate of the rows in `df`."""
        return self.read().filter(self._is_near(df, lookup_filter))

    def unseen(
        self, df: DataFrame, lookup_filter: LookupFilter | None = None
    ) -> DataFrame:
        """Return the distinct rows whose key is not yet in the table. Rows sharing a key must be exact duplicates."""
        join_keys = list(self.layout.key)
        return df.distinct().join(
            self.read_near(df, lookup_filter).select(join_keys), join_keys, "left_anti"
        )

    def add(self, df: DataFrame, lookup_filter: LookupFilter | None = None) -> None:
        """Insert rows with new keys, leaving existing rows unchanged.

        Tables that each receive a subset of one batch can share a `lookup_filter` for the whole batch.
        """
        self.append(self.unseen(df.select(*self.layout.columns), lookup_filter))

    def _is_near(self, df: DataFrame, lookup_filter: LookupFilter | None) -> Column:
        return lookup_filter() if lookup_filter else self.layout.surroundings(df)


@dataclass(frozen=True)
class ParquetTable(AppendOnlyTable):
    """An append-only table stored as a directory of Parquet files.

    If it has a `batch_date` column, it is partitioned by day and a write scans only the partitions
    it appends to, so writes do not slow down as history accumulates.
    """

    spark: SparkSession
    path: str
    layout: TableSpec

    @property
    def by_day(self) -> bool:
        return "batch_date" in self.layout.columns

    def as_days(self) -> DailyPartitionedTable:
        if not self.by_day:
            raise ValueError(f"{self.path} is not filed by day")
        return DailyPartitionedTable(self.spark, self.path, self.layout.schema)

    def read(self) -> DataFrame:
        return (
            self.as_days().read()
            if self.by_day
            else files.read_or_empty(self.spark, self.path, self.layout.schema)
        )

    def read_near(
        self, df: DataFrame, lookup_filter: LookupFilter | None = None
    ) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return self.read()
        if not self.by_day:
            return super().read_near(df, lookup_filter)
        table = self.as_days()
        days = collect_batch_dates(df).intersection(table.days())
        existing_df = table.read_days(days)
        return (
            existing_df.filter(self._is_near(df, lookup_filter))
            if days
            else existing_df
        )

    def append(self, df: DataFrame) -> None:
        df = df.select(self.layout.columns)
        cluster_columns = [self.layout.lane] if self.layout.lane else []
        writer = (
            repartition_by_day(df, *cluster_columns).write.partitionBy("batch_date")
            if self.by_day
            else df.write
        )
        writer.mode("append").parquet(self.path)


@dataclass(frozen=True)
class JdbcTable(AppendOnlyTable):
    """An append-only table in a SQL database, created if it does not exist.

    `options`, including credentials, are passed to Spark's JDBC connector. Index the key columns,
    because every write runs a range lookup on them. A task that fails after committing but before
    reporting success is retried and inserts its rows twice; `read` deduplicates them.

    To keep a single bad message from failing the stream, values that many databases reject are
    replaced: infinity with the largest double (reversed by `read`), and the NUL character with U+FFFD.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    layout: TableSpec
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def __post_init__(self):
        self.append(create_small_dataframe(self.spark, [], self.layout.schema))

    def _read_in_slices(
        self, lower_bound: int | None = None, upper_bound: int | None = None
    ) -> DataFrame:
        """Read the whole table. If bounds are given, partition the JDBC read evenly on the last `near` column."""
        reader = self.spark.read.options(**self.options)
        if lower_bound is not None:
            partitioning = {
                "lowerBound": lower_bound,
                "upperBound": upper_bound,
                "numPartitions": self.connections,
            }
            reader = reader.options(
                partitionColumn=self.layout.near[-1], **partitioning
            )
        df = reader.jdbc(self.url, self.name).select(self.layout.columns)
        return _replace_extreme_values(df, sys.float_info.max, math.inf)

    def read(self) -> DataFrame:
        bounds = ()
        if self.layout.near:
            dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
                self.url
            )
            column = dialect.quoteIdentifier(self.layout.near[-1])
            query = f"(SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {self.name}) extremes"
            bounds = (
                self.spark.read.options(**self.options).jdbc(self.url, query).first()
            )
        return self._read_in_slices(*bounds).dropDuplicates(list(self.layout.key))

    def read_near(
        self, df: DataFrame, lookup_filter: LookupFilter | None = None
    ) -> DataFrame:
        bounds = (
            df.agg(F.min(self.layout.near[-1]), F.max(self.layout.near[-1])).first()
            if self.layout.near
            else ()
        )
        return self._read_in_slices(*bounds).filter(self._is_near(df, lookup_filter))

    def append(self, df: DataFrame) -> None:
        df = df.select(self.layout.columns)
        exprs = {
            name: F.replace(name, F.lit("\0"), F.lit("\ufffd"))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
        sanitized_df = _replace_extreme_values(
            df.withColumns(exprs), math.inf, sys.float_info.max
        )
        writer = sanitized_df.write.option("numPartitions", self.connections).options(
            **self.options
        )
        writer.jdbc(self.url, self.name, mode="append")


def create_embedded_database(spark: SparkSession) -> str:
    """Return the JDBC URL of a new embedded, in-memory Derby database for local development."""
    if not is_local_mode(spark):
        raise RuntimeError(
            "executors cannot reach an embedded database; name one by its JDBC URL"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def _replace_extreme_values(df: DataFrame, old: float, new: float) -> DataFrame:
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.replace({old: new, -old: -new}, subset=double_columns)
