"""Upserts by key on plain Parquet, for results that change as more data arrives."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.session import column_names, create_small_dataframe
from riskloom.sources import files

# Part of the storage layout: changing it makes existing tables unreadable.
_REVISIONS_PER_SNAPSHOT = 24


def _parse_partition_value(dir_name: str) -> int:
    return int(dir_name.partition("=")[2])


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that stores inserts, updates and deletes as revisions in `snapshot=S/revision=R`.

    The first revision of a snapshot contains the full table and later ones contain only deltas, so
    a read takes the latest row for each key from the latest snapshot. Older snapshots may be expired.
    A revision is visible only once it is fully written, and nothing is ever overwritten. Snapshots are
    sorted on the `sorted_by` columns, so that filters on those columns skip most files.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    sorted_by: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        return column_names(self.schema)

    def revisions(self) -> list[int]:
        """Return the committed revisions that make up the current table, oldest first."""
        snapshots = [
            _parse_partition_value(entry.name)
            for entry in files.find(self.spark, self.path, "snapshot=*")
        ]
        for snapshot in sorted(snapshots, reverse=True):
            if markers := files.find(
                self.spark, self.path, f"snapshot={snapshot}/revision=*/_SUCCESS"
            ):
                return sorted(
                    _parse_partition_value(marker.path.split("/")[-2])
                    for marker in markers
                )
        return []

    def read(
        self, among: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined to `among`, a DataFrame of key columns.

        `where` is applied before revisions are merged, so once it matches a row it must match all later updates.
        """
        revisions = self.revisions()
        if not revisions:
            return create_small_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(
            f"{self.schema}, deleted boolean, snapshot bigint, revision bigint"
        )
        changes_df = reader.option("basePath", self.path).parquet(
            *map(self._folder, revisions)
        )
        if where is not None:
            changes_df = changes_df.filter(where | F.col("deleted"))
        if among is not None:
            changes_df = changes_df.join(among, among.columns, "left_semi")
        key_window = Window.partitionBy(*self.key).orderBy(
            F.desc("revision"), "deleted"
        )
        latest_df = changes_df.withColumn(
            "_age", F.row_number().over(key_window)
        ).filter("_age = 1")
        return latest_df.filter(~F.col("deleted")).select(self.columns)

    def upsert(
        self, revision: int, updates_df: DataFrame, delete: DataFrame | None = None
    ) -> None:
        """Delete the keys in `delete`, then insert or update the rows in `updates_df`.

        An uncommitted revision may be retried, but only with the same changes.
        """
        revisions = self.revisions()
        if revisions and revision <= revisions[-1]:
            raise ValueError(
                f"{self.path} is already at revision {revisions[-1]}, so {revision} is too late"
            )
        changes_df = updates_df.select(*self.columns, F.lit(False).alias("deleted"))
        if delete is not None:
            tombstones_df = delete.select(*self.key, F.lit(True).alias("deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        if (
            revisions
            and revision // _REVISIONS_PER_SNAPSHOT
            > revisions[-1] // _REVISIONS_PER_SNAPSHOT
        ):
            unchanged_df = self.read().join(
                changes_df.select(*self.key), list(self.key), "left_anti"
            )
            changes_df = changes_df.unionByName(
                unchanged_df.withColumn("deleted", F.lit(False))
            )
            if self.sorted_by:
                changes_df = changes_df.sort(*self.sorted_by)
        writer = changes_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("append").parquet(self._folder(revision))

    def _folder(self, revision: int) -> str:
        return f"{self.path}/snapshot={revision // _REVISIONS_PER_SNAPSHOT}/revision={revision}"
