"""Track the live files in each daily partition of a table with periodic small-file compaction.

Appended files are stored in `batch_date=DAY`. A compaction writes to a new directory under `_compacted`,
then logs the appended files it covers for each partition. A partition consists of the output of its
latest committed compaction plus any appended files not covered by it. No files are moved or deleted, so
readers and an appending stream can run concurrently, and a failed compaction has no effect.
"""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from riskloom.sources import files

_DATA_FILE_GLOB = "[^_.]*"


class DayFiles(NamedTuple):
    """Snapshot of a daily partition's files. `merged` replaces `covered`; `appended` is not yet compacted."""

    generation: int
    merged: list[str]
    covered: list[str]
    appended: list[str]

    @property
    def live(self) -> list[str]:
        return self.merged + self.appended


@dataclass(frozen=True)
class CompactionLog:
    """Commit log for compactions of the table at `path`."""

    spark: SparkSession
    path: str

    @property
    def root(self) -> str:
        return f"{self.path}/_compacted"

    def exists(self) -> bool:
        return files.exists(self.spark, f"{self.root}/log")

    def days(self) -> list[date]:
        """Return the partition dates that have a log entry."""
        return [
            date.fromisoformat(entry.name)
            for entry in files.find(self.spark, self.root, "log/*")
        ]

    def new_compaction(self, partitions: Iterable[DayFiles]) -> str:
        """Generate a unique compaction name that sorts after the partitions' earlier compactions."""
        return f"compaction={max(partition.generation for partition in partitions) + 1:09d}-{uuid.uuid4().hex}"

    def record(self, compaction: str, day: date, source_files: DayFiles) -> None:
        """Log that the compaction replaces `source_files`. The entry is committed by its empty `.done` marker."""
        entry_path = f"{self.root}/log/{day}/{compaction}"
        file_names = [
            path.rpartition("/")[2]
            for path in source_files.covered + source_files.appended
        ]
        files.create(self.spark, entry_path, "\n".join(file_names).encode())
        files.create(self.spark, f"{entry_path}.done", b"")

    def files_of(self, day: date) -> DayFiles:
        generation, merged, covered_names = 0, [], set()
        if compactions := self._completed(day):
            latest = compactions[-1]
            generation = int(latest.partition("=")[2].partition("-")[0])
            merged = self._merged(latest, day)
            covered_names = set(
                files.read(self.spark, f"{self.root}/log/{day}/{latest}")
                .decode()
                .split("\n")
            )
        entries = files.find(
            self.spark, self.path, f"batch_date={day}/{_DATA_FILE_GLOB}"
        )
        covered = [entry.path for entry in entries if entry.name in covered_names]
        return DayFiles(
            generation,
            merged,
            covered,
            [entry.path for entry in entries if entry.name not in covered_names],
        )

    def superseded(self, day: date) -> list[str]:
        """Return the partition's files that new readers no longer open and that can therefore be expired."""
        stale_paths = [
            path
            for compaction in self._completed(day)[:-1]
            for path in self._merged(compaction, day)
        ]
        return stale_paths + self.files_of(day).covered

    def read(
        self,
        partitions: Iterable[DayFiles],
        schema: str,
        columns: Iterable[str | Column],
    ) -> DataFrame:
        """Read the given columns from the partitions' live files."""
        partitions, columns = list(partitions), list(columns)

        def read_files(base_path: str, paths: list[str]) -> DataFrame:
            reader = self.spark.read.schema(schema)
            return (reader.option("basePath", base_path) if paths else reader).parquet(
                *map(files.literal, paths)
            )

        merged_df = read_files(
            self.root, [path for partition in partitions for path in partition.merged]
        )
        appended_df = read_files(
            self.path, [path for partition in partitions for path in partition.appended]
        )
        return merged_df.select(columns).union(appended_df.select(columns))

    def _completed(self, day: date) -> list[str]:
        return [
            entry.name.removesuffix(".done")
            for entry in files.find(self.spark, self.root, f"log/{day}/*.done")
        ]

    def _merged(self, compaction: str, day: date) -> list[str]:
        entries = files.find(
            self.spark, self.root, f"{compaction}/batch_date={day}/{_DATA_FILE_GLOB}"
        )
        return [entry.path for entry in entries]
