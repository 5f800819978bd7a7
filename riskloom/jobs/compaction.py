"""Small-file compaction for date-partitioned tables written by streaming jobs."""

import logging
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ordering import running_totals
from riskloom.operators.skew import salted_join
from riskloom.sources import files
from riskloom.sources.sinks import ParquetTable
from riskloom.workspace import materialize

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000


class FileCounts(NamedTuple):
    """Number of live files in a daily partition before and after compaction."""

    before: int
    after: int


def _assign_file_numbers(
    df: DataFrame, keys: Sequence[str], rows_per_file: int, max_files: int
) -> DataFrame:
    """Add a `_file` index that splits each partition by key range. Only the last file may be partially filled.

    Only the key columns are ranked, to find each file's lower bound. Rows are then assigned to files by
    binary search over those bounds, which avoids sorting or ranking the full rows.
    """
    numbered_df = df.withColumn("_file", F.lit(0))
    if max_files <= 1:
        return numbered_df
    ranked_df = running_totals(
        df.select("batch_date", *keys), ["batch_date"], keys, {"_rank": F.lit(1)}
    )
    lower_bounds_df = (
        ranked_df.filter((F.col("_rank") - 1) % rows_per_file == 0)
        .groupBy("batch_date")
        .agg(F.sort_array(F.collect_list(F.struct(*keys))).alias("_starts"))
    )
    numbered_df = salted_join(
        numbered_df, materialize(lower_bounds_df, "file-starts"), ["batch_date"]
    )
    for power in reversed(range((max_files - 1).bit_length())):
        candidate_index = F.col("_file") + 2**power
        meets_bound = F.get("_starts", candidate_index) <= F.struct(*keys)
        numbered_df = numbered_df.withColumn(
            "_file", F.when(meets_bound, candidate_index).otherwise(F.col("_file"))
        )
    return numbered_df.drop("_starts")


def compact(
    table: ParquetTable,
    rows_per_file: int = ROWS_PER_FILE,
    days: Iterable[date] | None = None,
) -> dict[date, FileCounts]:
    """Compact each partition in `days` (default: all) into the fewest files of at most `rows_per_file` rows.

    The data is unchanged, and already compact partitions are skipped. Each new file covers one key range,
    so a stream's deduplication lookup can skip most files. Compaction is safe while the stream is running
    and can be rerun if interrupted. Superseded files are no longer read but are not deleted;
    `CompactionLog.superseded` lists them for the storage retention policy.
    """
    if rows_per_file < 1:
        raise ValueError(f"a file must hold at least one row, not {rows_per_file}")
    source = table.as_days()
    compactions = source.compactions
    before = {
        day: compactions.files_of(day)
        for day in (source.days() if days is None else source.require(days))
    }

    row_counts = defaultdict(list)
    file_paths_df = compactions.read(
        before.values(), source.schema, ["batch_date", "_metadata.file_path"]
    )
    for day, _, count in (
        file_paths_df.groupBy("batch_date", "file_path").count().collect()
    ):
        row_counts[day].append(count)
    min_files = {
        day: math.ceil(sum(counts) / rows_per_file)
        for day, counts in row_counts.items()
    }
    to_compact = {
        day: before[day]
        for day in row_counts
        if len(before[day].live) > min_files[day]
        or max(row_counts[day]) > rows_per_file
    }

    if to_compact:
        name = compactions.new_compaction(to_compact.values())
        path = f"{compactions.root}/{name}"
        keys = [column for column in table.layout.key if column != "batch_date"]
        df = compactions.read(to_compact.values(), source.schema, source.columns)
        numbered_df = _assign_file_numbers(
            df, keys, rows_per_file, max(min_files[day] for day in to_compact)
        )
        # File boundaries hold when files share a task, because all but a partition's last file are exactly full.
        sorted_df = (
            numbered_df.repartition("batch_date", "_file")
            .drop("_file")
            .sortWithinPartitions("batch_date", *keys)
        )
        sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
            "batch_date"
        ).parquet(path)

        written_counts_df = (
            files.read_or_empty(table.spark, path, source.schema)
            .groupBy("batch_date")
            .count()
        )
        if dict(written_counts_df.collect()) != {
            day: sum(row_counts[day]) for day in to_compact
        }:
            raise RuntimeError(
                f"{path} does not hold the rows of the files that it was to replace"
            )
        for day, source_files in sorted(to_compact.items()):
            compactions.record(name, day, source_files)
            log.info(
                "%s: %d files merged into %d",
                day,
                len(source_files.live),
                min_files[day],
            )

    after = before | {day: compactions.files_of(day) for day in to_compact}
    return {
        day: FileCounts(len(before[day].live), len(after[day].live)) for day in before
    }
