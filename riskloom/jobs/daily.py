"""Daily batch job: incoming files to bronze, bronze to silver, silver to gold.

Each step overwrites only the daily partitions it processes, so any step is safe to rerun.
"""

import logging
import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.verdicts import predicted_class
from riskloom.models.trees import FraudModel
from riskloom.operators.cleaning import (
    conform_to_schema,
    drop_daily_duplicates,
    strip_labels,
    with_batch_date,
)
from riskloom.operators.scoring import score
from riskloom.session import create_small_dataframe
from riskloom.sources.incoming import scan_incoming_files
from riskloom.sources.lake import (
    Lake,
    MissingPartitionError,
    collect_batch_dates,
    repartition_by_day,
)
from riskloom.sources.registry import PRODUCTION, ModelRegistry

log = logging.getLogger(__name__)

# Maximum number of undated files to filter by name. That predicate can be pushed down to Parquet statistics.
_MAX_FILTER_NAMES = 1_000


def write_bronze(raw_df: DataFrame, lake: Lake) -> list[date]:
    """Write incoming rows to bronze, partitioned by the date in `file_name`, and return the dates written.

    Files with no valid date in their name are quarantined. The input must include all files for a date,
    because its partition is overwritten. Rows are read file by file and so are already grouped by date,
    which lets the write avoid a shuffle. If present, `unfit_values` is also written to its own table.
    """
    is_undated = F.isnull("batch_date")
    names_agg = F.slice(
        F.collect_list(F.when(is_undated, F.col("file_name"))), 1, _MAX_FILTER_NAMES + 1
    )
    names_by_date = dict(
        with_batch_date(raw_df.select("file_name").distinct())
        .groupBy("batch_date")
        .agg(names_agg)
        .collect()
    )
    df = with_batch_date(conform_to_schema(raw_df))
    if None in names_by_date:
        log.warning(
            "some files have no usable date; their rows go to %s", lake.quarantine.path
        )
        undated_df = df.filter(is_undated)
        if len(names_by_date[None]) <= _MAX_FILTER_NAMES:
            undated_df = undated_df.filter(
                F.col("file_name").isin(names_by_date[None]) | F.isnull("file_name")
            )
        lake.quarantine.replace_files(undated_df)
    if "unfit_values" in df.columns:
        lake.unfit_values.replace_files(
            df.select("*", F.explode("unfit_values").alias("field", "value"))
        )
    lake.bronze.replace_days(df.filter(~is_undated))
    return sorted(names_by_date.keys() - {None})


def ingest_folder(
    folder: str, lake: Lake, pattern: str = "*"
) -> tuple[list[date], list[str]]:
    """Ingest a folder into bronze, quarantining undated files. Return the dates written and the unreadable files."""
    raw_df, unreadable = scan_incoming_files(lake.spark, folder, pattern)
    if unreadable:
        names_df = create_small_dataframe(
            lake.spark, [(name,) for name in unreadable], lake.unreadable_files.schema
        )
        lake.unreadable_files.replace_files(names_df)
    return write_bronze(raw_df, lake), unreadable


def write_silver(bronze_df: DataFrame, lake: Lake, single_day: bool = False) -> None:
    """Deduplicate within each day, drop the labels and overwrite the matching silver partitions.

    Deduplication shuffles each day across all tasks, so rows are repartitioned by day unless `single_day` is set.
    """
    silver_df = strip_labels(drop_daily_duplicates(conform_to_schema(bronze_df)))
    lake.silver.replace_days(silver_df if single_day else repartition_by_day(silver_df))


def build_gold(
    silver_df: DataFrame, model: FraudModel, run_id: str | None = None
) -> DataFrame:
    """Score every row and add the prediction, inference timestamp, model version and run id."""
    return (
        score(silver_df, model)
        .withColumns(
            {
                "prediction_isfraud": predicted_class(),
                "inference_timestamp": F.current_timestamp(),
                "prediction_proba": F.col("score"),
                "model_version": F.lit(model.version).cast("bigint"),
                "run_id": F.lit(run_id or uuid.uuid4().hex),
            }
        )
        .drop("margin", "score")
    )


def write_gold(
    lake: Lake, days: Iterable[date], model: FraudModel, run_id: str | None = None
) -> None:
    """Score the silver rows for `days` into gold. Silver is already partitioned by day, so no shuffle is needed."""
    lake.gold.replace_days(build_gold(lake.silver.read_days(days), model, run_id))


def run_daily(
    lake: Lake,
    registry: ModelRegistry,
    days: date | Iterable[date],
    alias: str = PRODUCTION,
    run_id: str | None = None,
) -> dict[date, int]:
    """Process `days` from bronze through silver to gold, and return the prediction count per day.

    The alias is resolved once, before any write. Raises `MissingPartitionError` if a day has no bronze rows.
    """
    days = {days} if isinstance(days, date) else set(days)
    model = registry.load(alias)
    if not days:
        return {}
    bronze_df = lake.bronze.read_days(days)
    if empty_days := days - collect_batch_dates(bronze_df):
        raise MissingPartitionError(lake.bronze.path, empty_days)

    write_silver(bronze_df, lake, single_day=len(days) == 1)
    write_gold(lake, days, model, run_id)

    prediction_counts = dict(
        sorted(lake.gold.read_days(days).groupBy("batch_date").count().collect())
    )
    for day, count in prediction_counts.items():
        log.info("%s: %d predictions by version %s", day, count, model.version)
    return prediction_counts


def find_incomplete_days(lake: Lake, days: Iterable[date]) -> list[date]:
    """Return the days with a missing or stale partition, or a row count mismatch between silver and gold."""
    bronze, silver, gold = (
        table.inventory() for table in (lake.bronze, lake.silver, lake.gold)
    )

    def is_complete(day: date) -> bool:
        if not (day in bronze and day in silver and day in gold):
            return False
        is_up_to_date = (
            bronze[day].written_at <= silver[day].written_at <= gold[day].written_at
        )
        return is_up_to_date and gold[day].rows == silver[day].rows

    return sorted(day for day in set(days) if not is_complete(day))


def resume_daily(
    lake: Lake,
    registry: ModelRegistry,
    days: Iterable[date],
    alias: str = PRODUCTION,
    run_id: str | None = None,
) -> dict[date, int]:
    """Like `run_daily`, but skip days that are already complete in the lake."""
    return run_daily(lake, registry, find_incomplete_days(lake, days), alias, run_id)


def rescore_history(
    lake: Lake, registry: ModelRegistry, changes_path: str, alias: str = PRODUCTION
) -> DataFrame:
    """Rebuild gold with the model that `alias` currently points to, and return the changed verdicts.

    The changes are written to `changes_path`, which must not exist, before the old verdicts are overwritten.
    Gold retains the model's input columns, so old and new verdicts can be compared without a join.
    """
    model = registry.load(alias)
    changed_rows_df = score(lake.gold.read(), model).filter(
        predicted_class() != F.col("prediction_isfraud")
    )
    changes_df = changed_rows_df.select(
        "row_id",
        "batch_date",
        F.col("model_version").alias("old_version"),
        F.lit(model.version).cast("bigint").alias("new_version"),
        F.col("prediction_proba").alias("old_score"),
        F.col("score").alias("new_score"),
        F.when(F.col("prediction_isfraud") == 0, "raised")
        .otherwise("withdrawn")
        .alias("verdict_change"),
    )
    changes_df.write.parquet(changes_path)
    write_gold(lake, lake.silver.days(), model)
    return lake.spark.read.schema(changes_df.schema).parquet(changes_path)
