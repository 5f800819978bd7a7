"""Experiment tracking: the metrics, parameters and model version of each run."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import create_small_dataframe
from riskloom.sources import files

RUN_SCHEMA = (
    "experiment string, run_id string, run_name string, logged_at timestamp, version bigint, "
    "params map<string, string>, confusion_matrix array<array<bigint>>, metric string, metric_value double"
)


@dataclass(frozen=True)
class Run:
    """An evaluation run. Confusion matrix rows are actual classes and columns are predicted classes."""

    name: str
    version: int | None
    params: Mapping[str, object]
    metrics: Mapping[str, float | None]
    confusion_matrix: Sequence[Sequence[int]] | None = None
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)


@dataclass(frozen=True)
class RunLog:
    """An append-only table with one row per run and metric. Several experiments may share a path."""

    spark: SparkSession
    path: str
    experiment: str = "fraud-detection"

    def record(self, runs: Iterable[Run]) -> None:
        """Append the runs in one write. Earlier runs are kept."""
        logged_at = datetime.now(UTC)
        rows = []
        for run in runs:
            params = [(name, str(value)) for name, value in run.params.items()]
            run_metadata = (
                self.experiment,
                run.run_id,
                run.name,
                logged_at,
                run.version,
                params,
            )
            rows += [
                (*run_metadata, run.confusion_matrix, *metric)
                for metric in run.metrics.items()
            ]
        create_small_dataframe(self.spark, rows, RUN_SCHEMA).write.mode(
            "append"
        ).parquet(self.path)

    def read_all(self) -> DataFrame:
        """Read the runs of every experiment at this path."""
        return files.read_or_empty(self.spark, self.path, RUN_SCHEMA)

    def read(self) -> DataFrame:
        """Read all runs of this experiment."""
        runs_df = self.read_all()
        return runs_df.filter(runs_df.experiment == self.experiment)
