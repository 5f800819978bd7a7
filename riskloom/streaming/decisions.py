"""Streaming job that validates and scores requests and writes the resulting decisions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.requests import VERDICT_COLUMNS, evaluate_requests
from riskloom.schema import REQUEST_SCHEMA
from riskloom.sources.registry import PRODUCTION, ModelRegistry
from riskloom.sources.sinks import AppendOnlyTable, TableSpec, ParquetTable
from riskloom.sources.upserts import UpsertTable
from riskloom.streaming.runner import StreamRun

_REQUEST_KEY_OPTIONS = {"key": ("request_id",), "near": ("request_id",), "lane": None}
VERDICTS_SPEC = TableSpec(
    "request_id bigint, status string, decision string, probability double, prediction int, note string, "
    "batch_date date",
    **_REQUEST_KEY_OPTIONS,
)
REJECTED_REQUESTS_SPEC = TableSpec(
    f"{REQUEST_SCHEMA}, errors array<string>, batch_date date", **_REQUEST_KEY_OPTIONS
)
DAILY_OUTCOME_SCHEMA = (
    "request_date date, outcome string, requests bigint, total_amount double"
)


@dataclass(frozen=True)
class DecisionOutputs:
    """The output tables of the decision stream."""

    verdicts: AppendOnlyTable
    rejects: AppendOnlyTable
    daily_outcomes: UpsertTable

    @classmethod
    def in_folder(cls, spark: SparkSession, root: str) -> "DecisionOutputs":
        """Return outputs backed by Parquet tables under `root`."""
        return cls(
            ParquetTable(spark, f"{root}/verdicts", VERDICTS_SPEC),
            ParquetTable(spark, f"{root}/rejects", REJECTED_REQUESTS_SPEC),
            UpsertTable(
                spark,
                f"{root}/daily_outcomes",
                DAILY_OUTCOME_SCHEMA,
                ["request_date", "outcome"],
            ),
        )


def start_decisions(
    requests_df: DataFrame,
    registry: ModelRegistry,
    outputs: DecisionOutputs,
    run: StreamRun,
    alias: str = PRODUCTION,
) -> StreamingQuery:
    """Start a query that writes each request's verdict or validation errors and upserts daily totals by outcome."""
    is_valid = F.col("is_valid")
    evaluated_df = evaluate_requests(requests_df, registry.load(alias)).select(
        "request_id",
        "received_at",
        F.to_date("received_at").alias("batch_date"),
        "is_valid",
        "errors",
        "outcome",
        *VERDICT_COLUMNS,
        F.when(is_valid, F.col("amount")).alias("amount"),
        F.when(~is_valid, F.col("body")).alias("body"),
    )
    outcomes = outputs.daily_outcomes

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        outputs.verdicts.add(batch_df.filter(is_valid))
        outputs.rejects.add(batch_df.filter(~is_valid))
        increments_df = batch_df.select("batch_date", "outcome", F.lit(1), "amount")
        totals = outcomes.read().union(increments_df).groupBy(*outcomes.key)
        outcomes.upsert(
            batch_id,
            totals.agg(
                *[F.sum(name).alias(name) for name in ("requests", "total_amount")]
            ),
        )

    return run.upsert_into(outcomes, evaluated_df, write_batch)
