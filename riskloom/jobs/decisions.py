"""Batch job that validates and scores a table of decision requests."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.requests import VERDICT_COLUMNS, evaluate_requests
from riskloom.sources.registry import PRODUCTION, ModelRegistry


class Decisions(NamedTuple):
    """The two stored outputs of `decide_requests`. Each request appears in exactly one."""

    verdicts: DataFrame
    rejects: DataFrame


def decide_requests(
    requests_df: DataFrame, registry: ModelRegistry, path: str, alias: str = PRODUCTION
) -> Decisions:
    """Write verdicts for valid requests, and invalid requests with their errors, to `path`, which must not exist.

    Both outputs are partitions of one table, so each request body is parsed only once.
    """
    is_valid = F.col("is_valid")
    evaluated_df = evaluate_requests(requests_df, registry.load(alias)).select(
        "request_id",
        *VERDICT_COLUMNS,
        F.when(~is_valid, F.col("body")).alias("body"),
        "errors",
        is_valid
    )
    evaluated_df.write.partitionBy("is_valid").parquet(path)
    stored_df = requests_df.sparkSession.read.schema(evaluated_df.schema).parquet(path)
    return Decisions(
        verdicts=stored_df.filter(is_valid).select("request_id", *VERDICT_COLUMNS),
        rejects=stored_df.filter(~is_valid).select("request_id", "body", "errors"),
    )
