"""Reprocess messages rejected by the alert stream.

The stream's parser rejects values that are valid in a request, such as a quoted amount or a step of 1.0. Fraud
would go undetected if a publisher started sending those, so stored rejects are revalidated with the request rules.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.verdicts import is_alert
from riskloom.models.trees import FraudModel
from riskloom.operators.messages import decode_payload
from riskloom.operators.requests import validate_requests
from riskloom.operators.scoring import score
from riskloom.schema import CORE_FIELDS, MESSAGE_ID, MESSAGE_ID_SCHEMA, to_ddl
from riskloom.sources.sinks import AppendOnlyTable, TableSpec
from riskloom.streaming.alerts import AlertOutputs
from riskloom.workspace import materialize

RECOVERY_RUN = "recovery"
RECOVERIES = TableSpec(
    f"{MESSAGE_ID_SCHEMA}, outcome string, {to_ddl(CORE_FIELDS)}, prediction_proba double, payload binary, batch_date date"
)


def recover_rejects(
    outputs: AlertOutputs, recoveries: AppendOnlyTable, model: FraudModel
) -> None:
    """Score rejects that pass request validation as the stream would, and add their alerts to the alert table.

    Each reject's outcome is written to `recoveries`, with its payload if it is still invalid. Outcomes are
    written last and rejects that already have one are skipped, so the job is safe to interrupt and rerun.
    """
    is_valid = F.col("is_valid")
    pending = recoveries.unseen(outputs.rejects.read()).withColumn(
        "body", decode_payload()
    )
    result_columns = {
        "outcome": F.when(~is_valid, "unrecoverable")
        .when(is_alert(), "recovered_alert")
        .otherwise("recovered_legitimate"),
        "prediction_proba": F.when(is_valid, F.col("score")),
        "payload": F.when(~is_valid, F.col("payload")),
        **{name: F.when(is_valid, F.col(name)) for name in CORE_FIELDS},
    }
    outcomes = (
        score(validate_requests(pending), model)
        .withColumns(result_columns)
        .select(RECOVERIES.columns)
    )
    outcomes = materialize(outcomes, "recovered")
    if outcomes.isEmpty():
        return
    alert_metadata = {
        "is_fraud_alert": F.lit(True),
        "batch_id": F.lit(None).cast("bigint"),
        "run_id": F.lit(RECOVERY_RUN),
    }
    outputs.alerts.add(
        outcomes.filter(F.col("outcome") == "recovered_alert").withColumns(
            alert_metadata
        )
    )
    recoveries.append(outcomes)


def alert_outcomes(alerts: DataFrame, recoveries: DataFrame) -> DataFrame:
    """Return alerts tagged by source (stream or recovery), plus reprocessed rejects that raised no alert."""
    alert_source = F.when(F.col("run_id") == RECOVERY_RUN, "recovered_alert").otherwise(
        "stream_alert"
    )
    columns = [*MESSAGE_ID, "outcome", *CORE_FIELDS, "prediction_proba"]
    non_alerts = recoveries.filter(F.col("outcome") != "recovered_alert")
    return (
        alerts.withColumn("outcome", alert_source)
        .select(columns)
        .union(non_alerts.select(columns))
    )
