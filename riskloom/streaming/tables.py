"""Streaming jobs that write to append-only tables: the bronze archive, gold and the score log.

Like the alert stream, they are stateless. Each micro-batch is deduplicated against only the part of
the target table that could contain its duplicates.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.values import row_hash
from riskloom.functions.verdicts import is_alert, predicted_class
from riskloom.operators.cleaning import conform_to_schema, strip_labels, with_batch_date
from riskloom.operators.messages import (
    is_parseable,
    parse_messages,
    parse_valid_messages,
)
from riskloom.operators.scoring import score, score_as_of
from riskloom.schema import (
    ACCOUNT_FIELDS,
    ALL_FIELDS,
    INCOMING_SCHEMA,
    LABEL_FIELDS,
    MESSAGE_ID,
    MESSAGE_ID_SCHEMA,
    RAW_FEATURES,
    UNLABELLED_FIELDS,
    to_ddl,
)
from riskloom.sources.registry import PRODUCTION, ModelRegistry
from riskloom.sources.sinks import AppendOnlyTable, TableSpec
from riskloom.sources.topics import Topic
from riskloom.streaming.alerts import keep_corrupt_payloads
from riskloom.streaming.runner import StreamRun, with_cached_batch

ARCHIVE_SPEC = TableSpec(
    f"{MESSAGE_ID_SCHEMA}, batch_date date, {to_ddl(ALL_FIELDS)}, row_id bigint"
)
SCORES_SPEC = TableSpec(
    f"{MESSAGE_ID_SCHEMA}, batch_date date, version bigint, prediction_proba double, is_fraud_alert boolean"
)
GOLD_SPEC = TableSpec(
    f"batch_date date, {to_ddl(UNLABELLED_FIELDS)}, prediction_isfraud int, fingerprint binary",
    key=("batch_date", "fingerprint"),
    near=(),
    lane=None,
)
UNDATED_SPEC = TableSpec(
    INCOMING_SCHEMA, key=("file_name", "row_id"), near=("row_id",), lane=None
)


def _row_id() -> Column:
    """Pack partition and offset into a bigint. On overflow, use a negative hash to avoid colliding with packed IDs."""
    fits_expr = (
        "shiftright(topic_partition, 15) = 0 AND shiftright(topic_offset, 48) = 0"
    )
    hash_expr = "xxhash64(topic_partition, topic_offset) | shiftleft(1L, 63)"
    return F.expr(
        f"if({fits_expr}, shiftleft(topic_partition, 48) | topic_offset, {hash_expr})"
    )


def start_archive(
    topic: Topic, bronze: AppendOnlyTable, rejects: AppendOnlyTable, run: StreamRun
) -> StreamingQuery:
    """Archive each parseable message, including its accounts and labels, partitioned by send date.

    Each row gets a stable `row_id`, so the daily job can use the archive as its bronze table.
    """
    messages = run.subscribe(topic).withColumn("row_id", _row_id())
    parsed = parse_messages(messages, optional=(*ACCOUNT_FIELDS, *LABEL_FIELDS))

    @with_cached_batch
    def write_batch(batch: DataFrame, _: int) -> None:
        get_batch_bounds = cache(lambda: ARCHIVE_SPEC.surroundings(batch))
        bronze.add(batch.filter(is_parseable()), get_batch_bounds)
        rejects.add(batch.filter(~is_parseable()), get_batch_bounds)

    return run.for_each_batch(keep_corrupt_payloads(parsed), write_batch)


def start_scoring(
    topic: Topic,
    registry: ModelRegistry,
    scores: AppendOnlyTable,
    run: StreamRun,
    alias: str = PRODUCTION,
) -> StreamingQuery:
    """Write a score for every parseable message, using the model that the alias resolves to at startup."""
    model = registry.load(alias)

    @with_cached_batch
    def write_batch(batch: DataFrame, _: int) -> None:
        scores.add(
            _with_alert_columns(
                score(batch, model).withColumn(
                    "version", F.lit(model.version).cast("bigint")
                )
            )
        )

    return run.for_each_batch(_prepare_model_input(run.subscribe(topic)), write_batch)


def start_scoring_as_sent(
    topic: Topic,
    registry: ModelRegistry,
    scores: AppendOnlyTable,
    run: StreamRun,
    alias: str = PRODUCTION,
) -> StreamingQuery:
    """Write a score for every parseable message, using the model that the alias pointed to as of `sent_at`.

    The alias is resolved for each micro-batch, so promotions and rollbacks do not require a restart.
    """

    @with_cached_batch
    def write_batch(batch: DataFrame, _: int) -> None:
        timeline = registry.timeline(
            alias, since=batch.agg(F.min("sent_at")).first()[0]
        )
        scores.add(_with_alert_columns(score_as_of(batch, timeline, F.col("sent_at"))))

    return run.for_each_batch(_prepare_model_input(run.subscribe(topic)), write_batch)


def _prepare_model_input(messages: DataFrame) -> DataFrame:
    return parse_valid_messages(messages).select(
        *MESSAGE_ID, "sent_at", "batch_date", *RAW_FEATURES
    )


def _with_alert_columns(scored: DataFrame) -> DataFrame:
    return scored.withColumns(
        {"prediction_proba": F.col("score"), "is_fraud_alert": is_alert()}
    )


def start_files_to_gold(
    incoming: DataFrame,
    registry: ModelRegistry,
    gold: AppendOnlyTable,
    quarantine: AppendOnlyTable,
    run: StreamRun,
    alias: str = PRODUCTION,
) -> StreamingQuery:
    """Clean and score a stream of incoming rows as they arrive, with the same result as the daily job.

    Labels are part of the deduplication key but are not stored in gold. Each row therefore keeps a
    SHA-256 `fingerprint` of all its fields, used to detect later duplicates for the same day.
    """
    model = registry.load(alias)
    has_batch_date = F.col("batch_date").isNotNull()

    def write_batch(batch: DataFrame, _: int) -> None:
        quarantine.add(batch.filter(~has_batch_date))
        dated_rows = batch.filter(has_batch_date).withColumn(
            "fingerprint", F.unhex(row_hash(ALL_FIELDS))
        )
        new_rows = gold.unseen(strip_labels(dated_rows).drop("row_id", "file_name"))
        gold.append(
            score(new_rows, model).withColumn("prediction_isfraud", predicted_class())
        )

    return run.for_each_batch(with_batch_date(conform_to_schema(incoming)), write_batch)
