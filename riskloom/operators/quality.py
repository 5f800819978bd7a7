"""Data quality checks for completeness and for reconciliation across layers and ingestion paths."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.measures import is_fraud, is_legitimate
from riskloom.functions.values import sum_counts, sum_amounts, nan_to_null, safe_divide
from riskloom.functions.verdicts import is_alert, type_group
from riskloom.models.trees import FraudModel
from riskloom.operators.cleaning import filter_dated_rows
from riskloom.operators.features import BalanceFeatures
from riskloom.operators.ordering import exact_quantiles, running_maxima, running_totals
from riskloom.operators.scoring import score
from riskloom.schema import (
    ACCOUNT_FIELDS,
    ALL_FIELDS,
    CORE_FIELDS,
    DERIVED_FEATURES,
    ERROR_FEATURES,
    FIELD_TYPES,
    MESSAGE_ID,
    MONEY_FIELDS,
    UNLABELLED_FIELDS,
)
from riskloom.workspace import materialize

# In minutes: from one minute to one week.
LATENESS_LIMITS = (1, 10, 60, 6 * 60, 24 * 60, 2 * 24 * 60, 4 * 24 * 60, 7 * 24 * 60)


def file_calendar(incoming: DataFrame) -> DataFrame:
    """Return file and row counts for every date from the first batch to the last, including missing dates."""
    deliveries = materialize(
        filter_dated_rows(incoming.groupBy("file_name").count()), "deliveries"
    )
    calendar = deliveries.agg(
        F.sequence(F.min("batch_date"), F.max("batch_date")).alias("days")
    )
    return (
        calendar.select(F.explode("days").alias("batch_date"))
        .unionByName(deliveries, allowMissingColumns=True)
        .groupBy("batch_date")
        .agg(
            (F.count("file_name") > 0).alias("present"),
            F.count("file_name").alias("file_count"),
            sum_counts("count").alias("row_count"),
        )
    )


def column_profile(incoming: DataFrame) -> DataFrame:
    """Compute null, NaN and exact distinct counts, plus the value range, for each file and field.

    Expects raw rows, because conforming them would convert NaN to null.

    Money and account fields have high cardinality, so each is profiled in its own single-column scan and
    no task holds values from more than one. Step, type and labels have low cardinality and share a scan.
    """
    high_cardinality = (*MONEY_FIELDS, *ACCOUNT_FIELDS)
    scans = [[name] for name in high_cardinality] + [
        [name for name in FIELD_TYPES if name not in high_cardinality]
    ]
    return reduce(
        DataFrame.union, [_profile_fields(incoming, fields) for fields in scans]
    )


def _profile_fields(incoming: DataFrame, fields: Sequence[str]) -> DataFrame:
    projections = [
        [
            F.lit(name).alias("column_name"),
            (F.lit(None) if FIELD_TYPES[name] == "string" else F.col(name))
            .cast("double")
            .alias("number"),
            (F.col(name) if FIELD_TYPES[name] == "string" else F.lit(None))
            .cast("string")
            .alias("text"),
        ]
        for name in fields
    ]
    if len(fields) == 1:
        # Add the column name after counting to keep the hash aggregation keys small.
        value_counts = (
            incoming.groupBy("file_name", *fields)
            .count()
            .select("file_name", *projections[0], "count")
        )
    else:
        unpivoted = incoming.select(
            "file_name", F.inline(F.array(*map(F.struct, projections)))
        )
        value_counts = unpivoted.groupBy(*unpivoted.columns).count()
    number = nan_to_null("number")
    return value_counts.groupBy("file_name", "column_name").agg(
        F.sum("count").alias("row_count"),
        sum_counts("count", where=F.isnull("number") & F.isnull("text")).alias(
            "null_count"
        ),
        sum_counts("count", where=F.isnan("number")).alias("nan_count"),
        (F.count(number) + F.count("text")).alias("distinct_values"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
    )


def cross_day_duplicates(silver: DataFrame) -> DataFrame:
    """Return rows that duplicate a row from an earlier day, ignoring labels, along with their first occurrence."""
    # Deduplication leaves one copy per day and label combination, so the window partitions stay small.
    duplicate_window = Window.partitionBy(*UNLABELLED_FIELDS).orderBy(
        "batch_date", "row_id"
    )
    return (
        silver.select(
            "row_id",
            "batch_date",
            F.first("batch_date").over(duplicate_window).alias("first_date"),
            F.first("row_id").over(duplicate_window).alias("first_row_id"),
        )
        .withColumn("days_apart", F.datediff("batch_date", "first_date"))
        .filter(F.col("days_apart") > 0)
    )


def label_conflicts(bronze: DataFrame) -> DataFrame:
    """Return transactions whose same-day duplicates have different labels and so are not deduplicated."""
    label_variants = bronze.groupBy("batch_date", *ALL_FIELDS).agg(
        F.min("row_id").alias("row_id"), F.count("*").alias("copies")
    )
    transactions = label_variants.groupBy("batch_date", *UNLABELLED_FIELDS).agg(
        F.min("row_id").alias("first_row_id"),
        F.sum("copies").alias("bronze_rows"),
        F.count("*").alias("silver_rows"),
        ((F.count_if(is_fraud()) > 0) & (F.count_if(is_legitimate()) > 0)).alias(
            "contradictory"
        ),
    )
    conflicts = transactions.filter(F.col("silver_rows") > 1)
    return conflicts.select(
        "first_row_id", "batch_date", "bronze_rows", "silver_rows", "contradictory"
    )


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Return daily row counts and amount totals for each layer, with zeros where a layer has no data."""

    def aggregate_daily(df: DataFrame, part_expr: str) -> DataFrame:
        grouped = df.groupBy("batch_date", F.expr(part_expr).alias("part"))
        return grouped.agg(F.count("*").alias("count"), F.sum("amount").alias("amount"))

    layer_totals = (
        aggregate_daily(bronze, "'bronze'")
        .unionByName(aggregate_daily(silver, "'silver'"))
        .unionByName(
            aggregate_daily(gold, "if(prediction_isfraud = 1, 'fraud', 'legitimate')")
        )
    )
    counts = {
        part: sum_counts("count", F.col("part") == part)
        for part in ("bronze", "silver", "fraud", "legitimate")
    }
    amounts = {
        part: sum_amounts("amount", F.col("part") == part)
        for part in ("bronze", "silver", "fraud")
    }
    return layer_totals.groupBy("batch_date").agg(
        counts["bronze"].alias("bronze_rows"),
        (counts["bronze"] - counts["silver"]).alias("repeats_removed"),
        counts["silver"].alias("silver_rows"),
        counts["fraud"].alias("predicted_fraud"),
        counts["legitimate"].alias("predicted_legitimate"),
        amounts["bronze"].alias("bronze_amount"),
        amounts["silver"].alias("silver_amount"),
        amounts["fraud"].alias("alert_amount"),
    )


def expected_layers(bronze: DataFrame, model: FraudModel) -> DataFrame:
    """Compute the `reconcile_layers` output expected after the daily job, in one pass over conformed bronze rows."""
    silver = score(
        bronze.groupBy("batch_date", *ALL_FIELDS).agg(F.count("*").alias("copies")),
        model,
    )
    return silver.groupBy("batch_date").agg(
        F.sum("copies").alias("bronze_rows"),
        F.sum(F.col("copies") - 1).alias("repeats_removed"),
        F.count("*").alias("silver_rows"),
        F.count_if(is_alert()).alias("predicted_fraud"),
        F.count_if(~is_alert()).alias("predicted_legitimate"),
        sum_amounts(F.col("amount") * F.col("copies")).alias("bronze_amount"),
        sum_amounts("amount").alias("silver_amount"),
        sum_amounts("amount", where=is_alert()).alias("alert_amount"),
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges, with the timestamps of the messages before and after each gap.

    Each message emits a boundary marker before and after its offset. Boundaries marked from both
    sides are inside a contiguous run and are eliminated in one aggregation, so only the run endpoints
    need sorting rather than a whole topic partition.
    """
    boundary_expr = (
        "stack(2, topic_offset - 1, NULL, sent_at, topic_offset, sent_at, NULL)"
    )
    run_boundaries = (
        messages.selectExpr(
            "topic_partition",
            f"{boundary_expr} AS (after_offset, sent_before, sent_after)",
        )
        .groupBy("topic_partition", "after_offset")
        .agg(
            F.min("sent_before").alias("sent_before"),
            F.min("sent_after").alias("sent_after"),
        )
        .filter(F.isnull("sent_before") | F.isnull("sent_after"))
    )
    is_gap_start = F.isnull("sent_after").cast("int")
    gaps = (
        running_totals(
            run_boundaries, ["topic_partition"], ["after_offset"], {"gap": is_gap_start}
        )
        .filter(F.col("gap").between(1, F.col("gap_all") - 1))
        .groupBy("topic_partition", "gap")
        .agg(
            (F.min("after_offset") + 1).alias("first_missing"),
            F.max("after_offset").alias("last_missing"),
            (F.max("after_offset") - F.min("after_offset")).alias("missing_count"),
            F.min("sent_before").alias("sent_before"),
            F.min("sent_after").alias("sent_after"),
        )
    )
    return gaps.drop("gap")


def late_message_counts(
    routed: DataFrame, arrivals: DataFrame, limits: Sequence[int] = LATENESS_LIMITS
) -> DataFrame:
    """Count the distinct messages and alerts whose lateness exceeds each limit, in minutes.

    Lateness is how far a message's `sent_at` lags the maximum `sent_at` seen across all partitions
    before its first arrival. This bounds how far a watermark could have advanced past it. Messages with
    no timestamp in `arrivals` are counted as `untimed_messages` and excluded from `later_share`.
    """
    first_arrivals = arrivals.groupBy(*MESSAGE_ID).agg(
        F.min("arrived_at").alias("arrived_at")
    )
    messages = routed.select(*MESSAGE_ID, "sent_at", "is_fraud_alert").distinct()
    messages = materialize(
        messages.join(first_arrivals, list(MESSAGE_ID), "left"), "arrivals"
    )
    # Break ties by ascending `sent_at`, so messages that arrive together are not late relative to each other.
    order = [F.asc_nulls_last("arrived_at"), "sent_at", *MESSAGE_ID]
    with_max_sent_at = running_maxima(messages, (), order, {"latest": F.col("sent_at")})
    metrics = []
    for limit in limits:
        is_late = F.isnotnull("arrived_at") & (
            F.col("latest") - F.col("sent_at") > timedelta(minutes=limit)
        )
        metrics.append(
            F.struct(
                F.lit(limit).alias("limit_minutes"),
                F.count_if(is_late).alias("later_messages"),
                F.count_if(is_late & F.col("is_fraud_alert")).alias("later_alerts"),
                safe_divide(F.count_if(is_late), F.count("arrived_at")).alias(
                    "later_share"
                ),
                F.count_if(F.isnull("arrived_at")).alias("untimed_messages"),
            )
        )
    return with_max_sent_at.agg(F.array(*metrics).alias("results")).select(
        F.inline("results")
    )


def filing_delays(scored: DataFrame, first_step_date: date | None = None) -> DataFrame:
    """Count each batch's rows and alerts by the number of days between event date and batch date.

    `step` is a 1-based hour index from the start of `first_step_date`. If omitted, a single start date
    is inferred for all files. Each row implies a candidate date, assuming it arrived on time. Since rows
    can be late but not early, the earliest candidate with at least 25% of the maximum support is used.
    `days_late` is null for rows without a step, and negative for future-dated rows.
    """
    implied_start = F.unix_date("batch_date") - F.floor(
        (F.col("step").cast("bigint") - 1) / 24
    )
    counts = scored.groupBy("batch_date", implied_start.alias("suggested")).agg(
        F.count("*").alias("row_count"), F.count_if(is_alert()).alias("alerts")
    )
    if first_step_date:
        start_day = F.unix_date(F.lit(first_step_date))
    else:
        counts = materialize(counts, "filing-counts")
        support = (
            counts.dropna().groupBy("suggested").agg(F.sum("row_count").alias("rows"))
        )
        max_support = support.agg(F.max("rows")).first()[0]
        start_day = F.lit(
            support.filter(4 * F.col("rows") >= max_support)
            .agg(F.min("suggested"))
            .first()[0]
        )
    return counts.select(
        "batch_date",
        (F.col("suggested") - start_day).alias("days_late"),
        "row_count",
        "alerts",
    )


def request_error_counts(validated: DataFrame) -> DataFrame:
    """Count requests by date and error, with their share of the daily total and an example request ID."""
    # Append a null error to every request to compute the daily total in the same pass.
    error = F.explode(F.array_append("errors", F.lit(None).cast("string"))).alias(
        "error"
    )
    return (
        validated.select(
            F.to_date("received_at").alias("request_date"), error, "request_id"
        )
        .groupBy("request_date", "error")
        .agg(
            F.count("*").alias("requests"),
            F.min("request_id").alias("first_request_id"),
        )
        .withColumn(
            "share",
            F.col("requests")
            / F.max("requests").over(Window.partitionBy("request_date")),
        )
        .filter(F.isnotnull("error"))
    )


def reconcile_paths(
    batch_df: DataFrame, stream_df: DataFrame, model: FraudModel
) -> DataFrame:
    """Count distinct transactions per `step` found in both paths or only one, plus alerts among the unmatched."""
    combined = batch_df.select(*CORE_FIELDS, F.lit(True).alias("filed")).unionByName(
        stream_df.select(*CORE_FIELDS, F.lit(False).alias("filed"))
    )
    transactions = combined.groupBy(*CORE_FIELDS).agg(
        F.every("filed").alias("only_filed"), (~F.some("filed")).alias("only_streamed")
    )
    batch_only = F.col("only_filed")
    stream_only = F.col("only_streamed")
    return (
        score(transactions, model)
        .groupBy("step")
        .agg(
            F.count_if(~batch_only & ~stream_only).alias("in_both"),
            F.count_if(batch_only).alias("files_only"),
            F.count_if(stream_only).alias("stream_only"),
            F.count_if(batch_only & is_alert()).alias("files_only_alerts"),
            F.count_if(stream_only & is_alert()).alias("stream_only_alerts"),
        )
    )


def feature_report(scored: DataFrame) -> DataFrame:
    """Report alert counts, flag counts and exact median balance errors by type and label, with "ALL" subtotals."""
    group_cols = {
        "type_group": type_group(),
        "label_group": F.when(is_fraud(), "fraud")
        .when(is_legitimate(), "legitimate")
        .otherwise("unlabelled"),
    }
    enriched = (
        BalanceFeatures()
        .transform(scored)
        .withColumns(group_cols | {"alert": is_alert()})
    )
    features = materialize(
        enriched.select(*group_cols, "alert", *DERIVED_FEATURES), "feature-report"
    )
    for name in group_cols:
        features = features.withColumn(name, F.explode(F.array(name, F.lit("ALL"))))

    counts = features.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.count_if("alert").alias("alerts"),
        F.sum("is_account_empty").alias("empty_accounts"),
        F.sum("is_error_destiny_suspicious").alias("suspicious_destinations"),
    )
    balance_errors = features.unpivot(
        list(group_cols), list(ERROR_FEATURES), "feature", "value"
    )
    medians = (
        exact_quantiles(balance_errors, [*group_cols, "feature"], parts=2)
        .groupBy(*group_cols)
        .pivot("feature", list(ERROR_FEATURES))
        .max("value")
        .withColumnsRenamed(
            {
                "errorBalanceOrig": "median_error_orig",
                "errorBalanceDest": "median_error_dest",
            }
        )
    )
    return counts.join(medians, list(group_cols), "left")
