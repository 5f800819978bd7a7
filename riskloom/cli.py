"""Score bank transactions for fraud: in daily batches, on a stream or request by request."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.jobs.compaction import ROWS_PER_FILE, compact
from riskloom.jobs.daily import ingest_folder, rescore_history, resume_daily, run_daily
from riskloom.jobs.decisions import decide_requests
from riskloom.jobs.publishing import publish_transactions
from riskloom.jobs.recovery import RECOVERIES, recover_rejects
from riskloom.jobs.training import train_and_promote
from riskloom.models.boosting import BoostingConfig
from riskloom.operators.cleaning import conform_to_schema
from riskloom.operators.quality import reconcile_layers
from riskloom.plans import (
    daily,
    evaluation,
    investigation,
    monitoring,
    serving,
    steps,
    streams,
    training,
)
from riskloom.schema import REQUEST_SCHEMA
from riskloom.session import build_session
from riskloom.sources.lake import Lake
from riskloom.sources.registry import PRODUCTION, ModelRegistry
from riskloom.sources.runs import RunLog
from riskloom.sources.sinks import JdbcTable, ParquetTable
from riskloom.sources.topics import TOPIC_NAME, FolderTopic, KafkaTopic, Topic
from riskloom.streaming import alerts, incidents, monitors, tables
from riskloom.streaming.runner import StreamRun

Arguments = argparse.Namespace

STREAM_JOBS = {
    "alerts": "Append the fraud alerts to the table fraud_alerts, and set corrupt messages aside.",
    "archive": "Store every readable message by day, with its accounts and labels.",
    "scores": "Store every score, by the model that was in production when the message was sent.",
    "traffic": "Keep hourly counts of messages, corrupt messages and alerts.",
    "quality": "Keep precision, recall and F2 over a sliding day.",
    "cases": "Fold alerts about the same transaction into one case.",
    "bursts": "Group each receiver's alerts into bursts.",
    "escalations": "Pair alerted transfers with the cash-outs that follow them.",
}

# Date-partitioned streaming tables, keyed by directory name.
DAILY_TABLES = {
    "archive": tables.ARCHIVE_SPEC,
    "archive_rejects": alerts.REJECTS,
    "scores": tables.SCORES_SPEC,
}

_LAKE_HELP = "root of the bronze, silver and gold tables"


def available_queries() -> dict[str, Callable]:
    """Return the built-in queries, keyed by name."""
    return {
        name: function
        for module in (
            daily,
            serving,
            streams,
            training,
            evaluation,
            monitoring,
            investigation,
            steps,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest a folder of daily files into bronze, quarantine undated files and report unreadable ones."""
    days, unreadable_files = ingest_folder(
        args.incoming, Lake(spark, args.lake), args.pattern
    )
    for day in days:
        print(f"{day} landed")
    for name in unreadable_files:
        print(f"{name} is unreadable")


def score_days(spark: SparkSession, args: Arguments) -> None:
    """Process daily partitions from bronze through silver to gold. Without --day, process all incomplete days."""
    lake = Lake(spark, args.lake, args.bronze)
    registry = ModelRegistry(spark, args.registry)
    if args.day:
        prediction_counts = run_daily(lake, registry, args.day, args.alias)
    else:
        prediction_counts = resume_daily(lake, registry, lake.bronze.days(), args.alias)
    for day, count in prediction_counts.items():
        print(f"{day} {count} predictions")


def rescore(spark: SparkSession, args: Arguments) -> None:
    """Rescore all of silver with the model an alias currently points to, and write the changed verdicts."""
    changes = rescore_history(
        Lake(spark, args.lake),
        ModelRegistry(spark, args.registry),
        args.output,
        args.alias,
    )
    print(f"{changes.count()} verdicts changed")


def reconcile(spark: SparkSession, args: Arguments) -> None:
    """Show daily row counts and total amounts for each lake layer."""
    lake = Lake(spark, args.lake)
    daily_totals_df = reconcile_layers(
        lake.bronze.read(), lake.silver.read(), lake.gold.read()
    )
    print(daily_totals_df.sort("batch_date").toPandas().to_string(index=False))


def train(spark: SparkSession, args: Arguments) -> None:
    """Train a model on labelled transactions, register it and point an alias at it."""
    config = BoostingConfig(
        args.trees,
        args.max_depth,
        balance_classes=args.balance_classes,
        learn_missing=args.learn_missing,
    )
    history_df = conform_to_schema(spark.read.parquet(args.history))
    registry = ModelRegistry(spark, args.registry)
    run_log = RunLog(spark, args.runs, args.experiment)
    model = train_and_promote(
        history_df, registry, run_log, config, args.alias, run_name=args.run_name
    )
    print(f"{args.alias} now names version {model.version}")


def promote(spark: SparkSession, args: Arguments) -> None:
    """Point an alias at a registered model version, to promote it or to roll back."""
    ModelRegistry(spark, args.registry).set_alias(args.alias, args.version)
    print(f"{args.alias} now names version {args.version}")


def decide(spark: SparkSession, args: Arguments) -> None:
    """Score a table of requests, writing verdicts for valid requests and rejects for invalid ones."""
    requests_df = spark.read.schema(REQUEST_SCHEMA).parquet(args.requests)
    decisions = decide_requests(
        requests_df, ModelRegistry(spark, args.registry), args.output, args.alias
    )
    print(f"{decisions.verdicts.count()} verdicts, {decisions.rejects.count()} rejects")


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish each row of a Parquet table to the topic as a JSON message."""
    publish_transactions(
        spark.read.parquet(args.transactions), _open_topic(spark, args)
    )


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the topic. Without --every, stop after processing all available messages."""
    _start_stream(spark, args).awaitTermination()


def recover(spark: SparkSession, args: Arguments) -> None:
    """Reprocess the alert stream's rejects with lenient request parsing, and append any resulting alerts."""
    recoveries = ParquetTable(spark, f"{args.output}/recoveries", RECOVERIES)
    recover_rejects(
        _open_alert_outputs(spark, args),
        recoveries,
        ModelRegistry(spark, args.registry).load(args.alias),
    )
    for outcome, count in sorted(
        recoveries.read().groupBy("outcome").count().collect()
    ):
        print(f"{count} {outcome}")


def compact_table(spark: SparkSession, args: Arguments) -> None:
    """Compact small files in each daily partition of a streaming table. Safe while the stream is running."""
    for day, counts in compact(
        _open_daily_table(spark, args), args.rows_per_file, args.day
    ).items():
        print(f"{day} from {counts.before} files to {counts.after}")


def list_superseded(spark: SparkSession, args: Arguments) -> None:
    """List a streaming table's files that were superseded by compaction and can be expired."""
    table = _open_daily_table(spark, args).as_days()
    for day in table.days():
        for path in table.compactions.superseded(day):
            print(path)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query on a folder of input tables."""
    result_df = available_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _open_topic(spark: SparkSession, args: Arguments) -> Topic:
    if args.kafka:
        return KafkaTopic(spark, args.kafka, args.topic, args.kafka_options)
    return FolderTopic(spark, args.topic_folder)


def _open_daily_table(spark: SparkSession, args: Arguments) -> ParquetTable:
    return ParquetTable(spark, f"{args.output}/{args.table}", DAILY_TABLES[args.table])


def _open_alert_outputs(spark: SparkSession, args: Arguments) -> alerts.AlertOutputs:
    outputs = alerts.AlertOutputs.in_folder(spark, args.output)
    if not args.jdbc_url:
        return outputs
    jdbc_table = JdbcTable(
        spark, args.jdbc_url, alerts.ALERT_TABLE, alerts.ALERTS, args.jdbc_options
    )
    return replace(outputs, alerts=jdbc_table)


def _start_stream(spark: SparkSession, args: Arguments) -> StreamingQuery:
    topic = _open_topic(spark, args)
    registry = ModelRegistry(spark, args.registry)
    run = StreamRun(args.checkpoint, args.start, args.every)
    path = f"{args.output}/{args.job}"
    if args.job == "archive":
        rejects = ParquetTable(spark, f"{args.output}/archive_rejects", alerts.REJECTS)
        return tables.start_archive(
            topic, ParquetTable(spark, path, tables.ARCHIVE_SPEC), rejects, run
        )
    if args.job == "scores":
        scores = ParquetTable(spark, path, tables.SCORES_SPEC)
        return tables.start_scoring_as_sent(topic, registry, scores, run, args.alias)
    if args.job == "alerts":
        return alerts.start_alerts(
            topic, registry, _open_alert_outputs(spark, args), run, args.alias
        )
    if args.job == "escalations":
        return incidents.start_escalations(topic, registry.load(args.alias), path, run)
    open_table, start_query = {
        "traffic": (monitors.hourly_traffic_table, monitors.start_hourly_traffic),
        "quality": (monitors.live_quality_table, monitors.start_live_quality),
        "cases": (incidents.case_table, incidents.start_cases),
        "bursts": (incidents.burst_table, incidents.start_bursts),
    }[args.job]
    return start_query(topic, registry.load(args.alias), open_table(spark, path), run)


def _load_options_file(path: str) -> dict[str, str]:
    """Load connector options from a JSON file, which keeps credentials off the command line."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--registry", required=True, help="folder of the model registry"
    )
    parser.add_argument(
        "--alias",
        default=PRODUCTION,
        help="model as ALIAS or NAME@ALIAS (default: %(default)s)",
    )


def _add_database_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--jdbc-url", help="database that holds the table fraud_alerts")
    parser.add_argument(
        "--jdbc-options",
        type=_load_options_file,
        default={},
        help="JSON file of connector options",
    )


def _add_daily_table_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("table", choices=DAILY_TABLES)
    parser.add_argument("--output", required=True, help="root of the stream's tables")


def _add_topic_options(parser: argparse.ArgumentParser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    backend_group.add_argument(
        "--topic-folder", help="folder that stands in for the topic"
    )
    parser.add_argument(
        "--topic", default=TOPIC_NAME, help="Kafka topic (default: %(default)s)"
    )
    parser.add_argument(
        "--kafka-options",
        type=_load_options_file,
        default={},
        help="JSON file of connector options",
    )


def build_parser() -> argparse.ArgumentParser:
    root_parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    subparsers = root_parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, choices: Mapping[str, str] | None = None
    ) -> argparse.ArgumentParser:
        parser = subparsers.add_parser(
            name,
            help=action.__doc__,
            description=action.__doc__,
            epilog="\n".join(
                f"{choice}: {description}"
                for choice, description in (choices or {}).items()
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        parser.set_defaults(action=action)
        return parser

    parser = add_command("ingest", ingest)
    parser.add_argument(
        "--incoming", required=True, help="folder of daily Parquet files"
    )
    parser.add_argument(
        "--pattern", default="*", help="take only the files that match this glob"
    )
    parser.add_argument("--lake", required=True, help=_LAKE_HELP)

    parser = add_command("daily", score_days)
    parser.add_argument("--lake", required=True, help=_LAKE_HELP)
    parser.add_argument(
        "--bronze",
        help="table to read instead of the lake's bronze, such as a stream archive",
    )
    parser.add_argument(
        "--day", nargs="+", type=date.fromisoformat, help="days to run, or to run again"
    )
    _add_model_options(parser)

    parser = add_command("rescore", rescore)
    parser.add_argument("--lake", required=True, help=_LAKE_HELP)
    parser.add_argument(
        "--output", required=True, help="new folder for the changed verdicts"
    )
    _add_model_options(parser)

    parser = add_command("reconcile", reconcile)
    parser.add_argument("--lake", required=True, help=_LAKE_HELP)

    parser = add_command("train", train)
    parser.add_argument(
        "--history", required=True, help="Parquet table of labelled transactions"
    )
    parser.add_argument(
        "--runs",
        required=True,
        help="table that parameters and metrics are appended to",
    )
    parser.add_argument("--experiment", default=RunLog.experiment)
    parser.add_argument("--run-name", default="training")
    parser.add_argument("--trees", type=int, default=BoostingConfig.trees)
    parser.add_argument("--max-depth", type=int, default=BoostingConfig.max_depth)
    parser.add_argument(
        "--balance-classes", action="store_true", help="weigh fraud up to favour recall"
    )
    parser.add_argument(
        "--learn-missing",
        action="store_true",
        help="also fit on rows with missing features",
    )
    _add_model_options(parser)

    parser = add_command("promote", promote)
    parser.add_argument("--version", required=True, type=int)
    _add_model_options(parser)

    parser = add_command("decide", decide)
    parser.add_argument(
        "--requests",
        required=True,
        help="Parquet table with request_id and a JSON body",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for verdicts and rejects"
    )
    _add_model_options(parser)

    parser = add_command("publish", publish)
    parser.add_argument(
        "--transactions", required=True, help="Parquet table of transactions"
    )
    _add_topic_options(parser)

    parser = add_command("stream", stream, STREAM_JOBS)
    parser.add_argument("job", choices=STREAM_JOBS)
    parser.add_argument(
        "--checkpoint", required=True, help="folder for this job's progress"
    )
    parser.add_argument("--output", required=True, help="root of the job's tables")
    parser.add_argument(
        "--start",
        choices=("latest", "earliest"),
        default="latest",
        help="where a new job begins",
    )
    parser.add_argument(
        "--every", help="time between micro-batches, such as '10 seconds'"
    )
    _add_database_options(parser)
    _add_topic_options(parser)
    _add_model_options(parser)

    parser = add_command("recover", recover)
    parser.add_argument(
        "--output", required=True, help="root of the alert stream's tables"
    )
    _add_database_options(parser)
    _add_model_options(parser)

    parser = add_command("compact", compact_table)
    parser.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    parser.add_argument(
        "--day",
        nargs="+",
        type=date.fromisoformat,
        help="days to look at (default: all)",
    )
    _add_daily_table_options(parser)

    _add_daily_table_options(add_command("superseded", list_superseded))

    query_descriptions = {
        name: function.__doc__ for name, function in sorted(available_queries().items())
    }
    parser = add_command("query", query, query_descriptions)
    parser.add_argument(
        "name",
        choices=query_descriptions,
        metavar="NAME",
        help="one of the queries below",
    )
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are shown",
    )
    return root_parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    args.action(build_session(), args)
