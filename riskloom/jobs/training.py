"""Model lifecycle jobs: training, evaluation, registration and promotion."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskloom.functions.measures import CONFUSION_COUNTS, weighted_metrics
from riskloom.functions.verdicts import ALERT_THRESHOLD
from riskloom.models.boosting import EXAMPLE_COLUMNS, BoostingConfig, fit_boosted_trees
from riskloom.models.trees import FraudModel
from riskloom.operators.cleaning import filter_labelled_rows
from riskloom.operators.comparison import quality_by_version
from riskloom.operators.evaluation import model_quality
from riskloom.operators.scoring import score
from riskloom.session import create_small_dataframe
from riskloom.sources.registry import PRODUCTION, ModelRegistry
from riskloom.sources.runs import Run, RunLog
from riskloom.workspace import materialize

log = logging.getLogger(__name__)


def build_evaluation_run(
    name: str,
    version: int | None,
    quality: Row,
    params: Mapping[str, object],
    extra_metrics: Sequence[str] = (),
) -> Run:
    """Build a run from a `model_quality` row, with the three dashboard metrics plus `extra_metrics`."""
    metrics = {
        "f2_score_custom": quality.f2,
        "auc_pr_custom": quality.average_precision,
        "recall_custom": quality.recall,
        **{column: quality[column] for column in extra_metrics},
    }
    confusion_matrix = [[quality.tn, quality.fp], [quality.fn, quality.tp]]
    return Run(
        name,
        version,
        {**params, "alert_threshold": ALERT_THRESHOLD},
        metrics,
        confusion_matrix,
    )


def evaluate_aliases(
    df: DataFrame, registry: ModelRegistry, runs: RunLog, aliases: Sequence[str] = ()
) -> None:
    """Evaluate each alias's model on the labelled rows and log one run per alias. Defaults to all aliases."""
    models = registry.load_aliases(*(aliases or registry.aliases()))
    metrics_df = quality_by_version(
        df, {model.version: model for model in models.values()}
    )
    metrics_by_version = {row.version: row for row in metrics_df.collect()}
    runs.record(
        build_evaluation_run(
            alias,
            model.version,
            metrics_by_version[model.version],
            {"alias": alias, "trees": len(model.trees)},
        )
        for alias, model in models.items()
    )


def train_and_promote(
    history: DataFrame,
    registry: ModelRegistry,
    runs: RunLog,
    config: BoostingConfig = BoostingConfig(),
    alias: str = PRODUCTION,
    eval_df: DataFrame | None = None,
    run_name: str = "training",
) -> FraudModel:
    """Train and register a model, log its metrics, and only then point the alias at it.

    There is no quality gate; see `promote_if_better`. Metrics are computed on `eval_df`, or on the
    training data if it is omitted. With an `alias` of the form `name@alias`, the version is registered
    under that name. Each call logs a new run in the experiment of `runs` and stores its ID on the version.
    """
    registry, alias = registry.locate(alias)
    fit = fit_boosted_trees(history, config)
    log.info(
        "left out %d of %d labelled rows as incomplete",
        fit.left_out_rows,
        fit.offered_rows,
    )
    weighted_columns = weighted_metrics()
    metrics = (
        model_quality(score(history if eval_df is None else eval_df, fit.model))
        .withColumns(weighted_columns)
        .first()
    )
    params = fit.params() | {"model_name": registry.name or ""}
    run = build_evaluation_run(
        run_name, None, metrics, params, [*weighted_columns, "log_loss", "roc_auc"]
    )
    model = registry.register(replace(fit.model, run_id=run.run_id))
    runs.record([replace(run, version=model.version)])
    registry.set_alias(alias, model.version)
    return model


def get_version_lineage(registry: ModelRegistry, runs: RunLog) -> DataFrame:
    """Join each named model's versions to their training runs across all experiments, numbered in run order."""
    versions = []
    for named_registry in map(registry.named, registry.names()):
        production_version = named_registry.aliases().get(PRODUCTION)
        versions += [
            (
                model.run_id,
                model.name,
                model.version,
                model.version == production_version,
            )
            for model in named_registry.load_all().values()
        ]
    schema = "run_id string, model_name string, version bigint, in_production boolean"
    metrics = ["f2_score_custom", "recall_custom", "auc_pr_custom"]
    max_depth = F.col("params.max_depth").cast("int").alias("max_depth")
    return (
        runs.read_all()
        .groupBy(
            "experiment",
            "run_name",
            "run_id",
            "logged_at",
            max_depth,
            "confusion_matrix",
        )
        .pivot("metric", metrics)
        .max("metric_value")
        .join(create_small_dataframe(runs.spark, versions, schema), "run_id")
        .selectExpr(
            "row_number() OVER (ORDER BY logged_at, run_id) AS run_number",
            *(
                "experiment",
                "run_name",
                "model_name",
                "max_depth",
                "run_id",
                "version",
                "in_production",
            ),
            "confusion_matrix[1][1] AS tp",
            "confusion_matrix[0][1] AS fp",
            "confusion_matrix[1][0] AS fn",
            "confusion_matrix[0][0] AS tn",
            *metrics,
        )
    )


@dataclass(frozen=True)
class PromotionResult:
    """The outcome of `promote_if_better`."""

    test_rows: int
    test_frauds: int
    incumbent_version: int
    candidate_version: int
    incumbent_f2: float
    candidate_f2: float
    promoted: bool
    production_version: int


def promote_if_better(
    history: DataFrame,
    recent: DataFrame,
    registry: ModelRegistry,
    runs: RunLog,
    config: BoostingConfig = BoostingConfig(),
    alias: str = PRODUCTION,
    test_days: int = 7,
) -> PromotionResult:
    """Retrain, and update the alias only if the candidate has a strictly higher F2 than the incumbent.

    Both are evaluated on the `test_days` days ending at the latest labelled date in `recent`. The candidate
    is trained on `history` and all rows before that window, and is registered even if it is not promoted.
    """
    registry, alias = registry.locate(alias)
    incumbent = registry.load(alias)
    recent = materialize(
        filter_labelled_rows(recent).select("batch_date", *EXAMPLE_COLUMNS), "recent"
    )
    last_day = recent.agg(F.max("batch_date")).first()[0]
    is_test = (
        F.col("batch_date") > last_day - timedelta(test_days)
        if last_day
        else F.lit(False)
    )

    train_df = history.select(*EXAMPLE_COLUMNS).union(
        recent.filter(~is_test).drop("batch_date")
    )
    fit = fit_boosted_trees(train_df, config)
    candidate = registry.register(replace(fit.model, run_id=uuid.uuid4().hex))
    metrics_df = quality_by_version(
        recent.filter(is_test),
        {model.version: model for model in (incumbent, candidate)},
    )
    metrics_by_version = {row.version: row for row in metrics_df.collect()}
    incumbent_metrics = metrics_by_version[incumbent.version]
    candidate_metrics = metrics_by_version[candidate.version]
    test_params = {"test_days": test_days, "last_test_day": last_day}
    runs.record(
        [
            build_evaluation_run(
                "incumbent", incumbent.version, incumbent_metrics, test_params
            ),
            replace(
                build_evaluation_run(
                    "candidate",
                    candidate.version,
                    candidate_metrics,
                    test_params | fit.params(),
                ),
                run_id=candidate.run_id,
            ),
        ]
    )
    if candidate_metrics.f2 > incumbent_metrics.f2:
        registry.set_alias(alias, candidate.version)
    return PromotionResult(
        test_rows=sum(candidate_metrics[column] for column in CONFUSION_COUNTS),
        test_frauds=candidate_metrics.tp + candidate_metrics.fn,
        incumbent_version=incumbent.version,
        candidate_version=candidate.version,
        incumbent_f2=incumbent_metrics.f2,
        candidate_f2=candidate_metrics.f2,
        promoted=candidate_metrics.f2 > incumbent_metrics.f2,
        production_version=registry.aliases()[alias],
    )
