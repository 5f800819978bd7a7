"""Training experiments evaluated on held-out data. These jobs never update a model alias."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.days import week_start
from riskloom.functions.verdicts import sigmoid
from riskloom.jobs.training import build_evaluation_run
from riskloom.models.boosting import (
    EXAMPLE_COLUMNS,
    BoostingConfig,
    fit_boosted_trees,
    fit_examples,
    fit_variants,
    prepare_examples,
)
from riskloom.models.trees import FraudModel
from riskloom.operators.cleaning import filter_labelled_rows
from riskloom.operators.evaluation import model_quality
from riskloom.operators.scoring import score, score_with_selected_model, with_margins
from riskloom.schema import RAW_FEATURES
from riskloom.session import create_small_dataframe
from riskloom.sources.registry import ModelRegistry
from riskloom.sources.runs import RunLog
from riskloom.workspace import materialize

log = logging.getLogger(__name__)

_TUNING_SCHEMA = (
    "max_depth int, trees int, fold int, labelled_rows bigint, test_rows bigint, "
    "average_precision double, is_best boolean"
)


class _Trial(NamedTuple):
    max_depth: int
    trees: int
    fold: int


def score_holdout(
    history: DataFrame,
    holdout: DataFrame,
    runs: RunLog,
    config: BoostingConfig = BoostingConfig(),
) -> DataFrame:
    """Train on `history` only, log holdout metrics and return the holdout's `row_id`, label and `score`."""
    fit = fit_boosted_trees(history, config)
    scored = materialize(
        score(holdout, fit.model).select("row_id", "isFraud", "score"), "holdout"
    )
    runs.record(
        [
            build_evaluation_run(
                "holdout", None, model_quality(scored).first(), fit.params()
            )
        ]
    )
    return scored


def tune_by_cross_validation(
    history: DataFrame,
    registry: ModelRegistry,
    depths: Sequence[int] = (2, 3, 4),
    tree_counts: Sequence[int] = (5, 10),
    fold_count: int = 3,
    config: BoostingConfig = BoostingConfig(),
) -> DataFrame:
    """Grid-search depth and tree count by mean average precision, and register the best model.

    Returns one row per parameter combination and fold. Ties go to the lowest depth, then the fewest trees.
    Folds are assigned by a hash of the features, so duplicate rows never leak across the train/test split.
    """
    folds = range(1, fold_count + 1)
    grid = list(product(sorted(depths), sorted(tree_counts)))
    fold_id = (
        F.pmod(F.xxhash64(F.lit(config.seed), *RAW_FEATURES), F.lit(fold_count)).cast(
            "int"
        )
        + 1
    )
    labelled = filter_labelled_rows(history).withColumn("fold", fold_id)
    examples = prepare_examples(labelled, "fold")

    train_filters = {fold: F.col("fold") != fold for fold in folds}
    # Boosting only appends trees, so the smaller models are prefixes of the largest one per depth and fold.
    variants = {
        (depth, fold): (
            train_filters[fold],
            replace(config, max_depth=depth, trees=max(tree_counts)),
        )
        for depth, fold in product(depths, folds)
    }
    fits = fit_variants(examples, variants)
    models = {
        _Trial(depth, trees, fold): fits[depth, fold].model.first_trees(trees)
        for (depth, trees), fold in product(grid, folds)
    }

    avg_precision = dict.fromkeys(models, 0.0)
    fold_sizes = dict.fromkeys(folds, 0)
    for metrics in model_quality(
        _score_out_of_fold(labelled, models), _Trial._fields
    ).collect():
        avg_precision[_Trial(metrics.max_depth, metrics.trees, metrics.fold)] = (
            metrics.average_precision
        )
        fold_sizes[metrics.fold] = metrics.tp + metrics.fp + metrics.fn + metrics.tn

    best_params = max(
        grid,
        key=lambda params: fmean(
            avg_precision[_Trial(*params, fold)] for fold in folds
        ),
    )
    best_depth, best_trees = best_params
    best_model = registry.register(
        fit_examples(
            examples, replace(config, max_depth=best_depth, trees=best_trees)
        ).model
    )
    log.info(
        "registered depth %d with %d trees as version %d",
        best_depth,
        best_trees,
        best_model.version,
    )

    total_rows = sum(fold_sizes.values())
    report = [
        (
            *trial,
            total_rows,
            fold_sizes[trial.fold],
            avg_precision[trial],
            (trial.max_depth, trial.trees) == best_params,
        )
        for trial in models
    ]
    return create_small_dataframe(history.sparkSession, report, _TUNING_SCHEMA)


def _score_out_of_fold(df: DataFrame, models: Mapping[_Trial, FraudModel]) -> DataFrame:
    """Score each row for every parameter combination in one pass, using the model that held out its fold."""
    margin_columns = {trial: f"_margin{index}" for index, trial in enumerate(models)}
    margins = with_margins(
        df,
        {margin_columns[trial]: model for trial, model in models.items()},
        only_where={
            margin_columns[trial]: F.col("fold") == trial.fold for trial in models
        },
    )
    stack_args = ", ".join(
        f"{trial.max_depth}, {trial.trees}, {column}"
        for trial, column in margin_columns.items()
    )
    stacked = margins.selectExpr(
        "isFraud",
        "fold",
        f"stack({len(margin_columns)}, {stack_args}) AS (max_depth, trees, margin)",
    )
    return stacked.filter(F.isnotnull("margin")).withColumn("score", sigmoid("margin"))


def backtest_weekly(
    history: DataFrame, recent: DataFrame, config: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Score each week of `recent` with a model trained on `history` and all preceding weeks.

    Returns `row_id`, `week_start`, `available_rows` (for training that week's model) and `probability`.
    """
    recent_rows = materialize(
        recent.select(
            "row_id", week_start("batch_date").alias("week_start"), *EXAMPLE_COLUMNS
        ),
        "weeks",
    )
    weeks = sorted(
        row.week_start for row in recent_rows.select("week_start").distinct().collect()
    )
    all_rows = recent_rows.unionByName(
        history.select(*EXAMPLE_COLUMNS), allowMissingColumns=True
    )
    is_history = F.isnull("week_start")
    variants = {
        week: (is_history | (F.col("week_start") < week), config) for week in weeks
    }
    fits = fit_variants(prepare_examples(all_rows, "week_start"), variants)

    row_count_cases = [
        F.when(F.col("week_start") == week, fit.offered_rows)
        for week, fit in fits.items()
    ]
    return score_with_selected_model(
        recent_rows, {week: fit.model for week, fit in fits.items()}, "week_start"
    ).select(
        "row_id",
        "week_start",
        F.coalesce(*row_count_cases, F.lit(0)).cast("bigint").alias("available_rows"),
        F.col("score").alias("probability"),
    )
