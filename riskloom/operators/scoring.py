"""Model scoring for batch and streaming DataFrames.

Trees are translated into nested SQL conditionals, so scoring is a projection that Spark compiles.
It needs no shuffle, no join against the model and no Python UDFs.
"""

from collections.abc import Hashable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.values import sql_double
from riskloom.functions.verdicts import sigmoid
from riskloom.models.trees import FraudModel, Split, Tree
from riskloom.operators.columns import with_columns_no_pushdown

# Each tree adds one level of expression nesting. Sum in stages to avoid a stack overflow in the planner.
_TREES_PER_STAGE = 50


def _tree_sql(tree: Tree, prefix: str) -> str:
    if not isinstance(tree, Split):
        return sql_double(tree)
    feature_col = prefix + tree.feature
    threshold = sql_double(tree.threshold)
    left = _tree_sql(tree.left, prefix)
    right = _tree_sql(tree.right, prefix)
    # A comparison with null takes the else branch, so put the subtree for missing values there.
    if tree.missing_left:
        return f"if({feature_col} >= {threshold}, {right}, {left})"
    return f"if({feature_col} < {threshold}, {left}, {right})"


def _with_codegen_barrier(expr: str) -> str:
    """Wrap `expr` in a no-op that excludes its projection from whole-stage code generation.

    Whole-stage codegen would put all trees into one Java method, too large to JIT-compile. Without it,
    the projection is split into many short methods, and a 20-tree model runs ten times faster.
    """
    return f"transform(array({expr}), same -> same)[0]"


def _sum_of_trees(margin_col: str, trees: Sequence[Tree], prefix: str) -> Column:
    return F.expr(
        " + ".join(
            [
                _with_codegen_barrier(margin_col),
                *(_tree_sql(tree, prefix) for tree in trees),
            ]
        )
    )


def _add_trees(
    df: DataFrame, models: Mapping[str, FraudModel], prefixes: Mapping[str, str]
) -> DataFrame:
    """Add each model's leaf values to its margin column, skipping tree evaluation where the margin is null."""
    max_trees = max((len(model.trees) for model in models.values()), default=0)
    for start in range(0, max_trees, _TREES_PER_STAGE):
        stage = slice(start, start + _TREES_PER_STAGE)
        margins = {
            name: _sum_of_trees(name, models[name].trees[stage], prefixes[name])
            for name in models
        }
        df = with_columns_no_pushdown(df, margins)
    return df


def with_margins(
    df: DataFrame,
    models: Mapping[str, FraudModel],
    only_where: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a margin column for each model, named by its key in `models`.

    A model with a condition in `only_where` is evaluated only on matching rows; other rows get null.
    """
    steps = dict.fromkeys(model.feature_step for model in models.values())
    step_prefixes = {step: f"_input{i}_" for i, step in enumerate(steps)}
    inputs = {
        prefix + feature: expr
        for step, prefix in step_prefixes.items()
        for feature, expr in step.model_inputs().items()
    }
    base_margins = {
        name: F.lit(float(model.base_margin)) for name, model in models.items()
    }
    base_margins |= {
        name: F.when(condition, base_margins[name])
        for name, condition in (only_where or {}).items()
    }
    prefixes = {
        name: step_prefixes[model.feature_step] for name, model in models.items()
    }
    return _add_trees(df.withColumns(inputs | base_margins), models, prefixes).drop(
        *inputs
    )


def with_margins_of_inputs(
    features_df: DataFrame, models: Mapping[str, FraudModel]
) -> DataFrame:
    """Add margin columns like `with_margins`, using the ten precomputed features in `features_df`."""
    base_margins = {
        name: F.lit(float(model.base_margin)) for name, model in models.items()
    }
    return _add_trees(
        features_df.withColumns(base_margins), models, dict.fromkeys(models, "")
    )


def with_leaves(df: DataFrame, model: FraudModel) -> DataFrame:
    """Add a `leaves` array column with the row's leaf value for each tree."""
    inputs = {
        f"_input_{feature}": expr
        for feature, expr in model.feature_step.model_inputs().items()
    }
    elements_sql = ", ".join(
        [
            _with_codegen_barrier("0D"),
            *(_tree_sql(tree, "_input_") for tree in model.trees),
        ]
    )
    leaves = F.expr(f"slice(array({elements_sql}), 2, {len(model.trees)})")
    return with_columns_no_pushdown(df.withColumns(inputs), {"leaves": leaves}).drop(
        *inputs
    )


def score(df: DataFrame, model: FraudModel) -> DataFrame:
    """Add `margin` and `score` (the fraud probability) to every row, including rows with missing features."""
    return with_margins(df, {"margin": model}).withColumn("score", sigmoid("margin"))


def with_model_scores(df: DataFrame, models: Mapping[str, FraudModel]) -> DataFrame:
    """Add a score column for each model, named by its key in `models`."""
    return with_margins(df, models).withColumns(
        {name: sigmoid(name) for name in models}
    )


def score_with_each(
    df: DataFrame, models: Mapping[Hashable, FraudModel], key_col: str
) -> DataFrame:
    """Score in one pass, returning a row per input row and model with `key_col`, `margin` and `score`."""
    margin_cols = {key: f"_margin{i}" for i, key in enumerate(models)}
    margins_df = with_margins(
        df, {margin_cols[key]: model for key, model in models.items()}
    )
    structs = [
        F.struct(F.lit(key).alias(key_col), F.col(margin_cols[key]).alias("margin"))
        for key in models
    ]
    unpivoted_df = margins_df.select("*", F.inline(F.array(*structs))).drop(
        *margin_cols.values()
    )
    return unpivoted_df.withColumn("score", sigmoid("margin"))


def score_with_selected_model(
    df: DataFrame, models: Mapping[Hashable, FraudModel], key_col: str
) -> DataFrame:
    """Add `score` using the model selected by each row's `key_col`, or null if no model matches."""
    margin_cols = {key: f"_margin{i}" for i, key in enumerate(models)}
    margins_df = with_margins(
        df,
        {margin_cols[key]: model for key, model in models.items()},
        only_where={margin_cols[key]: F.col(key_col) == key for key in models},
    )
    selected_margin = F.coalesce(*margin_cols.values(), F.lit(None).cast("double"))
    return margins_df.withColumn("score", sigmoid(selected_margin)).drop(
        *margin_cols.values()
    )


def score_as_of(
    df: DataFrame, timeline: Sequence[tuple[datetime, FraudModel]], as_of: Column
) -> DataFrame:
    """Add the model `version` active at each row's `as_of` timestamp, and that version's `score`.

    `timeline` lists (effective time, model) pairs, oldest first. Both columns are null before the first entry.
    """
    branches = [
        f"WHEN _at >= TIMESTAMP_NTZ '{effective_from.isoformat()}' THEN {model.version}"
        for effective_from, model in reversed(timeline)
    ]
    version = F.expr(f"CASE {' '.join(branches)} END") if branches else F.lit(None)
    versioned_df = (
        df.withColumn("_at", as_of)
        .withColumn("version", version.cast("bigint"))
        .drop("_at")
    )
    return score_with_selected_model(
        versioned_df, {model.version: model for _, model in timeline}, "version"
    )
