"""Feature engineering: convert transactions into model inputs."""

from pyspark.ml import Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.balances import FeatureStep
from riskloom.functions.values import all_finite
from riskloom.operators.cleaning import filter_labelled_rows
from riskloom.schema import DERIVED_FEATURES, FEATURES

# Columns that must never be used as model inputs.
NON_FEATURES = ("nameOrig", "nameDest", "isFlaggedFraud", "type")


class BalanceFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage for a `FeatureStep`: appends the four derived features to a batch or streaming DataFrame."""

    emptyBalance = Param(
        Params._dummy(),
        "emptyBalance",
        "highest balance that counts as empty",
        TypeConverters.toFloat,
    )
    suspiciousError = Param(
        Params._dummy(),
        "suspiciousError",
        "receiver-side error that is suspicious",
        TypeConverters.toFloat,
    )

    def __init__(self, step: FeatureStep = FeatureStep()):
        super().__init__()
        self._set(
            emptyBalance=step.empty_balance, suspiciousError=step.suspicious_error
        )

    def feature_step(self) -> FeatureStep:
        return FeatureStep(
            self.getOrDefault(self.emptyBalance),
            self.getOrDefault(self.suspiciousError),
        )

    def output_names(self, input_names: list[str]) -> list[str]:
        """Return the column names that `transform` produces for the given input columns."""
        return list(dict.fromkeys([*input_names, *DERIVED_FEATURES]))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(self.feature_step().derived())


def feature_assembler() -> VectorAssembler:
    """Create the stage that assembles the ten features into the `features` vector. Nulls become NaN."""
    return VectorAssembler(
        inputCols=list(FEATURES), outputCol="features", handleInvalid="keep"
    )


def drop_non_features(df: DataFrame) -> DataFrame:
    """Drop the account, transaction type and upstream flag columns, if present."""
    return df.drop(*NON_FEATURES)


def with_model_inputs(df: DataFrame, step: FeatureStep = FeatureStep()) -> DataFrame:
    """Add or replace the ten feature columns as doubles, with null for missing values."""
    return df.withColumns(step.model_inputs())


def unpivot_features(df: DataFrame, step: FeatureStep = FeatureStep()) -> DataFrame:
    """Unpivot the model inputs to one (`feature`, `value`) row per transaction and feature."""
    return with_model_inputs(df, step).unpivot([], list(FEATURES), "feature", "value")


def training_frame(history_df: DataFrame) -> DataFrame:
    """Return the labelled rows with non-feature columns dropped and the target renamed to `label`."""
    return drop_non_features(filter_labelled_rows(history_df)).withColumnRenamed(
        "isFraud", "label"
    )


def training_matrix(history_df: DataFrame) -> DataFrame:
    """Return each labelled row's `label`, its ten `features` in model order, and whether all are finite."""
    return with_model_inputs(training_frame(history_df)).select(
        "row_id",
        "label",
        F.array(*FEATURES).alias("features"),
        all_finite(FEATURES).alias("is_complete"),
    )
