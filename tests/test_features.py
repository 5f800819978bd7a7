import pytest
from pyspark.ml import PipelineModel

from riskloom.functions.balances import FeatureStep
from riskloom.operators.features import BalanceFeatures, training_matrix
from riskloom.schema import DERIVED_FEATURES
from tests.made_up import INF, NAN, with_file_metadata, make_df, transaction


def table(spark, rows):
    return make_df(spark, "training_transactions", with_file_metadata(rows))


def derived(spark, feature_name, rows):
    return [
        row[feature_name]
        for row in BalanceFeatures()
        .transform(table(spark, rows))
        .sort("row_id")
        .collect()
    ]


def test_account_is_flagged_empty_at_or_below_one_cent(spark):
    rows = [
        transaction(newbalanceOrig=balance)
        for balance in (-5.0, 0.0, 0.01, 0.011, None, NAN)
    ]
    assert derived(spark, "is_account_empty", rows) == [1, 1, 1, 0, 0, 0]


def test_only_positive_errors_above_threshold_are_flagged_suspicious(spark):
    amounts = (10_000.01, INF, 10_000.0, -20_000.0, None, NAN)
    rows = [transaction(amount=amount, newbalanceDest=0.0) for amount in amounts]
    assert derived(spark, "is_error_destiny_suspicious", rows) == [1, 1, 0, 0, 0, 0]


def test_balance_errors_are_unrounded_and_null_when_undefined(spark):
    rows = [
        transaction(newbalanceOrig=0.1, amount=0.2, oldbalanceOrg=0.3),
        transaction(amount=INF, oldbalanceOrg=INF),
    ]
    assert derived(spark, "errorBalanceOrig", rows) == [(0.1 + 0.2) - 0.3, None]


@pytest.mark.parametrize("streaming", [False, True])
def test_transformer_preserves_input_columns_and_reports_output_names(odd, streaming):
    df = odd.stream("daily_transactions") if streaming else odd.daily()
    stage = BalanceFeatures()
    assert (
        stage.transform(df).columns
        == stage.output_names(df.columns)
        == [*df.columns, *DERIVED_FEATURES]
    )


def test_transformer_round_trips_through_saved_pipeline(spark, tmp_path):
    step = FeatureStep(empty_balance=5.0, suspicious_error=1.0)
    PipelineModel([BalanceFeatures(step)]).save(str(tmp_path / "pipeline"))
    assert (
        PipelineModel.load(str(tmp_path / "pipeline")).stages[0].feature_step() == step
    )


def test_training_matrix_ignores_column_order_and_missing_non_feature_columns(spark):
    df = table(
        spark,
        [transaction(), transaction(isFraud=2), transaction(amount=NAN, isFraud=1)],
    )
    reordered_df = df.select(
        *reversed(df.drop("type", "nameOrig", "isFlaggedFraud").columns)
    )
    assert sorted(training_matrix(reordered_df).collect()) == [
        (1, 0, [1, 100, 500, 400, 0, 100, 0, 0, 0, 0], True),
        (3, 1, [1, None, 500, 400, 0, 100, None, None, 0, 0], False),
    ]
