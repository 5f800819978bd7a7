"""Features that check a transaction's balances for consistency."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.values import sql_double
from riskloom.schema import RAW_FEATURES

# Add before subtracting and do not round, because models split on the floating-point residuals.
_ORIGIN_ERROR = "nanvl((double(newbalanceOrig) + amount) - oldbalanceOrg, NULL)"
_DESTINATION_ERROR = "nanvl((double(oldbalanceDest) + amount) - newbalanceDest, NULL)"


def _flag(condition: str) -> Column:
    return F.expr(f"tinyint(if({condition}, 1, 0))")


def origin_balance_error() -> Column:
    """Return the amount sent but not debited from the sender's balance, or null if unknown."""
    return F.expr(_ORIGIN_ERROR)


def destination_balance_error() -> Column:
    """Return the amount sent but not credited to the receiver's balance, or null if unknown."""
    return F.expr(_DESTINATION_ERROR)


@dataclass(frozen=True)
class FeatureStep:
    """Configuration for the derived features. Each model version stores the one it was trained with."""

    empty_balance: float = 0.01
    suspicious_error: float = 10_000.0

    def account_empty_flag(self) -> Column:
        """Return 1 if the sender's new balance is at most `empty_balance`, else 0 (including when missing)."""
        return _flag(f"newbalanceOrig <= {sql_double(self.empty_balance)}")

    def suspicious_destination_flag(self) -> Column:
        """Return 1 if the destination balance error exceeds `suspicious_error`, else 0 (including when missing)."""
        return _flag(f"{_DESTINATION_ERROR} > {sql_double(self.suspicious_error)}")

    def derived(self) -> dict[str, Column]:
        """Return the four derived features, keyed by column name."""
        return {
            "errorBalanceOrig": origin_balance_error(),
            "errorBalanceDest": destination_balance_error(),
            "is_account_empty": self.account_empty_flag(),
            "is_error_destiny_suspicious": self.suspicious_destination_flag(),
        }

    def model_inputs(self) -> dict[str, Column]:
        """Return all ten features as doubles in model input order, with null for missing values."""
        raw_features = {
            name: F.expr(f"nanvl(double({name}), NULL)") for name in RAW_FEATURES
        }
        return raw_features | {
            name: feature.cast("double") for name, feature in self.derived().items()
        }
