"""Row-by-row reference implementations of features, scores and metrics in plain Python."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping

from riskloom.models.trees import FraudModel, Split
from riskloom.schema import RAW_FEATURES


def compute_features(row: Mapping) -> dict[str, float]:
    """Compute the ten model features, using NaN for missing values."""
    features = {
        name: math.nan if row[name] is None else float(row[name])
        for name in RAW_FEATURES
    }
    features["errorBalanceOrig"] = (
        features["newbalanceOrig"] + features["amount"]
    ) - features["oldbalanceOrg"]
    features["errorBalanceDest"] = (
        features["oldbalanceDest"] + features["amount"]
    ) - features["newbalanceDest"]
    features["is_account_empty"] = float(features["newbalanceOrig"] <= 0.01)
    features["is_error_destiny_suspicious"] = float(
        features["errorBalanceDest"] > 10_000
    )
    return features


def margin(model: FraudModel, features: Mapping[str, float]) -> float:
    total = model.base_margin
    for node in model.trees:
        while isinstance(node, Split):
            value = features[node.feature]
            goes_left = (
                node.missing_left if math.isnan(value) else value < node.threshold
            )
            node = node.left if goes_left else node.right
        total += node
    return total


def sigmoid(value: float) -> float:
    return 1 / (1 + math.exp(-value))


def average_precision(labels_and_scores: Iterable[tuple[int | None, float]]) -> float:
    pairs = [(label, score) for label, score in labels_and_scores if label in (0, 1)]
    row_counts = Counter(score for _, score in pairs)
    fraud_counts = Counter(score for label, score in pairs if label)
    predicted_positives = true_positives = precision_sum = 0
    for score in sorted(row_counts, reverse=True):
        predicted_positives = predicted_positives + row_counts[score]
        true_positives = true_positives + fraud_counts[score]
        precision_sum += fraud_counts[score] * true_positives / predicted_positives
    return precision_sum / max(true_positives, 1)
