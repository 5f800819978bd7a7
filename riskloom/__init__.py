"""Fraud scoring for bank transactions on Spark: daily batches, streams, verdicts and training."""

__version__ = "0.1.0"
