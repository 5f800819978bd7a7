"""Rule-based document quality checks, and host-level filtering by failure rate.

The raw failure rate is unreliable for hosts with few pages. Each rate is therefore shrunk towards a
beta prior fitted across all hosts, and a host is rejected only if the evidence outweighs the prior.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    Words,
    to_byte_buffer,
    rank_rows,
    split_words,
    slice_text_batches,
)
from riskloom.llm.tables import (
    document_key,
    materialize,
    text_or_empty,
    exclude_documents,
)
from riskloom.llm.tasks import Batches, map_batches
from riskloom.operators.skew import salted_join

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# Bounds on the prior strength, in pseudo-counts of pages. Reached when host rates are all 0 or 1, or all similar.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. Percentages are relative to a document's word count."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_mean_word_length: int = 15
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        """Flag documents that are rejected regardless of host: too few words, or too many repeated words."""
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def any_failed(self) -> Column:
        """Flag documents that fail any rule, including soft rules that only count towards the host failure rate."""
        n_words = F.col("n_words")
        too_many_symbols = 100 * F.col("n_symbols") > self.max_symbol_percent * n_words
        return (
            self.base_failed()
            | too_many_symbols
            | (F.col("word_chars") > self.max_mean_word_length * n_words)
        )


def _count_between(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _count_repeated_words(words: Words) -> np.ndarray:
    ids = words.values.dictionary_encode().indices.to_numpy()
    doc_indices = words.owners
    starts = words.windows(REPEAT_WINDOW)
    _, groups = rank_rows(
        [doc_indices[starts], *(ids[starts + shift] for shift in range(REPEAT_WINDOW))]
    )
    repeat_starts = starts[np.bincount(groups)[groups] > 1]
    is_repeated = np.zeros(len(ids), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + shift] = True
    return _count_between(is_repeated, words.offsets)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = split_words(texts, lambda data: data != ord("\n"))
    has_word = pc.match_substring_regex(lines.values, r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False
    )
    ids = lines.values.dictionary_encode().indices.to_numpy()[has_word]
    doc_indices = lines.owners[has_word]
    distinct, _ = rank_rows([doc_indices, ids])
    return np.bincount(np.delete(doc_indices, distinct), minlength=len(texts))


def _measure_batches(batches: Batches) -> Iterator[list]:
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"])
        data, word_offsets = to_byte_buffer(words.values)
        offsets = word_offsets[words.offsets]
        n_chars = np.diff(offsets) - _count_between(data & 0xC0 == 0x80, offsets)
        n_symbols = _count_between(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS]), offsets
        )
        metrics = [
            words.counts,
            n_chars,
            n_symbols,
            _count_duplicate_lines(batch["text"]),
            _count_repeated_words(words),
        ]
        yield [batch["doc_id"], batch["doc_key"], batch["host"], *metrics]


def measure_documents(docs: DataFrame, host_col: str = "source") -> DataFrame:
    """Return `doc_id`, `doc_key`, `host` and the quality metrics for each row.

    `word_chars` counts code points in words, `n_symbols` counts characters in `SYMBOLS`, and `n_dup_lines`
    counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts words covered by a 5-gram
    that occurs more than once in the text. All metrics are 0 for null or empty text.
    """
    input_df = docs.select(
        "doc_id",
        document_key().alias("doc_key"),
        F.col(host_col).alias("host"),
        text_or_empty(),
    )
    metrics_schema = ", ".join(f"{name} long" for name in MEASURES)
    return map_batches(
        input_df,
        _measure_batches,
        f"doc_id long, doc_key long, host string, {metrics_schema}",
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior on failure rates by the method of moments, from each host's `failures` and `pages`.

    Hosts are weighted equally so that a very large one cannot dominate the prior. The sampling
    variance of small hosts is subtracted from the observed variance.
    """
    rate = F.col("failures") / F.col("pages")
    mean, variance, mean_inv_pages = host_stats.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("pages"))
    ).first()
    if mean is None:
        return 1.0, 1.0
    strength = _STRONGEST_PRIOR
    if variance and mean_inv_pages < 1:
        correlation = (variance / (mean * (1 - mean)) - mean_inv_pages) / (
            1 - mean_inv_pages
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
    return mean * strength, (1 - mean) * strength


def evaluate_hosts(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `pages`, `failures`, the smoothed `host_failure_rate` and `host_rejected` for each host.

    The raw rate must also exceed the threshold, so the prior can prevent a rejection but never cause one.
    """
    counts = [
        F.count("*").alias("pages"),
        F.count_if(rules.any_failed()).alias("failures"),
    ]
    host_stats = materialize(
        metrics_df.filter(F.col("host").isNotNull()).groupBy("host").agg(*counts),
        "hosts",
    )
    alpha, beta = fit_beta_prior(host_stats)
    smoothed_rate = (F.col("failures") + alpha) / (F.col("pages") + alpha + beta)
    is_rejected = (
        F.least(smoothed_rate, F.col("failures") / F.col("pages"))
        > rules.max_host_failure_rate
    )
    return host_stats.withColumns(
        {"host_failure_rate": F.round(smoothed_rate, 9), "host_rejected": is_rejected}
    )


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return each row's metrics, `base_failed`, host result, and `kept` (true if both document and host pass).

    Documents without a host are evaluated on the base rules only. Null and empty texts fail the minimum word
    count, and duplicate rows each count towards the host failure rate. Texts are read once and never shuffled.
    """
    metrics_df = materialize(measure_documents(docs, host_col), "measures").withColumn(
        "base_failed", rules.base_failed()
    )
    host_results = evaluate_hosts(metrics_df, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    return (
        salted_join(metrics_df, host_results, ["host"], "left")
        .fillna({"host_rejected": False})
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_documents`, unchanged."""
    return exclude_documents(
        docs, evaluate_documents(docs, rules, host_col).filter(~F.col("kept"))
    )
