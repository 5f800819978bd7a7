import random
from collections import Counter

import numpy as np
import pytest

from riskloom.llm.quality import (
    MEASURES,
    drop_low_quality,
    fit_beta_prior,
    evaluate_documents,
)
from riskloom.session import create_small_dataframe
from tests.llm.corpus import bag, edge_case_rows, generate_text, table, words_of


def reference_quality_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = list(zip(*(words[shift:] for shift in range(5))))
    counts = Counter(ngrams)
    num_repeated = len(
        {
            start + shift
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for shift in range(5)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices(["a ", "é#", "\n", "a\n", " ", "b "], k=i)))
        for i in range(90)
    ]
    repeated_ngram = "a b c d e " * 2
    rows += [
        (100 + extra, repeated_ngram + " ".join(map(str, range(extra))))
        for extra in (39, 40)
    ] + edge_case_rows()
    metrics_df = evaluate_documents(table(spark, rows)).select(
        "doc_id", *MEASURES, "base_failed"
    )
    assert bag(metrics_df) == bag(
        (row[0], *reference_quality_metrics(row[1])) for row in rows
    )


def test_fit_beta_prior_recovers_parameters_with_skewed_host_sizes(spark):
    rng = np.random.default_rng(0)
    page_counts = np.append(rng.integers(1, 200, 4000), 10**9)
    host_stats = zip(
        page_counts.tolist(),
        rng.binomial(page_counts, rng.beta(2, 8, len(page_counts))).tolist(),
        strict=True,
    )
    assert fit_beta_prior(
        create_small_dataframe(spark, host_stats, "pages long, failures long")
    ) == pytest.approx((2, 8), rel=0.1)


def test_host_filter_drops_large_low_quality_hosts_but_not_small_ones(spark):
    host_stats = {f"good{i}": (30, i % 5) for i in range(30)}
    host_stats |= {"spam": (60, 52), "tiny": (3, 2), None: (9, 8)}
    pages = [
        (host, page < failures)
        for host, (count, failures) in host_stats.items()
        for page in range(count)
    ]
    rows = [
        (i, "too short" if should_fail else generate_text(30, i), host)
        for i, (host, should_fail) in enumerate(pages)
    ]
    rows += [rows[40], (None, generate_text(30, 1), "good1"), (None, None, "good1")]
    expected = [row for row in rows if len(words_of(row[1])) == 30 and row[2] != "spam"]
    assert bag(drop_low_quality(table(spark, rows))) == bag(table(spark, expected))


def test_keeps_clean_host_when_all_other_hosts_fail(spark):
    rows = [(doc_id, "bad", f"host{doc_id % 9}") for doc_id in range(50)] + [
        (99, generate_text(30, 0), "clean")
    ]
    assert drop_low_quality(table(spark, rows)).select("doc_id").collect() == [(99,)]
