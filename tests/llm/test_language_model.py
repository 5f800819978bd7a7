import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import exchange
from riskloom.llm.language_model import (
    DISCOUNT,
    NgramModel,
    score_documents,
    train_model,
)
from riskloom.llm.ngrams import pack, unpack
from riskloom.llm.tasks import locate
from riskloom.llm.trie import LOG_STEP, EliasFano, Trie, write_trie
from tests.llm.corpus import lower_ascii, edge_case_rows, generate_text, table, words_of

integer_lists = st.lists(
    st.integers(0, 40) | st.integers(0, 2**20) | st.integers(0, 2**63 - 1), max_size=40
)


def get_ngrams(text, length):
    tokens = [""] * (length - 1) + words_of(lower_ascii(text)) + [""]
    return list(zip(*(tokens[shift:] for shift in range(length))))


def reference_scores(train_rows, rows, order):
    def quantize(probability):
        return 10 ** (-LOG_STEP * round(-math.log10(probability) / LOG_STEP))

    counts = Counter(
        ngram
        for length in range(1, order + 1)
        for row in train_rows
        for ngram in get_ngrams(row[1], length)
    )
    context_counts = Counter()
    successor_counts = Counter()
    for ngram, count in counts.items():
        context_counts[ngram[:-1]] += count
        successor_counts[ngram[:-1]] += 1
    for doc_id, text, *_ in rows:
        in_vocab_count = base_score = score = 0
        for ngram in get_ngrams(text, order):
            in_vocab_count += ngram[-1:] in counts
            probability = (counts[ngram[-1:]] + 1) / (
                context_counts[()] + successor_counts[()] + 1
            )
            base_score += math.log10(probability)
            for suffix in (ngram[-length:] for length in range(2, order + 1)):
                if total := context_counts[suffix[:-1]]:
                    discounted = (
                        quantize((counts[suffix] - DISCOUNT) / total)
                        if suffix in counts
                        else 0
                    )
                    probability = (
                        discounted
                        + quantize(DISCOUNT * successor_counts[suffix[:-1]] / total)
                        * probability
                    )
            score += math.log10(probability)
        yield doc_id, len(get_ngrams(text, 1)), in_vocab_count, base_score, score


def assert_same_scores(scores_df, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=lambda row: str(row[:2]))
        for rows in (scores_df.collect(), expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-9) for row in expected
    ]


@given(integer_lists, integer_lists)
@settings(deadline=None)
def test_elias_fano_lookups_match_numpy(values, probes):
    values, probes = np.array(sorted(values), np.int64), np.array(
        probes + values, np.int64
    )
    sequence = EliasFano(EliasFano.encode(values))
    assert sequence.at(np.arange(len(values))).tolist() == values.tolist()
    assert (
        sequence.successor(probes).tolist() == np.searchsorted(values, probes).tolist()
    )
    assert (sequence.find(probes) >= 0).tolist() == np.isin(probes, values).tolist()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(0, 100_000 * 2**10, 100_000))
    assert 8 * len(EliasFano.encode(values)) / len(values) < 10 + 2.01


@given(st.lists(integer_lists, max_size=4))
@settings(deadline=None)
def test_pack_unpack_round_trip(arrays):
    assert [
        array.tolist()
        for array in unpack(pack([np.array(array, np.int64) for array in arrays]))
    ] == arrays


def test_memory_mapped_trie_contains_exactly_the_written_ngrams(tmp_path):
    all_ngrams = [(a, b, c) for a in range(6) for b in range(6) for c in range(6)]
    stored_ngrams = [
        ngram for ngram in all_ngrams if ngram[0] != 2 and hash(ngram) % 5 == 0
    ]
    with pa.OSFile(str(tmp_path / "trie"), "wb") as file:
        write_trie(file, np.arange(6) * 1000, list(np.array(stored_ngrams).T), b"", b"")
    filesystem, path = locate(str(tmp_path / "trie"))
    with filesystem.open_input_file(path) as file:
        allocated_before = pa.total_allocated_bytes()
        trie = Trie(file)
        assert pa.total_allocated_bytes() <= allocated_before
        leaves = trie.walk(list(np.array(all_ngrams).T))[-1]
    assert leaves.tolist() == [
        stored_ngrams.index(ngram) if ngram in stored_ngrams else -1
        for ngram in all_ngrams
    ]


@pytest.mark.parametrize(
    ("order", "shard_tokens", "fan_out"),
    [(1, 10**6, 256), (3, 1500, 2), (4, 4000, 256)],
)
def test_scores_match_reference_across_sharding_configs(
    spark, tmp_path, monkeypatch, order, shard_tokens, fan_out
):
    monkeypatch.setattr(exchange, "FAN_OUT", fan_out)
    rows = (
        [(doc_id, generate_text(150, doc_id, 300)) for doc_id in range(40)]
        + [(50, "so it goes " * 900)]
        + edge_case_rows(2000)
    )
    train_rows = [row for i, row in enumerate(rows) if i % 7 != 2]
    train_model(
        table(spark, train_rows),
        str(tmp_path),
        order,
        shard_tokens=shard_tokens,
        block_bytes=8000,
    )
    scores_df = score_documents(
        table(spark, rows), NgramModel.load(str(tmp_path)), block_bytes=5000
    )
    assert_same_scores(scores_df, reference_scores(train_rows, rows, order))


def test_frequent_context_does_not_skew_shard_sizes(spark, tmp_path):
    rows = [
        (
            doc_id,
            " ".join(f"the w{doc_id}x{word_id} w{word_id}" for word_id in range(400)),
        )
        for doc_id in range(50)
    ]
    model = train_model(table(spark, rows), str(tmp_path), 2, shard_tokens=10_000)
    shard_sizes = [
        Path(model.trie_path(2, shard)).stat().st_size for shard in range(model.shards)
    ]
    assert len(shard_sizes) == 7 and max(shard_sizes) < 1.3 * min(shard_sizes)


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text_below(
    spark, tmp_path
):
    rng = np.random.default_rng(1)

    def generate_random_walk():
        return [f"w{word_id}" for word_id in np.cumsum(rng.integers(1, 4, 300)) % 100]

    model = train_model(
        table(spark, [(i, " ".join(generate_random_walk())) for i in range(30)]),
        str(tmp_path),
    )
    test_df = table(
        spark,
        [
            (1, " ".join(generate_random_walk())),
            (2, " ".join(rng.permutation(generate_random_walk()))),
        ],
    )
    held_out, shuffled = score_documents(test_df, model).orderBy("doc_id").collect()
    assert held_out.score > held_out.base_score / 2
    assert shuffled.score < shuffled.base_score


def test_empty_model_matches_reference_and_cannot_be_overwritten(spark, tmp_path):
    rows = [(1, "a b"), (2, None)]
    model = train_model(table(spark, []), str(tmp_path))
    assert_same_scores(
        score_documents(table(spark, rows), model),
        reference_scores([], rows, model.order),
    )
    with pytest.raises(FileExistsError):
        train_model(table(spark, rows), str(tmp_path))
