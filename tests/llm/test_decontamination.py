import re
from collections import Counter

import numpy as np
import pytest

from riskloom.llm.decontamination import (
    HammingIndex,
    MatchConfig,
    drop_contaminated,
    find_benchmark_passages,
    flag_contaminated,
)
from riskloom.session import create_small_dataframe
from tests.llm.corpus import bag, edge_case_rows, generate_text, table

BENCHMARK_ITEMS = [(i, generate_text(14 + 9 * i, 700 + i, 10**6)) for i in range(12)]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_small_dataframe(spark, items, "item_id long, text string")


def replace_words(text, *positions):
    return " ".join(
        "other" if position in positions else word
        for position, word in enumerate(text.split())
    )


def reference_contamination(rows, items):
    def tokenize(text):
        return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").lower().encode())

    def compute_shingle_weights(words, shingle_size):
        shingles = Counter(zip(*(words[offset:] for offset in range(shingle_size))))
        return Counter(
            {
                shingle: count * len(b"".join(shingle))
                for shingle, count in shingles.items()
            }
        )

    for item_id, item_words in (
        (item_id, tokenize(text)) for item_id, text in set(items)
    ):
        shingle_size = min(len(item_words), 5)
        item_weights = compute_shingle_weights(item_words, shingle_size)
        for doc_id, doc_words in (
            (row[0], tokenize(row[1])) for row in rows if item_words
        ):
            starts = range(max(len(doc_words) - len(item_words), 0) + 1)
            windows = (
                compute_shingle_weights(
                    doc_words[start : start + len(item_words)], shingle_size
                )
                for start in starts
            )
            max_similarity = max(
                (
                    (window & item_weights).total() / (window | item_weights).total()
                    for window in windows
                ),
                default=0,
            )
            if max_similarity >= 0.8:
                yield doc_id, item_id, max_similarity


@pytest.mark.parametrize("radius", [0, 3, 8, 17])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: radius + row % 2])
        for row in range(300)
    ]
    queries = fingerprints ^ np.array(flip_masks, np.uint64)
    distances = np.bitwise_count(queries[:, None] ^ fingerprints)
    expected = sorted(
        (int(distances[query, row]), query, row)
        for query, row in np.argwhere(distances <= radius)
    )
    assert len(expected) >= 150
    assert HammingIndex(fingerprints, radius).search(queries) == expected


@pytest.mark.parametrize("block_bytes", [2**20, 2500])
def test_find_benchmark_passages_matches_brute_force(spark, block_bytes):
    items = [
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[0],
        (20, "Quux frob nitz"),
        (21, None),
        (22, " ... "),
        (None, generate_text(20, 3, 10**6)),
    ]
    rows = [
        (
            item_id,
            f"{generate_text(9, item_id)} {text} {generate_text(9, 50 + item_id)}",
        )
        for item_id, text in BENCHMARK_ITEMS
    ]
    rows += [
        (100 + item_id, f"{generate_text(5, item_id)} {replace_words(text, 0)}")
        for item_id, text in BENCHMARK_ITEMS
    ]
    rows += [
        (200 + item_id, f"{replace_words(text, 7)} {generate_text(5, item_id)}")
        for item_id, text in BENCHMARK_ITEMS
    ]
    rows += [
        (300 + item_id, replace_words(text, *range(3, 200, 6)))
        for item_id, text in BENCHMARK_ITEMS
    ]
    rows += [
        (400, "so: QUUX, frob (nitz)."),
        (401, "quux frob"),
        (402, "nitz"),
        (403, items[-1][1]),
    ]
    rows += [
        (404, BENCHMARK_ITEMS[2][1].replace(" ", ",\n").replace("ta", "TA")),
        (405, f"{BENCHMARK_ITEMS[0][1]} {BENCHMARK_ITEMS[1][1]} " * 2),
    ]
    docs = table(spark, rows, 1).orderBy("doc_id")
    matches = find_benchmark_passages(
        docs, make_benchmark_df(spark, items), block_bytes=block_bytes
    )
    expected = bag(reference_contamination(rows, items))
    assert bag(matches.select("doc_id", "item_id", "similarity")) == expected
    assert sum(similarity < 1 for _, _, similarity in expected) >= 15


def test_matches_nearly_complete_items_but_not_short_fragments(spark):
    spans = [slice(1, None), slice(None, -1), slice(None, 8), slice(None, 4)]
    rows = [
        (10 * item_id + i, " ".join(text.split()[span]))
        for item_id, text in BENCHMARK_ITEMS
        for i, span in enumerate(spans)
    ]
    matches = bag(
        find_benchmark_passages(table(spark, rows), make_benchmark_df(spark)).select(
            "doc_id", "item_id", "similarity"
        )
    )
    assert matches == bag(reference_contamination(rows, BENCHMARK_ITEMS))
    assert {doc_id for doc_id, _, _ in matches} == {
        doc_id for doc_id, _ in rows if doc_id % 10 < 2
    }


def test_zero_radius_finds_exact_passages_but_misses_edited_ones(spark):
    rows = [
        (1, f"one two {BENCHMARK_ITEMS[9][1]}"),
        (2, replace_words(BENCHMARK_ITEMS[9][1], 40)),
    ]
    matches = find_benchmark_passages(
        table(spark, rows), make_benchmark_df(spark), MatchConfig(radius=0)
    )
    assert matches.select(
        "doc_id", "item_id", "distance", "first_word", "words"
    ).collect() == [(1, 9, 0, 2, 95)]


def test_flags_passage_at_end_of_long_document_but_not_edge_case_rows(spark):
    clean_rows = edge_case_rows()
    contaminated_rows = [
        (1, f"{generate_text(150_000, 1)} {BENCHMARK_ITEMS[3][1]}", None),
        *[(2, BENCHMARK_ITEMS[4][1], "a")] * 2,
        (None, BENCHMARK_ITEMS[5][1], "a"),
    ]
    docs = table(spark, clean_rows + contaminated_rows)
    expected_flags = [
        (1, True, 1, 3, 1.0),
        *[(2, True, 1, 4, 1.0)] * 2,
        (None, True, 1, 5, 1.0),
    ]
    expected_flags += [(row[0], False, 0, None, None) for row in clean_rows]
    assert bag(flag_contaminated(docs, make_benchmark_df(spark))) == bag(expected_flags)
    assert bag(drop_contaminated(docs, make_benchmark_df(spark))) == bag(
        table(spark, clean_rows)
    )


def test_empty_benchmark_drops_no_documents(spark):
    assert drop_contaminated(
        table(spark, BENCHMARK_ITEMS), make_benchmark_df(spark, [])
    ).count() == len(BENCHMARK_ITEMS)
