import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm.repeats import find_repeats, remove_repeats
from riskloom.llm.suffix_array import Excerpt, Suffix, maximal_repeats
from tests.llm.corpus import bag, edge_case_rows, generate_text, table


def reference_remove_repeats(rows, length):
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    counts = Counter(
        text[start : start + length]
        for _, text in texts
        for start in range(len(text) - length + 1)
    )
    for doc_id, text in texts:
        spans = []
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + length))
        deduped = bytearray(text)
        for start, end in reversed(spans):
            del deduped[start:end]
        yield doc_id, len(text), tuple(spans), bytes(deduped)


def run_remove_repeats(spark, rows, **options):
    result = remove_repeats(table(spark, rows), **options).collect()
    return bag(
        (doc_id, size, tuple(map(tuple, spans)), bytes(deduped))
        for doc_id, size, spans, deduped in result
    )


@given(st.lists(st.text("ab", max_size=12), min_size=1, max_size=4), st.integers(1, 4))
@settings(deadline=None, max_examples=300)
def test_maximal_repeats_and_occurrences_match_brute_force(texts, min_length):
    excerpts = [
        Excerpt(bytes([i]), 0, text.encode(), 1) for i, text in enumerate(texts)
    ]
    occurrences = defaultdict(set)
    for excerpt in excerpts:
        for start in range(len(excerpt.content)):
            for end in range(start + min_length, len(excerpt.content) + 1):
                occurrences[excerpt.content[start:end]].add((excerpt, start))
    extensions = {
        repeat: [ext for byte in (b"a", b"b") for ext in (byte + repeat, repeat + byte)]
        for repeat in occurrences
    }
    expected = {
        repeat: positions
        for repeat, positions in occurrences.items()
        if len(positions) > 1
        and all(
            len(occurrences.get(ext, ())) < len(positions) for ext in extensions[repeat]
        )
    }

    starts = set().union(*occurrences.values())
    suffixes = sorted(
        Suffix(excerpt.content[start:], start, excerpt) for excerpt, start in starts
    )
    actual = {}
    for repeat in maximal_repeats(suffixes, min_length):
        matches = suffixes[repeat.first_rank : repeat.last_rank + 1]
        assert repeat.occurrences == len(matches)
        actual[matches[0].content[: repeat.length]] = {
            (suffix.excerpt, suffix.offset) for suffix in matches
        }
    assert actual == expected


def test_edge_case_rows_and_boundary_lengths_match_reference(spark):
    passage = (
        generate_text(200, 1).replace("é", "e").replace("ß", "s").replace("ç", "c")
    )
    rows = edge_case_rows()
    long_text_bytes = rows[5][1].encode()
    rows += [
        (1, f"<{passage[:199]}>"),
        (2, f"[{passage[:199]}]"),
        (3, f"é{passage[300:500]}é"),
        (4, f"©{passage[300:500]}è"),
        (5, f"{passage[600:850]} in one document {passage[600:850]}"),
        (6, passage[900:1050]),
        (7, passage[1050:1200]),
        (8, passage[900:1200]),
        (9, "y" * 200),
        (10, "z" * 201),
        (11, long_text_bytes[2**19 - 300 : 2**19 + 300].decode(errors="ignore")),
    ]
    assert run_remove_repeats(spark, rows) == bag(reference_remove_repeats(rows, 200))


@pytest.mark.parametrize(
    ("min_length", "bucket_limit"), [(2, 1000), (12, 1000), (24, 2), (50, 1)]
)
def test_mutated_copies_match_reference_across_bucket_limits(
    spark, min_length, bucket_limit
):
    rng = random.Random(min_length)
    original = rng.choices("abcd", k=300)
    mutated = (
        "".join(rng.choice("abcd") if rng.random() < 0.03 else c for c in original)
        for _ in range(30)
    )
    rows = [(doc_id, text[rng.randrange(99) :]) for doc_id, text in enumerate(mutated)]
    rows += [(100, "abc" * 70 + "d"), (101, "".join(rng.choices("abcdefgh", k=500)))]
    expected = bag(reference_remove_repeats(rows, min_length))
    assert (
        run_remove_repeats(
            spark, rows, min_length=min_length, bucket_limit=bucket_limit
        )
        == expected
    )


def test_frequent_passage_is_split_across_buckets_without_losing_occurrences(spark):
    passage = generate_text(40, 0)
    texts = {
        doc_id: f"{generate_text(40, 100 + doc_id)} {passage} {generate_text(40, 500 + doc_id)}".encode()
        for doc_id in range(60)
    }
    repeats = find_repeats(
        table(spark, [(doc_id, text.decode()) for doc_id, text in texts.items()]),
        bucket_limit=20,
    )
    bucket_sizes_df = repeats.excerpts.groupBy("bucket").agg(
        F.count_distinct("excerpt_id")
    )
    assert max(size for _, size in bucket_sizes_df.collect()) <= 20

    groups = defaultdict(list)
    for (
        repeat,
        length,
        num_occurrences,
        doc_id,
        start,
    ) in repeats.occurrences().collect():
        groups[repeat, length, num_occurrences].append((doc_id, start))
    assert max(map(len, groups.values())) == 60
    for (_, length, num_occurrences), positions in groups.items():
        (content,) = {
            texts[doc_id][start : start + length] for doc_id, start in positions
        }
        assert length >= 200 and num_occurrences == len(positions)
        assert sorted(positions) == [
            (doc_id, text.find(content))
            for doc_id, text in texts.items()
            if content in text
        ]


def test_at_full_length_returns_maximal_repeats(spark):
    rng = random.Random(3)
    original = "".join(rng.choices("abcd", k=150))
    texts = [
        "".join("x" if rng.random() < 0.02 else char for char in original[start:])
        for start in range(8)
    ]
    texts += [original, original, original[40:90] * 2, "ab" * 20]
    occurrences = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for start, end in combinations(range(len(text) + 1), 2):
            if end - start >= 12:
                occurrences[text[start:end]].add((doc_id, start))

    def is_maximal(repeat):
        extensions = [ext for char in "abcdx" for ext in (char + repeat, repeat + char)]
        return max(1, *(len(occurrences.get(ext, ())) for ext in extensions)) < len(
            occurrences[repeat]
        )

    actual = defaultdict(list)
    for row in (
        find_repeats(table(spark, enumerate(texts)), 12)
        .at_full_length()
        .occurrences()
        .collect()
    ):
        actual[texts[row.doc_id][row.start : row.start + row.length]].append(
            (row.doc_id, row.start)
        )
    assert original in actual
    assert {repeat: sorted(actual[repeat]) for repeat in actual} == {
        repeat: sorted(occurrences[repeat])
        for repeat in filter(is_maximal, occurrences)
    }


def test_long_single_byte_run_does_not_explode_row_count(spark):
    repeats = find_repeats(table(spark, [(1, "a" * 1_200_000)]))
    assert repeats.excerpts.count() <= 3
    assert repeats.spans().collect() == [(1, [0], [1_200_000])]
