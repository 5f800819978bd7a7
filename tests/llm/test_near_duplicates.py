import math
import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from riskloom.llm import golay
from riskloom.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from riskloom.session import create_small_dataframe
from tests.llm.corpus import (
    bag,
    lower_ascii,
    edge_case_rows,
    generate_text,
    table,
    words_of,
)


def to_signed_int64(values):
    return np.array(values, np.uint64).view(np.int64)


def simhash(text):
    words = words_of(lower_ascii(text))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def find_pairs_within_distance(fingerprints, max_distance=4):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


def test_fingerprints_within_hamming_distance_four_share_a_key():
    rng = random.Random(0)
    segments = range(22), range(22, 43), range(43, 64)
    for flip_counts in (
        counts for counts in product(range(5), repeat=3) if sum(counts) <= 4
    ):
        for _ in range(60):
            original = rng.getrandbits(64)
            flipped = [
                bit
                for bits, count in zip(segments, flip_counts, strict=True)
                for bit in rng.sample(bits, count)
            ]
            mutated = original ^ sum(1 << bit for bit in flipped)
            keys = [
                set(golay.fuzzy_keys(to_signed_int64([value]))[0])
                for value in (original, mutated)
            ]
            assert keys[0] & keys[1], flip_counts


def test_unrelated_fingerprints_rarely_share_a_key():
    keys, row_indices = golay.fuzzy_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, 10_000)
    )
    assert 90 < len(keys) / 10_000 < 110
    order = np.argsort(keys)
    collisions = np.flatnonzero(np.diff(keys[order]) == 0)
    pairs = set(
        zip(
            row_indices[order][collisions],
            row_indices[order][collisions + 1],
            strict=True,
        )
    )
    assert len(pairs) / math.comb(10_000, 2) < 1e-6


@pytest.mark.parametrize(
    ("max_distance", "bucket_limit"), [(4, 4096), (4, 8), (3, 8), (1, 4096)]
)
def test_connected_components_match_brute_force_with_skewed_buckets(
    spark, max_distance, bucket_limit
):
    rng = random.Random(1)
    values = []
    for centre, size in zip(
        [0, *(rng.getrandbits(64) for _ in range(40))], [150] + [4] * 40, strict=True
    ):
        values += [
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
            for _ in range(size)
        ]
    values = sorted(set(to_signed_int64(values).tolist()))
    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in values], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, max_distance, bucket_limit).collect()
    assert connected_components(values, edges) == connected_components(
        values, find_pairs_within_distance(values, max_distance)
    )


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="up to 4 bits"):
        link_fingerprints(create_small_dataframe(spark, [], "fingerprint long"), 5)


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(600, doc_id % 9)} {generate_text(doc_id // 9, doc_id)}",
            "a",
        )
        for doc_id in range(90)
    ]
    rows += [
        (100, "Two WORDS", "a"),
        (101, "two\twords\n", "b"),
        (102, "É", "a"),
        (103, "é", "a"),
    ]
    rows += [(None, rows[0][1], "a"), *edge_case_rows(100_000)]
    fingerprints = [simhash(text) for _, text, _ in rows]
    components = connected_components(
        fingerprints, find_pairs_within_distance(set(fingerprints))
    )
    members = {
        fp: [row for row, row_fp in zip(rows, fingerprints) if row_fp in components[fp]]
        for fp in fingerprints
    }
    canonical_rows = {
        fp: min(group, key=lambda row: (row[0] is None, row[0]))
        for fp, group in members.items()
    }
    assert sum(len(component) > 1 for component in set(components.values())) >= 9

    actual = (
        group_near_duplicates(table(spark, rows))
        .select("doc_id", "fingerprint", "component_id")
        .collect()
    )
    expected = [
        (row[0], fp, canonical_rows[fp][0])
        for row, fp in zip(rows, fingerprints, strict=True)
    ]
    assert bag(
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual
    ) == bag(expected)
    assert bag(drop_near_duplicates(table(spark, rows))) == bag(
        table(spark, set(canonical_rows.values()))
    )
