"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Fingerprints are deduplicated first, then bucketed by Golay key. Candidates in each bucket are verified
by exact distance, and the resulting edges are resolved into connected components. Connectivity is fully
preserved without materializing all pairs in a group.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskloom.llm import golay
from riskloom.llm.arrays import (
    to_byte_buffer,
    bit_flip_masks,
    concat_ranges,
    split_words,
    slice_text_batches,
)
from riskloom.llm.tables import (
    document_key,
    repartition_and_sort,
    materialize,
    text_or_empty,
    exclude_documents,
)
from riskloom.llm.tasks import Batches, map_batches
from riskloom.operators.graphs import connected_components
from riskloom.operators.skew import hot_keys_from_counts, salted_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_LIMIT = 4096

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)
_FINGERPRINT_BATCH_SIZE = 500

# Expected number of rows sampled from a bucket at the size limit during hot key detection.
_SAMPLED_AT_LIMIT = 64


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    data, offsets = to_byte_buffer(words.values)
    joined_words = np.insert(data, offsets[1:], ord(" ")).tobytes()
    offsets = offsets + np.arange(len(offsets))

    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    text_idx = np.repeat(np.arange(len(texts)), n_shingles)
    starts = concat_ranges(words.offsets[:-1], n_shingles)
    spans = map(
        slice,
        memoryview(offsets[starts]),
        memoryview(offsets[starts + widths[text_idx]] - 1),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(joined_words.__getitem__, spans), repeat(_SEED)),
        "<u8",
        len(starts),
    )

    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > n_shingles[:, None], bitorder="little"
    ).view("<i8")


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id`, `doc_key` and a SimHash `fingerprint` for each row.

    A fingerprint bit is set if it is set in more than half of the shingle hashes. Shingles are consecutive
    words, ASCII-lowercased, joined by spaces and hashed with XXH64. A text shorter than `shingle_words` is
    a single shingle, and a text without words has fingerprint 0.
    """

    def compute_fingerprints(batches: Batches) -> Iterator[list]:
        for batch in slice_text_batches(batches):
            yield [
                batch["doc_id"],
                batch["doc_key"],
                _simhash(batch["text"], shingle_words),
            ]

    texts_df = docs.select("doc_id", document_key().alias("doc_key"), text_or_empty())
    return map_batches(
        texts_df, compute_fingerprints, "doc_id long, doc_key long, fingerprint long"
    )


def _midpoint_keys(
    fingerprints: np.ndarray, masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (fingerprints[:, None] ^ masks).ravel(), np.repeat(fingerprints, len(masks))


def _explode_bucket_keys(
    fingerprints: DataFrame, key_fn: Callable[[np.ndarray], tuple]
) -> DataFrame:
    def generate_keys(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for offset in range(0, len(values), _FINGERPRINT_BATCH_SIZE):
                yield key_fn(values[offset : offset + _FINGERPRINT_BATCH_SIZE])

    return map_batches(
        fingerprints.select("fingerprint"), generate_keys, "key long, fingerprint long"
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each (left, right) pair, compressing paths so that every element points to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _spanning_links(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> list[np.ndarray]:
    """Compare fingerprints within each run of equal keys, and link each only to the minimum of its component."""
    collisions = np.flatnonzero(keys[1:] == keys[:-1])
    candidates = np.union1d(collisions, collisions + 1)
    keys = keys[candidates]
    fingerprints = fingerprints[candidates]
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    rows = np.arange(len(keys))
    remaining_in_bucket = np.searchsorted(keys, keys, "right") - 1 - rows
    for gap in range(1, remaining_in_bucket.max(initial=0) + 1):
        rows = rows[remaining_in_bucket[rows] >= gap]
        matches = rows[
            np.bitwise_count(
                (fingerprints[rows] ^ fingerprints[rows + gap]).view(np.uint64)
            )
            <= max_distance
        ]
        roots = _union_sets(roots, nodes[matches], nodes[matches + gap])
    has_parent = roots != np.arange(len(distinct))
    return [distinct[has_parent], distinct[roots[has_parent]]]


def _verify_candidates(batches: Batches, max_distance: int) -> Iterator[list]:
    keys = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys, batch["key"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        # Buffer the last bucket, since it may continue in the next batch.
        split_idx = np.searchsorted(keys, keys[-1])
        yield _spanning_links(keys[:split_idx], fingerprints[:split_idx], max_distance)
        keys = keys[split_idx:]
        fingerprints = fingerprints[split_idx:]
    yield _spanning_links(keys, fingerprints, max_distance)


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return edges (`node`, `neighbour`) with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must be materialized and deduplicated. Comparisons are quadratic in bucket size, so
    fingerprints in buckets larger than about `bucket_limit` use midpoint keys instead: every 64-bit value
    within half the distance. This scales linearly, and a midpoint bucket holds at most 2081 fingerprints.
    Hot keys are detected by sampling, which affects how a pair is found but not whether it is found.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"the keys find fingerprints up to {golay.MAX_DISTANCE} bits apart, not {max_distance}"
        )

    def build_edges(keyed_df: DataFrame) -> DataFrame:
        verify = partial(_verify_candidates, max_distance=max_distance)
        return map_batches(
            repartition_and_sort(keyed_df, "key"), verify, "node long, neighbour long"
        )

    sample_factor = max(1, bucket_limit // _SAMPLED_AT_LIMIT)
    sample_df = fingerprints.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(sample_factor)) == 0
    )
    sizes_df = (
        _explode_bucket_keys(sample_df, golay.fuzzy_keys)
        .groupBy("key")
        .agg((F.count("*") * sample_factor).alias("size"))
    )
    hot_keys_df = materialize(
        sizes_df.filter(F.col("size") > bucket_limit), "crowded-keys"
    )
    keyed_df = _explode_bucket_keys(fingerprints, golay.fuzzy_keys)
    if hot_keys_df.isEmpty():
        return build_edges(keyed_df)
    flagged_df = salted_join(
        keyed_df,
        hot_keys_df,
        ["key"],
        "left",
        hot_keys_from_counts(hot_keys_df, ["key"], "size"),
    )
    skewed_df = materialize(
        flagged_df.filter(F.isnotnull("size")).select("fingerprint").distinct(),
        "crowded-fingerprints",
    )
    midpoint_key_fn = partial(
        _midpoint_keys, masks=bit_flip_masks(64, (max_distance + 1) // 2)
    )
    return build_edges(flagged_df.filter(F.isnull("size")).drop("size")).union(
        build_edges(_explode_bucket_keys(skewed_df, midpoint_key_fn))
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return each row's `doc_id`, `doc_key`, `fingerprint` and connected component of near duplicates.

    `component_id` is the lowest document ID in the component, and `component_key` is that document's key.
    Texts without words share fingerprint 0 and are linked like any other. Duplicate rows belong to the
    same component, and `component_id` is null if no row in the component has an ID.
    """
    fingerprints_df = materialize(
        fingerprint_documents(docs, shingle_words), "fingerprints"
    )
    first_doc = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_key", "doc_id")
    ).alias("first")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(first_doc), "distinct-fingerprints"
    )
    edges_df = materialize(
        link_fingerprints(distinct_df, max_distance, bucket_limit).distinct(),
        "fingerprint-links",
    )

    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    linked_df = materialize(
        distinct_df.join(components_df, "fingerprint"), "linked-fingerprints"
    )
    canonical_df = linked_df.groupBy("component").agg(F.min("first").alias("leader"))
    mapping_df = salted_join(linked_df, canonical_df, ["component"]).select(
        "fingerprint", "leader"
    )
    groups_df = distinct_df.join(mapping_df, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(leader, first) AS first"
    )
    return salted_join(fingerprints_df, groups_df, ["fingerprint"]).select(
        "doc_id",
        "doc_key",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        F.col("first.doc_key").alias("component_key"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one copy of the row with the lowest ID in each near-duplicate group."""
    groups_df = group_near_duplicates(docs, shingle_words, max_distance)
    is_canonical = (F.col("doc_key") == F.col("component_key")).alias("is_leader")
    duplicates_df = materialize(
        groups_df.groupBy("doc_key", is_canonical)
        .count()
        .filter("NOT is_leader OR count > 1"),
        "surplus",
    )
    unique_df = exclude_documents(docs, duplicates_df)
    repeated_canonical_df = duplicates_df.filter("is_leader")
    if repeated_canonical_df.isEmpty():
        return unique_df
    keyed_df = docs.select(
        document_key().alias("doc_key"), F.struct("*").alias("document")
    )
    return unique_df.union(
        keyed_df.join(repeated_canonical_df, "doc_key", "left_semi")
        .dropDuplicates(["doc_key"])
        .select("document.*")
    )
