"""Detect benchmark contamination in documents, including lightly edited copies of benchmark items.

Each document is scanned with a sliding window of the same word count as an item. The window's SimHash is
looked up in a multi-index Hamming table of item fingerprints (Norouzi, Punjani and Fleet, 2012), and each
candidate is verified by the weighted Jaccard similarity of the two shingle multisets. Shingles are weighted
by the byte length of their words, which downweights runs of short function words.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    SubstringHashes,
    to_byte_buffer,
    bit_flip_masks,
    hash_rows,
    lengths_to_offsets,
    find_sorted_indices,
    concat_ranges,
    split_words,
    slice_text_batches,
)
from riskloom.llm.tables import document_key, text_or_empty, exclude_documents
from riskloom.llm.tasks import Batches, as_columns, map_batches

BENCHMARK_BLOCK_BYTES = 2**23

_PROBED_BITS = 2
_SHINGLE_BATCH_SIZE = 2**16
_WINDOW_BATCH_SIZE = 2**11
_PREFILTER_BITS = 24
_IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_MATCH_SCHEMA = "doc_id long, doc_key long, item_id long, similarity double, distance int, first_word long, words int"


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria. At a similarity of 0.8, the Hamming distance averages 10 bits and rarely exceeds 17."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17


class HammingIndex:
    """Index for finding all fingerprints within Hamming distance `radius` of a query.

    Fingerprints are split into enough blocks that any match has a block differing in at most two bits. Each
    block has a sorted table, which is probed with every value within two bits of the query's block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for start_bit, end_bit in pairwise(
            np.linspace(0, 64, radius // (_PROBED_BITS + 1) + 2).astype(int).tolist()
        ):
            mask = np.uint64(2**end_bit - 2**start_bit)
            order = np.argsort(fingerprints & mask)
            probes = bit_flip_masks(end_bit - start_bit, _PROBED_BITS).view(
                np.uint64
            ) << np.uint64(start_bit)
            self._tables.append((mask, probes, fingerprints[order] & mask, order))

    def search(self, queries: np.ndarray) -> list[tuple[int, int, int]]:
        """Return (distance, query index, fingerprint index) for all pairs within the radius, nearest first."""
        matches = set()
        for mask, probes, blocks, order in self._tables:
            keys = ((queries & mask)[:, None] ^ probes).ravel()
            starts = np.searchsorted(blocks, keys)
            sizes = np.searchsorted(blocks, keys, "right") - starts
            query_idx = np.repeat(np.arange(len(keys)) // len(probes), sizes)
            stored_idx = order[concat_ranges(starts, sizes)]
            distances = np.bitwise_count(
                queries[query_idx] ^ self._fingerprints[stored_idx]
            )
            in_radius = distances <= self._radius
            matches.update(
                zip(
                    distances[in_radius].tolist(),
                    query_idx[in_radius].tolist(),
                    stored_idx[in_radius].tolist(),
                    strict=True,
                )
            )
        return sorted(matches)


class _ShingledTexts:
    """Shingle hashes and weights of lowercased texts without ASCII punctuation. Shingle `i` starts at word `i`."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        self.words = split_words(pc.utf8_lower(texts), _IS_LETTER.take)
        data, offsets = to_byte_buffer(self.words.values)
        hashes = np.append(
            SubstringHashes(data).of(offsets[:-1], offsets[1:]),
            np.zeros(shingle_words, np.uint64),
        )
        n_words = len(self.words.values)
        self.hashes = hash_rows(
            [hashes[shift : shift + n_words] for shift in range(shingle_words)]
        )
        self.weights = (
            np.pad(offsets, (0, shingle_words), "edge")[shingle_words:][:n_words]
            - offsets[:-1]
        )

    def fingerprints(self, starts: np.ndarray, n_shingles: int) -> np.ndarray:
        """Compute the weighted SimHash of each window of `n_shingles` shingles using prefix sums of bit votes."""
        fingerprints = []
        for batch_starts in np.array_split(
            starts, len(starts) * n_shingles // _SHINGLE_BATCH_SIZE + 1
        ):
            shingle_idx = np.unique(batch_starts[:, None] + np.arange(n_shingles))
            bits = np.unpackbits(self.hashes[shingle_idx].view(np.uint8)).reshape(
                -1, 64
            )
            prefix_sums = np.cumsum(
                (2 * bits.astype(np.int8) - 1) * self.weights[shingle_idx, None], axis=0
            )
            prefix_sums = np.pad(prefix_sums, ((1, 0), (0, 0)))
            offsets = np.searchsorted(shingle_idx, batch_starts)
            fingerprints.append(
                np.packbits(
                    prefix_sums[offsets + n_shingles] > prefix_sums[offsets]
                ).view(np.uint64)
            )
        return np.concatenate(fingerprints)

    def bag(self, start: int, n_shingles: int) -> Counter:
        """Return the total weight of each distinct shingle in a window."""
        bag = Counter()
        window = slice(start, start + n_shingles)
        for shingle, weight in zip(
            self.hashes[window].tolist(), self.weights[window].tolist(), strict=True
        ):
            bag[shingle] += weight
        return bag


class _ItemIndex:
    """Index of benchmark items that share a shingle width, with one Hamming index per item length."""

    def __init__(
        self, item_ids: list, texts: pa.Array, shingle_words: int, config: MatchConfig
    ):
        self._item_ids = item_ids
        self._shingle_words = shingle_words
        self._matching = config
        self._items = items = _ShingledTexts(texts, shingle_words)
        self._by_size = {}
        sizes = items.words.counts - shingle_words + 1
        for size in np.unique(sizes).tolist():
            item_rows = np.flatnonzero(sizes == size)
            fingerprints = items.fingerprints(items.words.offsets[item_rows], size)
            self._by_size[size] = item_rows, HammingIndex(fingerprints, config.radius)

        # Map each shingle to a bitmask of the sizes (modulo 64) of the items that contain it.
        self._known, inverse = np.unique(
            items.hashes[items.words.windows(shingle_words)], return_inverse=True
        )
        self._size_bits = np.zeros(len(self._known) + 1, np.int64)
        np.bitwise_or.at(self._size_bits, inverse, np.repeat(1 << sizes % 64, sizes))
        self._sieve_shift = np.uint64(
            64 - min(len(self._known).bit_length() + 6, _PREFILTER_BITS)
        )
        self._sieve = np.zeros(2 ** (64 - int(self._sieve_shift)), bool)
        self._sieve[self._known >> self._sieve_shift] = True

    def _promising_windows(
        self, texts: _ShingledTexts
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield batches of candidate windows as (item size, window length, start offsets).

        A text shorter than the item is a single window. Windows with too little weighted overlap with the
        items to pass verification are pruned, which avoids fingerprinting them.
        """
        text_sizes = texts.words.counts - self._shingle_words + 1
        prefiltered = np.flatnonzero(
            self._sieve[(texts.hashes >> self._sieve_shift).view(np.int64)]
        )
        size_bits = self._size_bits[
            find_sorted_indices(self._known, texts.hashes[prefiltered])
        ]
        size_mask = int(np.bitwise_or.reduce(size_bits))
        cum_weights = lengths_to_offsets(texts.weights)
        for size in (size for size in self._by_size if size_mask >> size % 64 & 1):
            hits = prefiltered[size_bits >> size % 64 & 1 == 1]
            gaps = np.diff(hits, prepend=-size)
            starts = concat_ranges(
                hits - np.minimum(gaps, size) + 1, np.minimum(gaps, size)
            )
            starts = starts[starts >= 0]
            text_ends = texts.words.offsets[
                np.searchsorted(texts.words.offsets, starts, "right")
            ]
            starts = starts[starts + size + self._shingle_words - 1 <= text_ends]
            short_rows = np.flatnonzero((text_sizes > 0) & (text_sizes < size))
            lengths = np.concatenate(
                [np.full(len(starts), size), text_sizes[short_rows]]
            )
            starts = np.concatenate([starts, texts.words.offsets[short_rows]])
            cum_hit_weights = lengths_to_offsets(texts.weights[hits])
            ends = starts + lengths
            overlap = (
                cum_hit_weights[np.searchsorted(hits, ends)]
                - cum_hit_weights[np.searchsorted(hits, starts)]
            )
            is_candidate = (
                overlap / (cum_weights[ends] - cum_weights[starts])
                >= self._matching.min_similarity
            )
            for length in np.unique(lengths[is_candidate]).tolist():
                candidate_starts = starts[is_candidate & (lengths == length)]
                for offset in range(0, len(candidate_starts), _WINDOW_BATCH_SIZE):
                    yield size, length, candidate_starts[
                        offset : offset + _WINDOW_BATCH_SIZE
                    ]

    def matches(self, documents: pa.Array) -> Iterator[tuple]:
        """Return the best match per text and item as (row, item ID, similarity, distance, first word, word count)."""
        texts = _ShingledTexts(documents, self._shingle_words)
        best_matches: dict[tuple[int, int], tuple] = {}
        for size, length, starts in self._promising_windows(texts):
            item_rows, index = self._by_size[size]
            rows = np.searchsorted(texts.words.offsets, starts, "right") - 1
            for distance, window, candidate in index.search(
                texts.fingerprints(starts, length)
            ):
                row, item, start = (
                    int(rows[window]),
                    int(item_rows[candidate]),
                    int(starts[window]),
                )
                best_similarity = best_matches.get((row, item), (0,))[0]
                if best_similarity == 1:
                    continue
                window_bag = texts.bag(start, length)
                item_bag = self._items.bag(self._items.words.offsets[item], size)
                similarity = (window_bag & item_bag).total() / (
                    window_bag | item_bag
                ).total()
                if (
                    similarity >= self._matching.min_similarity
                    and similarity > best_similarity
                ):
                    first_word = start - int(texts.words.offsets[row])
                    best_matches[row, item] = (
                        similarity,
                        distance,
                        first_word,
                        size + self._shingle_words - 1,
                    )
        return (
            (row, self._item_ids[item], *match)
            for (row, item), match in best_matches.items()
        )


@dataclass
class _BenchmarkBlock:
    """A broadcast block of benchmark items. Each worker builds the indexes once and caches them across tasks."""

    items: list[tuple]
    matching: MatchConfig

    @cached_property
    def indexes(self) -> list[_ItemIndex]:
        texts = pa.array([text for _, text in self.items], pa.large_string())
        widths = np.minimum(
            split_words(texts, _IS_LETTER.take).counts, self.matching.shingle_words
        )
        rows_by_width = {
            width: np.flatnonzero(widths == width)
            for width in np.unique(widths[widths > 0]).tolist()
        }
        return [
            _ItemIndex(
                [self.items[row][0] for row in rows],
                texts.take(rows),
                width,
                self.matching,
            )
            for width, rows in rows_by_width.items()
        ]


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty()).alias("text")


def _split_into_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple]]:
    block, size = [], 0
    items_df = benchmark.select("item_id", _valid_utf8_text()).distinct()
    for item_id, text in items_df.toLocalIterator(prefetchPartitions=True):
        item_bytes = len(text.encode()) + 8
        if block and size + item_bytes > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += item_bytes
    yield block


def _find_matches(batches: Batches, block: Broadcast) -> Iterator[list]:
    def iter_matches() -> Iterator[tuple]:
        for batch in slice_text_batches(batches):
            for index in block.value.indexes:
                for row, *match in index.matches(batch["text"]):
                    yield batch["doc_id"][row].as_py(), batch["doc_key"][
                        row
                    ].as_py(), *match

    return as_columns(iter_matches())


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find the best matching window for each document and each `benchmark` item (`item_id`, `text`) it contains.

    Returns `doc_id`, `doc_key`, `item_id`, `similarity`, the Hamming `distance`, and the window's offset
    (`first_word`) and length (`words`). Case and ASCII punctuation are ignored. Items shorter than a
    shingle must match word for word, items without words never match, and duplicate items count once.
    A text shorter than an item is compared as a single window.

    The benchmark is broadcast in blocks of at most `block_bytes`, with one scan of the documents per
    block. The documents are never shuffled.
    """
    texts_df = docs.select(
        "doc_id", document_key().alias("doc_key"), _valid_utf8_text()
    )
    broadcast = docs.sparkSession.sparkContext.broadcast
    blocks = (
        broadcast(_BenchmarkBlock(items, config))
        for items in _split_into_blocks(benchmark, block_bytes)
    )
    match_dfs = (
        map_batches(texts_df, partial(_find_matches, block=block), _MATCH_SCHEMA)
        for block in blocks
    )
    return reduce(DataFrame.union, match_dfs)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, `n_items` matched, and best `item_id` and `similarity`."""
    match_summary_df = (
        find_benchmark_passages(docs, benchmark, config)
        .groupBy("doc_key", "item_id")
        .agg(F.max("similarity").alias("similarity"))
        .groupBy("doc_key")
        .agg(
            F.count("*").alias("n_items"),
            F.max(F.struct("similarity", "item_id")).alias("closest"),
        )
    )
    return (
        docs.select("doc_id", document_key().alias("doc_key"))
        .join(match_summary_df, "doc_key", "left")
        .select(
            "doc_id",
            F.isnotnull("closest").alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            "closest.item_id",
            "closest.similarity",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of `docs` that contain a `benchmark` item, leaving the other rows unchanged."""
    return exclude_documents(docs, find_benchmark_passages(docs, benchmark, config))
