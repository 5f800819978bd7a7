"""Vectorised text operations on flat NumPy arrays, so tasks process many documents without per-word Python loops."""

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are tens of times larger than the text, so this limit bounds memory use per task.
SLICE_BYTES = 2**19

_HASH_BASE = 0x9E3779B97F4A7C15


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices with at most `max_bytes` of `text`. An oversized row gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 1)
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always marked."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in `sorted_array`, or -1 if absent. The array must be ascending and non-empty."""
    positions = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[positions] == values, positions, -1)


def rank_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Dense-rank rows of non-negative 32-bit integers exactly; return one row index per rank, and each row's rank."""
    keys = np.zeros(len(columns[0]), np.int64)
    bits = 0
    for column in columns:
        width = int(column.max(initial=0)).bit_length()
        if bits + width > 63:
            distinct, keys = np.unique(keys, return_inverse=True)
            bits = len(distinct).bit_length()
        keys <<= width
        keys |= column
        bits += width
    order = np.argsort(keys)
    is_first = change_mask(keys[order])
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return order[is_first], ranks


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes and the offsets of the texts within it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array, inverting `to_byte_buffer`. Offsets must fall on UTF-8 character boundaries."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


class Words(NamedTuple):
    """The flattened words of a batch of texts. Text `i` has the words `values[offsets[i]:offsets[i + 1]]`."""

    values: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of `width` words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))


def split_words(texts: pa.Array, predicate=is_word_byte) -> Words:
    """Split texts into words, defined as maximal runs of bytes that satisfy `predicate`."""
    data, offsets = to_byte_buffer(texts)
    in_word = predicate(data)
    follows_word = np.concatenate([[False], in_word])
    follows_word[offsets] = False
    precedes_word = np.concatenate([in_word, [False]])
    precedes_word[offsets] = False
    starts = np.flatnonzero(in_word & ~follows_word[:-1])
    ends = np.flatnonzero(in_word & ~precedes_word[1:]) + 1
    return Words(
        from_byte_buffer(data[in_word], lengths_to_offsets(ends - starts)),
        np.searchsorted(starts, offsets),
    )


def bit_flip_masks(width: int, max_flips: int) -> np.ndarray:
    """Return all `width`-bit masks with at most `max_flips` bits set, in ascending order of popcount."""
    bit_combinations = (
        positions
        for count in range(max_flips + 1)
        for positions in combinations(range(width), count)
    )
    return np.array(
        [sum(1 << bit for bit in positions) for positions in bit_combinations],
        np.uint64,
    ).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash for each row of the integer columns."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = hashes * np.uint64(_HASH_BASE) + column.astype(np.uint64, copy=False)
    return mix64(hashes)


@lru_cache(maxsize=1)
def _hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )


class SubstringHashes:
    """Polynomial prefix hashes over a byte buffer, for hashing any substring in constant time."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse_powers = _hash_powers(max(len(data), 2 * SLICE_BYTES))
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * powers[: len(data)], out=self._prefixes[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix64(
            (self._prefixes[ends] - self._prefixes[starts])
            * self._inverse_powers[starts]
        )
