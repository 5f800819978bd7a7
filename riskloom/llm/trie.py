"""A memory-mapped n-gram trie of Elias-Fano sequences, based on Pibiri and Venturini (2017).

Each level holds one word of every n-gram, grouped by parent. Both the group pointers and the word ids,
once each group is offset past the previous one, are monotonic sequences. Elias-Fano encodes such a
sequence in about 2 + log2(mean gap) bits per value.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import change_mask, lengths_to_offsets

# Probabilities are quantised to one byte each, with this step size in log10 space.
LOG_STEP = 0.05
ZERO_CODE = 255
PROBABILITY_OF_CODE = np.append(10 ** (-LOG_STEP * np.arange(ZERO_CODE)), 0.0)

_HEADER = np.dtype([("count", "<i8"), ("low_bits", "<i8")])
_FILE_SCHEMA = pa.schema([("section", pa.large_binary())])


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Return the nearest code for each positive probability. The codebook is fixed, so all model shards share it."""
    return np.clip(
        np.rint(-np.log10(probabilities) / LOG_STEP), 0, ZERO_CODE - 1
    ).astype(np.uint8)


class EliasFano:
    """A non-decreasing sequence of non-negative integers, with low bits packed and high bits stored as unary gaps."""

    def __init__(self, buffer):
        data = np.frombuffer(buffer, np.uint8)
        self.count, self._low_bits = map(int, data[: _HEADER.itemsize].view(_HEADER)[0])
        low_bytes = (self.count * self._low_bits + 7) // 8
        # Overlapping 64-bit words, one starting at each byte, so a single read fetches any value's low bits.
        self._low = np.ndarray(low_bytes + 1, "<i8", data, _HEADER.itemsize, strides=1)
        self._high = data[_HEADER.itemsize + low_bytes :]

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = np.ascontiguousarray(values, "<i8")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_bits = min(max((max_value // max(count, 1)).bit_length() - 1, 0), 56)
        low = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
        )[:, :low_bits]
        high = np.zeros(count + (max_value >> low_bits) + 64, bool)
        high[(values >> low_bits) + np.arange(count)] = True
        parts = np.array((count, low_bits), _HEADER), *(
            np.packbits(bits, bitorder="little") for bits in (low, high)
        )
        return b"".join(part.tobytes() for part in parts)

    def _others_before(self, bit: int) -> np.ndarray:
        """Build a select index: for each occurrence of `bit` in the high part, count the opposite bits before it."""
        positions = np.flatnonzero(np.unpackbits(self._high, bitorder="little") == bit)
        return (positions - np.arange(len(positions))).astype(np.int32)

    @cached_property
    def _high_parts(self) -> np.ndarray:
        return self._others_before(1)

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        return np.insert(self._others_before(0), 0, 0)

    def _low_parts(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._low_bits
        return (
            self._low[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self._low_bits) - 1
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._high_parts[positions].astype(
            np.int64
        ) << self._low_bits | self._low_parts(positions)

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the position of the first value >= each target, or `count` if there is none."""
        buckets = np.minimum(targets >> self._low_bits, len(self._bucket_starts) - 2)
        positions = self._bucket_starts[buckets].astype(np.int64)
        sizes = self._bucket_starts[buckets + 1] - positions
        rows = np.flatnonzero(sizes)
        starts = positions[rows]
        sizes = sizes[rows]
        target_lows = targets[rows] & (1 << self._low_bits) - 1
        while len(rows):
            half = sizes >> 1
            is_below_target = self._low_parts(starts + half) < target_lows
            positions[rows] = starts = starts + is_below_target * (half + 1)
            sizes = (sizes - is_below_target) >> 1
            active = np.flatnonzero(sizes)
            rows = rows[active]
            starts = starts[active]
            sizes = sizes[active]
            target_lows = target_lows[active]
        return positions

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the position of each target, or -1 if it is not found."""
        if not self.count:
            return np.full(len(targets), -1)
        positions = np.minimum(self.successor(targets), self.count - 1)
        return np.where(self.at(positions) == targets, positions, -1)


def write_trie(
    file: pa.NativeFile,
    vocabulary: np.ndarray,
    columns: Sequence[np.ndarray],
    context_values: bytes,
    leaf_values: bytes,
) -> None:
    """Write a trie of sorted, distinct n-grams, given as columns of indices into an ascending `vocabulary`."""
    sections = [context_values, leaf_values, EliasFano.encode(vocabulary)]
    parents = np.zeros(min(len(vocabulary), 1), np.int64)
    for depth, column in enumerate(columns, 1):
        nodes = np.flatnonzero(change_mask(*columns[:depth]))
        pointers = np.append(np.searchsorted(nodes, parents), len(nodes))
        words = column[nodes].astype(np.int64)
        offsets = lengths_to_offsets(words[pointers[1:] - 1] + 1)[:-1]
        sections += [
            EliasFano.encode(pointers),
            EliasFano.encode(words + np.repeat(offsets, np.diff(pointers))),
        ]
        parents = nodes
    with pa.ipc.new_file(file, _FILE_SCHEMA) as writer:
        writer.write_batch(pa.record_batch([sections], schema=_FILE_SCHEMA))


class Trie:
    """Reader for a trie file. If the file is memory-mapped, its levels are searched in place without copying."""

    def __init__(self, file: pa.NativeFile):
        sections = [
            section.as_buffer()
            for section in pa.ipc.open_file(file).get_batch(0)["section"]
        ]
        self.context_values, self.leaf_values = sections[:2]
        self.vocabulary, *levels = map(EliasFano, sections[2:])
        self._levels = list(zip(levels[::2], levels[1::2], strict=True))

    def walk(self, columns: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return each n-gram's node at each level, or -1 once its prefix is not in the trie or a word is -1."""
        path = [np.zeros(len(columns[0]), np.int64)]
        for (pointers, words), column in zip(self._levels, columns, strict=True):
            # Consecutive n-grams with the same prefix share one lookup.
            is_new_prefix = change_mask(path[-1], column)
            parents = path[-1][is_new_prefix]
            targets = column[is_new_prefix]
            nodes = np.full(len(parents), -1)
            active = np.flatnonzero((parents >= 0) & (targets >= 0))
            begin = pointers.at(parents[active])
            end = pointers.at(parents[active] + 1)
            offsets = np.where(begin > 0, words.at(np.maximum(begin - 1, 0)) + 1, 0)
            positions = words.find(targets[active] + offsets)
            nodes[active] = np.where(positions < end, positions, -1)
            path.append(nodes[np.cumsum(is_new_prefix) - 1])
        return path[1:]
