"""Tokenised text blocks and n-gram batches, with compact serialisation to reduce shuffle size."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from xxhash import xxh3_64_intdigest

from riskloom.llm.arrays import lengths_to_offsets, rank_rows, split_words

# End-of-text sentinel, also used as left padding at the start of a text. No word hashes to this value.
END = 0

_MERGE_THRESHOLD_ROWS = 2_000_000


def pack(arrays: Sequence[np.ndarray]) -> bytes:
    """Compress non-negative integer arrays by byte plane, so that small values take little space."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    widths = [(int(array.max(initial=0)).bit_length() + 7) // 8 for array in arrays]
    planes = [np.array([len(arrays), *map(len, arrays), *widths], "<i8")]
    for array, width in zip(arrays, widths, strict=True):
        planes.extend(array.astype("<i8").view(np.uint8).reshape(-1, 8).T[:width])
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    return b"".join(
        compressor.compress(plane.tobytes()) + compressor.flush(flush_mode)
        for plane in planes
    )


def unpack(packed: bytes) -> list[np.ndarray]:
    data = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(packed), np.uint8
    )
    position = 8 + 16 * int(data[:8].view("<i8")[0])
    arrays = []
    for length, width in data[8:position].view("<i8").reshape(2, -1).T:
        value_bytes = np.zeros((length, 8), np.uint8)
        for plane in range(width):
            value_bytes[:, plane] = data[position : position + length]
            position += length
        arrays.append(value_bytes.view("<i8").ravel())
    return arrays


def _delta_encode(values: np.ndarray) -> np.ndarray:
    """Return zigzag-encoded deltas between consecutive values (sign in the lowest bit)."""
    deltas = np.diff(values.astype(np.int64, copy=False), prepend=0)
    return deltas << 1 ^ deltas >> 63


def _delta_decode(steps: np.ndarray) -> np.ndarray:
    return np.cumsum(steps >> 1 ^ -(steps & 1))


class Grams(NamedTuple):
    """A batch of n-grams. `columns` has one array per word position, indexing the sorted word hashes in `names`.

    `values` holds extra columns such as counts. `tags` holds extra columns that vary little between rows.
    """

    names: np.ndarray
    columns: Sequence[np.ndarray]
    values: Sequence[np.ndarray] = ()
    tags: Sequence[np.ndarray] = ()

    @property
    def size(self) -> int:
        return len((self.columns or self.tags)[0])

    def to_bytes(self) -> bytes:
        shape = np.array([len(self.tags), len(self.values)])
        columns = [*map(_delta_encode, self.columns[:1]), *self.columns[1:]]
        return pack(
            [
                shape,
                np.diff(self.names, prepend=0),
                *map(_delta_encode, self.tags),
                *self.values,
                *columns,
            ]
        )

    @classmethod
    def from_bytes(cls, packed: bytes) -> "Grams":
        (n_tags, n_values), vocab_deltas, *arrays = unpack(packed)
        columns = arrays[n_tags + n_values :]
        columns[:1] = map(_delta_decode, columns[:1])
        return cls(
            np.cumsum(vocab_deltas),
            columns,
            arrays[n_tags : n_tags + n_values],
            list(map(_delta_decode, arrays[:n_tags])),
        )

    def take(self, indices: np.ndarray) -> "Grams":
        """Select the rows at `indices` and drop unused vocabulary entries."""
        columns, values, tags = (
            [array[indices] for array in arrays] for arrays in self[1:]
        )
        used_ids, columns = np.unique(np.array(columns, np.int32), return_inverse=True)
        return Grams(self.names[used_ids], list(columns), values, tags)


def concatenate(batches: Sequence[Grams]) -> Grams:
    """Concatenate batches in order, remapping their word indices to a merged vocabulary."""
    if len(batches) == 1:
        return batches[0]
    batch_vocabs, columns, values, tags = zip(*batches, strict=True)
    vocab, id_maps = np.unique(np.concatenate(batch_vocabs), return_inverse=True)
    id_maps = np.split(
        id_maps.astype(np.int32), np.cumsum(list(map(len, batch_vocabs)))[:-1]
    )
    remapped = [
        [id_map[column] for column in batch_cols]
        for id_map, batch_cols in zip(id_maps, columns, strict=True)
    ]
    return Grams(
        vocab,
        *(
            list(map(np.concatenate, zip(*arrays, strict=True)))
            for arrays in (remapped, values, tags)
        ),
    )


def _merge_counts(batches: Sequence[Grams]) -> Grams:
    vocab, columns, (counts,), _ = concatenate(batches)
    distinct, groups = rank_rows(columns)
    return Grams(
        vocab,
        [column[distinct] for column in columns],
        [np.bincount(groups, counts).astype(np.int64)],
    )


def aggregate_counts(batches: Iterable[Grams], length: int) -> Grams:
    """Return sorted n-grams with their total counts. Memory use scales with the number of distinct n-grams."""
    empty = np.empty(0, np.int64)
    buffer = [Grams(empty, [empty] * length, [empty])]
    pending_rows = 0
    for batch in batches:
        buffer.append(batch)
        pending_rows += batch.size
        if pending_rows > max(_MERGE_THRESHOLD_ROWS, buffer[0].size):
            buffer, pending_rows = [_merge_counts(buffer)], 0
    return _merge_counts(buffer)


class Block(NamedTuple):
    """Tokenised texts. `tokens` indexes the sorted word hashes in `names`; `lengths` is the token count per text."""

    names: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_texts(cls, texts: pa.Array) -> "Block":
        """Split each text into ASCII-lowercased words and append `END`. Words are identified by a 63-bit hash."""
        words = split_words(pc.ascii_lower(texts))
        encoded = words.values.cast(pa.large_binary()).dictionary_encode()
        hashes = np.fromiter(
            map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        word_hashes = np.maximum((hashes >> np.uint64(1)).view(np.int64), END + 1)
        vocab, id_map = np.unique(np.append(word_hashes, END), return_inverse=True)
        return cls(
            vocab,
            np.insert(id_map[encoded.indices.to_numpy()], words.offsets[1:], 0),
            words.counts + 1,
        )

    def to_bytes(self) -> bytes:
        return pack([np.diff(self.names, prepend=0), self.tokens, self.lengths])

    @classmethod
    def from_bytes(cls, packed: bytes) -> "Block":
        vocab_deltas, tokens, lengths = unpack(packed)
        return cls(np.cumsum(vocab_deltas), tokens.astype(np.int32), lengths)

    @property
    def starts(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths)[:-1]

    def grams(self, length: int) -> tuple[Grams, np.ndarray]:
        """Return distinct n-grams of order `length` with counts, and the index of the n-gram ending at each token."""
        if length == 1:
            return (
                Grams(
                    self.names, [np.arange(len(self.names))], [np.bincount(self.tokens)]
                ),
                self.tokens,
            )
        columns = [self.tokens]
        while len(columns) < length:
            prev_tokens = np.roll(columns[0], 1)
            prev_tokens[self.starts] = 0
            columns.insert(0, prev_tokens)
        distinct, groups = rank_rows(columns)
        return (
            Grams(
                self.names,
                [column[distinct] for column in columns],
                [np.bincount(groups)],
            ),
            groups,
        )
