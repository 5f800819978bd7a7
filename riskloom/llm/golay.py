"""Fuzzy bucket keys for 64-bit fingerprints: any pair within Hamming distance 4 shares a key.

The binary Golay code is perfect: every 23-bit word is within three bits of exactly one of its 4096
codewords. A word's *nearby* codewords are those that it and its one-bit neighbours decode to: six if
it is on the boundary of its Hamming sphere, otherwise one. Words at distance 2 share a neighbour, and
therefore a nearby codeword. At distance 1, each word's nearby codewords include the other's nearest.

A 12-bit key would produce oversized buckets, so each key covers two or three of a fingerprint's three
segments. There are two cases for how four differing bits are distributed across the segments:

- One segment has none, so another has at most two. The key combines the exact value of the former with
  a nearby codeword of the latter.
- The split is 1, 1 and at most 2. The key combines a nearby codeword from each segment. The first
  fingerprint's nearest codeword can be used in one segment and the second's in another, so only keys
  that include a nearest codeword are needed.

This gives about 100 keys per fingerprint. Unrelated fingerprints collide with probability 1 in 2 million.
"""

from functools import cache
from itertools import permutations, product

import numpy as np

from riskloom.llm.arrays import bit_flip_masks

MAX_DISTANCE = 4
WORD_BITS = 23

# The code's generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_CHECK_BITS = 11
_INDEX_BITS = WORD_BITS - _CHECK_BITS
_MAX_NEARBY_CODEWORDS = 6

# (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


@cache
def _build_correction_table() -> np.ndarray:
    """Map each syndrome to its correction masks of up to four bits, nearest codeword first and padded with -1."""
    masks = bit_flip_masks(WORD_BITS, 4)
    table = np.full((2**_CHECK_BITS, _MAX_NEARBY_CODEWORDS), -1, np.int64)
    next_slot = np.zeros(len(table), np.int64)
    for syndrome, mask in zip(_syndromes(masks), masks, strict=True):
        table[syndrome, next_slot[syndrome]] = mask
        next_slot[syndrome] += 1
    return table


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of each 23-bit word's nearby codewords, nearest first and padded with -1."""
    masks = _build_correction_table()[_syndromes(words)]
    return np.where(masks < 0, -1, (words[:, None] ^ masks) >> _CHECK_BITS)


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all bucket keys of the signed 64-bit fingerprints as parallel (key, fingerprint) arrays."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    codewords = [nearby_codewords(segment) for segment in segments]

    # A missing codeword is -1, which makes the whole key negative.
    first, second, third = np.array(
        [
            slots
            for slots in product(range(_MAX_NEARBY_CODEWORDS), repeat=3)
            if 0 in slots
        ]
    ).T
    keys = [
        (codewords[0][:, first] << _INDEX_BITS | codewords[1][:, second]) << _INDEX_BITS
        | codewords[2][:, third]
    ]
    for table_id, (exact, fuzzy) in enumerate(permutations(range(len(segments)), 2), 1):
        keys.append(
            table_id << 3 * _INDEX_BITS
            | segments[exact][:, None] << _INDEX_BITS
            | codewords[fuzzy]
        )
    keys = np.hstack(keys)
    is_valid = keys >= 0
    return keys[is_valid], np.repeat(fingerprints, is_valid.sum(axis=1))
