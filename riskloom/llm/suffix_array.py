"""Build the enhanced suffix array for one bucket of excerpts and scan it for maximal repeats.

Uses the bottom-up traversal of the LCP-interval tree from Abouelhoda, Kurtz and Ohlebusch (2004). The
common prefix of an interval's suffixes is right-maximal. It is a maximal repeat if it is also
left-maximal, that is, if the suffixes are not all preceded by the same byte.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

# Sentinel left context for suffixes that have different preceding bytes, or no preceding byte.
_LEFT_DIVERSE = -1


class Excerpt(NamedTuple):
    """A byte string that occurs `copies` times, with its bucket's anchor at offset `lead`."""

    excerpt_id: bytes
    lead: int
    content: bytes
    copies: int


class Suffix(NamedTuple):
    content: bytes
    offset: int
    excerpt: Excerpt


class Repeat(NamedTuple):
    """The common prefix of the suffixes from `first_rank` to `last_rank`.

    `innermost` lists (rank, excerpt id, offset) for the suffixes that do not start a longer repeat.
    """

    first_rank: int
    last_rank: int
    length: int
    occurrences: int
    innermost: list[tuple[int, bytes, int]]


@dataclass(slots=True)
class _Interval:
    length: int
    first_rank: int
    left: int
    occurrences: int
    unclaimed: list[tuple[int, bytes, int]]

    def adopt(self, child: "_Interval") -> None:
        if self.left != child.left:
            self.left = _LEFT_DIVERSE
        self.occurrences += child.occurrences
        self.unclaimed += child.unclaimed


def common_prefix_length(a: bytes, b: bytes) -> int:
    length = min(len(a), len(b))
    diff_bits = int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def sorted_suffixes(excerpts: Sequence[Excerpt], min_length: int) -> list[Suffix]:
    """Build the suffix array, omitting suffixes that cannot start a maximal repeat.

    Repeats in a bucket are aligned on the anchor. Scanning backwards from it, they can start only where
    two excerpts diverge or one ends, and only within the left context their excerpt shares with another.
    """
    reversed_prefixes = sorted(
        (excerpt.content[: excerpt.lead][::-1], excerpt) for excerpt in excerpts
    )
    lcp = [
        -1,
        *(common_prefix_length(a, b) for (a, _), (b, _) in pairwise(reversed_prefixes)),
        -1,
    ]
    distances = sorted(
        {*lcp[1:-1], *(excerpt.lead for excerpt in excerpts if excerpt.copies > 1)}
    )
    suffixes = []
    for (_, excerpt), adjacent_lcps in zip(
        reversed_prefixes, pairwise(lcp), strict=True
    ):
        max_distance = excerpt.lead if excerpt.copies > 1 else max(adjacent_lcps)
        for distance in distances:
            if distance > max_distance:
                break
            offset = excerpt.lead - distance
            if len(excerpt.content) - offset >= min_length:
                suffixes.append(Suffix(excerpt.content[offset:], offset, excerpt))
    return sorted(suffixes)


def anchored_suffixes(excerpts: Sequence[Excerpt], min_length: int) -> list[Suffix]:
    """Build a suffix array of only the suffixes that start at the anchor."""
    suffixes = (
        Suffix(excerpt.content[excerpt.lead :], excerpt.lead, excerpt)
        for excerpt in excerpts
    )
    return sorted(suffix for suffix in suffixes if len(suffix.content) >= min_length)


def maximal_repeats(suffixes: Sequence[Suffix], min_length: int) -> Iterator[Repeat]:
    """Yield the maximal repeats of at least `min_length` bytes from sorted suffixes, innermost first."""
    lcp = [
        common_prefix_length(a.content, b.content) for a, b in pairwise(suffixes)
    ] + [0]
    stack: list[_Interval] = []
    for rank, (content, offset, excerpt) in enumerate(suffixes):
        left_context = excerpt.content[offset - 1] if offset else _LEFT_DIVERSE
        interval = _Interval(
            len(content),
            rank,
            left_context,
            excerpt.copies,
            [(rank, excerpt.excerpt_id, offset)],
        )
        if stack and stack[-1].length == interval.length:
            stack[-1].adopt(interval)
        else:
            stack.append(interval)
        while stack and stack[-1].length > lcp[rank]:
            interval = stack.pop()
            if interval.left == _LEFT_DIVERSE and interval.occurrences > 1:
                yield Repeat(
                    interval.first_rank,
                    rank,
                    interval.length,
                    interval.occurrences,
                    interval.unclaimed,
                )
                interval.unclaimed = []
            if stack and stack[-1].length >= lcp[rank]:
                stack[-1].adopt(interval)
            elif lcp[rank] >= min_length:
                # The popped interval is the first child of one with a shorter LCP, which inherits its state.
                interval.length = lcp[rank]
                stack.append(interval)
