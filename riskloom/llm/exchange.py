"""Shuffle n-grams in compressed batches instead of one row per n-gram.

An address is a destination partition ID. If every task wrote to every partition, batches would shrink
to a single n-gram as the corpus grows, so each task writes to at most `FAN_OUT` partitions. Larger
shuffles run in stages: batches are first routed to partition ranges, where they are coalesced and
repartitioned. Three stages cover 16 million partitions.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import change_mask
from riskloom.llm.ngrams import Grams, concatenate
from riskloom.llm.tasks import map_rows

FAN_OUT = 256

NgramSource = Callable[[Iterator[tuple]], Iterable[tuple[int, Grams]]]
Partitioner = Callable[[Grams], np.ndarray]

_BUFFER_ROWS = 500_000


def _coalesce_batches(batches: Iterable[Grams]) -> Iterator[Grams]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.size
        if n_rows >= _BUFFER_ROWS:
            yield concatenate(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield concatenate(buffer)


def _partition_ngrams(
    rows: Iterator[tuple], source: NgramSource, address_of: Partitioner, span: int
) -> Iterator[tuple]:
    for length, group in groupby(source(rows), itemgetter(0)):
        for grams in _coalesce_batches(map(itemgetter(1), group)):
            range_starts = address_of(grams) // span * span
            order = np.argsort(range_starts, kind="stable")
            for indices in np.split(
                order, np.flatnonzero(change_mask(range_starts[order]))[1:]
            ):
                yield int(range_starts[indices[0]]), length, grams.take(
                    indices
                ).to_bytes()


def _deserialize_batches(rows: Iterator[tuple]) -> Iterator[tuple[int, Grams]]:
    return ((length, Grams.from_bytes(payload)) for _, length, payload in rows)


def _sort_batches(batches_df: DataFrame) -> DataFrame:
    """Sort each partition deterministically so that a retried task coalesces and emits identical batches."""
    return batches_df.sortWithinPartitions(
        "address", "length", F.length("payload"), "payload"
    )


def build_shuffle_batches(
    rows: DataFrame, source: NgramSource, address_of: Partitioner, addresses: int
) -> DataFrame:
    """Build batches (`address`, `length`, `payload`) from the (length, n-grams) pairs `source` yields for `rows`."""
    span = 1
    while span * FAN_OUT < addresses:
        span *= FAN_OUT
    while True:
        partition_fn = partial(
            _partition_ngrams, source=source, address_of=address_of, span=span
        )
        batches_df = map_rows(
            rows, partition_fn, "address int, length int, payload binary"
        )
        if span == 1:
            return batches_df
        salted_address = (
            F.col("address") + F.pmod(F.hash("payload"), F.lit(span))
        ) % addresses
        rows = _sort_batches(batches_df.repartitionById(addresses, salted_address))
        source = _deserialize_batches
        span = span // FAN_OUT


def shuffle_batches(batches_df: DataFrame, addresses: int) -> DataFrame:
    """Shuffle batches into one partition per address, sorted by n-gram length."""
    return _sort_batches(batches_df.repartitionById(addresses, "address"))
