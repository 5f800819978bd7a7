"""Pack documents into fixed-length training sequences with few splits and minimal padding.

Uses the sum-of-squares bin packing algorithm (Csirik et al., 2006): track the number of open windows at
each fill level, and place each document so as to minimise the sum of the squared counts. This keeps the
remaining capacities varied, so most windows are eventually closed by a document that fits exactly.
"""

import math
import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import slice_text_batches
from riskloom.llm.tables import document_key, text_or_empty
from riskloom.llm.tasks import Batches, as_columns, map_batches
from riskloom.llm.tokens import TOKEN, Encoder

SEQUENCE_LENGTH = 2048
END_ID = 1
LANE_DOCUMENTS = 8192

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_ENCODE_BATCH_BYTES = 2**20


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class SumOfSquaresPacker:
    """Online bin packer for one document stream. Each window (a list of pieces) is yielded as soon as it is full."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open_at_level = np.zeros(capacity + 1, np.int64)
        self._windows: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the best fill level for `size` tokens, or 0 for a new window. Ties go to the highest level."""
        source_counts = self.open_at_level[: self.capacity - size + 1]
        target_counts = self.open_at_level[size:]
        # Incrementing a count from n to n + 1 adds 2n + 1 to the sum. Empty and full windows are not counted.
        cost_delta = 2 * (target_counts - source_counts) + 2
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(np.int64).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a document and yield completed windows. Long documents are split into full windows and a remainder."""
        while len(piece.ids) > self.capacity:
            head, piece = piece.cut(self.capacity)
            yield [head]
        level = self.best_level(len(piece.ids))
        window = []
        if level:
            window = self._windows[level].pop()
            self.open_at_level[level] -= 1
        # Copy the slice so that the tail of a long document does not keep the whole array in memory.
        window.append(piece._replace(ids=piece.ids.copy()))
        level += len(piece.ids)
        if level == self.capacity:
            yield window
        else:
            self._windows[level].append(window)
            self.open_at_level[level] += 1

    def finish(self) -> Iterator[list[Piece]]:
        """Flush open windows, splitting the emptiest to fill the others so that at most one is left partial."""
        pending = [
            window
            for level in sorted(self._windows)
            for window in self._windows.pop(level)
        ]
        self.open_at_level[:] = 0
        emptiest_idx = 0
        while emptiest_idx < len(pending):
            window = pending.pop()
            remaining_capacity = self.capacity - sum(len(piece.ids) for piece in window)
            while remaining_capacity and emptiest_idx < len(pending):
                head, tail = pending[emptiest_idx].pop().cut(remaining_capacity)
                window.append(head)
                remaining_capacity -= len(head.ids)
                if len(tail.ids):
                    pending[emptiest_idx].append(tail)
                elif not pending[emptiest_idx]:
                    emptiest_idx += 1
            yield window


def _tokenize_documents(
    batches: Batches, encoder: Encoder, end_id: int
) -> Iterator[tuple[int, Piece]]:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    eos = np.array([end_id], TOKEN)
    for batch in slice_text_batches(batches, _ENCODE_BATCH_BYTES):
        encoded = encoder.encode(batch["text"])
        for partition_id, doc_id, ids in zip(
            batch["lane"].to_pylist(), batch["doc_id"].to_pylist(), encoded, strict=True
        ):
            yield partition_id, Piece(
                doc_id, len(ids) + 1, 0, np.concatenate([ids, eos])
            )


def _windows(documents: Iterator[Piece], capacity: int) -> Iterator[list[Piece]]:
    packer = SumOfSquaresPacker(capacity)
    for document in documents:
        yield from packer.add(document)
    yield from packer.finish()


def _pack_into_rows(
    documents: Iterator[tuple[int, Piece]], capacity: int
) -> Iterator[tuple]:
    for partition_id, group in groupby(documents, itemgetter(0)):
        for sequence_id, window in enumerate(
            _windows(map(itemgetter(1), group), capacity), partition_id << 32
        ):
            offset = 0
            for doc_id, doc_tokens, start, ids in window:
                yield doc_id, start, len(
                    ids
                ), doc_tokens, sequence_id, offset, ids.tobytes()
                offset += len(ids)


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary under `$TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    lane_documents: int = LANE_DOCUMENTS,
) -> DataFrame:
    """Tokenise each document, append `end_id`, and pack the token ids into sequences.

    Returns one row per piece: `doc_id`, `start` and `length` within the document's `doc_tokens` tokens,
    `sequence_id`, `offset` within that sequence, and the `ids` as little-endian 32-bit integers. Null or
    empty text yields only `end_id`, invalid UTF-8 becomes U+FFFD, and duplicate rows are each packed.

    Documents are hash-partitioned by id into partitions (`lane`) of about `lane_documents` rows, each packed
    independently in hash order. This mixes sources and makes the result deterministic regardless of input
    partitioning or task retries. Only the last sequence of a partition can be shorter than `sequence_length`.
    """
    tokenizer_json = Path(tokenizer_file or default_tokenizer()).read_text(
        encoding="utf-8"
    )
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_json))
    n_partitions = max(1, math.ceil(docs.count() / lane_documents))
    doc_hash = F.xxhash64(document_key())
    partitioned_df = (
        docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
        .withColumn("lane", F.pmod(doc_hash, F.lit(n_partitions)).cast("int"))
        .repartitionById(n_partitions, "lane")
        .sortWithinPartitions("lane", doc_hash, "text")
    )

    def pack_partition(batches: Batches) -> Iterator[list]:
        return as_columns(
            _pack_into_rows(
                _tokenize_documents(batches, encoder.value, end_id), sequence_length
            )
        )

    return map_batches(partitioned_df, pack_partition, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return the unpadded `ids` per `sequence_id`, with piece start offsets as `boundaries` for attention masks."""
    grouped_df = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return grouped_df.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("boundaries")
    )
