"""Train a distributed n-gram language model on a corpus and score documents with it.

The model is unpruned, so it grows with the corpus and is never loaded on a single machine. It is kept in
shared storage as one trie file per n-gram length and shard. During scoring, each block of documents sends
lookup requests for its distinct n-grams to their shards and reassembles the replies.

Smoothing is interpolated absolute discounting, down to add-one unigrams with one out-of-vocabulary class:

    P(word | context) = (count - discount) / count(context) + weight(context) * P(word | shorter context)
"""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    change_mask,
    hash_rows,
    lengths_to_offsets,
    find_sorted_indices,
    slice_text_batches,
)
from riskloom.llm.exchange import build_shuffle_batches, shuffle_batches
from riskloom.llm.ngrams import END, Block, Grams, aggregate_counts
from riskloom.llm.tables import materialize, stored_briefly, text_or_empty
from riskloom.llm.tasks import Batches, create_file, locate, map_batches, map_rows
from riskloom.llm.trie import (
    PROBABILITY_OF_CODE,
    ZERO_CODE,
    EliasFano,
    Trie,
    quantise,
    write_trie,
)
from riskloom.sources import files

ORDER = 2
DISCOUNT = 0.75
SHARD_TOKENS = 1_500_000
BLOCK_BYTES = 2**23

# Higher-order n-grams use only the top 40 bits of each word hash, which halves the shuffle size.
_DROPPED_HASH_BITS = 23

# No context outside the 100,000 most frequent can precede more than 1/100,000 of all tokens.
_MAX_HOT_CONTEXTS = 100_000

_SHARD_STAT_SCHEMA = "entries long, gram long, seen long, context long, weight double"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


class _ShardStat(NamedTuple):
    """A shard statistic: its entry count, a high-frequency n-gram, or a hot context's partial backoff weight."""

    entries: int | None = None
    gram: int | None = None
    seen: int | None = None
    context: int | None = None
    weight: float | None = None


class BusyContexts(NamedTuple):
    """Global counts and backoff weights for hot contexts, whose n-grams are spread over all shards to avoid skew."""

    hashes: np.ndarray
    counts: np.ndarray
    weight_codes: np.ndarray

    @classmethod
    def of(cls, counts: dict[int, int], weights: dict[int, float]) -> "BusyContexts":
        hashes = sorted(counts)
        codes = quantise(np.array([weights.get(context, 1.0) for context in hashes]))
        return cls(
            np.array(hashes, np.int64),
            np.array([counts[context] for context in hashes], np.int64),
            codes,
        )


@dataclass(frozen=True)
class NgramModel:
    """A trained model stored in `folder`. `busy[n]` holds the hot contexts of n + 1 words."""

    folder: str
    shards: int
    train_tokens: int
    distinct_tokens: int = 0
    busy: tuple[BusyContexts, ...] = ()

    @property
    def order(self) -> int:
        return len(self.busy) + 1

    def trie_path(self, length: int, shard: int) -> str:
        return f"{self.folder}/{length}-grams/{shard}.trie"

    def save(self) -> None:
        hot_contexts = [
            [values.tolist() for values in contexts] for contexts in self.busy
        ]
        with create_file(f"{self.folder}/model.json") as file:
            file.write(
                json.dumps(
                    [self.shards, self.train_tokens, self.distinct_tokens, hot_contexts]
                ).encode()
            )

    @classmethod
    def load(cls, folder: str) -> "NgramModel":
        fs, fs_path = locate(f"{folder}/model.json")
        with fs.open_input_stream(fs_path) as file:
            *sizes, hot_contexts = json.loads(file.read())
        return cls(
            folder,
            *sizes,
            tuple(
                BusyContexts(*np.array(contexts, np.int64)) for contexts in hot_contexts
            ),
        )


def _build_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    def tokenise(batches: Batches) -> Iterator[list]:
        for batch in slice_text_batches(batches, block_bytes):
            block = Block.from_texts(batch["text"])
            yield [
                [batch["doc_id"].to_pylist()],
                [len(block.tokens)],
                [block.to_bytes()],
            ]

    blocks = map_batches(
        docs.select("doc_id", text_or_empty()),
        tokenise,
        "ids array<long>, tokens long, payload binary",
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _hash_ngrams(
    truncated_hashes: np.ndarray, columns: Sequence[np.ndarray]
) -> np.ndarray:
    return hash_rows([truncated_hashes[column] for column in columns]).view(np.int64)


def _extract_ngrams(block: Block, length: int) -> tuple[Grams, np.ndarray]:
    grams, token_to_gram = block.grams(length)
    return (
        grams._replace(names=grams.names >> _DROPPED_HASH_BITS * (length > 1)),
        token_to_gram,
    )


def _assign_shards(grams: Grams, model: NgramModel) -> np.ndarray:
    """Shard n-grams by context so they can be smoothed locally. Hot contexts are salted with the last word."""
    *context, last_word = grams.columns
    shard_keys = grams.names[last_word]
    if context:
        hashes = _hash_ngrams(grams.names, context)
        shard_keys = hashes + shard_keys * (
            find_sorted_indices(model.busy[len(context) - 1].hashes, hashes) >= 0
        )
    return (shard_keys % model.shards).astype(np.min_scalar_type(model.shards))


def _count_ngrams(
    payloads: Iterator[tuple], length: int
) -> Iterator[tuple[int, Grams]]:
    return (
        (length, _extract_ngrams(Block.from_bytes(payload), length)[0])
        for (payload,) in payloads
    )


def _write_trie_atomically(
    path: str, grams: Grams, context_values: bytes, leaf_values: bytes
) -> None:
    """Write to a unique temporary file, then move it into place. All task attempts write identical bytes."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with create_file(temp_path) as file:
        write_trie(file, grams.names, grams.columns, context_values, leaf_values)
    fs, fs_path = locate(path)
    fs.move(locate(temp_path)[1], fs_path)


def _smooth(
    path: str, grams: Grams, hot_contexts: BusyContexts, discount: float
) -> Iterator[_ShardStat]:
    (counts,), is_context_start = grams.values, change_mask(*grams.columns[:-1])
    context_idx = np.cumsum(is_context_start) - 1
    hashes = _hash_ngrams(
        grams.names, [column[is_context_start] for column in grams.columns[:-1]]
    )
    hot_idx = find_sorted_indices(hot_contexts.hashes, hashes)
    totals = np.where(
        hot_idx >= 0, hot_contexts.counts[hot_idx], np.bincount(context_idx, counts)
    )
    weights = discount * np.bincount(context_idx) / totals
    _write_trie_atomically(
        path,
        grams,
        quantise(weights).tobytes(),
        quantise((counts - discount) / totals[context_idx]).tobytes(),
    )
    for row in np.flatnonzero(hot_idx >= 0):
        yield _ShardStat(context=int(hashes[row]), weight=float(weights[row]))


def _build_shards(
    rows: Iterator[tuple], model: NgramModel, discount: float, busy_count: int
) -> Iterator[_ShardStat]:
    for (shard, length), batches in groupby(rows, itemgetter(0, 1)):
        grams = aggregate_counts(
            (Grams.from_bytes(payload) for *_, payload in batches if payload), length
        )
        (counts,), path = grams.values, model.trie_path(length, shard)
        if length == 1:
            _write_trie_atomically(
                path, grams, b"", EliasFano.encode(lengths_to_offsets(counts))
            )
        else:
            yield from _smooth(path, grams, model.busy[length - 2], discount)
        hot_grams = grams.take(np.flatnonzero(counts > busy_count))
        hashes = _hash_ngrams(
            hot_grams.names >> _DROPPED_HASH_BITS * (length == 1), hot_grams.columns
        )
        for gram_hash, count in zip(
            hashes.tolist(), hot_grams.values[0].tolist(), strict=True
        ):
            yield _ShardStat(gram=gram_hash, seen=count)
        yield _ShardStat(entries=grams.size)


def _train_ngram_order(
    blocks: DataFrame, length: int, model: NgramModel, discount: float, busy_count: int
) -> DataFrame:
    """Write the tries for one n-gram length and return the shard statistics."""
    source = partial(_count_ngrams, length=length)
    partitioner = partial(_assign_shards, model=model)
    batches_df = build_shuffle_batches(
        blocks.select("payload"), source, partitioner, model.shards
    )
    # Write empty shards too, so that a missing file is always an error.
    all_shards_df = blocks.sparkSession.range(model.shards).selectExpr(
        "int(id)", str(length), "NULL"
    )
    build = partial(
        _build_shards, model=model, discount=discount, busy_count=busy_count
    )
    return materialize(
        map_rows(
            shuffle_batches(batches_df.union(all_shards_df), model.shards),
            build,
            _SHARD_STAT_SCHEMA,
        ),
        "model-shards",
    )


def train_model(
    docs: DataFrame,
    folder: str,
    order: int = ORDER,
    discount: float = DISCOUNT,
    shard_tokens: int = SHARD_TOKENS,
    block_bytes: int = BLOCK_BYTES,
) -> NgramModel:
    """Train on all n-grams of up to `order` tokens in `docs` and save the model to a new `folder` in shared storage.

    Every row is counted, including duplicates, and a null or empty text is a single end token. Empty input
    gives an empty vocabulary. `shard_tokens` and `block_bytes` control task size and do not affect scores.
    """
    if order < 1 or not 0 < discount < 1:
        raise ValueError(
            "the order must be at least 1, and the discount between 0 and 1"
        )
    if files.exists(docs.sparkSession, f"{folder}/1-grams"):
        raise FileExistsError(f"{folder} already holds a model, or a part of one")
    with stored_briefly(_build_blocks(docs, block_bytes), "training-blocks") as blocks:
        n_tokens, n_docs = blocks.agg(
            F.zeroifnull(F.sum("tokens")), F.zeroifnull(F.sum(F.size("ids")))
        ).first()
        model = NgramModel(folder, max(1, math.ceil(n_tokens / shard_tokens)), n_tokens)
        train_order = partial(
            _train_ngram_order, blocks, discount=discount, busy_count=shard_tokens // 4
        )
        stats_df = train_order(1, model)
        model = replace(
            model, distinct_tokens=stats_df.agg(F.sum("entries")).first()[0]
        )
        for length in range(2, order + 1):
            hot_grams_df = (
                stats_df.select("gram", "seen").dropna().orderBy(F.desc("seen"), "gram")
            )
            start_context_hash = int(
                hash_rows([np.array([END])] * (length - 1)).view(np.int64)[0]
            )
            counts = dict(hot_grams_df.take(_MAX_HOT_CONTEXTS)) | {
                start_context_hash: n_docs
            }
            stats_df = train_order(
                length, replace(model, busy=(*model.busy, BusyContexts.of(counts, {})))
            )
            weights = dict(
                stats_df.dropna(subset="context")
                .groupBy("context")
                .sum("weight")
                .collect()
            )
            model = replace(model, busy=(*model.busy, BusyContexts.of(counts, weights)))
    model.save()
    return model


def _lookup_values(buffer, nodes: np.ndarray, default: int) -> np.ndarray:
    values = np.full(len(nodes), default, np.uint8)
    values[nodes >= 0] = np.frombuffer(buffer, np.uint8)[nodes[nodes >= 0]]
    return values


def _look_up(trie: Trie, grams: Grams, model: NgramModel) -> list[np.ndarray]:
    """Return counts for unigrams, or quantised discounted probabilities and backoff weights for longer n-grams."""
    word_ids = trie.vocabulary.find(grams.names)
    *inner_nodes, leaves = trie.walk([word_ids[column] for column in grams.columns])
    if not inner_nodes:
        cum_counts = EliasFano(trie.leaf_values)
        return [cum_counts.at(leaves + 1) - cum_counts.at(np.maximum(leaves, 0))]
    hot_contexts = model.busy[len(inner_nodes) - 1]
    hot_idx = find_sorted_indices(
        hot_contexts.hashes, _hash_ngrams(grams.names, grams.columns[:-1])
    )
    weights = np.where(
        hot_idx >= 0,
        hot_contexts.weight_codes[hot_idx],
        _lookup_values(trie.context_values, inner_nodes[-1], 0),
    )
    return [_lookup_values(trie.leaf_values, leaves, ZERO_CODE), weights]


def _assign_request_ids(grams: Grams, model: NgramModel) -> np.ndarray:
    """Assign a request ID to each n-gram in a block. IDs are consecutive per shard, so they compress well."""
    request_ids = np.empty(grams.size, np.int32)
    request_ids[np.argsort(_assign_shards(grams, model), kind="stable")] = np.arange(
        grams.size
    )
    return request_ids


def _emit_lookup_requests(
    blocks: Iterator[tuple], model: NgramModel
) -> Iterator[tuple[int, Grams]]:
    for block_id, payload in blocks:
        block = Block.from_bytes(payload)
        for length in range(1, model.order + 1):
            grams, _ = _extract_ngrams(block, length)
            yield length, grams._replace(
                values=(),
                tags=[np.full(grams.size, block_id), _assign_request_ids(grams, model)],
            )


def _serve_lookup_requests(
    rows: Iterator[tuple], model: NgramModel
) -> Iterator[tuple[int, Grams]]:
    for (shard, length), batches in groupby(rows, itemgetter(0, 1)):
        fs, fs_path = locate(model.trie_path(length, shard))
        with fs.open_input_file(fs_path) as file:
            trie = Trie(file)
            for requests in (Grams.from_bytes(payload) for *_, payload in batches):
                yield length, Grams(
                    requests.names[:0],
                    (),
                    _look_up(trie, requests, model),
                    requests.tags,
                )


def _partition_by_block(replies: Grams, addresses: int) -> np.ndarray:
    return (replies.tags[0] % addresses).astype(np.min_scalar_type(addresses))


def _score_block(
    block_id: int, block: Block, replies: Mapping[int, list[bytes]], model: NgramModel
) -> list[list]:
    """Return each text's token count, in-vocabulary token count, and unigram and full-model log10 probabilities."""
    for length in range(1, model.order + 1):
        grams, token_to_gram = _extract_ngrams(block, length)
        results = np.full((2, grams.size), -1)
        for _, _, values, (block_ids, request_ids) in map(
            Grams.from_bytes, replies[length]
        ):
            results[:, request_ids[block_ids == block_id]] = np.array(values)[
                :, block_ids == block_id
            ]
        if results.min() < 0:
            raise RuntimeError(f"some {length}-grams of block {block_id} got no reply")
        results = results[:, _assign_request_ids(grams, model)[token_to_gram]]
        if length == 1:
            is_known = results[0] > 0
            probability = unigram_probability = (results[0] + 1) / (
                model.train_tokens + model.distinct_tokens + 1
            )
        else:
            probability = (
                PROBABILITY_OF_CODE[results[0]]
                + PROBABILITY_OF_CODE[results[1]] * probability
            )
    token_metrics = (
        is_known.astype(np.int64),
        np.log10(unigram_probability),
        np.log10(probability),
    )
    return [
        block.lengths.tolist(),
        *(np.add.reduceat(values, block.starts).tolist() for values in token_metrics),
    ]


def _score_partition(rows: Iterator[tuple], model: NgramModel) -> Iterator[tuple]:
    for _, group in groupby(rows, itemgetter(0)):
        blocks, replies = [], defaultdict(list)
        for _, length, payload, block_id, doc_ids in group:
            if block_id is None:
                replies[length].append(payload)
            else:
                blocks.append((block_id, payload, doc_ids))
        for block_id, payload, doc_ids in blocks:
            yield from zip(
                doc_ids,
                *_score_block(block_id, Block.from_bytes(payload), replies, model),
                strict=True,
            )


def score_documents(
    docs: DataFrame, model: NgramModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score each row, returning `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens) and two log10 probabilities.

    `score` uses the full model and `base_score` uses unigrams only. A null or empty text is scored as a
    single end token.
    """
    blocks = materialize(_build_blocks(docs, block_bytes), "scoring-blocks")
    emit_requests = partial(_emit_lookup_requests, model=model)
    shard_partitioner = partial(_assign_shards, model=model)
    requests_df = build_shuffle_batches(
        blocks.select("block", "payload"),
        emit_requests,
        shard_partitioner,
        model.shards,
    )

    # Use an odd partition count to avoid skew, since block IDs mostly differ by multiples of a power of two.
    n_partitions = blocks.count() | 1
    serve_requests = partial(_serve_lookup_requests, model=model)
    block_partitioner = partial(_partition_by_block, addresses=n_partitions)
    replies_df = materialize(
        build_shuffle_batches(
            shuffle_batches(requests_df, model.shards),
            serve_requests,
            block_partitioner,
            n_partitions,
        ),
        "replies",
    )
    keyed_blocks_df = blocks.select(
        (F.col("block") % n_partitions).cast("int").alias("address"),
        "payload",
        "block",
        "ids",
    )
    colocated_df = shuffle_batches(
        replies_df.unionByName(keyed_blocks_df, allowMissingColumns=True), n_partitions
    )
    return map_rows(colocated_df, partial(_score_partition, model=model), _SCORE_SCHEMA)
