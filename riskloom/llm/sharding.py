"""Split a corpus into shards of nearly equal size, co-locating related documents.

Uses balanced label propagation (Ugander and Backstrom, 2013). Nodes start from a balanced assignment. In
each pass every node proposes a move to the shard holding most of its neighbours, and moves are
approved, best first, as long as every shard stays within its quota.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import chain, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tables import document_key, materialize, text_or_empty
from riskloom.operators.ordering import running_totals
from riskloom.operators.skew import find_hot_keys, hot_keys_from_counts, salted_join
from riskloom.session import create_small_dataframe

SHARDS = 8
SLACK = 0.002
PASSES = 6
PARAGRAPH_BYTES = 200

# Small nodes are hashed into this many buckets per shard. A node larger than an average bucket gets its own.
_BUCKETS_PER_SHARD = 1024

# Moves are approved in groups by source, target, gain and hash bucket, with about this many groups per gain level.
_MOVE_GROUPS = 8192
_GAIN_LEVELS = 4


class MoveGroup(NamedTuple):
    """Proposed moves with the same source and target and a similar gain. Sorts by ascending gain per byte (`worth`)."""

    worth: float
    shard: int
    target: int
    lot: int
    size: int


def _assign_balanced_shards(
    nodes: DataFrame, num_shards: int, total_size: int
) -> tuple[DataFrame, list[int]]:
    """Greedily assign buckets, largest first, to the least loaded shard. Return the assignments and shard loads."""
    num_buckets = num_shards * _BUCKETS_PER_SHARD
    is_large = F.col("size") > total_size / num_buckets
    bucket = F.when(is_large, F.col("node")).otherwise(
        F.pmod(F.xxhash64("node"), F.lit(num_buckets))
    )
    bucketed = nodes.withColumn("lot", bucket)
    loads = [(0, shard) for shard in range(num_shards)]
    placement = []
    for bucket, size in sorted(
        bucketed.groupBy("lot").sum("size").collect(), key=lambda row: (-row[1], row[0])
    ):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placement.append((bucket, shard))
    assigned = bucketed.join(
        F.broadcast(
            create_small_dataframe(nodes.sparkSession, placement, "lot long, shard int")
        ),
        "lot",
    )
    return assigned.select("node", "size", "shard"), [
        load for load, _ in sorted(loads, key=lambda entry: entry[1])
    ]


def approve_moves_within_quotas(
    move_groups: Sequence[MoveGroup],
    loads: Sequence[int],
    min_load: float,
    max_load: float,
) -> tuple[list[MoveGroup], list[int]]:
    """Approve all moves, then revert the lowest-gain ones that push a shard above or below its quota.

    Opposite moves cancel out, so far more are approved than spare capacity alone would allow. `loads` must
    be within the quotas, and the returned loads are too.
    """
    loads, approved = list(loads), defaultdict(list)
    for group in sorted(move_groups, reverse=True):
        approved[group.shard, group.target].append(group)
        loads[group.target] += group.size
        loads[group.shard] -= group.size

    def imbalance_increase(group: MoveGroup) -> int:
        return group.size * (group.size + loads[group.shard] - loads[group.target])

    shards = range(len(loads))
    while max(loads) > max_load or min(loads) < min_load:
        if max(loads) - max_load >= min_load - min(loads):
            shard_pairs = product(shards, [loads.index(max(loads))])
        else:
            shard_pairs = product([loads.index(min(loads))], shards)
        group = min(
            (approved[pair][-1] for pair in shard_pairs if approved[pair]),
            key=imbalance_increase,
        )
        approved[group.shard, group.target].pop()
        loads[group.target] -= group.size
        loads[group.shard] += group.size
    return sorted(chain.from_iterable(approved.values())), loads


def _is_move_allowed(num_shards: int, iteration: int) -> Column:
    """Allow moves in one direction per shard pair, alternating each pass so that neighbours never swap."""
    distance = F.pmod(F.col("target") - F.col("shard"), F.lit(num_shards))
    is_forward = (2 * distance < num_shards) | (
        (2 * distance == num_shards) & (F.col("shard") < F.col("target"))
    )
    return (distance > 0) & (is_forward == (iteration % 2 == 0))


def _propose_moves(
    assigned: DataFrame,
    edges: DataFrame,
    hot_keys: dict[int, int],
    num_shards: int,
    iteration: int,
) -> DataFrame:
    """Return the assigned nodes, each with the `target` that most reduces its edge cut, if any, and that `gain`."""
    neighbours = assigned.selectExpr("node AS neighbour", "shard AS target")
    edge_counts = (
        salted_join(edges, neighbours, ["neighbour"], hot_keys=hot_keys)
        .groupBy("node", "target")
        .count()
    )
    best_move = F.max(
        F.when(_is_move_allowed(num_shards, iteration), F.struct("count", "target"))
    )
    local_edge_count = F.sum(
        F.when(F.col("target") == F.col("shard"), F.col("count")).otherwise(0)
    )
    num_buckets = max(1, _MOVE_GROUPS // num_shards**2)
    bucket = F.least("gain", F.lit(_GAIN_LEVELS)) * num_buckets + F.pmod(
        F.xxhash64("node", F.lit(iteration)), F.lit(num_buckets)
    )
    return (
        edge_counts.join(assigned, "node")
        .groupBy("node", "size", "shard")
        .agg(
            best_move["target"].alias("target"),
            (best_move["count"] - local_edge_count).alias("gain"),
        )
        .withColumn("lot", F.when(F.col("gain") > 0, bucket))
    )


def partition_graph(
    nodes: DataFrame,
    links: DataFrame,
    num_shards: int = SHARDS,
    slack: float = SLACK,
    passes: int = PASSES,
) -> DataFrame:
    """Assign each distinct `node`, weighted by `size`, to a `shard`, cutting few (`node`, `neighbour`) edges.

    Shard sizes deviate from the mean by at most the fraction `slack`. Because nodes are indivisible, the
    tolerance is never less than half the average node size or the initial assignment's imbalance. The
    amount of data collected and broadcast is bounded by the number of shards.
    """
    total_size, avg_node_size = nodes.agg(
        F.zeroifnull(F.sum("size")), F.zeroifnull(F.avg("size"))
    ).first()
    initial, loads = _assign_balanced_shards(nodes, num_shards, total_size)
    mean_load = total_size / num_shards
    tolerance = math.ceil(
        max(
            slack * mean_load,
            avg_node_size / 2,
            max(loads) - mean_load,
            mean_load - min(loads),
        )
    )

    symmetric_edges = links.filter("node != neighbour").selectExpr(
        "stack(2, node, neighbour, neighbour, node)"
    )
    edges = materialize(
        symmetric_edges.toDF("node", "neighbour").distinct(), "shard-edges"
    )
    hot_keys = find_hot_keys(edges, ["neighbour"])
    assigned, idle_passes = initial, 0
    for iteration in range(passes):
        proposals = materialize(
            _propose_moves(assigned, edges, hot_keys, num_shards, iteration),
            "shard-requests",
        )
        move_keys = ["shard", "target", "lot"]
        grouped = (
            proposals.dropna(subset="lot")
            .groupBy(move_keys)
            .agg(F.sum("gain") / F.sum("size"), F.sum("size"))
        )
        move_groups = [
            MoveGroup(gain_per_byte, *key, size)
            for *key, gain_per_byte, size in grouped.collect()
        ]
        approved, loads = approve_moves_within_quotas(
            move_groups, loads, mean_load - tolerance, mean_load + tolerance
        )
        moves = [
            (group.shard, group.target, group.lot, group.target) for group in approved
        ]
        moves = create_small_dataframe(
            nodes.sparkSession, moves, "shard int, target int, lot long, moved int"
        )
        assigned = proposals.join(F.broadcast(moves), move_keys, "left").select(
            "node", "size", F.coalesce("moved", "shard").alias("shard")
        )
        idle_passes = 0 if approved else idle_passes + 1
        if idle_passes == 2:
            break
    linked_nodes = assigned.selectExpr("node", "shard AS moved")
    return initial.join(linked_nodes, "node", "left").select(
        "node", F.coalesce("moved", "shard").alias("shard")
    )


def _node_id(df: DataFrame, num_shards: int) -> Column:
    """Map identical texts to one node id, splitting the few groups larger than a shard into ~1/4-shard nodes."""
    mean_load = df.agg(F.zeroifnull(F.sum("size"))).first()[0] / num_shards
    oversized = (
        df.groupBy("text_hash")
        .agg(F.sum("size").alias("size"))
        .filter(F.col("size") > mean_load)
    )
    split_counts = {
        text_hash: math.ceil(4 * size / mean_load)
        for text_hash, size in oversized.collect()
    }
    if not split_counts:
        return F.col("text_hash")
    num_splits = F.map_from_arrays(
        F.lit(list(split_counts)), F.lit(list(split_counts.values()))
    )[F.col("text_hash")]
    return F.xxhash64("text_hash", F.pmod(F.xxhash64("doc_key"), num_splits))


def shard_documents(
    docs: DataFrame,
    num_shards: int = SHARDS,
    slack: float = SLACK,
    passes: int = PASSES,
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `text_crc32`, `shard` and `slot` (consecutive from 0 within a shard).

    A document's size is its UTF-8 byte length plus 1; null and empty texts have size 1 and count as identical.
    Identical texts get adjacent slots in one shard, unless their combined size exceeds a shard. Documents are
    linked if they share a line of at least `PARAGRAPH_BYTES`; each links only to the first node with that line.
    Duplicate rows each get their own slot.
    """
    text = text_or_empty()
    paragraphs = F.filter(
        F.split(text, "\n"), lambda line: F.octet_length(line) >= PARAGRAPH_BYTES
    )
    doc_features = docs.select(
        "doc_id",
        document_key().alias("doc_key"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        F.array_distinct(F.transform(paragraphs, lambda line: F.xxhash64(line))).alias(
            "paragraphs"
        ),
    )
    df = materialize(doc_features, "documents")
    df = df.withColumn("node", _node_id(df, num_shards))
    nodes = df.groupBy("node").agg(
        F.sum("size").alias("size"), F.first("paragraphs").alias("paragraphs")
    )
    nodes = materialize(nodes, "shard-nodes")

    postings = nodes.select("node", F.explode("paragraphs").alias("paragraph"))
    shared = postings.groupBy("paragraph").agg(
        F.min("node").alias("neighbour"), F.count("*").alias("holders")
    )
    shared = materialize(shared.filter("holders > 1"), "shared-paragraphs")
    links = salted_join(
        postings,
        shared,
        ["paragraph"],
        hot_keys=hot_keys_from_counts(shared, ["paragraph"], "holders"),
    )

    assigned = partition_graph(
        nodes.select("node", "size"), links, num_shards, slack, passes
    )
    sharded = materialize(
        salted_join(df.drop("paragraphs"), assigned, ["node"]), "sharded"
    )
    numbered = running_totals(
        sharded, ["shard"], ["node", "doc_key"], {"slot": F.lit(1).cast("long")}
    )
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot")
    )
