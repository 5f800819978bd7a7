"""Histogram-based training of gradient-boosted trees.

Binned rows are cached as blocks of arrays, about 20 bytes per row. Each tree level is one Spark job: tasks aggregate
their blocks into per-node histograms, these are merged by node, and only each node's best split is collected.
"""

import math
import operator
import sys
from collections.abc import Container, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame, Row

from riskloom.shipping import ship_package

# Bin indices by feature, labels (-1 or 1) and weights for a block of rows.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# A leaf's partial histograms by task. If there is a `_PARENT` entry, the others belong to the sibling and are
# subtracted from it.
_HistogramSlices = list[tuple[int, np.ndarray]]
# A leaf's position and its partial histograms.
_Partials = tuple[int, _HistogramSlices]

_PARENT = -1
_BLOCK_SCHEMA = "part bigint, number bigint, bins binary, signs binary, weights binary"
_BATCHES_PER_BLOCK = 4
_NODES_PER_PASS = 128
_PARTIALS_PER_TASK = 128
_MAX_CACHED_LEVELS = 8
_MAX_EXPONENT = 709.0


@dataclass(frozen=True)
class Node:
    """A leaf, or a split that sends a row left if its bin for `feature` is at most `last_left_bin`.

    `sums` holds totals over the node's rows: weight, weighted target, weighted squared target and row count.
    """

    sums: np.ndarray
    value: float
    feature: int | None = None
    last_left_bin: int = 0
    gain: float = 0.0


# Nodes keyed by position. Node 0 is the root, and node n has children 2n+1 and 2n+2.
BinnedTree = dict[int, Node]
# The ensemble trained so far, as (tree, weight) pairs.
_WeightedTrees = list[tuple[BinnedTree, float]]


def child_positions(position: int) -> tuple[int, int]:
    return 2 * position + 1, 2 * position + 2


def variance(sums: np.ndarray) -> np.ndarray:
    weight, total, sum_squares, _ = sums
    return (sum_squares - total * total / weight) / weight


def binned_blocks(
    rows: DataFrame, thresholds: Sequence[np.ndarray], tasks: int
) -> RDD[Block]:
    """Bin rows and pack them into blocks across `tasks` partitions.

    The input columns must be the label (0 or 1), the weight and the features, in that order.
    """
    ship_package(rows.sparkSession)
    bin_dtype = np.min_scalar_type(max(map(len, thresholds)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, group in enumerate(
            iter(lambda: list(islice(batches, _BATCHES_PER_BLOCK)), [])
        ):
            labels, weights, *features = (
                column.to_numpy() for column in pa.Table.from_batches(group).columns
            )
            arrays = {
                "bins": np.array(
                    list(map(np.searchsorted, thresholds, features)), bin_dtype
                ),
                "signs": (2 * labels - 1).astype(np.int8),
                "weights": weights.astype(np.float64),
            }
            block_key = {
                "part": [TaskContext.get().partitionId()],
                "number": [block_index],
            }
            yield pa.record_batch(
                block_key | {name: [array.tobytes()] for name, array in arrays.items()}
            )

    def unpack(row: Row) -> Block:
        bins = np.frombuffer(row.bins, bin_dtype).reshape(len(thresholds), -1)
        return (
            bins,
            np.frombuffer(row.signs, np.int8),
            np.frombuffer(row.weights, np.float64),
        )

    packed = rows.mapInArrow(pack, _BLOCK_SCHEMA)
    return (
        packed.repartitionById(tasks, packed.part.cast("int"))
        .sortWithinPartitions("part", "number")
        .rdd.map(unpack)
    )


def grow_trees(
    blocks: RDD[Block], bin_count: int, tree_weights: Sequence[float], max_depth: int
) -> list[BinnedTree]:
    """Fit one regression tree per weight: the first to the labels, the rest to the log-loss pseudo-residuals."""
    ensemble: _WeightedTrees = []
    for weight in tree_weights:
        ensemble.append(
            (_prune_tree(_grow_tree(blocks, bin_count, ensemble, max_depth)), weight)
        )
    return [tree for tree, _ in ensemble]


def _grow_tree(
    blocks: RDD[Block], bin_count: int, grown: _WeightedTrees, max_depth: int
) -> BinnedTree:
    num_partitions = blocks.getNumPartitions()
    # Large fits use histogram subtraction: aggregate only the smaller child and subtract it from the parent. Tasks read
    # the parent's histogram from the shuffle output of its pass, so it never leaves the executors.
    cached_levels = min(max_depth - 1, _MAX_CACHED_LEVELS) if num_partitions > 1 else 0
    tree = {0: Node(np.zeros(4), 0.0)}
    node_queue = [0]
    parent_histograms = {}
    while node_queue:
        positions, node_queue = (
            node_queue[:_NODES_PER_PASS],
            node_queue[_NODES_PER_PASS:],
        )
        parents = {
            position: parent_histograms.pop(position)
            for position in positions
            if position in parent_histograms
        }
        sources = {
            position: _sibling_position(position) if position in parents else position
            for position in positions
        }
        partials = blocks.mapPartitionsWithIndex(
            partial(_build_partial_histograms, grown, tree, sources, bin_count)
        )
        if num_partitions > 1:
            parent_partials = [
                rdd.flatMap(partial(_propagate_parent_histogram, set(parents)))
                for rdd in set(parents.values())
            ]
            num_reducers = math.ceil(
                len(positions) * num_partitions / _PARTIALS_PER_TASK
            )
            partials = reduce(RDD.union, parent_partials, partials).reduceByKey(
                operator.add, num_reducers, int
            )
        histograms = partials.mapValues(_merge_histograms)
        for position, node, split_sums in sorted(
            histograms.map(partial(_find_best_split, tree)).collect()
        ):
            if position == 0:
                tree[0] = _make_leaf(node.sums)
            if node.gain > 0 and _depth(position) < max_depth:
                tree[position] = node
                # Histograms are built only for leaves, so a sibling in a later pass can no longer subtract this node.
                parent_histograms.pop(_sibling_position(position), None)
                for child, child_sums in zip(
                    child_positions(position), split_sums, strict=True
                ):
                    tree[child] = _make_leaf(child_sums)
                    if (
                        _depth(child) < max_depth
                        and abs(variance(child_sums)) >= sys.float_info.epsilon
                    ):
                        node_queue.append(child)
                        if (
                            _depth(position) < cached_levels
                            and 2 * child_sums[3] > node.sums[3]
                        ):
                            parent_histograms[child] = histograms
    return tree


def _sibling_position(position: int) -> int:
    return position + 1 if position % 2 else position - 1


def _depth(position: int) -> int:
    return (position + 1).bit_length() - 1


def _make_leaf(sums: np.ndarray) -> Node:
    return Node(sums, float(sums[1] / sums[0]))


def _prune_tree(tree: BinnedTree) -> BinnedTree:
    """Return a copy of the tree, collapsing splits whose leaves all predict the same value."""
    pruned = dict(tree)
    for position in sorted(tree, reverse=True):
        if tree[position].feature is not None:
            left, right = child_positions(position)
            if (
                pruned[left].feature is None
                and pruned[right].feature is None
                and pruned[left].value == pruned[right].value
            ):
                pruned[position] = Node(tree[position].sums, pruned[left].value)
                del pruned[left], pruned[right]
    return pruned


def _assign_leaves(tree: BinnedTree, bins: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Return the leaf positions from left to right, and each row's index into that list."""
    leaves = []
    index_type = np.min_scalar_type(len(tree)).type

    def traverse(position: int) -> np.ndarray:
        node = tree[position]
        if node.feature is None:
            leaves.append(position)
            return index_type(len(leaves) - 1)
        left, right = map(traverse, child_positions(position))
        return left + (bins[node.feature] > node.last_left_bin) * (right - left)

    return leaves, np.broadcast_to(traverse(0), bins.shape[1])


def _compute_pseudo_residuals(
    grown: _WeightedTrees, bins: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    if not grown:
        return signs
    margins = np.zeros(len(signs))
    for tree, weight in grown:
        leaves, leaf_indices = _assign_leaves(tree, bins)
        margins += np.take([tree[leaf].value * weight for leaf in leaves], leaf_indices)
    # np.exp rounds differently across CPUs. Margins repeat, so calling math.exp once per distinct value is cheap.
    exponents = pa.array(
        np.minimum(2 * signs * margins, _MAX_EXPONENT)
    ).dictionary_encode()
    exp_values = np.fromiter(map(math.exp, exponents.dictionary.to_numpy()), np.float64)
    return 4 * signs / (1 + exp_values[exponents.indices.to_numpy()])


def _build_partial_histograms(
    grown: _WeightedTrees,
    tree: BinnedTree,
    sources: Mapping[int, int],
    bin_count: int,
    task: int,
    blocks: Iterable[Block],
) -> Iterator[_Partials]:
    """For each position in `sources`, yield this task's partial histogram of its source leaf.

    A histogram holds the four `Node.sums` statistics by feature and bin.
    """
    leaf_offsets = {
        leaf: slot * bin_count for slot, leaf in enumerate(set(sources.values()))
    }
    total_bins = len(leaf_offsets) * bin_count
    sums = None
    for block in blocks:
        leaves, leaf_indices = _assign_leaves(tree, block[0])
        bin_offsets = np.take(
            [leaf_offsets.get(leaf, -1) for leaf in leaves], leaf_indices
        )
        if len(leaf_offsets) < len(leaves):
            active_rows = np.flatnonzero(bin_offsets >= 0)
            bin_offsets, *block = (
                array.take(active_rows, axis=-1) for array in (bin_offsets, *block)
            )
        bins, signs, weights = block
        if sums is None:
            sums = np.zeros((4, len(bins), total_bins))
        targets = _compute_pseudo_residuals(grown, bins, signs)
        weighted_targets = weights * targets
        row_stats = weights, weighted_targets, weighted_targets * targets, None
        for feature, feature_bins in enumerate(bins):
            flat_bins = bin_offsets + feature_bins
            for stat_index, values in enumerate(row_stats):
                sums[stat_index, feature] += np.bincount(flat_bins, values, total_bins)
    if sums is not None:
        for position, leaf in sources.items():
            yield position, [
                (task, sums[:, :, leaf_offsets[leaf] : leaf_offsets[leaf] + bin_count])
            ]


def _propagate_parent_histogram(
    heirs: Container[int], parent: tuple[int, np.ndarray]
) -> list[_Partials]:
    """Re-key a parent's histogram by its child's position, if that child is in `heirs`."""
    position, histogram = parent
    return [
        (child, [(_PARENT, histogram)])
        for child in child_positions(position)
        if child in heirs
    ]


def _merge_histograms(shares: _HistogramSlices) -> np.ndarray:
    # Sum in a fixed order so that floating-point rounding breaks ties the same way in every run.
    by_task = dict(sorted(shares))
    parent = by_task.pop(_PARENT, None)
    histogram = sum(by_task.values())
    if parent is not None:
        histogram = parent - histogram
        histogram[:, histogram[3] == 0] = 0
    return histogram


def _find_best_split(tree: BinnedTree, leaf: tuple[int, np.ndarray]) -> tuple:
    """Return the leaf's position, the first split with the largest variance reduction, and both children's sums."""
    position, histogram = leaf
    left = histogram.cumsum(axis=2)
    right = left[:, :, -1:] - left
    node_sums = tree[position].sums if position else left[:, 0, 0] + right[:, 0, 0]
    weight = left[0] + right[0]
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            variance(node_sums)
            - left[0] / weight * variance(left)
            - right[0] / weight * variance(right)
        )
    gains[(left[3] == 0) | (right[3] == 0) | ~np.isfinite(gains)] = -np.inf
    feature, split_bin = map(int, np.unravel_index(gains.argmax(), gains.shape))
    node = replace(
        _make_leaf(node_sums),
        feature=feature,
        last_left_bin=split_bin,
        gain=float(gains[feature, split_bin]),
    )
    split_sums = left[:, feature, split_bin], right[:, feature, split_bin]
    return position, node, split_sums
