"""The fraud model: a feature step and an additive tree ensemble, represented as plain data."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

from riskloom.functions.balances import FeatureStep
from riskloom.schema import FEATURES

NODE_SCHEMA = "tree int, node int, feature string, threshold double, missing_left boolean, leaf double"


@dataclass(frozen=True)
class Split:
    """A decision node. Values strictly below `threshold` go left, others right; missing ones follow `missing_left`."""

    feature: str
    threshold: float
    missing_left: bool
    left: "Tree"
    right: "Tree"

    def __post_init__(self):
        if self.feature not in FEATURES:
            raise ValueError(f"a split uses the unknown feature {self.feature!r}")
        if math.isnan(self.threshold):
            raise ValueError(f"a split on {self.feature} has no usable threshold")


# A leaf node is represented by its float value.
Tree = Split | float


@dataclass(frozen=True)
class FraudModel:
    """A boosted tree ensemble. A row's margin is `base_margin` plus its leaf values, summed in tree order.

    A persisted model also has a `version`, the `name` it is versioned under, and its training `run_id`.
    """

    base_margin: float
    trees: tuple[Tree, ...]
    feature_step: FeatureStep = FeatureStep()
    version: int | None = None
    name: str | None = None
    run_id: str | None = None

    def first_trees(self, num_trees: int) -> "FraudModel":
        """Return the model truncated to its first `num_trees` boosting iterations."""
        return replace(self, trees=self.trees[:num_trees], version=None)

    def splits(self) -> Iterator[Split]:
        """Yield every split node in the ensemble, in no particular order."""
        stack = list(self.trees)
        while stack:
            node = stack.pop()
            if isinstance(node, Split):
                yield node
                stack += [node.left, node.right]

    def split_counts(self) -> Counter[str]:
        """Count the splits on each feature."""
        return Counter(split.feature for split in self.splits())

    def thresholds(self, feature: str) -> list[float]:
        """Return the feature's distinct split thresholds, ascending. The margin can change only at these values."""
        return sorted(
            {split.threshold for split in self.splits() if split.feature == feature}
        )


def trees_from_nodes(nodes: Iterable[Mapping]) -> tuple[Tree, ...]:
    """Deserialize trees from node records. Node 0 is the root, and node n has children 2n+1 and 2n+2."""
    nodes_by_tree = defaultdict(dict)
    for node in nodes:
        nodes_by_tree[node["tree"]][node["node"]] = node

    def build_subtree(tree_id: int, node_id: int) -> Tree:
        node = nodes_by_tree[tree_id].get(node_id)
        if node is None:
            raise ValueError(f"tree {tree_id} lacks node {node_id}")
        if node["feature"] is None:
            return node["leaf"]
        children = build_subtree(tree_id, 2 * node_id + 1), build_subtree(
            tree_id, 2 * node_id + 2
        )
        return Split(
            node["feature"], node["threshold"], node["missing_left"], *children
        )

    return tuple(build_subtree(tree_id, 0) for tree_id in sorted(nodes_by_tree))


def trees_to_nodes(trees: Iterable[Tree]) -> list[dict]:
    """Serialize trees to node records. This is the inverse of `trees_from_nodes`."""

    def flatten(tree_id: int, node_id: int, tree: Tree) -> Iterator[dict]:
        node_key = {"tree": tree_id, "node": node_id}
        if isinstance(tree, Split):
            split_fields = {
                "feature": tree.feature,
                "threshold": tree.threshold,
                "missing_left": tree.missing_left,
            }
            yield node_key | split_fields | {"leaf": None}
            yield from flatten(tree_id, 2 * node_id + 1, tree.left)
            yield from flatten(tree_id, 2 * node_id + 2, tree.right)
        else:
            yield node_key | {
                "feature": None,
                "threshold": None,
                "missing_left": None,
                "leaf": tree,
            }

    return [
        node for tree_id, tree in enumerate(trees) for node in flatten(tree_id, 0, tree)
    ]
