"""Vectorized NumPy inference for a tree ensemble on batches of compact vectors."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Row

# A position in the compact vector and, if that position is categorical, the level to match.
FeatureSource = tuple[int, int | None]
# Node ID, left child, right child, split feature and threshold (values up to it go left).
SplitNode = tuple[int, int, int, FeatureSource, float]


@dataclass(frozen=True)
class Forest:
    """Per-tree split nodes (``forks``, children first), leaf IDs (``ends``) and leaf margin ``values``.

    Each split is evaluated for a whole batch at once, and one-hot indicators are only computed
    when a split uses them.
    """

    forks: list[list[SplitNode]]
    ends: list[list[int]]
    values: list[np.ndarray]

    @classmethod
    def of(
        cls,
        nodes: Sequence[Sequence[Row]],
        weights: Sequence[float],
        width: int,
        n_levels: Mapping[int, int],
    ) -> Forest:
        """Build from each tree's saved nodes, numbered depth first, for vectors of size ``width``."""
        sources = [
            (position, level)
            for position in range(width)
            for level in (range(n_levels[position]) if position in n_levels else [None])
        ]

        def to_split_node(node: Row) -> SplitNode:
            feature, (threshold,), _ = node.split
            return node.id, node.leftChild, node.rightChild, sources[feature], threshold

        leaves = [[node for node in tree if node.leftChild < 0] for tree in nodes]
        return cls(
            [
                [to_split_node(node) for node in reversed(tree) if node.leftChild >= 0]
                for tree in nodes
            ],
            [[leaf.id for leaf in tree_leaves] for tree_leaves in leaves],
            [
                w * np.array([leaf.prediction for leaf in tree_leaves])
                for tree_leaves, w in zip(leaves, weights)
            ],
        )

    def leaves(self, compact: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, yield every row's leaf index, numbered left to right."""
        used_sources = {source for tree in self.forks for *_, source, _ in tree}
        columns = np.ascontiguousarray(compact.T)
        features = {
            (position, level): (
                columns[position]
                if level is None
                else (columns[position] == level).astype(float)
            )
            for position, level in used_sources
        }
        for split_nodes, leaf_ids in zip(self.forks, self.ends):
            index_dtype = np.min_scalar_type(len(leaf_ids))
            subtree_leaves = dict(
                zip(leaf_ids, np.arange(len(leaf_ids), dtype=index_dtype))
            )
            for node, left, right, source, threshold in split_nodes:
                left_leaves = subtree_leaves.pop(left)
                right_leaves = subtree_leaves.pop(right)
                leaf_indices = (
                    (features[source] <= threshold)
                    .view(np.uint8)
                    .astype(index_dtype, copy=False)
                )
                leaf_indices *= left_leaves ^ right_leaves
                leaf_indices ^= right_leaves
                subtree_leaves[node] = leaf_indices
            yield np.broadcast_to(subtree_leaves[0], len(compact))

    def probabilities(self, compact: np.ndarray) -> np.ndarray:
        """Return the fraud probability for each row."""
        margin = np.zeros(len(compact))
        for leaf_values, leaf_indices in zip(self.values, self.leaves(compact)):
            margin += leaf_values.take(leaf_indices.astype(np.intp))
        with np.errstate(over="ignore"):
            return 1 - 1 / (1 + np.exp(2 * margin))
