"""Read and write trees in MLlib's saved model format, its only way to import or export trees."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Row

from cardrisk.models.bins import ROOT_NODE_ID
from cardrisk.models.growing import N_ROWS, RESIDUAL, WEIGHT, Tree
from cardrisk.sources.folders import Folder
from cardrisk.sources.tables import create_literal_df

_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
    "numCategories: int>>"
)
_TREES_SCHEMA = "treeID int, metadata string, weights double"
_LEAF_SENTINEL = -1


def write_booster(
    folder: Folder,
    trees: Sequence[Tree],
    thresholds: Sequence[np.ndarray],
    params: dict,
) -> None:
    """Write an MLlib GBT model with the given ``params``. Nodes have gains, but impurity is NaN."""
    spark = folder.spark

    def build_metadata(class_name: str, param_map: dict, **sizes: int) -> str:
        identity = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": class_name.partition(".")[2],
        }
        save_info = {"timestamp": 0, "sparkVersion": spark.version}
        return json.dumps(
            identity
            | save_info
            | {"paramMap": param_map, "defaultParamMap": {}}
            | sizes
        )

    sizes = {"numFeatures": len(thresholds), "numTrees": len(trees)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", params, **sizes
    )
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel", {})
    tree_rows = [
        (tree_id, tree_metadata, tree.weight) for tree_id, tree in enumerate(trees)
    ]
    node_rows = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _iter_node_records(tree, thresholds)
    ]

    create_literal_df(spark, [(model_metadata,)], "value string").write.text(
        (folder / "metadata").path
    )
    (folder / "treesMetadata").replace_rows(
        create_literal_df(spark, tree_rows, _TREES_SCHEMA).coalesce(1)
    )
    (folder / "data").replace_rows(
        create_literal_df(spark, node_rows, _NODES_SCHEMA).coalesce(1)
    )


def read_nodes(folder: Folder, n_trees: int) -> list[list[Row]]:
    """Read each tree's nodes from a saved MLlib model, in depth-first order from the root."""
    nodes_df = (folder / "data").read_rows().select("treeID", "nodeData.*")
    nodes = [[] for _ in range(n_trees)]
    for node in sorted(nodes_df.collect(), key=lambda node: node.id):
        nodes[node.treeID].append(node)
    return nodes


def _iter_node_records(tree: Tree, thresholds: Sequence[np.ndarray]) -> Iterator[tuple]:
    # A node ID's bits encode its path from the root, so sorting by binary string is depth first.
    mllib_ids = {
        node: mllib_id for mllib_id, node in enumerate(sorted(tree.sums, key=bin))
    }
    for node, mllib_id in mllib_ids.items():
        sums = tree.sums[node].tolist()
        split_fields = (
            -1.0,
            _LEAF_SENTINEL,
            _LEAF_SENTINEL,
            (_LEAF_SENTINEL, [], _LEAF_SENTINEL),
        )
        if node in tree.splits:
            feature, split_bin = tree.splits[node]
            split = (feature, [thresholds[feature][split_bin]], _LEAF_SENTINEL)
            split_fields = (
                tree.gains[node],
                mllib_ids[2 * node],
                mllib_ids[2 * node + 1],
                split,
            )
        impurity_stats = [sums[WEIGHT], sums[RESIDUAL], math.nan]
        yield mllib_id, tree.prediction(node), math.nan, impurity_stats, int(
            sums[N_ROWS]
        ), *split_fields
