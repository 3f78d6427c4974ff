"""Plain Python representation of boosted trees for vectorized scoring of row blocks in tasks."""

import json
import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import SparkSession

from tallyhouse.sources.filesystem import write_text
from tallyhouse.sources.tables import create_literal_table
from tallyhouse.sources.workspace import create_temp_folder

LEAF = -1

_DEBUG_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
_NODE_DATA_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>,
        rawCount: bigint, gain: double, leftChild: int, rightChild: int,
        split: struct<
            featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""


class Node(NamedTuple):
    """A tree node that routes rows to `left` if `feature` <= `threshold`, otherwise to `right`.

    A leaf has `feature` set to `LEAF` and predicts `value`.
    """

    value: float = 0.0
    feature: int = LEAF
    threshold: float = 0
    left: int = LEAF
    right: int = LEAF


class NodeStats(NamedTuple):
    """A node's training statistics. `gain` is the impurity reduction from its split."""

    n_rows: int
    variance: float = math.nan
    gain: float = -1.0


# The root is at index 0, and every node precedes its children.
type Tree = list[Node]


def predict_leaf_indices(tree: Tree, features: Sequence[np.ndarray]) -> np.ndarray:
    """Return each row's leaf index, given one array of values per feature."""
    index_type = np.min_scalar_type(-len(tree)).type

    def traverse(node_id: int) -> np.ndarray:
        node = tree[node_id]
        if node.feature == LEAF:
            return index_type(node_id)
        left = traverse(node.left)
        right = traverse(node.right)
        # Arithmetic on int8 is several times faster than `np.where`.
        return left + (features[node.feature] > node.threshold).view(np.int8) * (
            right - left
        )

    return np.broadcast_to(traverse(0), len(features[0]))


def predictions(
    tree: Tree, features: Sequence[np.ndarray], weight: float
) -> np.ndarray:
    """Return the tree's weighted contribution to each row's margin."""
    return np.array([node.value * weight for node in tree]).take(
        predict_leaf_indices(tree, features)
    )


def extract_trees(ensemble: GBTClassificationModel) -> list[Tree]:
    """Parse trees from the model's debug string, which has full precision. Numeric splits only."""
    matches = _DEBUG_NODE_PATTERN.finditer(ensemble.toDebugString)

    def parse_node(tree: Tree) -> int:
        node_id, (feature, threshold, value) = len(tree), next(matches).groups()
        tree.append(Node(float(value or 0)))
        if value is None:
            tree[node_id] = Node(
                0.0, int(feature), float(threshold), parse_node(tree), parse_node(tree)
            )
        return node_id

    trees = [[] for _ in range(ensemble.getNumTrees)]
    for tree in trees:
        parse_node(tree)
    return trees


def build_gbt_model(
    spark: SparkSession,
    estimator: GBTClassifier,
    n_features: int,
    trees: Sequence[tuple[Tree, Sequence[NodeStats], float]],
) -> GBTClassificationModel:
    """Build a Spark GBT model from weighted `trees`.

    PySpark cannot construct one directly, so this writes it in Spark ML's format and loads it.
    """
    folder = create_temp_folder(spark, "ensemble")
    param_map = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }

    def build_metadata(class_name: str, param_map: dict, **sizes: int) -> str:
        header = {"timestamp": 0, "sparkVersion": spark.version, "uid": estimator.uid}
        params = {"paramMap": param_map, "defaultParamMap": {}}
        return json.dumps(
            {"class": f"org.apache.spark.ml.{class_name}"} | header | params | sizes
        )

    sizes = {"numFeatures": n_features, "numTrees": len(trees)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", param_map, **sizes
    )
    write_text(spark, f"{folder}/metadata/part-00000", model_metadata)
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel", {})
    tree_rows = [
        (tree_id, tree_metadata, weight) for tree_id, (_, _, weight) in enumerate(trees)
    ]
    node_rows = [
        (tree_id, node)
        for tree_id, (tree, node_stats, _) in enumerate(trees)
        for node in _serialize_nodes(tree, node_stats)
    ]
    tables = {
        "treesMetadata": create_literal_table(
            spark, tree_rows, "treeID int, metadata string, weights double"
        ),
        "data": create_literal_table(spark, node_rows, _NODE_DATA_SCHEMA),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}")
    return GBTClassificationModel.load(folder)


def _serialize_nodes(tree: Tree, node_stats: Sequence[NodeStats]) -> Iterator[tuple]:
    for node_id, (node, (n_rows, variance, gain)) in enumerate(
        zip(tree, node_stats, strict=True)
    ):
        moments = [
            float(n_rows),
            n_rows * node.value,
            n_rows * (variance + node.value**2),
        ]
        split = (node.feature, [] if node.feature == LEAF else [node.threshold], -1)
        yield node_id, node.value, variance, moments, n_rows, gain, node.left, node.right, split
