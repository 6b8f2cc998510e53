"""NumPy array representation of decision trees, used to score grid search candidates."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import PredictionModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import gatelag
from gatelag.operators.binning import FeatureBins
from gatelag.schema import FEATURES
from gatelag.sources.scratch import create_scratch_folder

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(gatelag)

# For each node in a level: its feature, its threshold and the index of its first child in the next level.
Level = tuple[np.ndarray, np.ndarray, np.ndarray]
# A tree's levels, and the delay or class probabilities of each leaf below the last level.
Tree = tuple[list[Level], np.ndarray]

# For levels with at most this many nodes, evaluating every split on all flights is faster than a per-flight lookup.
_MAX_TOP_LEVEL_NODES = 16


def build_level(features: Sequence[int], thresholds: Sequence[float]) -> Level:
    """Build the arrays for one tree level. A leaf has an infinite threshold and is its own only child."""
    child_counts = 1 + np.isfinite(thresholds)
    return (
        np.array(features),
        np.array(thresholds, float),
        np.cumsum(child_counts) - child_counts,
    )


def traverse_levels(levels: Sequence[Level], values: np.ndarray) -> np.ndarray:
    """Return the index of the node each flight reaches below the last level. ``values`` has one row per feature."""
    n, flat_values = values.shape[1], values.ravel()
    top_levels = list(
        takewhile(lambda level: len(level[0]) <= _MAX_TOP_LEVEL_NODES, levels)
    )
    node_idx = _traverse_top_levels(top_levels, values).astype(np.intp)
    flight_idx = np.arange(n)
    for features, thresholds, first_children in levels[len(top_levels) :]:
        node_idx = first_children.take(node_idx) + (
            flat_values.take((features * n).take(node_idx) + flight_idx)
            > thresholds.take(node_idx)
        )
    return node_idx


def _traverse_top_levels(levels: Sequence[Level], values: np.ndarray) -> np.ndarray:
    """Traverse the top levels by evaluating every split on all flights.

    A flight's node index increases by one for each split before its node, and by one more if it branches right.
    """
    node_idx = np.zeros(values.shape[1], np.uint8)
    is_integer = np.issubdtype(values.dtype, np.integer)
    for features, thresholds, _ in levels:
        parent_idx, node_idx = node_idx, node_idx.copy()
        for split_idx, (feature, threshold) in enumerate(
            zip(features.tolist(), thresholds.tolist())
        ):
            if threshold != math.inf:
                goes_right = values[feature] > (
                    math.floor(threshold) if is_integer else threshold
                )
                node_idx += (parent_idx + goes_right.view(np.uint8) > split_idx).view(
                    np.uint8
                )
    return node_idx


def unbin_thresholds(tree: Tree, bins: FeatureBins) -> Tree:
    """Convert a tree that splits on bin indices to an equivalent tree that splits on raw feature values."""

    def get_bin_edge(feature: int, threshold: float) -> float:
        return (
            bins.edges[feature][int(threshold)] if np.isfinite(threshold) else threshold
        )

    levels, leaves = tree
    return [
        build_level(features, list(map(get_bin_edge, features, thresholds)))
        for features, thresholds, _ in levels
    ], leaves


@dataclass(frozen=True)
class TreeEnsemble:
    """Predicts the sum of leaf values divided by ``divisor`` or, given ``classes``, the class with the largest sum."""

    trees: Sequence[Tree]
    classes: tuple[int, ...] | None = None
    divisor: int = 1

    def prediction(self) -> Column:
        trees = self.trees
        classes = self.classes
        divisor = self.divisor

        @arrow_udf("double")
        def predict(*features: pa.Array) -> pa.Array:
            values = np.array([feature.to_numpy() for feature in features])
            total = np.zeros((values.shape[1], *trees[0][1].shape[1:]))
            for levels, leaves in trees:
                total += leaves.take(traverse_levels(levels, values), axis=0)
            return pa.array(
                np.array(classes, float)[total.argmax(axis=1)]
                if classes
                else total / divisor
            )

        return predict(*FEATURES)


def read_nodes(spark: SparkSession, model: PredictionModel) -> list[dict[int, dict]]:
    """Return each tree's nodes keyed by id. Only a saved model exposes the predictions of its internal nodes."""
    folder = create_scratch_folder(spark, "nodes")
    try:
        model.write().session(spark).save(str(folder / "model"))
        rows = spark.read.parquet(str(folder / "model/data")).toArrow().to_pylist()
    finally:
        folder.remove_temporary()
    trees: dict[int, dict[int, dict]] = defaultdict(dict)
    for row in rows:
        node = row.get("nodeData", row)
        trees[row.get("treeID", 0)][node["id"]] = node
    return [trees[tree_id] for tree_id in sorted(trees)]


def truncate_tree(
    nodes: Mapping[int, dict], depth: int, class_probabilities: bool
) -> Tree:
    """Return the tree MLlib would have fitted with a maximum of ``depth``, merging leaves with equal predictions."""

    def get_children(node: dict) -> list[dict]:
        return [nodes[node["leftChild"]], nodes[node["rightChild"]]]

    def get_leaf_predictions(node: dict, remaining_depth: int) -> set[float]:
        if not remaining_depth or node["leftChild"] < 0:
            return {node["prediction"]}
        return {
            value
            for child in get_children(node)
            for value in get_leaf_predictions(child, remaining_depth - 1)
        }

    levels, current_nodes = [], [nodes[0]]
    for remaining_depth in range(depth, 0, -1):
        splits, next_nodes = [], []
        for node in current_nodes:
            if len(get_leaf_predictions(node, remaining_depth)) > 1:
                splits.append(
                    (
                        node["split"]["featureIndex"],
                        node["split"]["leftCategoriesOrThreshold"][0],
                    )
                )
                next_nodes += get_children(node)
            else:
                splits.append((0, np.inf))
                next_nodes.append(node | {"leftChild": -1})
        levels.append(build_level(*zip(*splits)))
        current_nodes = next_nodes
    if not class_probabilities:
        return levels, np.array([node["prediction"] for node in current_nodes])
    class_counts = np.array([node["impurityStats"] for node in current_nodes])
    return levels, class_counts / np.maximum(class_counts.sum(axis=1, keepdims=True), 1)
