"""Convert trees trained on NumPy blocks to a standard MLlib random forest or decision tree."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import SparkSession

from gatelag.models.boosting import variance
from gatelag.models.ensembles import NO_SPLIT, load_ensemble


def as_mllib_forest(
    spark: SparkSession,
    trees: Sequence[Mapping[int, dict]],
    params: Mapping,
    n_classes: int = 0,
) -> RandomForestClassificationModel | RandomForestRegressionModel:
    """Build a forest over bin indices that reports ``params``. It is a classifier if ``n_classes`` is nonzero."""
    weighted_trees = [
        (1.0, _flatten_subtree(nodes, nodes[0], 0, n_classes > 0)) for nodes in trees
    ]
    if n_classes:
        model_types = RandomForestClassificationModel, DecisionTreeClassificationModel
        return load_ensemble(
            spark,
            *model_types,
            weighted_trees,
            {"impurity": "gini", **params},
            numClasses=n_classes,
        )
    model_types = RandomForestRegressionModel, DecisionTreeRegressionModel
    return load_ensemble(
        spark, *model_types, weighted_trees, {"impurity": "variance", **params}
    )


def as_mllib_tree(
    spark: SparkSession, nodes: Mapping[int, dict], params: Mapping, n_classes: int = 0
) -> DecisionTreeClassificationModel | DecisionTreeRegressionModel:
    """Build a single MLlib decision tree. See ``as_mllib_forest``."""
    (tree,) = as_mllib_forest(
        spark, [nodes], {**params, "numTrees": 1}, n_classes
    ).trees
    # Trees extracted from a forest don't have their params set on the Python side.
    tree._transfer_params_from_java()
    return tree


def _flatten_subtree(
    nodes: Mapping[int, dict], node: dict, node_id: int, by_class: bool
) -> list[tuple]:
    """Return pre-order records numbered from ``node_id``, merging sibling leaves with equal predictions as in MLlib."""
    size, impurity = _size_and_impurity(node["impurityStats"], by_class)
    node_fields = (
        node_id,
        node["prediction"],
        impurity,
        node["impurityStats"].tolist(),
        size,
    )
    if node["leftChild"] < 0:
        return [(*node_fields, *NO_SPLIT)]
    left = nodes[node["leftChild"]]
    right = nodes[node["rightChild"]]
    left_records = _flatten_subtree(nodes, left, node_id + 1, by_class)
    right_records = _flatten_subtree(
        nodes, right, node_id + 1 + len(left_records), by_class
    )
    if (
        len(left_records) == len(right_records) == 1
        and left["prediction"] == right["prediction"]
    ):
        return [(*node_fields, *NO_SPLIT)]
    gain = (
        impurity
        - sum(
            np.prod(_size_and_impurity(child["impurityStats"], by_class))
            for child in (left, right)
        )
        / size
    )
    split = (
        node["split"]["featureIndex"],
        [node["split"]["leftCategoriesOrThreshold"][0] + 0.5],
        -1,
    )
    return [
        (*node_fields, gain, left_records[0][0], right_records[0][0], split),
        *left_records,
        *right_records,
    ]


def _size_and_impurity(stats: np.ndarray, by_class: bool) -> tuple[int, float]:
    size = int(stats.sum() if by_class else stats[0])
    if not size:
        return 0, 0.0
    return size, 1 - ((stats / size) ** 2).sum() if by_class else variance(stats)
