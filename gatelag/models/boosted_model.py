"""Convert boosted trees trained on NumPy blocks to a standard MLlib model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel
from pyspark.sql import SparkSession

from gatelag.models.boosting import BoostedTree, variance
from gatelag.models.ensembles import NO_SPLIT, load_ensemble


def as_mllib_model(
    spark: SparkSession, trees: Sequence[BoostedTree], params: Mapping
) -> GBTRegressionModel:
    """Build a GBT model over bin indices from ``trees``. ``params`` are the ``GBTRegressor`` params it reports."""
    weighted_trees = [
        (tree.weight, _flatten_subtree(tree, 0, 0, 0)[1]) for tree in trees
    ]
    params = {"impurity": "variance", **params}
    return load_ensemble(
        spark, GBTRegressionModel, DecisionTreeRegressionModel, weighted_trees, params
    )


def _flatten_subtree(
    tree: BoostedTree, depth: int, position: int, node_id: int
) -> tuple[np.ndarray, list[tuple]]:
    """Return a node's impurity stats and its subtree's records in pre-order, with IDs starting at ``node_id``."""
    if depth == len(tree.levels):
        stats = tree.sums[:, position]
        split = NO_SPLIT
        descendants = []
    else:
        feature, split_bin, child = (
            values[position].item() for values in tree.levels[depth]
        )
        if split_bin == np.inf:
            return _flatten_subtree(tree, depth + 1, child, node_id)
        left, left_records = _flatten_subtree(tree, depth + 1, child, node_id + 1)
        right, right_records = _flatten_subtree(
            tree, depth + 1, child + 1, node_id + 1 + len(left_records)
        )
        stats = left + right
        descendants = left_records + right_records
        gain = (
            left[0]
            * right[0]
            * ((left[1] / left[0] - right[1] / right[0]) / stats[0]) ** 2
        )
        split = (
            gain,
            left_records[0][0],
            right_records[0][0],
            (feature, [split_bin + 0.5], -1),
        )
    return stats, [
        (
            node_id,
            stats[1] / stats[0],
            variance(stats),
            stats.tolist(),
            int(stats[0]),
            *split,
        ),
        *descendants,
    ]
