"""Extract coefficients, feature importances and tree rules from fitted models as DataFrames."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, posexplode

from gatelag.concurrency import map_concurrently
from gatelag.models.predictor import MLlibPredictor
from gatelag.models.training import TrainedModel
from gatelag.operators.scaling import FeatureRanges
from gatelag.schema import FEATURES, LABEL
from gatelag.sources.tables import create_small_dataframe

# Matches a split or a leaf in an MLlib tree model's debug string, which lists the nodes in pre-order.
_DEBUG_NODE_PATTERN = re.compile(
    r"If \(feature (?P<slot>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<value>\S+)"
)


def extract_model_terms(
    spark: SparkSession, models: Iterable[TrainedModel]
) -> DataFrame:
    """Return ``(model, target, term, value)`` rows: scaled feature weights, or ``importance`` for tree models."""
    extractors = {"lr": _linear_terms, "mlr": _logistic_terms, "nbc": _bayes_terms}
    rows = [
        (model.key, *term)
        for model in models
        for term in extractors.get(model.key, _tree_terms)(model)
    ]
    return create_small_dataframe(
        spark, rows, "model string, target string, term string, value double"
    )


def _linear_terms(model: TrainedModel) -> Iterator[tuple[str, str, float]]:
    weights = [model.predictor.coefficients[name] for name in FEATURES]
    return _scaled_terms(LABEL, model.predictor.intercept, weights, model.ranges)


def _logistic_terms(model: TrainedModel) -> Iterator[tuple[str, str, float]]:
    fitted = model.predictor.model
    intercepts = fitted.interceptVector.toArray().tolist()
    weights = fitted.coefficientMatrix.toArray().tolist()
    for label, *terms in zip(model.predictor.classes, intercepts, weights):
        yield from _scaled_terms(f"class_{label}", *terms, model.ranges)


def _scaled_terms(
    target: str, intercept: float, weights: Sequence[float], ranges: FeatureRanges
) -> Iterator[tuple[str, str, float]]:
    for name, weight, low, high in zip(FEATURES, weights, ranges.lows, ranges.highs):
        intercept += weight * low
        yield target, name, weight * (high - low)
    yield target, "intercept", intercept


def _tree_terms(model: TrainedModel) -> Iterator[tuple[str, str, float]]:
    for name, importance in zip(
        FEATURES, model.predictor.model.featureImportances.toArray().tolist()
    ):
        yield "importance", name, importance


def _bayes_terms(model: TrainedModel) -> Iterator[tuple[str, str, float]]:
    fitted = model.predictor.model
    for label, prior, weights in zip(
        model.predictor.classes, fitted.pi.toArray(), fitted.theta.toArray()
    ):
        for term, value in zip(("prior", *FEATURES), (prior, *weights)):
            yield f"class_{label}", term, float(value)


def feature_importances(
    spark: SparkSession, predictors: Mapping[str, MLlibPredictor]
) -> DataFrame:
    """Return each tree model's impurity-based feature importances and ranks, breaking ties by feature order."""
    rows = []
    for name, predictor in predictors.items():
        importances = zip(
            FEATURES, predictor.model.featureImportances.toArray().tolist()
        )
        rows += [
            (name, *item, rank)
            for rank, item in enumerate(
                sorted(importances, key=lambda item: -item[1]), 1
            )
        ]
    return create_small_dataframe(
        spark,
        rows,
        "model string, feature string, importance double, importance_rank int",
    )


@dataclass(frozen=True)
class _Node:
    number: int
    feature: str | None = None
    threshold: float | None = None
    contribution: float | None = None


def extract_tree_rules(
    train_df: DataFrame, regressors: Mapping[str, MLlibPredictor]
) -> DataFrame:
    """Return one row per node of the given regression tree models, with the count of ``train_df`` rows that reach it.

    The root is node 1. Internal node n routes a flight to 2n if its unscaled ``feature`` is at most ``threshold``,
    otherwise to 2n + 1. A model's prediction is the sum of the ``contribution`` of the leaves that the flight reaches.
    """

    def extract_rules(name: str) -> list[tuple]:
        leaf_counts = _count_rows_per_leaf(train_df, regressors[name])
        rules = []
        for tree_idx, nodes in enumerate(_parse_trees(regressors[name])):
            counts: Counter[int] = Counter()
            for leaf_idx, leaf in enumerate(
                node for node in nodes if node.feature is None
            ):
                for levels_up in range(leaf.number.bit_length()):
                    counts[leaf.number >> levels_up] += leaf_counts.get(
                        (tree_idx, leaf_idx), 0
                    )
            rules += [
                (
                    name,
                    tree_idx + 1,
                    node.number,
                    node.feature,
                    node.threshold,
                    node.contribution,
                    counts[node.number],
                )
                for node in nodes
            ]
        return rules

    spark = train_df.sparkSession
    rows = [
        rule
        for rules in map_concurrently(spark, extract_rules, regressors)
        for rule in rules
    ]
    columns = "tree_no int, node_no int, feature string, threshold double, contribution double, train_rows bigint"
    return create_small_dataframe(spark, rows, f"model string, {columns}")


def _parse_trees(predictor: MLlibPredictor) -> list[list[_Node]]:
    """Parse each tree's nodes in pre-order, with unscaled thresholds and leaves weighted to sum to the prediction."""
    model = predictor.model
    matches = _DEBUG_NODE_PATTERN.finditer(model.toDebugString)

    def parse_subtree(node_id: int, weight: float) -> list[_Node]:
        match = next(matches)
        if match["value"]:
            return [_Node(node_id, contribution=weight * float(match["value"]))]
        feature_idx = int(match["slot"])
        threshold = float(match["threshold"])
        if predictor.bins:
            threshold = float(predictor.bins.edges[feature_idx][int(threshold)])
        descendants = parse_subtree(2 * node_id, weight) + parse_subtree(
            2 * node_id + 1, weight
        )
        return [_Node(node_id, FEATURES[feature_idx], threshold), *descendants]

    weights = getattr(model, "treeWeights", [1.0])
    divisor = (
        1
        if isinstance(model, GBTRegressionModel)
        else len(weights) - predictor.empty_trees
    )
    return [parse_subtree(1, weight / divisor) for weight in weights]


def _count_rows_per_leaf(
    flights: DataFrame, predictor: MLlibPredictor
) -> dict[tuple[int, int], int]:
    """Count flights by tree index and pre-order leaf index."""
    scored = predictor.model.transform(
        predictor.with_features(flights), {predictor.model.leafCol: "leaves"}
    )
    is_ensemble = hasattr(predictor.model, "treeWeights")
    leaf_indices = vector_to_array(col("leaves")) if is_ensemble else array("leaves")
    leaves = scored.select(posexplode(leaf_indices).alias("tree", "leaf"))
    return {
        (tree, int(leaf)): n
        for tree, leaf, n in leaves.groupBy("tree", "leaf").count().collect()
    }
