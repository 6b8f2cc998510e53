"""Tests for block-based gradient boosting, which replaces the MLlib estimator on large datasets."""

from __future__ import annotations

import numpy as np
import pytest

from gatelag.models import blocks, boosting, training_set, trees
from gatelag.models.training import cross_validate, train_models
from gatelag.models.training_set import TrainingSet
from gatelag.models.tree_arrays import traverse_levels
from gatelag.operators.binning import BIN_COLUMNS
from tests.support import make_typed_flights


def test_boosting_skips_mllib_on_large_dataset(spark, monkeypatch, mllib_fits):
    monkeypatch.setattr(trees, "TREES", 2)
    with TrainingSet.of(
        make_typed_flights(spark, 100_000), train_percent=100
    ).stored() as data:
        assert trees.fit_boosted_trees(data, depth=2).model.treeWeights == [1, 0.1]
    assert not mllib_fits


def test_constant_label_produces_single_leaf_trees(spark, monkeypatch):
    monkeypatch.setattr(trees, "TREES", 2)
    monkeypatch.setattr(trees, "_FEWEST_ROWS_FOR_BLOCKS", 1)
    data = TrainingSet.of(make_typed_flights(spark, 50, arr_delay="25"))
    predictor = trees.fit_boosted_trees(data)
    assert predictor.model.totalNumNodes == 2
    assert {row.prediction for row in predictor.predict(data.rows).collect()} == {25}


def test_grid_search_uses_stored_bin_indices_without_assembling_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(trees, "TREES", 1)
    data = TrainingSet.of(make_typed_flights(spark, 300))
    monkeypatch.setattr(
        training_set,
        "feature_vector",
        lambda *_: pytest.fail("the cells were packed into vectors"),
    )
    assert cross_validate(data, "gbtr", [{"depth": 1, "bins": 4}], held_out=[2])
    assert sum(
        cell.weight for cell in data.flat_cells(4, folds=[0, 1]).collect()
    ) == data.count([0, 1])


def test_boosting_blocks_combine_multiple_arrow_batches(spark):
    data = TrainingSet.of(make_typed_flights(spark, 800), train_percent=100)
    collected_blocks = boosting._build_blocks(
        [(data.flat_cells(32).repartition(8), [5])]
    ).collect()
    assert [weights.sum() for _, weights, _, _ in collected_blocks] == [400, 400]


def test_histogram_subtraction_aggregates_at_most_half_the_rows_and_builds_same_trees(
    spark, monkeypatch
):
    bin_exprs = [f"pmod(hash(id, '{name}'), 32) AS {name}" for name in BIN_COLUMNS]
    delay_expr = "if(dep_delay_bin < 12, -90, dep_delay_bin * 3 + taxi_out_bin + id % 40 / 7) AS mean_delay"
    cells = (
        spark.range(6000, numPartitions=2)
        .selectExpr("id", *bin_exprs)
        .selectExpr("*", "900 + id % 5 AS weight", delay_expr)
    )
    binned_features = cells.select(*BIN_COLUMNS).toPandas().to_numpy().T
    aggregated_counts = []

    def sum_over_spy(*args):
        histograms = blocks.sum_over(*args)
        aggregated_counts.append(histograms[0, 3][0, :, 0].sum())
        return histograms

    def fit_and_predict_per_tree() -> np.ndarray:
        weighted_trees = [
            tree.weighted() for tree in boosting.boost([(cells, [3])], 32, 2, 0.1)[0][3]
        ]
        return np.array(
            [
                leaves.take(traverse_levels(levels, binned_features))
                for levels, leaves in weighted_trees
            ]
        )

    monkeypatch.setattr(boosting, "sum_over", sum_over_spy)
    predictions_with_subtraction = fit_and_predict_per_tree()
    assert [count > aggregated_counts[0] / 2 for count in aggregated_counts] == [
        True,
        False,
        False,
    ] * 2
    monkeypatch.setattr(boosting, "_FEWEST_FLIGHTS_TO_DERIVE", np.inf)
    assert abs(predictions_with_subtraction - fit_and_predict_per_tree()).max() < 1e-10
