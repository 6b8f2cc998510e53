"""Tests for block-based decision trees and random forests, which replace the MLlib estimators on large datasets."""

from __future__ import annotations

import numpy as np
import pytest

from gatelag.models import blocks, scoring, trees
from gatelag.models.bootstrap import bootstrap_counts
from gatelag.models.catalog import MODELS, grid
from gatelag.models.scoring import evaluate
from gatelag.models.training import cross_validate, get_predictors, train_models
from gatelag.models.training_set import TrainingSet
from gatelag.models.tree_arrays import traverse_levels, build_level
from gatelag.schema import FEATURES
from tests.support import session_setting, make_typed_flights


@pytest.fixture(scope="module")
def data(spark):
    with TrainingSet.of(
        make_typed_flights(
            spark, 6000, arr_delay="dep_delay - taxi_out + flight_id % 40"
        )
    ).stored() as training_set:
        yield training_set


@pytest.mark.parametrize(
    ("key", "tolerance"), [("dtr", 1e-12), ("dtc", 1e-12), ("rfr", 0.15), ("rfc", 0.15)]
)
def test_block_based_grid_search_skips_mllib_and_matches_its_scores(
    data, monkeypatch, mllib_fits, key, tolerance
):
    """Single trees match MLlib exactly. Forests differ because of random sampling."""
    param_grid = grid(depth=[2, 4], bins=[4, 16])
    mllib_scores = [
        trial.score for trial in cross_validate(data, key, param_grid, held_out=[2])
    ]
    mllib_fits.clear()
    monkeypatch.setattr(trees, "_FEWEST_ROWS_FOR_FOREST_BLOCKS", 1)
    monkeypatch.setattr(blocks, "_FEWEST_ROWS_PER_TASK", 2000)
    block_scores = [
        trial.score for trial in cross_validate(data, key, param_grid, held_out=[2])
    ]
    assert not mllib_fits
    assert block_scores == pytest.approx(mllib_scores, rel=tolerance)


@pytest.mark.parametrize("weight", [1, 7, 40_000_000])
def test_bootstrap_counts_are_poisson_in_cell_weight_and_order_independent(weight):
    keys = np.array([np.arange(20_000) % 32, np.arange(20_000) // 32 - 99])
    weights = np.tile([weight, 2], 10_000)
    counts = bootstrap_counts(keys, weights, 20)
    assert (counts[:, ::2].mean(), counts[:, ::2].var()) == pytest.approx(
        (weight, weight), rel=0.02
    )
    assert np.corrcoef(counts[:, ::2]) == pytest.approx(np.eye(20), abs=0.05)
    assert (bootstrap_counts(keys[:, ::-3], weights[::-3], 20) == counts[:, ::-3]).all()


@pytest.mark.parametrize("dtype", [np.int8, np.int32, float])
def test_vectorized_traversal_matches_per_row_traversal_for_narrow_and_wide_levels(
    dtype,
):
    rng = np.random.default_rng(1)
    levels = []
    width = 1
    values, expected_nodes = rng.integers(-100, 100, (7, 300)).astype(dtype), [0] * 300
    while width < 100:
        thresholds = rng.choice([-200, -40.5, -1, 0, 0.5, 30, 200, np.inf], width)
        levels.append(build_level(rng.integers(0, 7, width), thresholds))
        features, _, children = levels[-1]
        expected_nodes = [
            children[node] + (row[features[node]] > thresholds[node])
            for node, row in zip(expected_nodes, values.T)
        ]
        assert traverse_levels(levels, values).tolist() == expected_nodes
        width += np.isfinite(thresholds).sum()


@pytest.mark.parametrize("key", ["rfr", "rfc"])
def test_block_based_forest_skips_mllib_and_matches_grid_search_score(
    data, monkeypatch, mllib_fits, key
):
    monkeypatch.setattr(trees, "_FEWEST_ROWS_FOR_FOREST_BLOCKS", 1)
    trial, _ = cross_validate(data, key, grid(depth=[3, 4], bins=[16]), held_out=[2])
    forest = MODELS[key].fit(data, [0, 1], **trial.setting)
    metrics = evaluate(data.in_folds([2]), {key: forest})[key]
    assert not mllib_fits
    assert metrics[MODELS[key].family.deciding_metric] == pytest.approx(
        trial.score, rel=1e-12
    )
    sample_sizes = trees.tree_sample_sizes(forest.model)
    assert sample_sizes == pytest.approx([data.count([0, 1])] * 20, rel=0.1)
    assert len(set(sample_sizes)) > 10


def test_block_based_forests_are_accurate_and_independent_of_partitioning(
    data, monkeypatch
):
    monkeypatch.setattr(trees, "_FEWEST_ROWS_FOR_FOREST_BLOCKS", 1)
    forests = get_predictors(train_models(data, ["rfr", "rfc"]))
    monkeypatch.setattr(blocks, "_FEWEST_ROWS_PER_TASK", 1500)
    with session_setting(
        data.spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        repartitioned_forests = get_predictors(
            train_models(TrainingSet(data.rows.repartition(3)), list(forests))
        )
    for key, forest in forests.items():
        assert (
            forest.model.toDebugString.splitlines()[1:]
            == repartitioned_forests[key].model.toDebugString.splitlines()[1:]
        )
        top_feature_indices = forest.model.featureImportances.toArray().argsort()[-2:]
        assert {FEATURES[i] for i in top_feature_indices} == {"dep_delay", "taxi_out"}
    assert evaluate(data.test, forests)["rfr"]["r2"] > 0.8


def test_predicted_classes_are_unchanged_without_raw_prediction_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(trees, "_FEWEST_ROWS_FOR_FOREST_BLOCKS", 1)
    with TrainingSet.of(
        make_typed_flights(spark, 400, arr_delay="dep_delay DIV 50 * 45")
    ).stored() as data_with_class_gaps:
        models = get_predictors(
            train_models(data_with_class_gaps, ["dtc", "rfc", "nbc"])
        )
        models["mlr"] = MODELS["mlr"].fit(data_with_class_gaps, iterations=3)
        actual_df = scoring.predict_long(
            data_with_class_gaps.rows, models, ["flight_id"]
        )
        assert (
            "rawPrediction" not in actual_df._jdf.queryExecution().analyzed().toString()
        )
        expected_df = scoring.predict_with_labels(
            data_with_class_gaps.rows, models, ["flight_id"]
        ).select(actual_df.columns)
        assert sorted(actual_df.collect()) == sorted(expected_df.collect())
