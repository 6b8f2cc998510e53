"""Tests for logistic regression passes that compute exponentials per departure time, route and start, not per flight."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from gatelag.models import logistic, shared_terms
from gatelag.models.predictor import class_index
from gatelag.models.training_set import TrainingSet
from gatelag.operators.scaling import feature_vector
from gatelag.operators.split import FOLDS
from tests.support import make_typed_flights


@pytest.fixture(scope="module")
def data(spark):
    # The flight schedule is synthetic.
    low_cardinality_exprs = {
        "distance": "distance % 20 * 90",
        "dep_delay": "dep_delay % 30",
        "taxi_out": "taxi_out % 6",
    }
    flights_df = make_typed_flights(spark, 6000, **low_cardinality_exprs).selectExpr(
        "* EXCEPT (dep_time, crs_arr_time, crs_elapsed_time, arr_delay)",
        "crs_dep_time + dep_delay + dep_time % 2 AS dep_time",
        "int(crs_dep_time + distance DIV 8 + crs_arr_time % 3 * 60) AS crs_arr_time",
        "int(distance DIV 8 + crs_elapsed_time % 4 * 10) AS crs_elapsed_time",
        "int(dep_delay + taxi_out + flight_id % 30) AS arr_delay",
    )
    with TrainingSet.of(flights_df).stored() as training_set:
        yield training_set


def test_shared_terms_reduce_number_of_exponentials_per_pass(data, monkeypatch):
    with logistic._cached_blocks(data, FOLDS) as cached:
        blocks = cached.collect()
    exp_counts, exp2 = [], np.exp2
    monkeypatch.setattr(
        np,
        "exp2",
        lambda scores, **kwargs: exp_counts.append(scores.size)
        or exp2(scores, **kwargs),
    )
    sums = logistic._summed_odds(np.zeros((19, 8)), np.zeros(8), blocks)
    assert sums[0] == pytest.approx(data.count() * np.log(20), rel=1e-12)
    assert sum(exp_counts) < 19 * data.count() / 4


def test_shared_terms_fit_matches_mllib_after_same_iterations(data):
    train_df = data.train.select(
        class_index(data.classes()), feature_vector().alias("features")
    )
    expected = LogisticRegression(maxIter=8, family="multinomial").fit(train_df)
    actual = logistic.fit_logistic(data, iterations=8).model
    assert actual.coefficientMatrix.toArray() == pytest.approx(
        expected.coefficientMatrix.toArray(), abs=1e-10
    )
    assert actual.interceptVector.toArray() == pytest.approx(
        expected.interceptVector.toArray(), abs=1e-10
    )


@pytest.mark.parametrize("n_classes", [2, 20])
@pytest.mark.parametrize("reach", [0.1, 100, 10_000])
@pytest.mark.parametrize("dtype", [np.int8, np.int32])
def test_shared_term_sums_match_dense_sums_even_on_overflow(
    monkeypatch, dtype, reach, n_classes
):
    monkeypatch.setattr(shared_terms, "_FLIGHTS_PER_RUN", 2000)
    monkeypatch.setattr(shared_terms, "_FLIGHTS_PER_BLOCK", 700)
    rng = np.random.default_rng(1)
    limits = np.iinfo(dtype)
    choices = (
        [limits.min, 0, limits.max],
        [1, 5],
        rng.integers(limits.min, limits.max, 200),
        [-7, 3, limits.max],
    )
    runs = [
        np.vstack([rng.choice(values, (7, 2000)), np.ones(2000)]).astype(dtype)
        for values in choices
    ]
    dense = [block for run in runs for block in np.hsplit(run, 2)][:-1]
    shared = list(shared_terms.share_terms(dense))
    assert [isinstance(block, tuple) for block in shared] == [True] * 6 + [
        False
    ] * 2 + [True] * 2

    relative_coefs = rng.normal(0, reach / limits.max, (n_classes - 1, 8))
    means = np.append(rng.normal(size=7), 0)
    actual, expected = (
        logistic._summed_odds(relative_coefs, means, iter(blocks))
        for blocks in (shared, dense)
    )
    assert actual[0] == pytest.approx(expected[0], rel=1e-12)
    assert actual[1:] == pytest.approx(expected[1:], rel=1e-12, abs=1e-10 * limits.max)


@pytest.mark.parametrize(
    "scores", [(-400, -400, 800), (400, 400, -800), (-750, 700, 50), (-372, -372, 700)]
)
def test_sums_are_numerically_stable_when_large_factors_cancel(scores):
    relative_coefs = np.array([[0, scores[0], 0, 0, 0, scores[1], scores[2], 0.0]])
    block = np.ones((8, 10), np.int8)
    actual = logistic._summed_odds(
        relative_coefs, np.zeros(8), shared_terms.share_terms([block])
    )
    assert actual[1:] == pytest.approx(
        [10 / (1 + np.exp(-sum(scores)))] * 8, rel=1e-11, abs=0
    )
