"""Tests for the number of MLlib fits per report. Each fit scans all flights many times, so fits dominate runtime."""

from __future__ import annotations

from collections import Counter

import pytest

from gatelag.models import trees
from gatelag.queries import evaluation, modelling


@pytest.fixture
def fits_of(spark, tiny_dir, monkeypatch, mllib_fits):
    monkeypatch.setattr(trees, "TREES", 2)

    def count_fits(query, *args) -> Counter[str]:
        assert query(spark, tiny_dir, *args).count()
        return Counter(type(estimator).__name__ for estimator in mllib_fits)

    return count_fits


def test_best_params_fits_one_tree_per_fold_and_bin_count_plus_best_models(fits_of):
    assert fits_of(modelling.best_params, "dtr,gbtr", "none") == {
        "DecisionTreeRegressor": 10,
        "GBTRegressor": 1,
    }


def test_score_models_uses_mllib_only_for_trees_and_naive_bayes(fits_of):
    fit_counts = fits_of(modelling.score_models)
    assert (fit_counts.total(), fit_counts["LogisticRegression"]) == (6, 0)


def test_score_takeoffs_uses_mllib_only_for_boosting(fits_of):
    assert fits_of(modelling.score_takeoffs) == {"GBTRegressor": 1}


def test_evaluate_on_new_reports_uses_mllib_only_for_boosting(fits_of):
    assert fits_of(evaluation.evaluate_on_new_reports) == {"GBTRegressor": 1}


def test_evaluation_report_skips_mllib_for_linear_and_logistic_models(fits_of):
    assert not fits_of(evaluation.evaluation_report, "lr", "mlr")
