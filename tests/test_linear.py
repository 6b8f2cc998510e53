from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression

from gatelag.models import linear
from gatelag.models.training_set import NoTrainingRowsError, TrainingSet
from gatelag.operators.scaling import feature_vector
from gatelag.queries import evaluation
from gatelag.queries.inputs import read_usable_history
from gatelag.queries.inputs_sql import WITH_HISTORY
from gatelag.schema import FEATURES
from tests.support import connect_duckdb, make_typed_flights


@pytest.mark.parametrize("penalty", [0.0, 0.1])
def test_fit_from_moments_matches_mllib(spark, data_dir, penalty):
    data = TrainingSet.of(read_usable_history(spark, data_dir))
    train_df = data.train.withColumn("features", feature_vector())
    mllib_model = LinearRegression(labelCol="arr_delay", regParam=penalty).fit(train_df)
    model = linear.fit_linear(data, penalty=penalty)
    assert list(model.terms().values()) == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients], rel=1e-7
    )
    assert model.scores(data.moments())["rmse"] == pytest.approx(
        mllib_model.summary.rootMeanSquaredError
    )


def test_ols_handles_constant_and_collinear_features(spark):
    column_exprs = {
        "distance": "500",
        "dep_time": "crs_dep_time + dep_delay",
        "arr_delay": "2 * dep_delay + 3",
    }
    flights = make_typed_flights(spark, 200, **column_exprs)
    model = linear.fit_ols_model(flights)
    assert model.coefficients["distance"] == 0
    assert (
        model.predict(flights).selectExpr("max(abs(prediction - arr_delay))").first()[0]
        < 1e-8
    )


def test_ablation_with_constant_label_has_zero_error_and_null_ratio(spark):
    ablation = linear.feature_ablation(
        TrainingSet.of(make_typed_flights(spark, 50, arr_delay="7"))
    )
    assert {tuple(row)[1:] for row in ablation.collect()} == {(0.0, 0.0, None)}


def test_empty_training_set_raises_clear_error(spark):
    with pytest.raises(NoTrainingRowsError, match="no usable flight"):
        linear.fit_linear(
            TrainingSet.of(make_typed_flights(spark, 20), train_percent=0)
        )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_linear_with_categories_matches_closed_form_ridge_solution(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    flights = (
        connect_duckdb(input_dir).sql(f"{WITH_HISTORY} SELECT * FROM history").df()
    )
    train_mask = flights.is_train.to_numpy()
    labels = flights.arr_delay.to_numpy(float)
    one_hot = pd.get_dummies(flights[list(linear.ROUTE_CATEGORIES)]).to_numpy(float)
    numeric = flights[list(FEATURES)].to_numpy(float)

    actual_rows = evaluation.linear_with_categories(spark, input_dir).collect()
    for row, inputs in zip(
        actual_rows,
        [numeric, np.hstack([numeric, one_hot[:, one_hot[train_mask].any(axis=0)]])],
        strict=True,
    ):
        x = inputs - inputs[train_mask].mean(axis=0)
        y = labels - labels[train_mask].mean()
        gram = x[train_mask].T @ x[train_mask]
        errors = (
            x
            @ np.linalg.solve(
                gram + 0.1 / y[train_mask].std() * np.diag(gram.diagonal()),
                x[train_mask].T @ y[train_mask],
            )
            - y
        )
        expected = (
            inputs.shape[1],
            *[
                np.sqrt(np.mean(errors[mask] ** 2))
                for mask in (train_mask, ~train_mask)
            ],
        )
        assert (row.n_inputs, row.train_rmse, row.test_rmse) == pytest.approx(
            expected, rel=1e-7
        )
