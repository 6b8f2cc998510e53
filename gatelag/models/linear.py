"""Linear regression and related analyses, computed from a single pass over the flights."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import gatelag
from gatelag.concurrency import run_concurrently
from gatelag.models.least_squares import DEPARTURE_BASELINE, LinearModel
from gatelag.models.training_set import MODEL_FIELDS, TEST_FOLDS, Folds, TrainingSet
from gatelag.operators.encoding import CategoryIndex
from gatelag.operators.metrics import regression_metrics
from gatelag.operators.moments import (
    Moments,
    collect_moments,
    collect_moments_by,
    compute_gram_matrix,
)
from gatelag.operators.split import FOLDS
from gatelag.schema import FEATURES, LABEL, build_schema_ddl
from gatelag.sources.scratch import materialize
from gatelag.sources.tables import create_small_dataframe
from gatelag.sources.years import PUBLISHED_YEARS

COEFFICIENT_COLUMNS = ("intercept", *[f"coef_{name}" for name in FEATURES])
ROUTE_CATEGORIES = ("unique_carrier", "origin", "dest")


def fit_linear(
    data: TrainingSet, folds: Folds = FOLDS, penalty: float = 0.0
) -> LinearModel:
    """Fit a least-squares model of arrival delay, with an optional ridge ``penalty``."""
    return LinearModel.fit(data.moments(folds), penalty)


def fit_ols_model(flights: DataFrame) -> LinearModel:
    """Fit an ordinary least-squares model on all the given typed flights."""
    return LinearModel.fit(collect_moments(flights, MODEL_FIELDS))


def feature_ablation(data: TrainingSet) -> DataFrame:
    """Return the RMSE of the full model (``left_out`` is ``none``) and of a refit without each feature."""
    train = data.moments()
    test = data.moments(TEST_FOLDS)
    errors = {}
    for left_out in ("none", *FEATURES):
        model = LinearModel.fit(
            train, features=[name for name in FEATURES if name != left_out]
        )
        errors[left_out] = (model.scores(train)["rmse"], model.scores(test)["rmse"])
    full_model_rmse = errors["none"][1]
    rows = [
        (name, *rmse, rmse[1] / full_model_rmse if full_model_rmse else None)
        for name, rmse in errors.items()
    ]
    return create_small_dataframe(
        data.spark,
        rows,
        "left_out string, train_rmse double, test_rmse double, test_ratio double",
    )


def feature_collinearity(flights: DataFrame) -> DataFrame:
    """Regress each feature on the other six and return its ``r2`` and variance inflation factor (``inflation``).

    A coefficient with high inflation is unreliable in isolation. Both values are null for a constant feature, and
    ``inflation`` is also null for a perfectly collinear one.
    """
    moments = collect_moments(flights, FEATURES)
    rows = []
    for feature in FEATURES:
        other_features = [name for name in FEATURES if name != feature]
        r2 = LinearModel.fit(moments, features=other_features, label=feature).scores(
            moments, feature
        )["r2"]
        rows.append((feature, r2, None if r2 in (None, 1) else 1 / (1 - r2)))
    return create_small_dataframe(
        flights.sparkSession, rows, "feature string, r2 double, inflation double"
    )


def next_year_backtest(flights: DataFrame, years: range = PUBLISHED_YEARS) -> DataFrame:
    """For each year, evaluate a model fitted on all earlier years against the departure delay baseline."""
    in_range = flights.where(col("flight_year").between(years[0], years[-1]))
    rows, train = [], Moments.of(MODEL_FIELDS)
    for year, test in sorted(
        collect_moments_by(in_range, MODEL_FIELDS, "flight_year").items()
    ):
        if train.n:
            scores = LinearModel.fit(train).scores(test)
            baseline = DEPARTURE_BASELINE.scores(test)
            rows.append(
                (year, train.n, test.n, scores["rmse"], scores["r2"], baseline["rmse"])
            )
        train += test
    schema = "test_year int, train_rows bigint, test_rows bigint, rmse double, r2 double, baseline_rmse double"
    return create_small_dataframe(flights.sparkSession, rows, schema)


def fit_per_group(
    split_flights: DataFrame, key: str, penalty: float = 0.1
) -> DataFrame:
    """Fit a ridge model for each value of ``key`` that has training rows, and evaluate it on that group's test rows.

    Groups are aggregated to moments before they reach Python, so the cost of a fit does not depend on group size.
    """
    group_moments = (
        compute_gram_matrix(split_flights, MODEL_FIELDS, [key, "is_train"])
        .groupBy(key)
        .agg(
            expr("first(sums) FILTER (WHERE is_train) AS train"),
            expr("first(sums) FILTER (WHERE NOT is_train) AS test"),
        )
        .where("train IS NOT NULL")
    )
    result_ddl = f"train_rows bigint, test_rows bigint, {build_schema_ddl(COEFFICIENT_COLUMNS, 'double')}, test_rmse double"
    schema = StructType([split_flights.schema[key], *StructType.fromDDL(result_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def fit_group(group: dict) -> dict:
        train = Moments.of(MODEL_FIELDS, group["train"])
        test = Moments.of(MODEL_FIELDS, group["test"])
        model = LinearModel.fit(train, penalty)
        values = [
            group[key],
            train.n,
            test.n,
            *model.terms().values(),
            model.scores(test)["rmse"],
        ]
        return dict(zip(arrow_schema.names, values))

    def fit_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [fit_group(group) for group in batch.to_pylist()], arrow_schema
            )

    # Pickle the solver by value so that executors do not need this package installed.
    cloudpickle.register_pickle_by_value(gatelag)
    return group_moments.mapInArrow(fit_groups, schema)


def category_gain(
    split_flights: DataFrame,
    fields: Sequence[str] = ROUTE_CATEGORIES,
    penalty: float = 0.1,
) -> DataFrame:
    """Compare the ridge model's RMSE with and without the one-hot encoded ``fields``."""
    spark = split_flights.sparkSession
    df = materialize(
        split_flights.select("flight_id", *MODEL_FIELDS, *fields, "is_train"),
        "routes",
        ["is_train"],
    )
    moments, index = run_concurrently(
        spark,
        lambda: collect_moments_by(df, MODEL_FIELDS, "is_train"),
        lambda: CategoryIndex.fit(df.where("is_train"), fields),
    )
    train, test = (
        moments.get(is_train, Moments.of(MODEL_FIELDS)) for is_train in (True, False)
    )
    base_model = LinearModel.fit(train, penalty)

    assembler = VectorAssembler(
        inputCols=[*FEATURES, *[f"{name}_vec" for name in fields]], outputCol="features"
    )
    encoded = assembler.transform(index.one_hot(df)).select(
        "features", col(LABEL).alias("label"), "is_train"
    )
    # MLlib solves the normal equations for up to 4,096 features; the iteration limits only apply beyond that.
    full_model = LinearRegression(
        regParam=penalty, maxIter=1000, tol=1e-10, aggregationDepth=3
    ).fit(encoded.where("is_train"))
    if full_model.summary.totalIterations >= full_model.getMaxIter():
        raise RuntimeError(
            f"the fit on {full_model.numFeatures} inputs has not converged; try a larger penalty"
        )
    test_metrics = regression_metrics(
        full_model.transform(encoded.where("NOT is_train"))
    ).collect()[0]

    results = [
        (
            "features",
            len(FEATURES),
            base_model.scores(train)["rmse"],
            base_model.scores(test)["rmse"],
        ),
        (
            "features_and_categories",
            full_model.numFeatures,
            full_model.summary.rootMeanSquaredError,
            test_metrics.rmse,
        ),
    ]
    return create_small_dataframe(
        spark,
        results,
        "inputs string, n_inputs int, train_rmse double, test_rmse double",
    )
