"""Model diagnostics: error by segment, and sensitivity to the number of trees or the class width."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, inline, lit, struct, when

from gatelag.concurrency import map_concurrently
from gatelag.functions.labels import validate_class_width, delay_class
from gatelag.models.predictor import MLlibPredictor, Predictor
from gatelag.models.scoring import predict_wide
from gatelag.models.training_set import TEST_FOLDS, TrainingSet
from gatelag.models.trees import fit_boosted_trees, fit_classification_tree
from gatelag.operators.binning import DEFAULT_BINS
from gatelag.operators.counting import unpivot_fields
from gatelag.operators.metrics import regression_metrics
from gatelag.operators.sketches import approx_quantiles_by
from gatelag.schema import LABEL
from gatelag.sources.tables import create_small_dataframe

SEGMENT_FIELDS = ("unique_carrier", "origin", "dest", "flight_year", "flight_month")
ERROR_BAND_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
CLASS_WIDTHS = (1, 5, 10, 15, 30, 60)


def error_by_segment(
    flights: DataFrame, regressor: Predictor, fields: Sequence[str] = SEGMENT_FIELDS
) -> DataFrame:
    """Compute mean error (prediction minus delay) and RMSE per value of each field, plus an overall ``all`` row."""
    scored_df = regressor.predict(flights).selectExpr(
        f"{LABEL} AS label",
        "prediction",
        "'all' AS `all`",
        *[f"string({name}) AS {name}" for name in fields],
    )
    segments_df = unpivot_fields(
        scored_df, [*fields, "all"], keep=["label", "prediction"]
    )
    metrics_df = regression_metrics(segments_df, ["field_name", "value"])
    overall_df = create_small_dataframe(
        flights.sparkSession, [("all", "all")], "field_name string, value string"
    )
    return metrics_df.join(overall_df, overall_df.columns, "full").selectExpr(
        "field_name", "value AS segment", "coalesce(n, 0) AS n", "mean_error", "rmse"
    )


def error_bands(
    flights: DataFrame, regressor: Predictor, by: str = "unique_carrier"
) -> DataFrame:
    """Compute approximate residual (delay minus prediction) quantiles per group, as prediction interval offsets."""
    residuals_df = regressor.predict(flights).selectExpr(
        by, f"{LABEL} - prediction AS error"
    )
    return approx_quantiles_by(residuals_df, by, "error", ERROR_BAND_QUANTILES)


def boosting_curve(data: TrainingSet) -> DataFrame:
    """Fit a boosted model and return its training and test RMSE after each iteration."""
    gbt = fit_boosted_trees(data)

    def compute_rmse(flights: DataFrame) -> list[float]:
        eval_df = gbt.with_features(flights).selectExpr(
            "features", f"{LABEL} AS label", "1 AS weight"
        )
        return [
            math.sqrt(mse)
            for mse in gbt.model.evaluateEachIteration(eval_df, "squared")
        ]

    train_rmse, *test_curves = map_concurrently(
        data.spark,
        compute_rmse,
        [data.train, data.test] if data.count(TEST_FOLDS) else [data.train],
    )
    test_rmse = test_curves[0] if test_curves else [None] * len(train_rmse)
    best_idx = test_rmse.index(min(test_rmse)) if test_curves else None
    rows = [
        (i + 1, *rmse, i == best_idx, data.count(), data.count(TEST_FOLDS))
        for i, rmse in enumerate(zip(train_rmse, test_rmse))
    ]
    schema = "n_trees int, train_rmse double, test_rmse double, is_best boolean, train_rows bigint, test_rows bigint"
    return create_small_dataframe(data.spark, rows, schema)


def class_width_sweep(
    flights: DataFrame, widths: Sequence[int] = CLASS_WIDTHS
) -> DataFrame:
    """For each class width, compare a tree classifier's accuracy with always predicting the majority training class.

    Flights are binned once into one-minute delay classes. Wider classes are unions of those, so all trees are
    trained on the same cells and then scored together in one additional pass.
    """
    widths = [validate_class_width(width) for width in widths]
    data = TrainingSet.of(flights, class_width=1).stored()
    minute_cells_df = data.cells(DEFAULT_BINS, "class_label")

    def fit(width: int) -> tuple[MLlibPredictor, int]:
        cells_df = minute_cells_df.withColumn(
            "class_label", delay_class("mean_delay", width)
        )
        counts = dict(sorted(cells_df.groupBy("class_label").sum("weight").collect()))
        with data.fitting_turn():
            return fit_classification_tree(
                cells_df, data.bins(DEFAULT_BINS), tuple(counts)
            ), max(counts, key=counts.get)

    fit_results = dict(zip(widths, map_concurrently(data.spark, fit, widths)))
    scored_df = predict_wide(
        data.rows, {f"tree{width}": tree for width, (tree, _) in fit_results.items()}
    )

    def build_summary(width: int) -> Column:
        tree, majority_class = fit_results[width]

        def accuracy(prediction: Column, is_train: bool) -> Column:
            return avg(
                when(
                    col("is_train") == is_train,
                    (prediction == delay_class(LABEL, width)).cast("int"),
                )
            )

        return struct(
            lit(width).alias("class_width"),
            lit(len(tree.classes)).alias("n_classes"),
            lit(majority_class).alias("commonest_class"),
            accuracy(lit(majority_class), False).alias("baseline_accuracy"),
            accuracy(col(f"tree{width}_class"), True).alias("train_accuracy"),
            accuracy(col(f"tree{width}_class"), False).alias("test_accuracy"),
        )

    return scored_df.agg(
        array(*map(build_summary, fit_results)).alias("widths")
    ).select(inline("widths"))
