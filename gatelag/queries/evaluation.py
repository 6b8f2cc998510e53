"""Model evaluation queries: metrics, error analysis and diagnostics for improving the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatelag.functions.labels import delay_class, max_delay_class
from gatelag.models import diagnostics, linear
from gatelag.models.catalog import choose_models
from gatelag.models.least_squares import DEPARTURE_BASELINE, LinearModel
from gatelag.models.logistic import fit_logistic
from gatelag.models.scoring import (
    compare_models,
    predict_with_labels,
    build_metrics_table,
)
from gatelag.models.training import get_predictors, train_models
from gatelag.models.training_set import TrainingSet
from gatelag.operators import metrics
from gatelag.operators.split import with_split
from gatelag.plans import forecast
from gatelag.queries.inputs import (
    output_folder,
    read_raw_history,
    materialize_training_set,
    read_usable_history,
)
from gatelag.schema import LABEL
from gatelag.sources.tables import read_table


def evaluation_report(
    spark: SparkSession,
    data_dir: str,
    regressors: str = "all",
    classifiers: str = "all",
) -> DataFrame:
    """Evaluate each selected model on the historical test set, using all metrics for its model family."""
    model_keys = choose_models(regressors, classifiers)
    data = materialize_training_set(spark, data_dir)
    return build_metrics_table(
        data.test, get_predictors(train_models(data, model_keys))
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models in a family on the same test set to check for significant differences."""
    data = materialize_training_set(spark, data_dir)
    return compare_models(
        data.test, get_predictors(train_models(data, choose_models()))
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MSE and R-squared for the regression baseline: arrival delay equals departure delay."""
    predictions = DEPARTURE_BASELINE.predict(
        read_usable_history(spark, data_dir)
    ).withColumnRenamed(LABEL, "label")
    return metrics.unpivot_metrics(
        metrics.regression_metrics(predictions), metrics.REGRESSION_METRICS
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted F1, accuracy and weighted precision for the baseline that predicts the departure delay class."""
    predictions = _to_delay_classes(
        DEPARTURE_BASELINE.predict(read_usable_history(spark, data_dir))
    )
    return metrics.unpivot_metrics(
        metrics.classification_metrics(predictions), metrics.CLASSIFICATION_METRICS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logistic classifier's confusion matrix on the test set."""
    data = materialize_training_set(spark, data_dir)
    predictions = (
        fit_logistic(data).predict(data.test).withColumnRenamed("class_label", "label")
    )
    return metrics.confusion_matrix(predictions, max_delay_class(data.class_width) + 1)


def classifier_calibration(
    spark: SparkSession, data_dir: str, classifiers: str = "all"
) -> DataFrame:
    """Measure each classifier's calibration as test accuracy per confidence bin of width 0.1."""
    model_keys = choose_models("none", classifiers)
    data = materialize_training_set(spark, data_dir)
    return metrics.calibration(
        predict_with_labels(data.test, get_predictors(train_models(data, model_keys))),
        ["model"],
    )


def regressor_as_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the linear model's test predictions into delay classes and compute per-class precision, recall and F1."""
    test_df, model = _get_test_flights_and_linear_model(spark, data_dir)
    return metrics.class_report(_to_delay_classes(model.predict(test_df)))


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the linear model's test error by carrier, airport, year and month to detect bias."""
    return diagnostics.error_by_segment(
        *_get_test_flights_and_linear_model(spark, data_dir)
    )


def error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an error band per carrier from approximate quantiles of the linear model's test errors."""
    return diagnostics.error_bands(*_get_test_flights_and_linear_model(spark, data_dir))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's importance by refitting the linear model without it."""
    return linear.feature_ablation(TrainingSet.of(read_usable_history(spark, data_dir)))


def feature_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's collinearity with the others to identify unreliable linear coefficients."""
    return linear.feature_collinearity(read_usable_history(spark, data_dir))


def next_year_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model with an expanding window: train on all earlier years and predict the next."""
    return linear.next_year_backtest(read_usable_history(spark, data_dir))


def linear_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularised linear model per origin airport and report its test error."""
    return linear.fit_per_group(
        with_split(read_usable_history(spark, data_dir)), "origin"
    )


def linear_with_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the gain from adding one-hot encoded carrier and airports to the linear model's seven features."""
    return linear.category_gain(with_split(read_usable_history(spark, data_dir)))


def gbt_error_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test error after each boosting round to help choose the number of trees."""
    return diagnostics.boosting_curve(materialize_training_set(spark, data_dir))


def class_width_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tree classifier's accuracy with the majority-class baseline at class widths of 1 to 60 minutes."""
    return diagnostics.class_width_sweep(read_usable_history(spark, data_dir))


def evaluate_on_new_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save three models on the full history, then reload and evaluate them on newly reported flights."""
    models_dir = output_folder(spark, output) / "models"
    forecast.fit_and_save(
        read_usable_history(spark, data_dir), models_dir, "lr,gbtr", "mlr"
    )
    reports = read_table(spark, data_dir, "flight_reports")
    return forecast.evaluate_on_new_reports(
        reports, read_raw_history(spark, data_dir), models_dir
    )


def _get_test_flights_and_linear_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, LinearModel]:
    """Return the test flights with all their columns, and an OLS model fitted on the training flights."""
    flights = with_split(read_usable_history(spark, data_dir))
    return flights.where("NOT is_train"), linear.fit_ols_model(
        flights.where("is_train")
    )


def _to_delay_classes(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        delay_class(LABEL).alias("label"), delay_class("prediction").alias("prediction")
    )
