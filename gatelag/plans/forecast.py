"""Production model jobs: train on the full history, score departed flights and evaluate on new reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from gatelag.functions.labels import DEFAULT_CLASS_WIDTH, delay_class
from gatelag.models.catalog import choose_models
from gatelag.models.scoring import predict_wide, build_metrics_table
from gatelag.models.store import load_models, save_models
from gatelag.models.training import get_predictors, train_models
from gatelag.models.training_set import MODEL_FIELDS, TrainingSet
from gatelag.operators.cleaning import validate_records, get_usable_takeoffs
from gatelag.operators.reports import latest_reports
from gatelag.schema import FEATURES, LABEL
from gatelag.sources.files import Location
from gatelag.sources.scratch import cached
from gatelag.sources.tables import publish


def fit_and_save(
    flights: DataFrame,
    model_folder: str | Location,
    regressors: str | Iterable[str] = "all",
    classifiers: str | Iterable[str] = "all",
    class_width: int = DEFAULT_CLASS_WIDTH,
    tune: bool = False,
    train_percent: int = 100,
) -> None:
    """Fit the selected models on usable flights (all of them by default) and save each with its feature ranges."""
    model_keys = choose_models(regressors, classifiers)
    with TrainingSet.of(
        flights, class_width=class_width, train_percent=train_percent
    ).stored() as training_set:
        save_models(
            flights.sparkSession,
            train_models(training_set, model_keys, tune),
            model_folder,
        )


def score_takeoffs(
    takeoffs: DataFrame, model_folder: str | Location, output_path: str | Location
) -> DataFrame:
    """Score usable takeoffs with every saved model, then write and return the predictions table."""
    models = load_models(takeoffs.sparkSession, model_folder)
    predictions = predict_wide(
        get_usable_takeoffs(takeoffs, FEATURES), get_predictors(models)
    )
    return publish(predictions.drop(*FEATURES), output_path)


def evaluate_on_new_reports(
    reports: DataFrame, history: DataFrame, model_folder: str | Location
) -> DataFrame:
    """Evaluate the saved models on reported flights absent from ``history``, returning ``(model, metric, value, n)``.

    Reports are deduplicated to the latest per flight. Flights whose latest report is unusable are excluded.
    """
    spark = reports.sparkSession
    models = load_models(spark, model_folder)
    class_widths = {model.class_width for model in models.values()}
    if len(class_widths) > 1:
        raise ValueError(
            f"the models in {model_folder} have different class widths: {sorted(class_widths)}"
        )

    validated = validate_records(reports).select(
        "flight_id", "reported_at", "report_id", "is_usable", *MODEL_FIELDS
    )
    # The semi-join lets Spark filter history ids at scan time, which a direct anti-join would not.
    existing_ids = history.select("flight_id").join(
        reports.select("flight_id").distinct(), "flight_id", "left_semi"
    )
    new_flights = (
        latest_reports(validated)
        .where("is_usable")
        .join(existing_ids, "flight_id", "left_anti")
    )
    with cached(
        new_flights.withColumn("class_label", delay_class(LABEL, class_widths.pop()))
    ) as labelled:
        return build_metrics_table(labelled, get_predictors(models))
