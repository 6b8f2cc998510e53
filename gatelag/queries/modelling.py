"""Queries that train, tune, score and inspect the eight models. All models are fitted on the training split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatelag.concurrency import run_concurrently
from gatelag.models import inspection, scoring, training, trees
from gatelag.models.bayes import fit_naive_bayes
from gatelag.models.catalog import choose_models
from gatelag.models.linear import fit_linear
from gatelag.models.logistic import fit_logistic, penalised_coefficients
from gatelag.models.predictor import Predictor
from gatelag.models.store import load_models
from gatelag.models.training_set import TrainingSet
from gatelag.operators.split import TRAIN_PERCENT
from gatelag.plans import forecast
from gatelag.queries.inputs import (
    output_folder,
    materialize_training_set,
    read_usable_history,
)
from gatelag.schema import FEATURES, LABEL
from gatelag.sources.tables import publish, read_table


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flight's arrival delay with least-squares linear regression."""
    training_set = materialize_training_set(spark, data_dir)
    return _predict_delays(training_set, fit_linear(training_set))


def decision_tree_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flight's arrival delay with a decision tree."""
    training_set = materialize_training_set(spark, data_dir)
    return _predict_delays(training_set, trees.fit_tree_regressor(training_set))


def random_forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flight's arrival delay with a random forest."""
    training_set = materialize_training_set(spark, data_dir)
    return _predict_delays(training_set, trees.fit_forest_regressor(training_set))


def gbt_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flight's arrival delay with gradient-boosted trees."""
    training_set = materialize_training_set(spark, data_dir)
    return _predict_delays(training_set, trees.fit_boosted_trees(training_set))


def logistic_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flight's delay class with multinomial logistic regression."""
    training_set = materialize_training_set(spark, data_dir)
    return _predict_classes(training_set, fit_logistic(training_set))


def decision_tree_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flight's delay class with a decision tree."""
    training_set = materialize_training_set(spark, data_dir)
    return _predict_classes(training_set, trees.fit_tree_classifier(training_set))


def random_forest_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flight's delay class with a random forest."""
    training_set = materialize_training_set(spark, data_dir)
    return _predict_classes(training_set, trees.fit_forest_classifier(training_set))


def naive_bayes_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flight's delay class with multinomial naive Bayes."""
    training_set = materialize_training_set(spark, data_dir)
    return _predict_classes(training_set, fit_naive_bayes(training_set))


def logistic_penalised_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the converged, regularised logistic model for each delay class."""
    return penalised_coefficients(materialize_training_set(spark, data_dir))


def train_models(
    spark: SparkSession,
    data_dir: str,
    regressors: str = "lr",
    classifiers: str = "nbc",
    output: str | None = None,
) -> DataFrame:
    """Fit and save the selected models, reload them, and return their learned parameters."""
    model_dir = output_folder(spark, output) / "models"
    forecast.fit_and_save(
        read_usable_history(spark, data_dir),
        model_dir,
        regressors,
        classifiers,
        train_percent=TRAIN_PERCENT,
    )
    return inspection.extract_model_terms(spark, load_models(spark, model_dir).values())


def score_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test set predictions of all eight models in long format."""
    training_set = materialize_training_set(spark, data_dir)
    predictors = training.get_predictors(
        training.train_models(training_set, choose_models())
    )
    return scoring.predict_with_labels(
        training_set.test, predictors, ["flight_id"]
    ).drop("probabilities")


def classifier_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's raw score and probability per test flight, for every class seen in training."""
    training_set = materialize_training_set(spark, data_dir)
    classifiers = training.get_predictors(
        training.train_models(training_set, choose_models(regressors="none"))
    )
    scores_df = scoring.predict_class_scores(
        training_set.test, classifiers, ["flight_id", "class_label"]
    )
    return scores_df.select(
        "model", "flight_id", "scored_class", "class_label", "raw_score", "probability"
    )


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twenty test flights with their features and their linear regression and naive Bayes predictions."""
    training_set = materialize_training_set(spark, data_dir)
    linear, bayes = run_concurrently(
        spark, lambda: fit_linear(training_set), lambda: fit_naive_bayes(training_set)
    )
    preview_df = scoring.preview_predictions(
        training_set.test, {"lr": linear, "nbc": bayes}
    )
    return preview_df.select("model", "flight_id", *FEATURES, "label", "prediction")


def cross_validate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-fold mean RMSE per regressor and hyperparameter set, flagging each model's best set."""
    return _run_grid_search(
        spark, data_dir, choose_models(classifiers="none")
    ).withColumnRenamed("mean_score", "mean_rmse")


def cross_validate_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-fold mean weighted F1 per classifier and hyperparameter set, flagging each model's best set."""
    return _run_grid_search(
        spark, data_dir, choose_models(regressors="none")
    ).withColumnRenamed("mean_score", "mean_f1")


def best_params(
    spark: SparkSession,
    data_dir: str,
    regressors: str = "all",
    classifiers: str = "all",
) -> DataFrame:
    """Return each selected model's best hyperparameters by three-fold mean score (lowest RMSE or highest F1)."""
    return (
        _run_grid_search(spark, data_dir, choose_models(regressors, classifiers))
        .where("is_best")
        .drop("is_best")
    )


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the seven features by importance for each of the five tree models."""
    models = training.train_models(
        materialize_training_set(spark, data_dir),
        choose_models("dtr,rfr,gbtr", "dtc,rfc"),
    )
    return inspection.feature_importances(spark, training.get_predictors(models))


def export_tree_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the three tree regressors as a rules table that can be inspected or applied without MLlib."""
    training_set = materialize_training_set(spark, data_dir)
    regressors = training.get_predictors(
        training.train_models(training_set, choose_models("dtr,rfr,gbtr", "none"))
    )
    return publish(
        inspection.extract_tree_rules(training_set.train, regressors).coalesce(1),
        output_folder(spark, output) / "rules",
    )


def score_takeoffs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save three models on the full history, then reload them and write their takeoff predictions."""
    output_dir = output_folder(spark, output)
    forecast.fit_and_save(
        read_usable_history(spark, data_dir), output_dir / "models", "lr,gbtr", "mlr"
    )
    predictions_df = forecast.score_takeoffs(
        read_table(spark, data_dir, "takeoffs"),
        output_dir / "models",
        output_dir / "predictions",
    )
    return predictions_df.select("flight_id", "lr_delay", "gbtr_delay", "mlr_class")


def _predict_delays(training_set: TrainingSet, regressor: Predictor) -> DataFrame:
    return regressor.predict(training_set.rows).select(
        "flight_id", "is_train", LABEL, "prediction"
    )


def _predict_classes(training_set: TrainingSet, classifier: Predictor) -> DataFrame:
    columns = [
        "flight_id",
        "is_train",
        "class_label",
        "prediction",
        "confidence",
        "label_probability",
    ]
    return scoring.classify(training_set.rows, classifier).select(columns)


def _run_grid_search(
    spark: SparkSession, data_dir: str, model_keys: tuple[str, ...]
) -> DataFrame:
    models = training.train_models(
        materialize_training_set(spark, data_dir), model_keys, tune=True
    )
    return training.build_trial_table(spark, models.values())
