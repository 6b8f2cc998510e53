"""Apply fitted models to flights and evaluate them. The flights are scanned once regardless of the number of models."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
)

from gatelag.models.catalog import CLASSIFIERS, REGRESSORS, ModelFamily
from gatelag.models.predictor import MLlibPredictor, Predictor, is_classifier
from gatelag.schema import FEATURES
from gatelag.sources.tables import create_small_dataframe

PREVIEW_ROWS = 20

# The row count ``n`` and the metrics of a model's family. Undefined metrics are None.
Scores = dict[str, float | None]


def get_model_family(predictor: Predictor) -> ModelFamily:
    return CLASSIFIERS if is_classifier(predictor) else REGRESSORS


def predict_wide(
    flights: DataFrame, predictors: Mapping[str, Predictor], probabilities: bool = True
) -> DataFrame:
    """Add ``<name>_delay`` per regressor, and ``<name>_class`` with any ``<name>_probabilities`` per classifier."""
    # Models with the same binning and scaling share one feature vector.
    by_preprocessing: dict[tuple, dict[str, MLlibPredictor]] = defaultdict(dict)
    for name, predictor in predictors.items():
        if isinstance(predictor, MLlibPredictor):
            by_preprocessing[predictor.bins, predictor.scaling][name] = predictor
        elif is_classifier(predictor):
            flights = flights.withColumn(
                f"{name}_class", predictor.prediction().cast("int")
            )
        else:
            flights = flights.withColumn(f"{name}_delay", predictor.prediction())
    for group in by_preprocessing.values():
        flights = next(iter(group.values())).with_features(flights)
        for name, predictor in group.items():
            predict = predictor.predict_from_features
            if not is_classifier(predictor):
                output_exprs = [f"prediction AS {name}_delay"]
            elif probabilities:
                output_exprs = [
                    f"int(prediction) AS {name}_class",
                    f"probabilities AS {name}_probabilities",
                ]
            else:
                predict = predictor.classify_from_features
                output_exprs = [f"int(prediction) AS {name}_class"]
            flights = predict(flights).selectExpr(*flights.columns, *output_exprs)
        flights = flights.drop("features")
    return flights


def predict_long(
    flights: DataFrame, predictors: Mapping[str, Predictor], keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row per model and flight, with ``keep_columns``, ``model`` and ``prediction``."""
    suffixes = {
        name: "class" if is_classifier(model) else "delay"
        for name, model in predictors.items()
    }
    output_exprs = [
        f"double({name}_{suffix}) AS {name}" for name, suffix in suffixes.items()
    ]
    wide_df = predict_wide(flights, predictors, probabilities=False).selectExpr(
        *keep_columns, *output_exprs
    )
    return wide_df.unpivot(list(keep_columns), list(predictors), "model", "prediction")


def predict_with_labels(
    flights: DataFrame,
    predictors: Mapping[str, Predictor],
    keep_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per model and labelled flight, with ``label`` and ``prediction``.

    Classifier rows also include the class ``probabilities`` and their maximum as ``confidence``.
    """
    output_exprs = [
        (
            f"'{name}', class_label, {name}_class, array_max({name}_probabilities), {name}_probabilities"
            if is_classifier(predictor)
            else f"'{name}', arr_delay, {name}_delay, NULL, NULL"
        )
        for name, predictor in predictors.items()
    ]
    row_type = "STRUCT<model STRING, label INT, prediction DOUBLE, confidence DOUBLE, probabilities ARRAY<DOUBLE>>"
    structs_sql = ", ".join(
        f"CAST(struct({values}) AS {row_type})" for values in output_exprs
    )
    long_df = predict_wide(flights, predictors).selectExpr(
        *keep_columns, f"inline(array({structs_sql}))"
    )
    return long_df.select(
        "model", *keep_columns, "label", "prediction", "confidence", "probabilities"
    )


def classify(flights: DataFrame, classifier: Predictor) -> DataFrame:
    """Add the predicted class, its probability (``confidence``) and the probability of the true class."""
    return classifier.predict(flights).selectExpr(
        *flights.columns,
        "int(prediction) AS prediction",
        "array_max(probabilities) AS confidence",
        "coalesce(get(probabilities, class_label), 0D) AS label_probability",
    )


def predict_class_scores(
    flights: DataFrame,
    classifiers: Mapping[str, MLlibPredictor],
    keep_columns: Sequence[str],
) -> DataFrame:
    """Return one row per classifier, flight and class seen in training, with ``raw_score`` and ``probability``."""
    for name, classifier in classifiers.items():
        flights = classifier.with_class_scores(flights, name)
    return flights.unpivot(
        list(keep_columns), list(classifiers), "model", "scores"
    ).select("model", *keep_columns, inline("scores"))


def preview_predictions(
    flights: DataFrame,
    predictors: Mapping[str, Predictor],
    id_column: str = "flight_id",
) -> DataFrame:
    """Run ``predict_with_labels`` on only the twenty flights with the smallest ids, keeping their features."""
    return predict_with_labels(
        flights.orderBy(id_column).limit(PREVIEW_ROWS),
        predictors,
        [id_column, *FEATURES],
    )


def evaluate(
    flights: DataFrame, predictors: Mapping[str, Predictor]
) -> dict[str, Scores]:
    """Compute each model's metrics on labelled flights, in one pass per model family."""
    scores = {
        name: {"n": 0, **dict.fromkeys(get_model_family(model).metric_names)}
        for name, model in predictors.items()
    }
    for family in (REGRESSORS, CLASSIFIERS):
        if family_models := {
            name: model
            for name, model in predictors.items()
            if get_model_family(model) is family
        }:
            predictions = predict_long(
                flights, family_models, [family.label]
            ).withColumnRenamed(family.label, "label")
            for row in family.measure(predictions, ["model"]).collect():
                scores[row.model] = {
                    metric: row[metric] for metric in scores[row.model]
                }
    return scores


def build_metrics_table(
    flights: DataFrame, predictors: Mapping[str, Predictor]
) -> DataFrame:
    """Return the results of ``evaluate`` as ``(model, metric, value, n)`` rows."""
    scores = evaluate(flights, predictors)
    rows = [
        (name, metric, scores[name][metric], scores[name]["n"])
        for name, predictor in predictors.items()
        for metric in get_model_family(predictor).metric_names
    ]
    return create_small_dataframe(
        flights.sparkSession,
        rows,
        "model string, metric string, value double, n bigint",
    )


def compare_models(
    flights: DataFrame, predictors: Mapping[str, Predictor]
) -> DataFrame:
    """Compare the per-flight losses of every pair of models in the same family, in one pass.

    Regressors use squared error and classifiers use 0-1 loss. ``std_error`` is the standard error of the mean paired
    difference in loss. It is much smaller than that of either mean, since the two models' losses are correlated.
    """

    def build_loss_column(name: str) -> Column:
        if is_classifier(predictors[name]):
            return (col(f"{name}_class") != col(CLASSIFIERS.label)).cast("double")
        return (col(f"{name}_delay") - col(REGRESSORS.label)) ** 2

    def build_pair_summary(model_a: str, model_b: str) -> Column:
        loss_a, loss_b = col(model_a), col(model_b)
        return struct(
            lit(model_a).alias("model_a"),
            lit(model_b).alias("model_b"),
            count("*").alias("test_rows"),
            avg(loss_a).alias("loss_a"),
            avg(loss_b).alias("loss_b"),
            count_if(loss_a < loss_b).alias("a_wins"),
            count_if(loss_b < loss_a).alias("b_wins"),
            try_divide(stddev_samp(loss_a - loss_b), sqrt(count("*"))).alias(
                "std_error"
            ),
        )

    pairs = [
        (a, b)
        for a, b in combinations(predictors, 2)
        if get_model_family(predictors[a]) is get_model_family(predictors[b])
    ]
    if not pairs:
        raise ValueError("a comparison needs two models of one family")
    losses = predict_wide(flights, predictors).select(
        *[build_loss_column(name).alias(name) for name in predictors]
    )
    return losses.agg(
        array(*[build_pair_summary(*pair) for pair in pairs]).alias("pairs")
    ).select(inline("pairs"))
