"""Multinomial naive Bayes on the scaled features."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes

from gatelag.models.predictor import MLlibPredictor, class_index
from gatelag.models.training_set import Folds, TrainingSet
from gatelag.operators.scaling import feature_vector
from gatelag.operators.split import FOLDS
from gatelag.schema import FEATURES, build_schema_ddl
from gatelag.sources.tables import create_small_dataframe


def fit_naive_bayes(
    data: TrainingSet, folds: Folds = FOLDS, smoothing: float = 1.0
) -> MLlibPredictor:
    """Fit naive Bayes on one row of feature means per class, weighted by the class count.

    The model depends only on per-class counts and feature sums, so this is equivalent to fitting on all rows.
    All folds and smoothing values reuse a single aggregation pass.
    """
    classes = data.classes(folds)
    ranges = data.ranges()
    class_means = []
    for label in classes:
        class_stats = [
            stats for stats in data.class_tallies(folds) if stats.class_label == label
        ]
        n = sum(stats.n for stats in class_stats)
        class_means.append(
            (
                label,
                n,
                *[
                    sum(totals) / n
                    for totals in zip(*[stats.totals for stats in class_stats])
                ],
            )
        )
    schema = f"class_label int, weight bigint, {build_schema_ddl(FEATURES, 'double')}"
    means_df = create_small_dataframe(data.spark, class_means, schema)
    train_df = means_df.select(
        class_index(classes),
        "weight",
        feature_vector(ranges.scaled()).alias("features"),
    )
    model = NaiveBayes(smoothing=smoothing, weightCol="weight").fit(
        train_df.coalesce(1)
    )
    return MLlibPredictor(model, classes, scaling=ranges)
