"""Wrap a fitted MLlib model with the preprocessing needed to score typed flights."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PredictionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, expr, lit

from gatelag.models.least_squares import LinearModel
from gatelag.operators.binning import BIN_COLUMNS, FeatureBins
from gatelag.operators.scaling import FeatureRanges, feature_vector
from gatelag.schema import FEATURES


def class_index(classes: Sequence[int]) -> Column:
    """Return a ``label`` column with the index of ``class_label`` among the classes seen in training.

    MLlib expects contiguous labels, and indexing also prevents it from predicting an unseen class.
    Setting the class count in the metadata saves a pass and lifts the tree classifiers' limit of 100 classes.
    """
    label_idx = expr(
        f"double(array_position(array({', '.join(map(str, classes))}), class_label) - 1)"
    )
    return label_idx.alias(
        "label",
        metadata={"ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}},
    )


@dataclass(frozen=True)
class MLlibPredictor:
    """An MLlib ``model`` that takes binned features if ``bins`` is set, scaled ones if ``scaling`` is, else raw ones.

    For a classifier, ``classes`` maps labels 0, 1, 2 and so on to delay classes. For a regression forest,
    ``empty_trees`` counts trees with no sampled rows; MLlib averages them in as 0, which is corrected here.
    """

    model: PredictionModel
    classes: tuple[int, ...] | None = None
    bins: FeatureBins | None = None
    scaling: FeatureRanges | None = None
    empty_trees: int = 0

    def with_features(self, flights: DataFrame) -> DataFrame:
        """Add the ``features`` vector column that the model expects."""
        if self.bins:
            binned = self.bins.with_bin_numbers(flights)
            return binned.withColumn("features", feature_vector(BIN_COLUMNS)).drop(
                *BIN_COLUMNS
            )
        return flights.withColumn(
            "features",
            feature_vector(self.scaling.scaled() if self.scaling else FEATURES),
        )

    def predict(self, flights: DataFrame) -> DataFrame:
        """Add ``prediction`` and, for a classifier, a ``probabilities`` array indexed by class."""
        return self.predict_from_features(self.with_features(flights)).drop("features")

    def predict_from_features(self, flights: DataFrame) -> DataFrame:
        """Like ``predict``, for flights already transformed by ``with_features``."""
        scored = self.model.transform(flights)
        if self.empty_trees:
            n_trees = self.model.getNumTrees
            return scored.withColumn(
                "prediction", col("prediction") * n_trees / (n_trees - self.empty_trees)
            )
        if self.classes is None:
            return scored
        scored = scored.withColumn("seen", vector_to_array(col("probability")))
        if self.classes == tuple(range(len(self.classes))):
            return scored.selectExpr(
                *flights.columns, "prediction", "seen AS probabilities"
            )
        exprs = [
            f"seen[{self.classes.index(k)}]" if k in self.classes else "0D"
            for k in range(self.classes[-1] + 1)
        ]
        return scored.selectExpr(
            *flights.columns,
            f"double(array({', '.join(map(str, self.classes))})[int(prediction)]) AS prediction",
            f"array({', '.join(exprs)}) AS probabilities",
        )

    def classify_from_features(self, flights: DataFrame) -> DataFrame:
        """Add only a classifier's ``prediction``, so that MLlib skips writing per-row score vectors."""
        scored = self.model.transform(
            flights, {self.model.rawPredictionCol: "", self.model.probabilityCol: ""}
        )
        class_labels = lit([float(label) for label in self.classes])
        return scored.withColumn(
            "prediction", class_labels[col("prediction").cast("int")]
        )

    def with_class_scores(self, flights: DataFrame, output_col: str) -> DataFrame:
        """Add an array with a struct ``(scored_class, raw_score, probability)`` per class seen in training."""
        scores = arrays_zip(
            lit(list(self.classes)).alias("scored_class"),
            vector_to_array(col("rawPrediction")).alias("raw_score"),
            vector_to_array(col("probability")).alias("probability"),
        )
        return self.model.transform(self.with_features(flights)).select(
            *flights.columns, scores.alias(output_col)
        )


Predictor = LinearModel | MLlibPredictor


def is_classifier(predictor: Predictor) -> bool:
    return not isinstance(predictor, LinearModel) and predictor.classes is not None
