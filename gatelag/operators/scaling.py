"""Feature vector assembly and min-max scaling to [0, 1]."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr

from gatelag.functions.labels import DEFAULT_CLASS_WIDTH, delay_class
from gatelag.schema import FEATURES, LABEL
from gatelag.sources.scratch import materialize

SCALED_FEATURES = tuple(f"scaled_{name}" for name in FEATURES)


def feature_vector(columns: Sequence[Column | str] = FEATURES) -> Column:
    """Assemble ``columns`` (by default the seven features) into an MLlib vector."""
    return array_to_vector(array(*columns).cast("array<double>"))


@dataclass(frozen=True)
class FeatureRanges:
    """The minimum and maximum of each feature, in ``FEATURES`` order."""

    lows: tuple[int, ...]
    highs: tuple[int, ...]

    @classmethod
    def fit(cls, flights: DataFrame) -> FeatureRanges:
        """Compute the ranges in one pass. If the input is empty, every feature is treated as constant."""
        min_max_exprs = [
            ", ".join(f"coalesce({agg}({name}), 0)" for name in FEATURES)
            for agg in ("min", "max")
        ]
        lows, highs = flights.selectExpr(
            *[f"array({exprs})" for exprs in min_max_exprs]
        ).collect()[0]
        return cls(tuple(lows), tuple(highs))

    def scaled(self) -> list[Column]:
        """Scale each feature as ``(x - low) / (high - low)``, clipped to [0, 1]. Constant features map to 0.5."""
        return [
            expr(
                f"greatest(0D, least(1D, ({name} - {low}D) / {high - low}D))"
                if high > low
                else "0.5D"
            ).alias(alias)
            for name, alias, low, high in zip(
                FEATURES, SCALED_FEATURES, self.lows, self.highs
            )
        ]

    def exceeded(self) -> Column:
        """Return a boolean column that is true when any feature is out of range."""
        conditions = [
            f"{name} < {low} OR {name} > {high}"
            for name, low, high in zip(FEATURES, self.lows, self.highs)
        ]
        return expr(" OR ".join(conditions))


def build_training_vectors(
    flights: DataFrame,
    ranges: FeatureRanges,
    id_column: str = "flight_id",
    class_width: int = DEFAULT_CLASS_WIDTH,
) -> DataFrame:
    """Return the id, the ``raw_features`` and scaled ``features`` vectors, and the regression and class labels."""
    return flights.select(
        id_column,
        feature_vector().alias("raw_features"),
        feature_vector(ranges.scaled()).alias("features"),
        col(LABEL).alias("regression_label"),
        delay_class(LABEL, class_width).alias("class_label"),
    )


def fit_and_scale(
    flights: DataFrame,
    id_column: str = "flight_id",
    class_width: int = DEFAULT_CLASS_WIDTH,
) -> DataFrame:
    """Fit feature ranges on ``flights`` and apply them with ``build_training_vectors``.

    This takes two passes, so the required columns are materialized first to avoid parsing the raw text twice.
    """
    features_df = materialize(flights.select(id_column, *FEATURES, LABEL), "features")
    return build_training_vectors(
        features_df, FeatureRanges.fit(features_df), id_column, class_width
    )


def unpack_vectors(vectors: DataFrame) -> DataFrame:
    """Flatten ``build_training_vectors`` output to one scalar column per vector slot, for consumers without MLlib."""
    slot_exprs = {
        "raw_features": [
            f"int(raw_features[{slot}]) AS {name}" for slot, name in enumerate(FEATURES)
        ],
        "features": [
            f"features[{slot}] AS {name}" for slot, name in enumerate(SCALED_FEATURES)
        ],
    }
    arrays = vectors.withColumns(
        {name: vector_to_array(col(name)) for name in slot_exprs}
    )
    return arrays.selectExpr(
        *[column for name in vectors.columns for column in slot_exprs.get(name, [name])]
    )
