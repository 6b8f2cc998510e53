"""Linear delay model, fitted and evaluated from precomputed moments without rescanning the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from gatelag.models.training_set import NoTrainingRowsError
from gatelag.operators.moments import Moments
from gatelag.schema import FEATURES, LABEL


@dataclass(frozen=True)
class LinearModel:
    """Linear model of arrival delay, with an intercept and one coefficient per unscaled feature."""

    intercept: float
    coefficients: dict[str, float]

    @classmethod
    def fit(
        cls,
        moments: Moments,
        penalty: float = 0.0,
        features: Sequence[str] = FEATURES,
        label: str = LABEL,
    ) -> LinearModel:
        """Minimise the mean squared error plus ``penalty / s * sum(variance * coefficient**2)``.

        ``s`` is the label's standard deviation, matching how MLlib scales a ridge penalty. Constant features get a
        coefficient of 0. If the solution is not unique, the one with the minimum standardised norm is returned.
        """
        if not moments.n:
            raise NoTrainingRowsError
        coefficients = dict.fromkeys(features, 0.0)
        non_constant = [name for name in features if moments.variance(name)]
        if non_constant and moments.variance(label):
            stddevs = np.sqrt([moments.variance(name) for name in non_constant])
            covariances = np.array(
                [
                    [moments.covariance(a, b) for b in [*non_constant, label]]
                    for a in non_constant
                ]
            )
            ridge = (
                penalty / math.sqrt(moments.variance(label)) * np.eye(len(non_constant))
            )
            normal_matrix = covariances[:, :-1] / np.outer(stddevs, stddevs) + ridge
            standardised = np.linalg.lstsq(
                normal_matrix, covariances[:, -1] / stddevs, rcond=1e-14
            )[0]
            coefficients.update(zip(non_constant, (standardised / stddevs).tolist()))
        mean_offset = math.fsum(
            weight * moments.mean(name) for name, weight in coefficients.items()
        )
        return cls(moments.mean(label) - mean_offset, coefficients)

    def prediction(self) -> Column:
        terms = [f"{weight!r}D * {name}" for name, weight in self.coefficients.items()]
        return expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def predict(self, flights: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, in minutes."""
        return flights.withColumn("prediction", self.prediction())

    def scores(self, moments: Moments, label: str = LABEL) -> dict[str, float | None]:
        """Compute ``rmse``, ``mse`` and ``r2`` from ``moments``. Undefined metrics are None."""
        if not moments.n:
            return dict.fromkeys(("rmse", "mse", "r2"))
        # The squared error is a small difference of large sums, so use integers to avoid catastrophic cancellation.
        weights = {**self.coefficients, label: -1.0}
        ratios = [
            w.as_integer_ratio()
            for w in [
                self.intercept,
                *(weights.get(name, 0.0) for name in moments.fields),
            ]
        ]
        scale = math.lcm(*(denominator for _, denominator in ratios))
        int_weights = [
            numerator * scale // denominator for numerator, denominator in ratios
        ]
        scaled_sse = sum(
            a * b * total
            for a, row in zip(int_weights, moments.sums)
            for b, total in zip(int_weights, row)
        )
        mse = scaled_sse / (scale**2 * moments.n)
        variance = moments.variance(label)
        return {
            "rmse": math.sqrt(mse),
            "mse": mse,
            "r2": 1 - mse / variance if variance else None,
        }

    def terms(self) -> dict[str, float]:
        """Return the intercept and coefficients keyed by name."""
        return {"intercept": self.intercept, **self.coefficients}


# Baseline that predicts an arrival delay equal to the departure delay.
DEPARTURE_BASELINE = LinearModel(0.0, {"dep_delay": 1.0})
