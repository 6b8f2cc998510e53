"""Multinomial logistic regression.

Fitting takes about a hundred passes over the rows. Tasks aggregate the loss and its gradient with NumPy over cached
blocks, typically 16 to 24 bytes per row, which is much faster than MLlib's estimator. The result is an MLlib model.

A flight's loss is the log of its total odds (log-sum-exp) minus the score of its true class. The second term is linear,
so it is computed from the per-class feature totals, and the passes do not need labels.

Exponentiation would dominate each pass. Where flights share input terms (``shared_terms``), exponentials are computed
once per term, and a flight's odds are the product of three of them.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import groupby

import numpy as np
from pyspark import RDD
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gatelag.concurrency import map_concurrently
from gatelag.models.blocks import BLOCK_STORAGE, as_blocks, narrowed, sum_over
from gatelag.models.descent import minimise
from gatelag.models.linear import COEFFICIENT_COLUMNS
from gatelag.models.predictor import MLlibPredictor
from gatelag.models.shared_terms import (
    SharedTermBlock,
    share_terms,
    compute_term_scores,
)
from gatelag.models.training_set import Folds, TrainingSet
from gatelag.operators.split import FOLDS
from gatelag.schema import FEATURES, build_schema_ddl, smallest_integer_type
from gatelag.sources.tables import create_small_dataframe

_MAX_ITERATIONS = 100
# Sized so that a batch of class scores stays in the CPU cache while the gradient is computed.
_SCORES_PER_BATCH = 50_000
# Total odds up to this limit, and their reciprocals, are well within the range of a double.
_MAX_ODDS = 2.0**512
# The product of two factors with at least this base-2 exponent cannot underflow.
_MIN_FACTOR_EXPONENT = -500

_Block = np.ndarray | SharedTermBlock


def fit_logistic(
    data: TrainingSet,
    folds: Folds = FOLDS,
    penalty: float = 0.0,
    iterations: int = _MAX_ITERATIONS,
) -> MLlibPredictor:
    """Fit with intercepts and a ridge ``penalty`` on the standardised features. The model takes unscaled input."""
    with _cached_blocks(data, folds) as blocks:
        return _fit_blocks(data, folds, blocks, penalty, iterations)


def fit_settings(
    data: TrainingSet, folds: Folds, settings: Sequence[Mapping[str, float]]
) -> list[MLlibPredictor]:
    """Fit one logistic model per hyperparameter setting concurrently, sharing one cached copy of the rows."""
    with _cached_blocks(data, folds) as blocks:
        return map_concurrently(
            data.spark,
            lambda setting: _fit_blocks(data, folds, blocks, **setting),
            settings,
        )


@contextmanager
def _cached_blocks(data: TrainingSet, folds: Folds) -> Iterator[RDD[_Block]]:
    data.require_rows(folds)
    ranges = data.ranges()
    features = [
        col(name).cast(smallest_integer_type(*bounds))
        for name, *bounds in zip(FEATURES, ranges.lows, ranges.highs)
    ]
    df = data.in_folds(folds).select(*features, expr("1Y AS intercept"))
    blocks = (
        as_blocks(df, data.count(folds), np.int32)
        .map(narrowed)
        .mapPartitions(share_terms)
    )
    try:
        yield blocks.persist(BLOCK_STORAGE)
    finally:
        blocks.unpersist()


def _fit_blocks(
    data: TrainingSet,
    folds: Folds,
    blocks: RDD[_Block],
    penalty: float = 0.0,
    iterations: int = _MAX_ITERATIONS,
) -> MLlibPredictor:
    classes = data.classes(folds)
    class_counts = _class_sizes(data, folds)
    if len(classes) == 1:
        return MLlibPredictor(
            _as_mllib_model(np.zeros((2, len(FEATURES))), np.array([np.inf, 0])),
            classes,
        )

    moments = data.moments(folds)
    n = data.count(folds)
    means = np.array([moments.mean(name) for name in FEATURES])
    stddevs = np.sqrt([moments.variance(name) * n / (n - 1) for name in FEATURES])
    scales = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
    # One row per class: the weights of the standardised features, then the intercept.
    initial_params = np.zeros((len(classes), len(FEATURES) + 1))
    initial_params[:, -1] = np.log1p([class_counts[label] for label in classes])
    initial_params -= initial_params.mean(axis=0)
    ridge = np.tile([penalty] * len(FEATURES) + [0], len(classes))
    centres = np.append(means, 0)
    factors = np.append(scales, 1)
    class_totals = _class_feature_totals(data, folds)
    class_totals -= class_totals[:, -1:] * centres

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = _loss_and_gradient(
            params.reshape(initial_params.shape) * factors,
            centres,
            class_totals,
            blocks,
        )
        return (
            loss / n + ridge @ params**2 / 2,
            (gradient * factors).ravel() / n + ridge * params,
        )

    fitted_params = minimise(objective, initial_params.ravel(), iterations).reshape(
        initial_params.shape
    )
    fitted_params -= fitted_params.mean(axis=0)
    coefficients = fitted_params[:, :-1] * scales
    return MLlibPredictor(
        _as_mllib_model(coefficients, fitted_params[:, -1] - coefficients @ means),
        classes,
    )


def penalised_coefficients(data: TrainingSet, penalty: float = 0.1) -> DataFrame:
    """Fit the penalised model to convergence and return each training class's intercept and unscaled coefficients."""
    predictor = fit_logistic(data, penalty=penalty, iterations=1000)
    params = np.column_stack(
        [
            predictor.model.interceptVector.toArray(),
            predictor.model.coefficientMatrix.toArray(),
        ]
    )
    if len(predictor.classes) == 1:
        # A single class has probability 1 regardless of its score; MLlib represents this with an infinite intercept.
        params = np.zeros_like(params)
    class_counts = _class_sizes(data, FOLDS)
    rows = [
        (label, class_counts[label], *values)
        for label, values in zip(predictor.classes, params.tolist())
    ]
    schema = f"class_label int, train_rows bigint, {build_schema_ddl(COEFFICIENT_COLUMNS, 'double')}"
    return create_small_dataframe(data.spark, rows, schema)


def _class_sizes(data: TrainingSet, folds: Folds) -> Counter[int]:
    class_counts: Counter[int] = Counter()
    for stats in data.class_tallies(folds):
        class_counts[stats.class_label] += stats.n
    return class_counts


def _class_feature_totals(data: TrainingSet, folds: Folds) -> np.ndarray:
    """Return one row per class, holding its feature sums followed by its flight count."""
    classes = data.classes(folds)
    totals = np.zeros((len(classes), len(FEATURES) + 1))
    for stats in data.class_tallies(folds):
        totals[classes.index(stats.class_label)] += [*stats.totals, stats.n]
    return totals


def _loss_and_gradient(
    weights: np.ndarray,
    centres: np.ndarray,
    class_totals: np.ndarray,
    blocks: RDD[_Block],
) -> tuple[float, np.ndarray]:
    """Compute the total log loss and its gradient. ``weights`` and ``class_totals`` both refer to centred inputs.

    Only score differences matter, so the first class is used as the reference class, with odds of 1.
    """
    relative = weights[1:] - weights[0]
    sums = sum_over(blocks, partial(_summed_odds, relative, centres), np.add)
    gradient = sums[1:].reshape(relative.shape) - class_totals[1:]
    return sums[0] - np.vdot(relative, class_totals[1:]), np.vstack(
        [-gradient.sum(axis=0), gradient]
    )


def _summed_odds(
    relative: np.ndarray, centres: np.ndarray, blocks: Iterable[_Block]
) -> np.ndarray:
    """Return the log-sum-exp of the class scores summed over all flights, followed by its flattened gradient."""
    sums = np.zeros(1 + relative.size)
    for is_array, block_group in groupby(
        blocks, lambda block: isinstance(block, np.ndarray)
    ):
        sums += (_odds_by_flight if is_array else _odds_by_term)(
            relative, centres, block_group
        )
    return sums


def _odds_by_term(
    relative: np.ndarray, centres: np.ndarray, blocks: Iterable[SharedTermBlock]
) -> np.ndarray:
    """Compute ``_summed_odds`` from shared terms. Flights with an extreme factor fall back to ``_odds_by_flight``."""
    weights = relative / np.log(2)
    ones = np.ones(len(relative))
    log2_sum, gradient, buffer, fallback_batches = (
        0.0,
        np.zeros(weights.T.shape),
        np.empty((2, 0)),
        [],
    )
    for batch, term_indices, terms in blocks:
        if terms:
            tables = _factor_tables(compute_term_scores(terms, weights, centres))
        if buffer.shape[1] < max(weights.shape) * batch.shape[1]:
            buffer = np.empty((2, max(weights.shape) * batch.shape[1]))
        odds, factors = (
            row[: batch.shape[1] * len(weights)].reshape(-1, len(weights))
            for row in buffer
        )
        # All indices are in bounds; "clip" only avoids the intermediate buffer that ``take`` uses in its default mode.
        tables[0].take(term_indices[0], axis=0, out=odds, mode="clip")
        with np.errstate(over="ignore", invalid="ignore"):
            for table, indices in zip(tables[1:], term_indices[1:]):
                odds *= table.take(indices, axis=0, out=factors, mode="clip")
            totals = odds @ ones + 1
        if not totals.max() <= _MAX_ODDS:
            unstable_idx = np.flatnonzero(~(totals <= _MAX_ODDS))
            fallback_batches.append(batch.take(unstable_idx, axis=1))
            odds[unstable_idx], totals[unstable_idx] = 0, 1
        log2_sum += np.log2(totals).sum()
        inputs = buffer[1, : batch.size].reshape(batch.shape)
        inputs[:] = batch
        inputs -= centres[:, None]
        inputs *= 1 / totals
        gradient += inputs @ odds
    sums = np.append(log2_sum * np.log(2), gradient.T)
    return (
        sums + _odds_by_flight(relative, centres, [np.hstack(fallback_batches)])
        if fallback_batches
        else sums
    )


def _factor_tables(scores: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Apply ``exp2`` to ``scores`` in place. NaN marks a factor that could underflow before a later one offsets it."""
    for term_scores in scores[:-1]:
        term_scores[term_scores < _MIN_FACTOR_EXPONENT] = np.nan
    with np.errstate(over="ignore"):
        return [np.exp2(term_scores, out=term_scores) for term_scores in scores]


def _odds_by_flight(
    relative: np.ndarray, centres: np.ndarray, blocks: Iterable[np.ndarray]
) -> np.ndarray:
    """Compute ``_summed_odds`` with one exponential per flight and class.

    All blocks reuse one ``buffer``, because allocating arrays of that size would cause page faults each time.
    Scores are in base 2, since ``exp2`` is faster than ``exp``.
    """
    weights = relative / np.log(2)
    batch_size = _SCORES_PER_BATCH // (len(relative) + 1)
    log2_sum = 0.0
    gradient = np.zeros_like(weights)
    buffer = np.empty(sum(weights.shape) * batch_size)
    for batch in (
        block[:, i : i + batch_size]
        for block in blocks
        for i in range(0, block.shape[1], batch_size)
    ):
        view = buffer[: sum(weights.shape) * batch.shape[1]].reshape(-1, batch.shape[1])
        inputs = view[: len(batch)]
        odds = view[len(batch) :]
        inputs[:] = batch
        inputs -= centres[:, None]
        with np.errstate(over="ignore"):
            totals = np.exp2(np.matmul(weights, inputs, out=odds), out=odds).sum(
                axis=0, initial=1
            )
        if totals.max() > _MAX_ODDS:
            # Subtract the maximum score to avoid overflow. The reference class is negligible for these flights.
            unstable_idx = np.flatnonzero(totals > _MAX_ODDS)
            scores = weights @ inputs[:, unstable_idx]
            max_scores = scores.max(axis=0)
            odds[:, unstable_idx] = rescaled_odds = np.exp2(scores - max_scores)
            totals[unstable_idx] = rescaled_odds.sum(axis=0)
            log2_sum += max_scores.sum()
        log2_sum += np.log2(totals).sum()
        inputs *= 1 / totals
        gradient += (inputs @ odds.T).T
    return np.append(log2_sum * np.log(2), gradient)


def _as_mllib_model(
    coefficients: np.ndarray, intercepts: np.ndarray
) -> LogisticRegressionModel:
    """Build an MLlib model from the given parameters. Calls the JVM constructor, which PySpark does not expose."""
    matrix = DenseMatrix(*coefficients.shape, coefficients.ravel(), isTransposed=True)
    arguments = (
        f"logistic_{uuid.uuid4().hex}",
        matrix,
        DenseVector(intercepts),
        len(intercepts),
        True,
    )
    java_class = "org.apache.spark.ml.classification.LogisticRegressionModel"
    return LogisticRegressionModel(
        LogisticRegressionModel._new_java_obj(java_class, *arguments)
    )
