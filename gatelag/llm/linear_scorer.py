"""Logistic regression on hashed text features, fitted to probabilities rather than to hard labels."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    greatest,
    inline,
    lit,
    pmod,
    sqrt,
    xxhash64,
)

from gatelag.llm import arrays
from gatelag.llm.arrays import HashIndex
from gatelag.llm.optimize import minimize
from gatelag.llm.text import map_texts
from gatelag.sources.scratch import ScratchTables

_SAMPLING_BUCKETS = 1 << 40
_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class SparseFeatures:
    """One feature family for a batch of texts, holding each text's distinct ``hashes`` and their ``values``."""

    hashes: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


Featurizer = Callable[[pa.Array], Sequence[SparseFeatures]]


@dataclass(frozen=True)
class LinearScorer:
    """Linear model with one weight per feature hash in ``known``. All other features have zero weight."""

    known: HashIndex
    weights: np.ndarray
    bias: float

    def probabilities(self, families: Sequence[SparseFeatures]) -> np.ndarray:
        text_ids, slots, values = _lookup_known_features(self.known, families)
        margins = np.bincount(
            text_ids, values * self.weights[slots], len(families[0].offsets) - 1
        )
        return _sigmoid(margins + self.bias)


def bounded_sample(
    df: DataFrame, key: str, n_rows: int, max_rows: int, scratch: ScratchTables
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows out of ``n_rows`` by hashing ``key``, independently of row order."""
    bucket = pmod(xxhash64(key), lit(_SAMPLING_BUCKETS))
    sample = scratch.store(
        df.where(
            bucket
            < min(_SAMPLING_BUCKETS, _SAMPLING_BUCKETS * max_rows // max(n_rows, 1))
        ).distinct(),
        "sample",
    )
    cutoff_row = (
        sample.select(bucket.alias("draw")).orderBy("draw").offset(max_rows).first()
    )
    return sample.where(bucket < cutoff_row.draw) if cutoff_row else sample


def fit_scorer(
    examples: DataFrame, featurize: Featurizer, max_features: int, l2_penalty: float
) -> LinearScorer:
    """Fit a scorer to a materialized, size-bounded table of ``text`` and ``target``, the probability of class 1.

    Features are ranked in Spark by their correlation with the target. Only the top ``max_features`` are collected, so
    the driver holds at most that many values per example. Features with weaker correlation are penalised more heavily.
    """
    feature_index, scores = _select_top_features(examples, featurize, max_features)

    def extract_selected_features(strings: pa.Array) -> pa.Array:
        text_ids, slots, values = _lookup_known_features(
            feature_index, featurize(strings)
        )
        return _group_by_text(
            text_ids,
            len(strings),
            slot=slots.astype(np.int32),
            value=values.astype(np.float32),
        )

    features = map_texts(
        "text", extract_selected_features, "array<struct<slot int, value float>>"
    ).alias("features")
    table = examples.select(
        xxhash64("text").alias("order"), "target", features
    ).toArrow()
    table = table.sort_by([("order", "ascending"), ("target", "ascending")])
    targets = table["target"].to_numpy()
    feature_lists = table["features"].combine_chunks()
    text_ids = feature_lists.value_parent_indices().to_numpy()
    slots = feature_lists.flatten().field("slot").to_numpy().astype(np.int64)
    values = feature_lists.flatten().field("value").to_numpy() * scores[slots]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins = (
            np.bincount(text_ids, values * params[slots], len(targets)) + params[-1]
        )
        errors = _sigmoid(margins) - targets
        gradient = np.append(
            np.bincount(slots, values * errors[text_ids], len(scores)), errors.sum()
        )
        loss = np.logaddexp(0, margins).sum() - targets @ margins
        return loss + l2_penalty * (params @ params) / 2, gradient + l2_penalty * params

    fitted_params = minimize(objective, len(scores) + 1, _MAX_ITERATIONS)
    return LinearScorer(
        feature_index, fitted_params[:-1] * scores, float(fitted_params[-1])
    )


def _select_top_features(
    examples: DataFrame, featurize: Featurizer, max_features: int
) -> tuple[HashIndex, np.ndarray]:
    """Return an index of the features most correlated with the target, and their scores relative to the highest."""
    n_examples, target_mean = examples.agg(count("*"), avg("target")).first()

    def extract_features(strings: pa.Array) -> pa.Array:
        families = featurize(strings)
        return _group_by_text(
            np.concatenate(
                [arrays.offsets_to_segment_ids(family.offsets) for family in families]
            ),
            len(strings),
            hash=np.concatenate([family.hashes for family in families]).view(np.int64),
            value=np.concatenate([family.values for family in families]).astype(
                np.float64
            ),
        )

    entries = examples.select(
        "target",
        inline(
            map_texts(
                "text", extract_features, "array<struct<hash long, value double>>"
            )
        ),
    )
    value = col("value")
    covariance = F.sum(value * (col("target") - (target_mean or 0.0)))
    variance = F.sum(value * value) - F.sum(value) ** 2 / max(n_examples, 1)
    # Round so that floating-point summation order does not affect tie-breaking.
    score = F.round(
        F.abs(covariance) / sqrt(greatest(variance, lit(0.0)) + 1), 6
    ).alias("strength")
    ranked = (
        entries.groupBy("hash")
        .agg(score)
        .where("strength > 0")
        .orderBy(desc("strength"), "hash")
    )
    top_features = ranked.limit(max_features).toArrow()
    hashes = top_features["hash"].to_numpy().view(np.uint64)
    scores = top_features["strength"].to_numpy()
    return HashIndex(hashes), scores[np.argsort(hashes)] / scores.max(initial=1e-6)


def _lookup_known_features(
    feature_index: HashIndex, families: Sequence[SparseFeatures]
) -> tuple[np.ndarray, ...]:
    """Return ``(text_ids, slots, values)`` for all features found in ``feature_index``."""
    matches = []
    for family in families:
        positions, slots = feature_index.find(family.hashes)
        matches.append(
            (
                np.searchsorted(family.offsets, positions, "right") - 1,
                slots,
                family.values[positions],
            )
        )
    return tuple(np.concatenate(parts) for parts in zip(*matches))


def _group_by_text(
    text_ids: np.ndarray, n_texts: int, **fields: np.ndarray
) -> pa.Array:
    entries = arrays.to_struct_array(**fields).take(np.argsort(text_ids, kind="stable"))
    return arrays.to_list_array(
        entries, arrays.lengths_to_offsets(np.bincount(text_ids, minlength=n_texts))
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
