"""A weakly supervised quality classifier that needs no labelled data.

Twelve overlapping labelling functions vote on every document. Their accuracies are estimated from their agreement over
the whole corpus, and the resulting soft labels train a linear scorer on hashed words, word boundary shapes and metrics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gatelag.llm import arrays
from gatelag.llm.label_model import (
    LabelModel,
    fit_label_model,
    encode_vote_patterns,
    build_votes,
)
from gatelag.llm.linear_scorer import (
    SparseFeatures,
    LinearScorer,
    bounded_sample,
    fit_scorer,
)
from gatelag.llm.measures import TextMetrics
from gatelag.llm.text import SHAPES, byte_class, map_texts, sanitize_text
from gatelag.sources.scratch import ScratchTables

_CAPITAL = byte_class(rb"[A-Z]")
_EXCLAMATION = byte_class(rb"!")
_NOISE = byte_class(rb"[!#$%&*<>\\^_`{|}~\x00-\x08\x0E-\x1F]")
_SENTENCE_ENDS = np.frombuffer(b".?!\"'", np.uint8)
_PLAIN_STARTS = np.frombuffer(b"Xx9(\"'+", np.uint8)
_PLAIN_ENDS = np.frombuffer(b"Xx9.,;:?)\"'", np.uint8)
_METRIC_THRESHOLDS = np.arange(0.05, 1, 0.1)


@dataclass(frozen=True)
class LabellingFunction:
    """Votes on one metric, where higher means lower quality. Abstains between its thresholds or below ``min_words``."""

    flags_above: float
    clears_below: float = -1.0
    min_words: int = 1

    def votes(self, values: np.ndarray) -> np.ndarray:
        return build_votes(
            flags=values > self.flags_above, clears=values < self.clears_below
        )


LABELLING_FUNCTIONS = {
    "symbols_per_word": LabellingFunction(0.1),
    "noise_share": LabellingFunction(0.04, clears_below=0.005),
    "odd_word_share": LabellingFunction(0.25, clears_below=0.05, min_words=3),
    "capital_share": LabellingFunction(0.4, min_words=3),
    "exclamations_per_word": LabellingFunction(0.3, min_words=3),
    "stutter_share": LabellingFunction(0.25, min_words=8),
    "reused_word_share": LabellingFunction(0.8, clears_below=0.35, min_words=8),
    "vocabulary_shortfall": LabellingFunction(0.25, clears_below=0.1, min_words=8),
    "repeated_window_share": LabellingFunction(0.65, clears_below=0.1, min_words=60),
    "repeated_line_share": LabellingFunction(0.5),
    "unfinished_line_share": LabellingFunction(0.9, clears_below=0.1, min_words=10),
    "long_word_share": LabellingFunction(0.95, min_words=30),
}


@dataclass(frozen=True)
class QualityModel:
    labels: LabelModel
    scorer: LinearScorer


def fit_quality_model(
    docs: DataFrame,
    text_column: str = "text",
    max_samples: int = 10_000,
    max_features: int = 512,
    penalty: float = 0.1,
) -> QualityModel:
    """Estimate the accuracies of the labelling functions from all documents, then fit the scorer.

    The scorer is trained on at most ``max_samples`` distinct full texts and keeps at most ``max_features`` weights.
    Votes on duplicate rows all count. Empty input gives a model that scores 0.5 for any text with at least one word.
    """
    with ScratchTables() as scratch:
        pattern = map_texts(
            text_column,
            lambda strings: pa.array(_compute_vote_patterns(strings)),
            "long",
        ).alias("pattern")
        votes = docs.select(pattern, lit(None).cast("int").alias("label"))
        counts = scratch.store(votes.groupBy("pattern", "label").count(), "votes")
        label_model = fit_label_model(counts, list(LABELLING_FUNCTIONS))

        total_rows = counts.agg(F.sum("count")).first()[0] or 0
        sample = bounded_sample(
            docs.select(sanitize_text(text_column).alias("text")),
            "text",
            total_rows,
            max_samples,
            scratch,
        )
        soft_label = map_texts(
            "text",
            lambda strings: pa.array(
                1 - label_model.posterior(_compute_vote_patterns(strings))
            ),
            "double",
        )
        examples = scratch.store(
            sample.where(col("text").rlike(r"\S")).withColumn("target", soft_label),
            "examples",
        )
        return QualityModel(
            label_model, fit_scorer(examples, _extract_features, max_features, penalty)
        )


def quality_score(model: QualityModel, text_column: str = "text") -> Column:
    """Return the probability that the full, untruncated text is high quality, or 0 if it is null or has no words."""
    scorer = model.scorer

    def score_batch(strings: pa.Array) -> pa.Array:
        feature_groups = _extract_features(strings)
        return pa.array(
            np.where(
                np.diff(feature_groups[0].offsets) > 0,
                scorer.probabilities(feature_groups),
                0.0,
            )
        )

    return map_texts(text_column, score_batch, "double")


def classify_quality(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``quality_score`` and a ``kept`` flag, which is true when the score is at least ``threshold``.

    Existing columns with those names are replaced. Other columns pass through and do not affect the score, so identical
    texts score the same. Duplicate rows are preserved, and empty input gives empty output.
    """
    scored_df = docs.withColumn("quality_score", quality_score(model, text_column))
    return scored_df.withColumn("kept", col("quality_score") >= threshold)


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that ``classify_quality`` would mark as ``kept``, unchanged."""
    return docs.where(quality_score(model, text_column) >= threshold)


def _word_boundary_shapes(metrics: TextMetrics) -> tuple[np.ndarray, np.ndarray]:
    """Return the shapes of the first and last byte of every word."""
    shapes = np.frombuffer(metrics.texts.raw.translate(SHAPES), np.uint8)
    return shapes[metrics.words.starts], shapes[metrics.words.ends - 1]


def _compute_quality_metrics(metrics: TextMetrics) -> dict[str, np.ndarray]:
    """Compute each labelling function's metric for every text, or NaN where the text is shorter than ``min_words``."""
    texts, words = metrics.texts, metrics.words
    n_words = np.maximum(metrics.n_words, 1)
    n_chars = np.maximum(metrics.n_word_chars, 1)
    n_lines = np.maximum(metrics.n_lines, 1)
    n_distinct = np.maximum(metrics.n_distinct_words, 1)
    first_shapes, last_shapes = _word_boundary_shapes(metrics)
    is_plain = np.isin(first_shapes, _PLAIN_STARTS) & np.isin(last_shapes, _PLAIN_ENDS)
    values = {
        "symbols_per_word": metrics.n_symbols / n_words,
        "noise_share": texts.count(_NOISE) / n_chars,
        "odd_word_share": words.total(~is_plain) / n_words,
        "capital_share": texts.count(_CAPITAL) / n_chars,
        "exclamations_per_word": texts.count(_EXCLAMATION) / n_words,
        "stutter_share": metrics.n_stutters / n_words,
        "reused_word_share": 1 - n_distinct / n_words,
        "vocabulary_shortfall": 1 - np.log1p(n_distinct) / np.log1p(n_words),
        "repeated_window_share": metrics.n_repeat_words / n_words,
        "repeated_line_share": metrics.n_dup_lines / n_lines,
        "unfinished_line_share": 1
        - metrics.lines_ending_in(np.isin(last_shapes, _SENTENCE_ENDS)) / n_lines,
        "long_word_share": words.total(words.lengths > 3) / n_words,
    }
    return {
        name: np.where(
            metrics.n_words >= LABELLING_FUNCTIONS[name].min_words, values[name], np.nan
        )
        for name in LABELLING_FUNCTIONS
    }


def _compute_vote_patterns(strings: pa.Array) -> np.ndarray:
    return encode_vote_patterns(
        {
            name: LABELLING_FUNCTIONS[name].votes(value)
            for name, value in _compute_quality_metrics(TextMetrics(strings)).items()
        }
    )


def _extract_features(strings: pa.Array) -> list[SparseFeatures]:
    """Extract square-root term frequencies of words and boundary shapes, and a flag per exceeded metric threshold."""
    metrics = TextMetrics(strings)
    first_shapes, last_shapes = _word_boundary_shapes(metrics)
    boundary_shapes = first_shapes.astype(np.uint16) << 8 | last_shapes

    def build_frequency_features(keys: np.ndarray) -> SparseFeatures:
        distinct, counts, offsets = arrays.distinct_in_segments(
            keys, metrics.words.offsets
        )
        hashes = arrays.mix64(distinct.astype(np.uint64))
        return SparseFeatures(
            hashes,
            np.sqrt(counts / np.repeat(metrics.n_words, np.diff(offsets))),
            offsets,
        )

    exceeded = np.hstack(
        [
            value[:, None] > _METRIC_THRESHOLDS
            for value in _compute_quality_metrics(metrics).values()
        ]
    )
    hashes = arrays.mix64(
        np.nonzero(exceeded)[1].astype(np.uint64) + arrays.GOLDEN_GAMMA
    )
    threshold_features = SparseFeatures(
        hashes, np.ones(len(hashes)), arrays.lengths_to_offsets(exceeded.sum(axis=1))
    )
    return [
        build_frequency_features(metrics.word_hashes),
        build_frequency_features(boundary_shapes),
        threshold_features,
    ]
