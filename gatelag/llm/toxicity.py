"""A weakly supervised toxicity classifier.

Lexicon and regex labelling functions vote on every document. A generative label model estimates their accuracies and
correlations across the corpus, and its soft labels train a linear classifier on hashed words and stems. Labelled
documents, if available, are used to learn lexicons for their languages and to stabilise the label model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    sort_array,
    zeroifnull,
)

from gatelag.llm import arrays
from gatelag.llm.arrays import HashIndex
from gatelag.llm.label_model import LabelModel, fit_label_model
from gatelag.llm.linear_scorer import (
    SparseFeatures,
    LinearScorer,
    bounded_sample,
    fit_scorer,
)
from gatelag.llm.text import map_texts, sanitize_text
from gatelag.llm.toxicity_voters import TERM_KINDS, Voters, extract_terms
from gatelag.sources.scratch import ScratchTables

# Lexicon terms must exceed this precision (toxic fraction of their texts) and log-likelihood ratio against chance.
_MIN_PRECISION = 0.7
_MIN_EVIDENCE = 6.0
_MAX_CANDIDATES = 20_000
_TOP_TERMS_PER_TEXT = 2
_MAX_TERM_FREQUENCY = 3


@dataclass(frozen=True)
class ToxicityModel:
    labels: LabelModel
    scorer: LinearScorer


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_samples: int = 20_000,
    max_features: int = 512,
    penalty: float = 0.03,
) -> ToxicityModel:
    """Fit the label model on the votes for all documents, then train the classifier on its soft labels.

    ``labels`` optionally maps ids to 0 or 1. Other labels, null ids and ids with conflicting labels are ignored.
    Lexicons are learned from at most ``max_samples`` labelled ids. The classifier is trained on at most that many
    full texts, labelled or not, and keeps at most ``max_features`` weights. If ``docs`` is empty, every score is 0.5.
    """
    with ScratchTables() as scratch:
        texts = docs.select(
            col(id_column).alias("id"), sanitize_text(text_column).alias("text")
        )
        if labels is None:
            raw_labels = texts.limit(0).withColumn("label", lit(0))
        else:
            raw_labels = labels.select(
                col(id_column).alias("id"),
                col(label_column).try_cast("int").alias("label"),
            )
        valid_labels = scratch.store(_drop_conflicting_labels(raw_labels), "labels")
        sampled_labels = bounded_sample(
            valid_labels, "id", valid_labels.count(), max_samples, scratch
        )
        voters = Voters(
            _learn_lexicons(texts.join(broadcast(sampled_labels), "id"), scratch)
        )

        pattern = map_texts(
            "text", lambda strings: pa.array(voters.patterns(strings)), "long"
        ).alias("pattern")
        pattern_counts = scratch.store(
            _count_patterns(texts.select("id", pattern), valid_labels), "votes"
        )
        model = fit_label_model(pattern_counts, voters.names, correlated=True)

        n_docs = pattern_counts.agg(F.sum("count")).first()[0] or 0
        sample = bounded_sample(
            texts.select("text"), "text", n_docs, max_samples, scratch
        )
        soft_label = map_texts(
            "text",
            lambda strings: pa.array(model.posterior(voters.patterns(strings))),
            "double",
        )
        examples = scratch.store(sample.withColumn("target", soft_label), "examples")
        return ToxicityModel(
            model, fit_scorer(examples, _extract_features, max_features, penalty)
        )


def toxicity_score(model: ToxicityModel, text_column: str = "text") -> Column:
    """Return the probability that a text is toxic. Texts are never truncated, and null text is treated as empty."""
    scorer = model.scorer
    return map_texts(
        text_column,
        lambda strings: pa.array(scorer.probabilities(_extract_features(strings))),
        "double",
    )


def classify_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column and a ``predicted`` column, which is 1 if ``score >= 0.5`` and 0 otherwise.

    Existing columns with those names are replaced. Other columns pass through without affecting the result, so
    identical texts get identical scores. Duplicate rows are preserved, and empty input produces empty output.
    """
    scored = docs.withColumn("score", toxicity_score(model, text_column))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _drop_conflicting_labels(labels: DataFrame) -> DataFrame:
    by_id = labels.where("id IS NOT NULL AND label IN (0, 1)").groupBy("id")
    return (
        by_id.agg(F.min("label").alias("label"), F.max("label").alias("most"))
        .where("label = most")
        .drop("most")
    )


def _count_patterns(votes: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(pattern, label, count)``, aggregating before the join to avoid skew from null or duplicate ids."""
    labelled = votes.groupBy("id", "pattern").count().join(labels, "id", "left")
    return labelled.groupBy("pattern", "label").agg(F.sum("count").alias("count"))


def _learn_lexicons(
    labelled: DataFrame, scratch: ScratchTables
) -> dict[str, np.ndarray]:
    """Learn the hashes of toxic terms for each term kind from a bounded sample of labelled texts."""

    def extract_distinct_terms(strings: pa.Array) -> pa.Array:
        term_lists = [
            arrays.to_list_array(features.hashes.view(np.int64), features.offsets)
            for features in _extract_features(strings)
        ]
        return arrays.to_struct_array(**dict(zip(TERM_KINDS, term_lists)))

    terms = map_texts(
        "text",
        extract_distinct_terms,
        ", ".join(f"{kind} array<long>" for kind in TERM_KINDS),
    )
    texts = scratch.store(labelled.select("label", terms.alias("terms")), "terms")
    base_rate = texts.agg(avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return {kind: np.zeros(0, np.uint64) for kind in TERM_KINDS}
    return {
        kind: _select_toxic_terms(
            texts.select("label", col("terms")[kind].alias("terms")), base_rate
        )
        for kind in TERM_KINDS
    }


def _select_toxic_terms(texts: DataFrame, base_rate: float) -> np.ndarray:
    """Select terms significantly associated with toxicity that are among the top terms of at least one toxic text.

    The second condition excludes harmless rare words from a heavily duplicated toxic text.
    """
    by_term = texts.select("label", explode("terms").alias("term")).groupBy("term")
    n_toxic = F.sum("label")
    precision = avg("label")
    non_toxic_llr = zeroifnull(
        (count("*") - n_toxic) * log((1 - precision) / (1 - base_rate))
    )
    term_stats = by_term.agg(
        precision.alias("share"),
        (n_toxic * log(precision / base_rate) + non_toxic_llr).alias("evidence"),
    )
    significant_terms = term_stats.where(
        f"share > {max(_MIN_PRECISION, base_rate)} AND evidence > {_MIN_EVIDENCE}"
    )
    top_terms = (
        significant_terms.orderBy(desc("evidence"), "term")
        .limit(_MAX_CANDIDATES)
        .toArrow()
    )
    ranked = (
        top_terms.sort_by([("evidence", "descending"), ("term", "ascending")])["term"]
        .to_numpy()
        .view(np.uint64)
    )
    candidates = HashIndex(ranked)
    ranks = np.argsort(ranked)

    def look_up_ranks(terms: pa.Array) -> pa.Array:
        hashes, offsets = arrays.from_list_array(pa.chunked_array([terms]))
        positions, slots = candidates.find(hashes.view(np.uint64))
        return arrays.to_list_array(ranks[slots], np.searchsorted(positions, offsets))

    top_ranks = F.slice(
        sort_array(arrow_udf(look_up_ranks, "array<long>")("terms")),
        1,
        _TOP_TERMS_PER_TEXT,
    )
    selected_ranks = (
        texts.where("label = 1").select(explode(top_ranks).alias("rank")).distinct()
    )
    return ranked[selected_ranks.toArrow()["rank"].to_numpy()]


def _extract_features(strings: pa.Array) -> list[SparseFeatures]:
    """Return word and stem counts capped at three. They are not length-normalised, so long texts don't dilute abuse."""
    terms, word_offsets = extract_terms(strings)
    term_counts = (
        arrays.distinct_in_segments(terms[kind], word_offsets) for kind in TERM_KINDS
    )
    return [
        SparseFeatures(hashes, np.minimum(counts, _MAX_TERM_FREQUENCY), offsets)
        for hashes, counts, offsets in term_counts
    ]
