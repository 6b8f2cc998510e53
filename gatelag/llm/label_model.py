"""Estimate the accuracy of heuristic voters (labelling functions) from their agreement, by expectation-maximisation.

A voter flags a text, clears it or abstains. The model is generative: each vote depends either on a latent class alone
(Dawid and Skene, 1979) or also on one other voter's vote, following a dependency tree (Chow and Liu, 1968). Fitting
needs only the count of each vote pattern, so the corpus is aggregated once and the iterations are cheap.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from gatelag.sources.tables import create_small_dataframe

CLEARS, ABSTAINS, FLAGS = range(3)

# Pseudo-counts of the three votes for the clean and flagged classes. They assume that voters are better than chance.
_PSEUDO_COUNTS = np.array([[1.0, 1.0, 0.05], [0.25, 1.0, 1.0]])
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


def build_votes(
    flags: np.ndarray | bool = False, clears: np.ndarray | bool = False
) -> np.ndarray:
    """Build one voter's votes from boolean masks of the texts it flags and the texts it clears."""
    return np.where(flags, FLAGS, np.where(clears, CLEARS, ABSTAINS))


def encode_vote_patterns(votes: Mapping[str, np.ndarray]) -> np.ndarray:
    """Encode each text's votes as a base-3 integer with one digit per voter."""
    return sum(
        column.astype(np.int64) * 3**position
        for position, column in enumerate(votes.values())
    )


def _decode_vote_patterns(patterns: np.ndarray, n_voters: int) -> np.ndarray:
    return patterns[:, None] // 3 ** np.arange(n_voters) % 3


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model.

    ``tables[voter, class, parent_vote, vote]`` holds conditional probabilities. A parent of -1 means that the voter
    depends on no other voter.
    """

    voters: tuple[str, ...]
    prior: float
    parents: np.ndarray
    tables: np.ndarray
    coverages: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each text belongs to the flagged class.

        Texts that no voter flags get probability 0. This makes the classes identifiable, and prevents an entirely
        clean corpus from being split into two classes on an irrelevant feature.
        """
        votes = _decode_vote_patterns(patterns, len(self.voters))
        parent_votes = np.where(self.parents < 0, 0, votes[:, self.parents])
        log_ratio = np.log(self.tables[:, 1] / self.tables[:, 0])[
            np.arange(len(self.voters)), parent_votes, votes
        ].sum(axis=1)
        log_odds = np.log(self.prior / (1 - self.prior)) + log_ratio
        return np.where(
            (votes == FLAGS).any(axis=1), 0.5 + 0.5 * np.tanh(log_odds / 2), 0.0
        )


def fit_label_model(
    pattern_counts: DataFrame, voters: Sequence[str], correlated: bool = False
) -> LabelModel:
    """Fit the model to ``(pattern, label, count)``, which has at most three rows per pattern at any corpus size.

    ``label`` is 1 or 0 where the class is known, and null otherwise. If ``correlated``, each iteration also selects
    the tree that captures the most within-class dependence between voters. Otherwise, voters are assumed to be
    conditionally independent.
    """
    table = pattern_counts.toArrow().sort_by(
        [("pattern", "ascending"), ("label", "ascending")]
    )
    patterns = table["pattern"].to_numpy()
    weights = table["count"].to_numpy()
    labels = table["label"].cast("double").to_numpy()
    votes = _decode_vote_patterns(patterns, len(voters))

    posterior = np.where(
        np.isnan(labels), 1 - 0.5 ** (votes == FLAGS).sum(axis=1), labels
    )
    for _ in range(_MAX_ITERATIONS):
        model = _run_m_step(
            tuple(voters),
            votes,
            weights * np.stack([1 - posterior, posterior]),
            correlated,
        )
        prev_posterior = posterior
        posterior = np.where(np.isnan(labels), model.posterior(patterns), labels)
        if np.abs(posterior - prev_posterior).max(initial=0) < _TOLERANCE:
            break
    return model


def describe_voters(spark: SparkSession, model: LabelModel) -> DataFrame:
    """Return each voter's coverage, accuracy, parent voter and correlation with that parent."""
    rows = [
        [name, float(model.coverages[voter]), float(model.accuracies[voter])]
        + (
            [model.voters[parent], float(model.correlations[voter, parent])]
            if parent >= 0
            else [None, None]
        )
        for voter, (name, parent) in enumerate(zip(model.voters, model.parents))
    ]
    schema = "voter string, coverage double, accuracy double, depends_on string, correlation double"
    return create_small_dataframe(spark, rows, schema)


def _pair_counts(votes: np.ndarray, class_weights: np.ndarray) -> np.ndarray:
    """Return expected co-occurrence counts indexed by ``[voter_a, voter_b, class, vote_a, vote_b]``."""
    n_voters = votes.shape[1]
    one_hot = np.eye(3)[votes].reshape(len(votes), 3 * n_voters)
    by_class = np.stack([(one_hot.T * weights) @ one_hot for weights in class_weights])
    return by_class.reshape(2, n_voters, 3, n_voters, 3).transpose(1, 3, 0, 2, 4)


def _run_m_step(
    voters: tuple[str, ...],
    votes: np.ndarray,
    class_weights: np.ndarray,
    correlated: bool,
) -> LabelModel:
    voter_ids = np.arange(len(voters))
    pair_counts = _pair_counts(votes, class_weights)
    parents = (
        _build_chow_liu_tree(pair_counts) if correlated else np.full(len(voters), -1)
    )
    counts = pair_counts[voter_ids, voter_ids].sum(axis=2)
    probs_given_class = _normalise(counts + _PSEUDO_COUNTS)[:, :, None, :]
    probs_given_parent = _normalise(pair_counts[parents, voter_ids] + probs_given_class)

    total = class_weights.sum()
    correct = counts[:, 0, CLEARS] + counts[:, 1, FLAGS]
    incorrect = counts[:, 1, CLEARS] + counts[:, 0, FLAGS]
    return LabelModel(
        voters=voters,
        prior=float((class_weights[1].sum() + 1) / (total + 2)),
        parents=parents,
        tables=np.where(
            (parents < 0)[:, None, None, None], probs_given_class, probs_given_parent
        ),
        coverages=(correct + incorrect) / max(total, 1),
        accuracies=(correct + 1) / (correct + incorrect + 2),
        correlations=_correlations_within_classes(votes, class_weights),
    )


def _correlations_within_classes(
    votes: np.ndarray, class_weights: np.ndarray
) -> np.ndarray:
    covariance = np.zeros((votes.shape[1], votes.shape[1]))
    for weights in class_weights:
        centred = votes - weights @ votes / max(weights.sum(), _TOLERANCE)
        covariance += (centred.T * weights) @ centred
    std = np.sqrt(np.diag(covariance) + _TOLERANCE)
    return covariance / np.outer(std, std)


def _build_chow_liu_tree(pair_counts: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the spanning tree that maximises class-conditional mutual information."""
    joint = pair_counts + _TOLERANCE
    expected = (
        joint.sum(3, keepdims=True)
        * joint.sum(4, keepdims=True)
        / joint.sum((3, 4), keepdims=True)
    )
    mutual_info = (joint * np.log(joint / expected)).sum((2, 3, 4))
    parents = np.full(len(mutual_info), -1)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        frontier_weights = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(
            frontier_weights.argmax(), frontier_weights.shape
        )
        parents[child], in_tree[child] = parent, True
    return parents


def _normalise(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)
