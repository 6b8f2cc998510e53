"""A linear-chain conditional random field (CRF) that tags the words of a line using word-shape features.

Tags follow the BIO scheme: tag 0 is O (outside), and each entity type has a B tag and an I tag. Line boundaries are
treated as O tags. Most words are provably O, which splits a line into short sequences that can be decoded
independently. All sequences in a chunk are processed as a batch, one time step at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from gatelag.llm import arrays
from gatelag.llm.arrays import HashIndex
from gatelag.llm.optimize import minimize
from gatelag.llm.spans import Span
from gatelag.llm.text import (
    ALPHANUMERIC,
    CONTINUATION,
    LINE_FEED,
    SHAPES,
    ByteSpans,
    TextBuffer,
    count_remaining_words,
)

# Context window: relative positions of the words whose features contribute to a word's tag.
_CONTEXT_OFFSETS = (-2, -1, 0, 1)
# Reserved feature indices: unknown word, unknown shape, and padding outside the line. The unknown-word weight is fixed
# at 0. Otherwise it would learn to mean "no cue", making any word seen in training a weak cue for an entity.
_NEW_WORD, _NEW_SHAPE, _BEYOND, _FIRST_KNOWN = range(4)
_MIN_OCCURRENCES = 3
# A floor on the tag gain bounds, which keeps their sums precise, and a tolerance for rounding error.
_LOWEST_GAIN, _ROUNDING = -1000.0, 0.01


class _PackedSequences:
    """Variable-length word sequences packed in time-major order for batch processing.

    Time step t holds word t of every sequence that has one, longest sequence first. ``order`` holds the word indices
    in packed order, and ``bounds`` holds the offset of each time step in ``order``.
    """

    def __init__(self, starts: np.ndarray, lengths: np.ndarray):
        longest_first = np.argsort(-lengths, kind="stable")
        self.bounds = arrays.lengths_to_offsets(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        )
        positions = arrays.offsets_to_segment_ids(self.bounds)
        sequence_ids = longest_first[
            np.arange(self.bounds[-1]) - self.bounds[positions]
        ]
        self.order = starts[sequence_ids] + positions
        self.is_first = positions == 0
        self.is_last = positions == lengths[sequence_ids] - 1

    def transitions(self) -> Iterator[tuple[slice, slice]]:
        """Yield aligned slices of the previous and current words for each time step after the first."""
        bounds = self.bounds.tolist()
        for prev_start, start, end in zip(bounds, bounds[1:], bounds[2:]):
            yield slice(prev_start, prev_start + end - start), slice(start, end)


class _TokenizedLines:
    """A batch of texts tokenized into lines and words, with features for each word type (distinct word)."""

    def __init__(self, strings: pa.Array):
        self.texts = TextBuffer(strings)
        self.words = self.texts.words()
        self.types = (
            pa.array(self.words.hashes()).dictionary_encode().indices.to_numpy()
        )
        word_index_by_type = np.zeros(self.types.max(initial=-1) + 1, np.int64)
        word_index_by_type[self.types] = np.arange(len(self.types))
        self.features, self._core_lengths = _extract_word_features(
            self.words, word_index_by_type
        )

        self._offsets = np.append(
            0, np.searchsorted(self.words.starts, self.texts.where(LINE_FEED))
        )
        self._left = count_remaining_words(self._offsets)
        self.positions = (
            np.repeat(np.diff(self._offsets), np.diff(self._offsets)) - self._left
        )

    def neighbours(self, distance: int) -> np.ndarray:
        """Return the type id at ``distance`` from each word, or the padding id (last id + 1) outside the line."""
        in_bounds = (
            self.positions >= -distance if distance < 0 else self._left > distance
        )
        return np.where(in_bounds, np.roll(self.types, -distance), len(self.features))

    def whole(self) -> _PackedSequences:
        """Pack all words, with one sequence per line."""
        return _PackedSequences(self._offsets[:-1], np.diff(self._offsets))

    def stretches(self, mask: np.ndarray) -> _PackedSequences:
        """Pack the words selected by ``mask``, splitting sequences at line ends and unselected words."""
        indices = np.flatnonzero(mask)
        run_bounds = arrays.run_offsets(
            indices - np.arange(len(indices)), indices - self.positions[indices]
        )
        return _PackedSequences(indices[run_bounds[:-1]], np.diff(run_bounds))

    def places(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word range's text index and code point start and end, excluding trailing punctuation."""
        starts = self.words.starts[first_words]
        ends = (
            self.words.starts[last_words] + self._core_lengths[self.types[last_words]]
        )
        text_indices = np.searchsorted(self.texts.bounds, starts, "right") - 1
        byte_offsets = np.stack([self.texts.bounds[text_indices], starts, ends])
        text_start, start, end = byte_offsets - np.searchsorted(
            self.texts.where(CONTINUATION), byte_offsets
        )
        return text_indices, start - text_start, end - text_start


def _extract_word_features(
    words: ByteSpans, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return four feature hashes per selected word, and its core length, which excludes trailing punctuation.

    The features of ``Ab-123,`` are ``ab-123``, the trailing ``,``, the shape ``Xx-999`` and the short shape ``Xx-9``.
    """
    padded_lengths = words.lengths[indices] + 1
    offsets = arrays.lengths_to_offsets(padded_lengths)
    buffer = np.frombuffer(words.raw, np.uint8)[
        arrays.expand_ranges(words.starts[indices], padded_lengths)
    ].tobytes()
    starts, ends = offsets[:-1], offsets[1:] - 1
    is_alnum = np.frombuffer(buffer.translate(ALPHANUMERIC), bool)
    core_ends = np.maximum(
        starts,
        np.maximum.accumulate(np.where(is_alnum, np.arange(1, len(buffer) + 1), 0))[
            ends
        ],
    )

    cores = ByteSpans(buffer.lower(), starts, core_ends, np.array([0, len(starts)]))
    feature_spans = [cores, replace(cores, starts=core_ends, ends=ends)]
    shapes = np.frombuffer(buffer.translate(SHAPES), np.uint8)
    is_run_start = shapes != np.roll(shapes, 1)
    for mask in (is_run_start | (shapes == ord("9")), is_run_start):
        remap = arrays.lengths_to_offsets(mask)
        feature_spans.append(
            replace(
                cores,
                raw=shapes[mask].tobytes(),
                starts=remap[starts],
                ends=remap[core_ends],
            )
        )
    hashes = [
        arrays.mix64(spans.hashes() + np.uint64(salt))
        for salt, spans in enumerate(feature_spans)
    ]
    return np.stack(hashes, axis=1), core_ends - starts


def _lookup_feature_indices(
    vocabulary: HashIndex, lines: _TokenizedLines
) -> np.ndarray:
    """Return the feature indices of each word type, plus a final row for padding."""
    feature_indices = np.full(
        (len(lines.features) + 1, lines.features.shape[1]), _NEW_SHAPE
    )
    feature_indices[:, 0], feature_indices[-1] = _NEW_WORD, _BEYOND
    positions, vocab_indices = vocabulary.find(lines.features.ravel())
    feature_indices.put(positions, vocab_indices + _FIRST_KNOWN)
    return feature_indices


def _emissions(
    weights: np.ndarray, feature_indices: np.ndarray, neighbours: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the emission score of each word and tag, with words ordered as in ``neighbours``."""
    scores = np.zeros((len(neighbours[0]), weights.shape[-1]), weights.dtype)
    for offset_weights, type_ids in zip(weights, neighbours):
        scores += sum(
            offset_weights.take(column, axis=0) for column in feature_indices.T
        ).take(type_ids, axis=0)
    return scores


@dataclass(frozen=True)
class CrfTagger:
    """A CRF that sums emission ``weights[neighbour, feature, tag]`` and transition scores ``moves[tag, next tag]``."""

    kinds: tuple[str, ...]
    known: HashIndex
    weights: np.ndarray
    moves: np.ndarray

    def tag(self, strings: pa.Array) -> list[list[Span]]:
        """Return each text's ``(kind, start, end)`` spans, in code points, from the most likely tags of each line."""
        lines = _TokenizedLines(strings)
        neighbours = [lines.neighbours(distance) for distance in _CONTEXT_OFFSETS]
        emissions = _emissions(
            self.weights, _lookup_feature_indices(self.known, lines), neighbours
        )
        tags = _decode(emissions, self.moves, lines)

        kinds = (tags + 1) // 2
        is_continuation = (tags % 2 == 0) & (kinds == np.roll(kinds, 1))
        is_continuation[lines.positions == 0] = False
        run_bounds = np.append(np.flatnonzero(~is_continuation), len(tags))
        is_span = kinds[run_bounds[:-1]] > 0
        first = run_bounds[:-1][is_span]
        last = run_bounds[1:][is_span] - 1

        spans: list[list[Span]] = [[] for _ in range(len(strings))]
        for kind, text_index, start, end in np.column_stack(
            [kinds[first], *lines.places(first, last)]
        ).tolist():
            if start < end:
                spans[text_index].append((self.kinds[kind - 1], start, end))
        return spans


def _decode(
    emissions: np.ndarray, moves: np.ndarray, lines: _TokenizedLines
) -> np.ndarray:
    """Return the best tags for all lines. Viterbi runs only on ambiguous words, so long lines take few time steps."""
    packed = lines.stretches(_find_ambiguous_words(emissions, moves))
    tags = np.zeros(len(emissions), np.int64)
    tags[packed.order] = viterbi(emissions[packed.order], moves, packed.bounds)
    return tags


def _find_ambiguous_words(emissions: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Return a mask of the words that could have a non-O tag in the best tag sequence.

    A run of non-O tags must score at least as high as tagging the same words O. Each word's gain is bounded by its
    best tag plus the best transition into that tag, and the gain at the end of the run by the best transition to O.
    If this upper bound is negative for every run containing a word, the word must be O.
    """
    transition_gains = moves - moves[0, 0]
    max_scores = np.full(len(emissions), -np.inf, emissions.dtype)
    for tag in range(1, len(moves)):
        np.maximum(
            max_scores,
            emissions[:, tag] + transition_gains[:, tag].max(),
            out=max_scores,
        )
    prefix_sums = np.append(
        0,
        np.cumsum(
            np.maximum(max_scores - emissions[:, 0], _LOWEST_GAIN), dtype=np.float64
        ),
    )
    max_run_gains = np.maximum.accumulate(prefix_sums[:0:-1])[
        ::-1
    ] - np.minimum.accumulate(prefix_sums[:-1])
    return (
        max_run_gains + transition_gains[1:, 0].max(initial=_LOWEST_GAIN) > -_ROUNDING
    )


def viterbi(emissions: np.ndarray, moves: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Return the best tags for sequences packed in time-major order, longest first. Ties go to the lower tag."""
    scores = emissions.T.copy()
    bounds = steps.tolist()
    num_sequences = bounds[1] if len(emissions) else 0
    scores[:, :num_sequences] += moves[0][:, None]
    for prev, start, end in zip(bounds, bounds[1:], bounds[2:]):
        scores[:, start:end] += (
            scores[:, None, prev : prev + end - start] + moves[:, :, None]
        ).max(axis=0)

    tags = np.zeros(len(emissions), np.int64)
    next_tags = np.zeros(num_sequences, np.int64)
    for start, end in zip(reversed(bounds[:-1]), reversed(bounds[1:])):
        best_tags = (scores[:, start:end] + moves[:, next_tags[: end - start]]).argmax(
            axis=0
        )
        tags[start:end] = next_tags[: end - start] = best_tags
    return tags


def train_tagger(
    texts: Sequence[str], spans: Sequence[Sequence[Span]], penalty: float, steps: int
) -> CrfTagger:
    """Fit a CRF by maximizing the L2-regularized log-likelihood of ``spans``. A word belongs to a span it overlaps."""
    kinds = tuple(sorted({kind for text_spans in spans for kind, _, _ in text_spans}))
    lines = _TokenizedLines(pa.array([*texts, ""], pa.string()))
    packed = lines.whole()
    gold_tags = _gold_tags(lines, spans, kinds)[packed.order]
    feature_hashes, counts = np.unique(lines.features[lines.types], return_counts=True)
    vocabulary = HashIndex(feature_hashes[counts >= _MIN_OCCURRENCES])

    feature_indices = _lookup_feature_indices(vocabulary, lines)
    neighbours = [
        lines.neighbours(distance)[packed.order] for distance in _CONTEXT_OFFSETS
    ]
    num_tags = 1 + 2 * len(kinds)
    shape = (len(_CONTEXT_OFFSETS), _FIRST_KNOWN + len(vocabulary.keys), num_tags)
    active_features = np.hstack(
        [
            feature_indices[type_ids] + i * shape[1]
            for i, type_ids in enumerate(neighbours)
        ]
    )
    gold_one_hot = np.eye(num_tags)[gold_tags]
    _, _, gold_transitions = _forward_backward(
        gold_one_hot, np.ones((num_tags, num_tags)), packed
    )

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[num_tags**2 :].reshape(shape), params[: num_tags**2].reshape(
            num_tags, num_tags
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, moves = unpack(params)
        emissions = _emissions(weights, feature_indices, neighbours)
        emissions -= emissions.max(axis=1, keepdims=True)
        log_partition, marginals, expected_transitions = _forward_backward(
            np.exp(emissions), np.exp(moves), packed
        )
        loss = (
            log_partition
            - (emissions * gold_one_hot).sum()
            - (moves * gold_transitions).sum()
        )
        tag_gradients = [
            np.bincount(
                active_features.ravel(),
                np.repeat(errors, active_features.shape[1]),
                shape[0] * shape[1],
            )
            for errors in (marginals - gold_one_hot).T
        ]
        weight_gradient = np.stack(tag_gradients, axis=1).reshape(shape)
        weight_gradient[:, _NEW_WORD] = 0
        gradient = np.append(expected_transitions - gold_transitions, weight_gradient)
        return loss + penalty * (params @ params) / 2, gradient + penalty * params

    fitted_params = minimize(objective, num_tags**2 + int(np.prod(shape)), steps)
    return CrfTagger(kinds, vocabulary, *unpack(fitted_params.astype(np.float32)))


def _gold_tags(
    lines: _TokenizedLines, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
) -> np.ndarray:
    word_indices = np.arange(len(lines.types))
    _, starts, ends = lines.places(word_indices, word_indices)
    tags = np.zeros(len(word_indices), np.int64)
    for text_spans, first, stop in zip(
        spans, lines.words.offsets, lines.words.offsets[1:]
    ):
        for kind, start, end in text_spans:
            span_words = first + np.flatnonzero(
                (starts[first:stop] < end) & (ends[first:stop] > start)
            )
            tags[span_words] = 2 + 2 * kinds.index(kind)
            tags[span_words[:1]] -= 1
    return tags


def _forward_backward(
    emissions: np.ndarray, moves: np.ndarray, steps: _PackedSequences
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log partition function, per-word tag marginals and expected transition counts from potentials."""
    potentials = emissions.copy()
    potentials[steps.is_first] *= moves[0]
    potentials[steps.is_last] *= moves[:, 0]

    scales = potentials.sum(axis=1, keepdims=True)
    forward = potentials / scales
    for prev, curr in steps.transitions():
        unnormalized = forward[prev] @ moves * potentials[curr]
        scales[curr] = unnormalized.sum(axis=1, keepdims=True)
        forward[curr] = unnormalized / scales[curr]

    backward = np.ones_like(forward)
    expected_transitions = np.zeros_like(moves)
    for prev, curr in reversed(list(steps.transitions())):
        message = backward[curr] * potentials[curr] / scales[curr]
        backward[prev] = message @ moves.T
        expected_transitions += forward[prev].T @ message * moves

    marginals = forward * backward
    expected_transitions[0] += marginals[steps.is_first].sum(axis=0)
    expected_transitions[:, 0] += marginals[steps.is_last].sum(axis=0)
    return float(np.log(scales).sum()), marginals, expected_transitions
