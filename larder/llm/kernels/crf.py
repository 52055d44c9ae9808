"""A linear-chain conditional random field (Lafferty et al., 2001) that labels words."""

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from larder.llm.kernels.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sums,
)
from larder.llm.kernels.hashing import TokenizedTexts

_FEATURE_BITS = 17
_AFFIX_LENGTHS = (1, 2, 3, 4)
_NGRAM_LENGTHS = (1, 2, 3)

# Clip log potentials so that no single word can rule out a label and messages never underflow.
_MIN_LOG_POTENTIAL = -50.0


class Lexicon(NamedTuple):
    """Sorted hashes of common words and their per-label membership flags.

    `listed` has an extra last row, with no flags set, for out-of-vocabulary words.
    """

    hashes: np.ndarray
    listed: np.ndarray

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.hashes, hashes)
        is_known = np.append(self.hashes, np.uint64(0))[indices] == hashes
        return self.listed[np.where(is_known, indices, -1)]


class Features(NamedTuple):
    """Per-word features: hashed affixes and character n-grams, and lexicon membership."""

    buckets: np.ndarray
    borders: np.ndarray
    listed: np.ndarray

    @classmethod
    def of_distinct(
        cls, words: TokenizedTexts, lexicon: Lexicon
    ) -> tuple["Features", np.ndarray]:
        """Return features for the distinct words, and each input word's index into them."""
        hashes, inverse_indices = np.unique(words.hashes, return_inverse=True)
        unique_indices = np.empty(len(hashes), np.int64)
        unique_indices[inverse_indices] = np.arange(len(inverse_indices))
        starts = words.starts[unique_indices]
        ends = words.ends[unique_indices]

        counts = [
            np.maximum(ends - starts - length + 1, 0) for length in _NGRAM_LENGTHS
        ]
        offsets = sizes_to_offsets(sum(counts) + 2 * len(_AFFIX_LENGTHS))
        feature_hashes = np.empty(offsets[-1], np.uint64)
        cursors = offsets[:-1].copy()
        # Affixes include the adjacent word separator to distinguish them from n-grams.
        for length in _AFFIX_LENGTHS:
            feature_hashes[cursors] = words.hash(
                starts - 1, np.minimum(starts + length, ends + 1)
            )
            feature_hashes[cursors + 1] = words.hash(
                np.maximum(ends - length, starts - 1), ends + 1
            )
            cursors += 2
        for length, count in zip(_NGRAM_LENGTHS, counts):
            ngram_starts = concat_ranges(starts, count)
            feature_hashes[concat_ranges(cursors, count)] = words.hash(
                ngram_starts, ngram_starts + length
            )
            cursors += count
        buckets = (feature_hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
        return cls(buckets, offsets, lexicon.look_up(hashes)), inverse_indices

    def take(self, indices: np.ndarray) -> "Features":
        sizes = self.borders[indices + 1] - self.borders[indices]
        buckets = self.buckets[concat_ranges(self.borders[indices], sizes)]
        return Features(buckets, sizes_to_offsets(sizes), self.listed[indices])


class CRFModel(NamedTuple):
    """Per-label weights for hashed and lexicon features, and label transition weights."""

    hashed: np.ndarray
    lexical: np.ndarray
    transitions: np.ndarray

    def potentials(self, features: Features) -> np.ndarray:
        """Compute each word's unary potentials, scaled so that its best label scores 1."""
        scores = features.listed @ self.lexical
        for label, weights in enumerate(self.hashed):
            scores[:, label] += segment_sums(
                weights.take(features.buckets), features.borders
            )
        return np.exp(
            np.maximum(scores - scores.max(axis=1, keepdims=True), _MIN_LOG_POTENTIAL)
        )

    def marginals(
        self, potentials: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute per-word label marginals and expected transition counts by forward-backward.

        All sequences are processed together. Words are packed in time-major order, longest
        sequence first, so that each time step operates on a contiguous slice.
        """
        lengths = np.diff(offsets)
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        step_offsets = sizes_to_offsets(np.bincount(positions))
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        packed_indices = step_offsets[positions] + np.repeat(length_ranks, lengths)
        steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for (prev_start, _), (start, end) in pairwise(
                pairwise(step_offsets.tolist())
            )
        ]
        transition_potentials = np.exp(self.transitions)
        ones = np.ones_like(self.transitions)

        forward = np.empty_like(potentials)
        forward[packed_indices] = potentials
        unary_potentials = forward.copy()
        backward = np.ones_like(forward)
        for prev, curr in steps:
            message = forward[curr] * (forward[prev] @ transition_potentials)
            forward[curr] = message / (message @ ones)
        expected = np.zeros_like(transition_potentials)
        for prev, curr in reversed(steps):
            weighted_backward = unary_potentials[curr] * backward[curr]
            message = weighted_backward @ transition_potentials.T
            normaliser = (forward[prev] * message) @ ones
            backward[prev] = message / normaliser
            expected += (forward[prev] / normaliser).T @ weighted_backward
        forward *= backward
        return (forward / (forward @ ones))[
            packed_indices
        ], expected * transition_potentials


def fit_crf(
    features: Features,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rate: float = 0.1,
) -> CRFModel:
    """Maximise the conditional likelihood with AdaGrad, taking one step per batch.

    Each batch is a pair of matrices with one row per sequence: word indices and their labels.
    """
    n_labels = features.listed.shape[1]
    hashed_weights = np.zeros((n_labels, 1 << _FEATURE_BITS), np.float32)
    model = CRFModel(hashed_weights, *np.zeros((2, n_labels, n_labels)))
    squared_grad_sums = [np.ones_like(weights) for weights in model]
    for word_indices, labels in batches:
        batch_features = features.take(word_indices.ravel())
        offsets = np.arange(0, word_indices.size + 1, word_indices.shape[1])
        errors, transition_grad = model.marginals(
            model.potentials(batch_features), offsets
        )
        errors[np.arange(labels.size), labels.ravel()] -= 1
        np.subtract.at(transition_grad, (labels[:, :-1], labels[:, 1:]), 1)

        parent_indices = offsets_to_parent_indices(batch_features.borders)
        bucket_grads = [
            np.bincount(
                batch_features.buckets, error[parent_indices], hashed_weights.shape[1]
            )
            for error in errors.T
        ]
        gradients = (
            np.array(bucket_grads, np.float32),
            batch_features.listed.T @ errors,
            transition_grad,
        )
        for weights, squared_grad_sum, gradient in zip(
            model, squared_grad_sums, gradients
        ):
            squared_grad_sum += np.square(gradient)
            weights -= learning_rate * gradient / np.sqrt(squared_grad_sum)
    return model
