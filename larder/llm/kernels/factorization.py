"""A second-order factorization machine (Rendle, 2010) over binary hashed term features."""

import math
from itertools import cycle, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from larder.llm.kernels.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
    segment_sums,
)
from larder.llm.kernels.hashing import TokenizedTexts

_STEM_LENGTHS = range(4, 9)
_TERM_BITS = 40
_OCCURRENCES_PER_STEP = 1 << 18


def extract_term_sets(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct terms of each text as a flat array and offsets, for up to 2^23 texts.

    Terms are hashes of words and of their prefixes, which inflected forms share. If a sorted
    `vocabulary` is given, return indices into it and drop out-of-vocabulary terms.
    """
    words = TokenizedTexts(texts)
    hashes = [words.hashes]
    text_indices = [offsets_to_parent_indices(words.borders)]
    for length in _STEM_LENGTHS:
        is_longer = words.ends - words.starts > length
        hashes.append(
            words.hash(words.starts[is_longer], words.starts[is_longer] + length)
        )
        text_indices.append(text_indices[0][is_longer])
    terms = (np.concatenate(hashes) >> np.uint64(64 - _TERM_BITS)).view(np.int64)
    pairs = np.sort(np.concatenate(text_indices) << _TERM_BITS | terms)
    pairs = pairs[run_start_mask(pairs)]
    text_indices = pairs >> _TERM_BITS
    terms = pairs & (1 << _TERM_BITS) - 1
    if vocabulary is not None:
        term_ids = np.searchsorted(vocabulary, terms)
        is_known = term_ids < len(vocabulary)
        is_known[is_known] = vocabulary[term_ids[is_known]] == terms[is_known]
        text_indices = text_indices[is_known]
        terms = term_ids[is_known]
    return terms, np.searchsorted(text_indices, np.arange(len(texts) + 1))


class FactorizationMachine(NamedTuple):
    """A classifier whose logit sums the bias, term weights and pairwise factor dot products."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def predict(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's probability and the factor sum used for its pairwise interactions."""
        factors = self.factors.take(terms, axis=0)
        factor_sums = segment_sums(factors, offsets)
        unary = (
            self.weights[terms].astype(float)
            - np.einsum("ij,ij->i", factors, factors) / 2
        )
        logits = (
            self.bias
            + segment_sums(unary, offsets)
            + np.square(factor_sums).sum(axis=1) / 2
        )
        return np.exp(-np.logaddexp(0, -logits)), factor_sums


def fit_factorization_machine(
    terms: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    penalties: np.ndarray,
    rank: int,
    epochs: int,
    min_steps: int,
    dropout: float,
    seed: int,
) -> FactorizationMachine:
    """Minimise the log loss using mini-batch proximal Adam with per-term regularisation.

    Weights get an L1 penalty and factors an L2 penalty, so both shrink to zero for uninformative
    terms and long texts don't accumulate noise. Each step drops a `dropout` fraction of each text's
    terms, so that a term learns to predict without the terms it usually co-occurs with.

    Training runs for `epochs` epochs, or more if needed to reach `min_steps`. Updates are sparse:
    a step touches only the terms in its batch, so its cost doesn't grow with the vocabulary.
    """
    bounds = np.linspace(
        0, len(labels), len(terms) // _OCCURRENCES_PER_STEP + 2
    ).astype(int)
    batches = [
        _Batch(terms, offsets[start : end + 1], labels[start:end])
        for start, end in pairwise(bounds)
    ]
    steps = len(batches) * max(epochs, math.ceil(min_steps / len(batches)))
    batch_counts, factor_penalties = _spread(batches, len(penalties))
    # A long text's factors all move in the same direction at once, so full steps would overshoot.
    factor_scales = (1 + factor_penalties[:, None]) ** -0.5

    # One row per term, laid out as [weight, *factors], plus a final row for the bias.
    rng = np.random.default_rng(seed)
    params = 0.01 * rng.standard_normal((len(penalties) + 1, 1 + rank), np.float32)
    weights, factors = params[:-1, 0], params[:-1, 1:]
    weights[:] = 0
    factors *= factor_scales
    params[-1, 0] = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    first_moments, second_moments = np.zeros((2, *params.shape), np.float32)
    update_counts = np.zeros((len(params), 1), np.float32)
    learning_rates = np.array([0.3, *[0.05] * rank], np.float32)

    for step, batch in zip(range(1, steps + 1), cycle(batches)):
        keep_mask = rng.random(len(batch.terms)) >= dropout
        term_ids, gradient = batch.gradient(
            FactorizationMachine(params[-1, 0], weights, factors), keep_mask
        )
        rows = np.append(term_ids, -1)
        gradient *= np.append(batch_counts[term_ids], len(batches))[:, None]
        update_counts[rows] += 1
        first_moments[rows] = mean = 0.9 * first_moments[rows] + 0.1 * gradient
        second_moments[rows] = mean_sq = 0.95 * second_moments[rows] + 0.05 * np.square(
            gradient
        )
        rms = np.sqrt(mean_sq / (1 - 0.95 ** update_counts[rows]))
        step_sizes = learning_rates * (1 - step / (steps + 1)) / (rms + 0.01)
        step_sizes[:-1, 1:] *= factor_scales[term_ids]
        updated = params[rows] - step_sizes * mean
        shrinkage = step_sizes[:-1, 0] * penalties[term_ids]
        updated[:-1, 0] -= np.clip(updated[:-1, 0], -shrinkage, shrinkage)
        updated[:-1, 1:] /= (
            1
            + step_sizes[:-1, 1:]
            * (1 + penalties[term_ids] + factor_penalties[term_ids])[:, None]
        )
        params[rows] = updated
    del first_moments, second_moments
    return FactorizationMachine(float(params[-1, 0]), weights.copy(), factors.copy())


class _Batch:
    """A mini-batch of training examples."""

    def __init__(self, terms: np.ndarray, offsets: np.ndarray, labels: np.ndarray):
        self.terms = terms[offsets[0] : offsets[-1]]
        self.borders = offsets - offsets[0]
        self._labels = labels

    def by_term(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return an inverted index: distinct terms, positions grouped by term, and offsets."""
        pairs = np.sort(self.terms.astype(np.int64) << 32 | np.arange(len(self.terms)))
        run_starts = np.flatnonzero(run_start_mask(pairs >> 32))
        return (
            pairs[run_starts] >> 32,
            pairs & (1 << 32) - 1,
            np.append(run_starts, len(pairs)),
        )

    def gradient(
        self, model: FactorizationMachine, keep_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct terms and the log loss gradient for their parameters and the bias.

        Only occurrences selected by `keep_mask` contribute.
        """
        term_ids, positions, term_offsets = self.by_term()
        local_ids = np.empty_like(positions)
        local_ids[positions] = offsets_to_parent_indices(term_offsets)
        model = FactorizationMachine(
            model.bias, model.weights[term_ids], model.factors[term_ids]
        )
        scores, factor_sums = model.predict(
            local_ids[keep_mask], sizes_to_offsets(keep_mask)[self.borders]
        )
        errors = (scores - self._labels).astype(np.float32)
        keep_mask = keep_mask[positions]
        text_grads = np.column_stack([errors, errors[:, None] * factor_sums])
        occurrence_grads = text_grads.take(
            offsets_to_parent_indices(self.borders)[positions[keep_mask]], axis=0
        )
        term_grads = segment_sums(
            occurrence_grads, sizes_to_offsets(keep_mask)[term_offsets]
        )
        term_grads[:, 1:] -= term_grads[:, :1] * model.factors
        return term_ids, np.vstack(
            [term_grads, np.pad([errors.sum()], (0, factor_sums.shape[1]))]
        )


def _spread(batches: list[_Batch], n_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of batches containing each term and an extra penalty on its factors.

    The many interactions between a long text's rare terms could memorise its label. The penalty is
    therefore the mean term count of the texts containing the term, divided by the square root of
    its document frequency.
    """
    batch_counts, doc_freqs, length_sums = np.zeros((3, n_terms))
    for batch in batches:
        term_ids, positions, term_offsets = batch.by_term()
        lengths = np.diff(batch.borders)
        batch_counts[term_ids] += 1
        doc_freqs[term_ids] += np.diff(term_offsets)
        length_sums[term_ids] += segment_sums(
            np.repeat(lengths, lengths)[positions], term_offsets
        )
    return (
        batch_counts.astype(np.float32),
        length_sums / np.maximum(doc_freqs, 1) ** 1.5,
    )
