"""Candidate pair generation for cosine similarity joins, using only int8-quantised vectors."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_MAX_CODE = 127
_MAX_BATCH_PRODUCTS = 1 << 20

# Covers rounding error in the single-precision scales and cutoffs, which stays below 1e-6.
_ROUNDING_TOLERANCE = 1e-5


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated as `scales * codes`, with the norm of each quantisation error."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def rescale(vectors: np.ndarray) -> np.ndarray:
    """Convert to float64 and scale each row by a power of two so that squaring can't overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """L2-normalise each row and quantise it to int8. Rows must be finite and non-zero."""
    normalised = rescale(vectors)
    normalised /= np.linalg.norm(normalised, axis=1, keepdims=True)
    scales = np.abs(normalised).max(axis=1) / _MAX_CODE
    codes = np.rint(normalised / scales[:, None])
    errors = np.linalg.norm(normalised - codes * scales[:, None], axis=1)
    return QuantisedVectors(
        codes.astype(np.int8), scales.astype(np.float32), errors.astype(np.float32)
    )


def find_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all pairs whose cosine similarity may reach `threshold`.

    In a self-join (`left is right`), each pair is yielded once.

    For unit vectors x and y with quantisation errors e and f, the estimated dot product is off by
    dot(e, y) + dot(x, f) - dot(e, f), which is at most |e| + |f| + |e||f|. The integer dot products
    are exact: BLAS computes them in a dtype that can represent every possible sum.
    """
    fits_float32 = left.codes.shape[1] * _MAX_CODE**2 < 1 << 24
    dtype = np.float32 if fits_float32 else np.float64
    right_codes = right.codes.astype(dtype)
    batch_size = max(1, _MAX_BATCH_PRODUCTS // len(right.codes))
    min_similarity = threshold - _ROUNDING_TOLERANCE
    cutoffs = (
        min_similarity - _error_bound(left.errors, right.errors.max())
    ) / left.scales

    for start in range(0, len(left.codes), batch_size):
        right_start = start if left is right else 0
        products = (
            left.codes[start : start + batch_size].astype(dtype)
            @ right_codes[right_start:].T
        )
        products *= right.scales[right_start:]
        flat_indices = np.flatnonzero(
            products >= cutoffs[start : start + batch_size, None]
        )
        left_rows, right_rows = np.divmod(flat_indices, products.shape[1])
        left_rows = left_rows + start
        right_rows = right_rows + right_start
        estimates = products.ravel()[flat_indices] * left.scales[left_rows]
        is_candidate = (
            estimates + _error_bound(left.errors[left_rows], right.errors[right_rows])
            >= min_similarity
        )
        if left is right:
            is_candidate &= left_rows < right_rows
        yield left_rows[is_candidate], right_rows[is_candidate]


def cosine_similarities(
    vectors: np.ndarray, norms: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of rows `left[i]` and `right[i]`, in double precision."""
    dots = np.empty(len(left))
    batch_size = max(1, (1 << 16) // vectors.shape[1])
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        dots[batch] = np.einsum("ij,ij->i", vectors[left[batch]], vectors[right[batch]])
    return dots / (norms[left] * norms[right])


def _error_bound(left_errors: np.ndarray, right_errors: np.ndarray) -> np.ndarray:
    return left_errors + right_errors + left_errors * right_errors
