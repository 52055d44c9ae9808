"""Word n-gram shingling, MinHash LSH banding and pairwise set intersection sizes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from larder.llm.kernels.batches import sizes_to_offsets, concat_ranges, run_start_mask
from larder.llm.kernels.hashing import RollingHash, TokenizedTexts, mix64

_SHINGLES_PER_BATCH = 1024
_SHINGLES_PER_SHARD = 1 << 18
_COLUMNS_PER_BATCH = 512
_RARE_SHINGLE_SETS = 16


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word n-grams.

    A text with fewer than `n` words gets one shingle covering all of them, or none if it has none.
    """
    words = TokenizedTexts(texts)
    word_counts = np.diff(words.borders)
    widths = np.minimum(word_counts, n)
    counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    starts = concat_ranges(words.borders[:-1], counts)
    hashes = RollingHash(words.hashes)(starts, starts + np.repeat(widths, counts))
    sorted_hashes = (
        np.sort(hashes[start:end])
        for start, end in pairwise(sizes_to_offsets(counts).tolist())
    )
    return [shingles[run_start_mask(shingles)] for shingles in sorted_hashes]


def band_hashes(
    sets: list[np.ndarray], bands: int, rows_per_band: int, seed: int
) -> np.ndarray:
    """Return one LSH hash per set and band, combining the band number and its MinHash values."""
    coefficients = np.random.default_rng(seed).integers(
        1 << 32, size=(2, bands * rows_per_band), dtype=np.uint32
    )
    multipliers = coefficients[0] | 1
    increments = coefficients[1]
    signatures = np.full(
        (len(sets), bands * rows_per_band), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, shingles in zip(signatures, sets):
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            batch = shingles[start : start + _SHINGLES_PER_BATCH, None].astype(
                np.uint32
            )
            batch = batch * multipliers + increments
            np.minimum(signature, batch.min(axis=0), out=signature)
    hashes = mix64(np.arange(1, bands + 1, dtype=np.uint64))
    for row in signatures.reshape(len(sets), rows_per_band, bands).swapaxes(0, 1):
        hashes = mix64(hashes + row)
    return hashes.view(np.int64)


def find_consensus(
    shingles: np.ndarray, offsets: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted consensus shingles and a mask of the sets close to that consensus.

    The consensus is the c shingles found in a majority of the sets, which must all be non-empty.
    Two sets that lack m and m' of these and have e and e' extra shingles have a Jaccard similarity
    of at least (c - m - m') / (c + e + e'). That is at least the smaller of (c - 2m) / (c + 2e) and
    (c - 2m') / (c + 2e'), so any two sets whose bounds reach `threshold` are at least that similar.
    """
    values, inverse, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    in_consensus = 2 * doc_freqs > len(offsets) - 1
    size = in_consensus.sum()
    overlap = np.diff(sizes_to_offsets(in_consensus[inverse])[offsets])
    missing = size - overlap
    extra = np.diff(offsets) - overlap
    return values[in_consensus], (size - 2 * missing) / (size + 2 * extra) >= threshold


def intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a matrix whose strict upper triangle holds the pairwise set intersection sizes.

    Rare shingles are counted pair by pair, and common ones by matrix multiplication.
    """
    n_sets = len(offsets) - 1
    overlaps = np.zeros((n_sets, n_sets), np.int32)
    all_set_ids = np.repeat(np.arange(n_sets, dtype=np.int32), np.diff(offsets))
    n_shards = len(shingles) // _SHINGLES_PER_SHARD + 1
    shard_ids = (shingles % n_shards).astype(np.min_scalar_type(n_shards))
    for shard in range(n_shards):
        order = np.flatnonzero(shard_ids == shard)
        order = order[np.argsort(shingles[order])]
        set_ids = all_set_ids[order]
        shingle_ids = np.cumsum(run_start_mask(shingles[order]))
        doc_freqs = np.bincount(shingle_ids)[shingle_ids]
        is_common = doc_freqs > _RARE_SHINGLE_SETS
        is_rare = (doc_freqs > 1) & ~is_common
        _count_pairwise(overlaps, set_ids[is_rare], shingle_ids[is_rare])
        _count_by_matmul(overlaps, set_ids[is_common], shingle_ids[is_common])
    return overlaps


def _count_pairwise(
    overlaps: np.ndarray, set_ids: np.ndarray, shingle_ids: np.ndarray
) -> None:
    for lag in range(1, min(len(overlaps), _RARE_SHINGLE_SETS)):
        matches = np.flatnonzero(shingle_ids[lag:] == shingle_ids[:-lag])
        left = set_ids[matches]
        right = set_ids[matches + lag]
        flat_indices = np.minimum(left, right) * len(overlaps) + np.maximum(left, right)
        np.add.at(overlaps.ravel(), flat_indices, np.int32(1))


def _count_by_matmul(
    overlaps: np.ndarray, set_ids: np.ndarray, shingle_ids: np.ndarray
) -> None:
    columns = np.cumsum(run_start_mask(shingle_ids)) - 1
    batch_starts = np.flatnonzero(run_start_mask(columns // _COLUMNS_PER_BATCH))
    for start, end in pairwise([*batch_starts, len(columns)]):
        incidence = np.zeros((len(overlaps), _COLUMNS_PER_BATCH), np.float32)
        incidence[set_ids[start:end], columns[start:end] % _COLUMNS_PER_BATCH] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
