"""Content-based sharding of suffixes and per-shard suffix array construction."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from larder.llm.kernels.batches import concat_ranges, run_start_mask
from larder.llm.kernels.hashing import RollingHash

_SYMBOL_BITS = 21
MAX_SYMBOLS = (1 << _SYMBOL_BITS) - 1

_WINDOWS_PER_BATCH = 1 << 17
_COMPARISON_BATCH_BYTES = 256 << 10
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class Chunks(NamedTuple):
    """Runs of windows that share an anchor. `hits` counts the anchor's positions in each run."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    hits: np.ndarray


def chunk_by_anchor(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> Iterator[Chunks]:
    """Split the texts delimited by `offsets` into chunks, with each window in exactly one chunk.

    A window's *anchor* is its minimizer (Roberts et al., 2004): the smallest hash among its
    substrings one fifth of `width` long. Equal windows have equal anchors, and adjacent windows
    usually do. Two windows that share the same anchor occurrence can't be equal.
    """
    anchor_bytes = max(1, width // 5)
    text_splits = np.unique(np.concatenate([offsets, offsets - width + 1]))
    for batch_start in range(0, len(data) - width + 1, _WINDOWS_PER_BATCH):
        batch = data[batch_start : batch_start + _WINDOWS_PER_BATCH + width - 1]
        hashes = RollingHash(batch)(slice(0, -anchor_bytes), slice(anchor_bytes, None))
        indexed_hashes = hashes & ~_LOW_32_BITS_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(indexed_hashes, width - anchor_bytes + 1)

        is_start = run_start_mask(minimizers)
        batch_end = batch_start + len(minimizers)
        is_start[
            text_splits[slice(*np.searchsorted(text_splits, [batch_start, batch_end]))]
            - batch_start
        ] = True
        starts = batch_start + np.flatnonzero(is_start)
        ends = np.append(starts[1:], batch_end) + width - 1
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = ends <= offsets[text_indices + 1]
        if in_bounds.any():
            anchors = hashes[
                minimizers[starts[in_bounds] - batch_start] & _LOW_32_BITS_MASK
            ].view(np.int64)
            yield _merge_adjacent_runs(
                text_indices[in_bounds],
                starts[in_bounds],
                ends[in_bounds],
                anchors,
                width,
            )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array for a sequence of at most `MAX_SYMBOLS` positive symbols.

    Uses the DC3 (difference cover modulo 3) algorithm (Kärkkäinen, Sanders and Burkhardt, 2006).
    """
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"can't sort the suffixes of {size} symbols at once")
    text = np.concatenate([symbols, np.zeros(3, np.int64)])

    # Sort and rank the triples at the sample positions. Recurse on the ranks to break any ties.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = _packed(text[:-2], text[1:-1], text[2:])[sample]
    order = np.argsort(triples)
    is_run_start = run_start_mask(triples[order])
    if not is_run_start.all():
        triple_ranks = np.empty_like(order)
        triple_ranks[order] = np.cumsum(is_run_start)
        order = build_suffix_array(triple_ranks)
    sample = sample[order]
    sample = sample[sample < size]
    rank = np.zeros(size + 2, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # Merge: after one or two symbols, a sample and a non-sample suffix both reach ranked positions.
    mod1_keys = _packed(text[:size], rank[1:-1])
    mod2_keys = _packed(text[:size], text[1:-2], rank[2:])
    non_sample = 3 * np.argsort(mod1_keys[::3])
    is_mod1 = sample % 3 == 1
    insert_positions = np.searchsorted(
        mod1_keys[sample[is_mod1]], mod1_keys[non_sample]
    )
    insert_positions += np.searchsorted(
        mod2_keys[sample[~is_mod1]], mod2_keys[non_sample]
    )
    return np.insert(sample, insert_positions, non_sample)


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, copy_counts: np.ndarray, width: int
) -> np.ndarray:
    """Return the sorted start positions of duplicate windows in the chunks delimited by `offsets`.

    Adjacent suffixes with equal windows form a run. Each is weighted by its chunk's entry in
    `copy_counts`, and a window is a duplicate if its run's total weight is at least two.
    """
    windows_per_chunk = np.diff(offsets) - width + 1
    weights = np.zeros(len(data), np.int64)
    weights[concat_ranges(offsets[:-1], windows_per_chunk)] = np.repeat(
        copy_counts, windows_per_chunk
    )
    suffixes = build_suffix_array(data.astype(np.int64) + 1)
    suffixes = suffixes[weights[suffixes] > 0]

    windows = sliding_window_view(data, width)
    is_run_start = np.ones(len(suffixes), bool)
    batch_size = max(1, _COMPARISON_BATCH_BYTES // width)
    for start in range(1, len(suffixes), batch_size):
        prefixes = windows[suffixes[start - 1 : start + batch_size]]
        is_run_start[start : start + batch_size] = (prefixes[1:] != prefixes[:-1]).any(
            axis=1
        )
    run_ids = np.cumsum(is_run_start)
    return np.sort(suffixes[np.bincount(run_ids, weights[suffixes])[run_ids] > 1])


def _packed(*columns: np.ndarray) -> np.ndarray:
    """Pack each row into one integer sort key that preserves lexicographic order."""
    packed = columns[0]
    for column in columns[1:]:
        packed = packed << _SYMBOL_BITS | column
    return packed


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _merge_adjacent_runs(
    text_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    anchors: np.ndarray,
    width: int,
) -> Chunks:
    """Merge adjacent runs with equal anchors, as found in periodic text, up to a bounded length."""
    is_first = run_start_mask(text_indices, anchors)
    is_first |= run_start_mask(
        (starts - np.maximum.accumulate(starts * is_first)) // width
    )
    first_runs = np.flatnonzero(is_first)
    hits = np.diff(first_runs, append=len(starts))
    return Chunks(
        text_indices[first_runs],
        starts[first_runs],
        ends[first_runs + hits - 1],
        anchors[first_runs],
        hits,
    )
