"""NumPy operations that a task runs on a single Arrow batch of vectors.

A *block* is a matrix with one row per dimension and one column per point. The module is pickled
by value, so executors don't need the library installed.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def from_arrow(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert an Arrow column of equal-length vectors to a block."""
    return np.ascontiguousarray(vectors.flatten().to_numpy().reshape(-1, dimensions).T)


def pack_block(
    keys: pa.Int64Array, vectors: pa.ListArray, dimensions: int
) -> pa.RecordBatch:
    """Serialise the keys and block of an entire batch into a single row as raw bytes."""
    return pa.record_batch(
        {
            "size": [len(keys)],
            "keys": [keys.to_numpy().tobytes()],
            "block": [from_arrow(vectors, dimensions).tobytes()],
        }
    )


def unpack_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the keys and block of each row serialised by `pack_block`."""
    for batch in batches:
        for packed_keys, packed_block in zip(batch["keys"], batch["block"]):
            keys = np.frombuffer(packed_keys.as_buffer(), np.uint64)
            yield keys, np.frombuffer(packed_block.as_buffer()).reshape(-1, len(keys))


def exponential_draws(keys: np.ndarray, seed: int) -> np.ndarray:
    """Draw an exponentially distributed value per 64-bit key, determined only by key and seed."""
    bits = keys ^ np.uint64(seed)
    # The shifts and multipliers of the SplitMix64 generator (Steele et al., 2014).
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(multiplier)
    return -np.log(((bits >> np.uint64(12)) + 0.5) / 2**52)


def sample_by_distance(
    keys: np.ndarray,
    block: np.ndarray,
    centres: np.ndarray,
    seed: int,
    sample_size: int,
) -> np.ndarray:
    """Sample up to `sample_size` points, weighted by squared distance to the nearest centre.

    A point's priority is an exponential draw divided by its weight, and the smallest values are
    selected. Each output row holds a point's priority followed by its coordinates.
    """
    weights = nearest(block, centres)[1] if len(centres) else 1.0
    with np.errstate(divide="ignore", over="ignore"):
        priorities = exponential_draws(keys, seed) / weights
    indices = np.argsort(priorities)[:sample_size]
    indices = indices[np.isfinite(priorities[indices])]
    return np.column_stack([priorities[indices], block.T[indices]])


def nearest(
    block: np.ndarray,
    centres: np.ndarray,
    offsets: np.ndarray | None = None,
    barred: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it.

    Ties go to the lowest index. `offsets` adds a constant per centre to the distances. `barred`
    holds the index of a centre to exclude for each point.
    """
    labels = np.zeros(block.shape[1], dtype=np.intp)
    min_distances = np.full(block.shape[1], np.inf)
    buffer = np.empty_like(block)
    for index, centre in enumerate(centres):
        np.subtract(block, centre[:, None], out=buffer)
        distances = np.square(buffer, out=buffer).sum(axis=0)
        if offsets is not None:
            distances += offsets[index]
        if barred is not None:
            distances[barred == index] = np.inf
        np.putmask(labels, distances < min_distances, index)
        np.minimum(min_distances, distances, out=min_distances)
    return labels, min_distances


def compute_cluster_stats(
    block: np.ndarray, centres: np.ndarray, prev_centres: np.ndarray | None
) -> np.ndarray:
    """Return one row per centre: point count, cost, reassigned point count and coordinate sums.

    A point is reassigned if it had a different label under `prev_centres`. All points count as
    reassigned if `prev_centres` is None.
    """
    labels, distances = nearest(block, centres)
    reassigned = (
        None if prev_centres is None else labels != nearest(block, prev_centres)[0]
    )
    weights = (None, distances, reassigned, *block)
    return np.column_stack(
        [np.bincount(labels, weight, len(centres)) for weight in weights]
    )


def silhouette_sum(
    block: np.ndarray,
    centres: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
    sizes: np.ndarray,
) -> float:
    """Sum the silhouette coefficients of the points, each assigned to its nearest centre.

    `means`, `variances` and `sizes` describe the full clusters; see `larder.operators.silhouette`.
    """
    labels, _ = nearest(block, centres)
    cluster_size = sizes[labels]
    mean_distance = np.square(block - means[labels].T).sum(axis=0) + variances[labels]
    intra_distance = mean_distance * cluster_size / np.maximum(cluster_size - 1, 1)
    _, inter_distance = nearest(block, means, variances, barred=labels)
    denominator = np.maximum(intra_distance, inter_distance)
    is_valid = (cluster_size > 1) & (denominator > 0)
    return float(
        ((inter_distance - intra_distance)[is_valid] / denominator[is_valid]).sum()
    )
