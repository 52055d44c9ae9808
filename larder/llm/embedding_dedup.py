"""Exact near-duplicate detection for embeddings, using int8 dot products with strict error bounds.

Identical vectors are deduplicated first. The rest are hash-partitioned into blocks and quantised,
and each pair of blocks forms a *tile*. Candidate generation uses only the int8 codes to find the
vectors that may have a match in each tile. Only these candidates are sent to the tiles in full
precision for verification. There are no false negatives, and pairs are aggregated within each task.
The cost of exactness is that the number of tiles is quadratic in the number of distinct vectors.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from larder.llm import linking
from larder.llm.corpus import KEY_TYPE, row_key
from larder.llm.interim import temporary
from larder.llm.kernels.batches import to_list_array, flat_items
from larder.llm.kernels.quantised import (
    QuantisedVectors,
    cosine_similarities,
    find_candidate_pairs,
    quantise,
    rescale,
)
from larder.llm.kernels.tally import LinkAccumulator
from larder.operators.joins import Lookup

_MAX_BLOCK_BYTES = 4 << 20
_BLOCK_SCHEMA = (
    f"dimensions int, block bigint, blocks bigint, keys array<{KEY_TYPE}>,"
    " codes binary, scales array<float>, errors array<float>"
)
_CANDIDATE_SCHEMA = f"key {KEY_TYPE}, dimensions int, block bigint, other bigint"


def link_similar_embeddings(
    embeddings: DataFrame, threshold: float = 0.95, block_size: int = 16_384
) -> DataFrame:
    """Link rows (vec_id, embedding) whose float64 cosine similarity is at least `threshold`.

    Returns one row per input row: vec_id, `n_links` (the number of other rows directly linked),
    `component_id` (the minimum id in its connected component) and `kept`, which is true for the row
    with that id. `block_size` bounds memory per task and doesn't affect the result.

    Null, empty and zero vectors, and those with null or non-finite elements, are never linked.
    Vectors of different dimensions are not linked to each other. Rows with null or duplicate ids
    are included; exact duplicate rows link to each other and get the same result. Empty input
    produces empty output, and other columns are ignored.
    """
    if threshold > 1:
        raise ValueError("no cosine is above 1")
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    content = F.when(is_finite & is_nonzero, F.col("embedding"))
    key = row_key(embeddings, "vec_id", "embedding")
    with (
        temporary(
            embeddings.select(key.alias("key"), content.alias("content"))
        ) as rows,
        temporary(linking.deduplicate_by_content(rows)) as contents,
    ):
        other_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        tiles = _group_by_tile(
            _build_quantised_blocks(contents, block_size).withColumn(
                "other", other_blocks
            )
        )
        candidates = tiles.applyInArrow(
            lambda tile: _find_candidates(tile, threshold), _CANDIDATE_SCHEMA
        )
        tiles = _group_by_tile(candidates.join(contents, "key"))
        links = tiles.applyInArrow(
            lambda tile: _verify_candidates(tile, threshold), linking.TILE_LINKS_SCHEMA
        )
        return linking.assign_components(rows, contents, links).select(
            F.col("key.id").alias("vec_id"),
            "n_links",
            F.col("root.id").alias("component_id"),
            (F.col("key") == F.col("root")).alias("kept"),
        )


def _build_quantised_blocks(contents: DataFrame, block_size: int) -> DataFrame:
    """Return one row per quantised block, with the block count for its dimension in `blocks`."""
    vectors = contents.select("key", "content", F.size("content").alias("dimensions"))
    rows_per_block = F.least(
        F.lit(block_size), F.ceil(_MAX_BLOCK_BYTES / F.col("dimensions"))
    )
    block_counts = vectors.groupBy("dimensions").agg(
        F.ceil(F.count("*") / rows_per_block).alias("blocks")
    )
    return (
        Lookup(block_counts, "dimensions")
        .attach_to(vectors, spread_by="key")
        .withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
        .groupBy("dimensions", "block")
        .applyInArrow(_quantise_block, _BLOCK_SCHEMA)
    )


def _group_by_tile(rows: DataFrame) -> GroupedData:
    return rows.groupBy(
        "dimensions", F.least("block", "other"), F.greatest("block", "other")
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return flat_items(rows["content"])[0].reshape(rows.num_rows, -1)


def _quantise_block(rows: pa.Table) -> pa.Table:
    codes, scales, errors = quantise(_to_matrix(rows))
    metadata = {name: rows[name][:1] for name in ("dimensions", "block", "blocks")}
    keys = to_list_array(rows["key"].combine_chunks(), np.array([0, rows.num_rows]))
    payload = {
        "keys": keys,
        "codes": [codes.tobytes()],
        "scales": [scales],
        "errors": [errors],
    }
    return pa.table(metadata | payload)


def _find_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Find the vectors in a tile's one or two blocks that may have a match within the tile."""
    quantised_blocks = [
        QuantisedVectors(
            np.frombuffer(codes.as_buffer(), np.int8).reshape(len(scales), -1),
            scales.values.to_numpy(),
            errors.values.to_numpy(),
        )
        for codes, scales, errors in zip(tile["codes"], tile["scales"], tile["errors"])
    ]
    is_candidate = [np.zeros(len(block.codes), bool) for block in quantised_blocks]
    for left_rows, right_rows in find_candidate_pairs(
        quantised_blocks[0], quantised_blocks[-1], threshold
    ):
        is_candidate[0][left_rows] = is_candidate[-1][right_rows] = True
    keys = tile["keys"].combine_chunks()
    candidate_indices = np.flatnonzero(np.concatenate(is_candidate))
    metadata = tile.select(["dimensions", "block", "other"]).take(
        keys.value_parent_indices()
    )
    return metadata.add_column(0, "key", keys.flatten()).take(candidate_indices)


def _verify_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile's candidate pairs in full precision and accumulate the matches."""
    vectors = rescale(_to_matrix(tile))
    block_ids = tile["block"].to_numpy()
    accumulator = LinkAccumulator(tile)
    norms = np.linalg.norm(vectors, axis=1)
    rows_by_block = [
        np.flatnonzero(block_ids == block_id) for block_id in np.unique(block_ids)
    ]
    quantised_blocks = [quantise(vectors[rows]) for rows in rows_by_block]
    for left_rows, right_rows in find_candidate_pairs(
        quantised_blocks[0], quantised_blocks[-1], threshold
    ):
        left = rows_by_block[0][left_rows]
        right = rows_by_block[-1][right_rows]
        is_similar = cosine_similarities(vectors, norms, left, right) >= threshold
        accumulator.add(left[is_similar], right[is_similar])
    return accumulator.table()
