"""Exact substring deduplication: remove long substrings that repeat in a corpus (Lee et al., 2022).

A *window* is the first `width` bytes of a suffix. Equal windows are adjacent in the suffix array,
and only that adjacency matters, not the order of different windows. The array can therefore be
built in independent shards, without exchanging ranks:

1. Partition suffixes by their window's anchor, a hash shared by equal windows. Consecutive
   suffixes with the same anchor are grouped into a *chunk* of text. An anchor that occurs only once
   has no duplicate windows, so its chunk is filtered out.
2. Pre-aggregate identical chunks into one row with a count, so a passage in a third of all
   documents is sorted no more often than a passage in two.
3. Sort each shard's suffixes with the difference-cover algorithm and compare adjacent windows byte
   by byte. Join the repeated runs back to every occurrence of the chunk.

Anchors with too much distinct text for one shard fall back to shuffling individual windows.
The result is exact; chunks are treated as identical if their 128-bit BLAKE2 digests match.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.corpus import KEY_TYPE, row_key
from larder.llm.expressions import find_consecutive_runs
from larder.llm.interim import materialise, temporary
from larder.llm.kernels.batches import flatten_bytes, run_start_mask, split_batches
from larder.llm.kernels.suffixes import (
    MAX_SYMBOLS,
    chunk_by_anchor,
    find_repeated_windows,
)
from larder.operators.joins import salted_join

_CHUNK_SCHEMA = f"key {KEY_TYPE}, start bigint, end bigint, anchor bigint, hits bigint, digest binary"
_REPEATED_RUN_SCHEMA = "digest binary, first bigint, last bigint"
_RESULT_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_removed bigint,"
    " spans array<struct<start: bigint, end: bigint>>, kept binary"
)
_SHARD_BYTES = 128 << 10
MAX_ANCHOR_BYTES = MAX_SYMBOLS // 2


def remove_repeated_substrings(
    documents: DataFrame, width: int = 200, max_anchor_bytes: int = MAX_ANCHOR_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of `width` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including repeats within a document. Substrings never cross
    document boundaries. Returns one row per row of `documents` (doc_id, text): doc_id, `n_bytes`,
    `n_removed`, the maximal removed `spans` (start, end), and the remaining bytes in `kept`, which
    may be cut mid-character. `max_anchor_bytes` bounds task memory and doesn't affect the result.

    Null text is treated as empty. Each row is a separate document, even if its id is null or
    duplicated, so a duplicate row counts as a repeat of its entire text. Empty input produces empty
    output. Other columns are ignored.
    """
    if width < 1 or max_anchor_bytes > MAX_ANCHOR_BYTES:
        raise ValueError(
            f"width must be positive and max_anchor_bytes at most {MAX_ANCHOR_BYTES}"
        )
    body = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = documents.select(row_key(documents).alias("key"), body.alias("body"))

    with temporary(
        texts.mapInArrow(partial(_chunk_texts, width), _CHUNK_SCHEMA)
    ) as chunks:
        anchors = (
            chunks.groupBy("anchor")
            .agg(F.sum("hits").alias("total"))
            .filter("total > 1")
        )
        candidates = materialise(
            _join_spans(chunks, anchors.select("anchor"), "anchor").drop("hits")
        )

    with temporary(_deduplicate_chunks(candidates, texts)) as distinct_chunks:
        fits_in_shard = F.col("anchor_bytes") <= max_anchor_bytes
        repeated_runs = (
            _find_repeats_by_suffix_array(distinct_chunks.filter(fits_in_shard), width)
            .union(
                _find_repeats_by_counting(distinct_chunks.filter(~fits_in_shard), width)
            )
            .groupBy("digest")
            .agg(F.collect_list(F.struct("first", "last")).alias("stretches"))
        )
        matches = _join_spans(candidates, repeated_runs, "digest").select(
            "*", F.inline("stretches")
        )
        span = F.array(
            F.col("start") + F.col("first"), F.col("start") + F.col("last") + width
        )
        spans_to_remove = materialise(
            matches.groupBy("key").agg(F.collect_set(span).alias("cuts"))
        )
    return texts.join(spans_to_remove, "key", "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _join_spans(spans: DataFrame, other: DataFrame, join_key: str) -> DataFrame:
    return salted_join(spans, other, [join_key], F.struct("key", "start"))


def _deduplicate_chunks(chunks: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct chunk with its `copies`, `body` and its anchor's deduplicated size."""
    location_aggs = [
        F.first(name).alias(name) for name in ("key", "start", "end", "anchor")
    ]
    distinct = materialise(
        chunks.groupBy("digest").agg(F.count("*").alias("copies"), *location_aggs)
    )
    anchor_bytes = F.sum(F.col("end") - F.col("start")).alias("anchor_bytes")
    with_anchor_bytes = _join_spans(
        distinct, distinct.groupBy("anchor").agg(anchor_bytes), "anchor"
    )
    chunk = F.struct("start", "end", "digest", "copies", "anchor", "anchor_bytes")
    chunks_by_doc = with_anchor_bytes.groupBy("key").agg(
        F.collect_list(chunk).alias("pieces")
    )
    return (
        texts.join(chunks_by_doc, "key")
        .dropDuplicates(["key"])
        .select("body", F.inline("pieces"))
        .withColumn("body", F.expr("substring(body, int(start + 1), int(end - start))"))
        .drop("start", "end")
    )


def _find_repeats_by_suffix_array(chunks: DataFrame, width: int) -> DataFrame:
    """Find each chunk's runs of repeated windows, as `first` and `last` window start offsets.

    Builds one suffix array per shard. An anchor is never split across shards.
    """

    def find_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shard_by_anchor(batches):
            data, offsets = flatten_bytes(shard["body"])
            positions = find_repeated_windows(
                data, offsets, shard["copies"].to_numpy(), width
            )
            chunk_indices = np.searchsorted(offsets, positions, "right") - 1
            run_starts = np.flatnonzero(
                run_start_mask(chunk_indices, positions - np.arange(len(positions)))
            )
            first_offsets = positions[run_starts] - offsets[chunk_indices[run_starts]]
            last_offsets = (
                first_offsets + np.diff(run_starts, append=len(positions)) - 1
            )
            digests = shard["digest"].take(chunk_indices[run_starts])
            yield pa.record_batch(
                {"digest": digests, "first": first_offsets, "last": last_offsets}
            )

    by_anchor = chunks.drop("anchor_bytes").repartition("anchor")
    return by_anchor.sortWithinPartitions("anchor").mapInArrow(
        find_runs, _REPEATED_RUN_SCHEMA
    )


def _find_repeats_by_counting(chunks: DataFrame, width: int) -> DataFrame:
    """Find the same runs as `_find_repeats_by_suffix_array` by exploding and counting windows."""
    starts = F.explode(F.sequence(F.lit(0), F.octet_length("body") - width))
    window_hash = F.unhex(
        F.sha2(F.substring("body", F.col("first") + 1, width), 256)
    ).alias("window")
    windows = chunks.withColumn("first", starts).select(
        "digest", "copies", "first", window_hash
    )
    repeated = (
        windows.groupBy("window")
        .agg(F.sum("copies").alias("total"))
        .filter("total > 1")
    )
    return (
        salted_join(windows, repeated, ["window"], "digest")
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list("first")).alias("starts"))
        .select("digest", F.inline(find_consecutive_runs(F.col("starts"))))
        .withColumn("end", F.col("end") - 1)
    )


def _chunk_texts(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_bytes(batch["body"])
        view = memoryview(data)
        for chunks in chunk_by_anchor(data, offsets, width):
            spans = zip(chunks.starts.tolist(), chunks.ends.tolist())
            digests = [
                blake2b(view[start:end], digest_size=16).digest()
                for start, end in spans
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(chunks.owners),
                    "start": chunks.starts - offsets[chunks.owners],
                    "end": chunks.ends - offsets[chunks.owners],
                    "anchor": chunks.anchors,
                    "hits": chunks.hits,
                    "digest": pa.array(digests, pa.binary()),
                }
            )


def _shard_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup chunks sorted by anchor into small batches that never split an anchor."""
    pending = []
    for batch in split_batches(batches, "body", _SHARD_BYTES):
        batch = pa.concat_batches([*pending, batch])
        anchors = batch["anchor"].to_numpy()
        if last_anchor_start := int(np.searchsorted(anchors, anchors[-1])):
            yield batch.slice(0, last_anchor_start)
        pending = [batch.slice(last_anchor_start)]
    yield from pending


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in split_batches(batches, "body", 4 << 20):
        bodies = batch["body"].to_pylist()
        merged_spans = [
            _merge_spans(spans or []) for spans in batch["cuts"].to_pylist()
        ]
        cleaned_bodies = [
            _remove_byte_ranges(body, spans)
            for body, spans in zip(bodies, merged_spans)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["key"].field("id"),
                "n_bytes": [len(body) for body in bodies],
                "n_removed": [
                    len(body) - len(cleaned)
                    for body, cleaned in zip(bodies, cleaned_bodies)
                ],
                "spans": pa.array(merged_spans, span_type),
                "kept": cleaned_bodies,
            }
        )


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_byte_ranges(body: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(body)]
    return b"".join(
        body[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
