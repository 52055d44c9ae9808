"""A compact file format for token ids: one Huffman code for the whole corpus, in seekable blocks.

A directory in this format stores all documents' tokens as one stream, in ascending `doc_id` order:

- `code.json` contains `code_lengths` (bits per id, 0 if unused), which define the canonical code,
  `block_tokens`, `end_id` and `n_tokens`. It is written last and acts as the completion marker.
- `frames/` contains one Parquet row per run of whole documents: `start` (global token offset),
  `doc_ids`, `doc_lengths`, the encoded ids in `bits`, their `crc32`, and `checkpoints`, the bit
  offset of every `block_tokens`-th token. Decoding can start at any checkpoint.

Parquet is only the container. It gives the frames Spark's commit protocol on any file system.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.interim import temporary, write_table
from larder.llm.kernels.batches import (
    to_list_array,
    sizes_to_offsets,
    flatten_bytes,
    split_batches,
)
from larder.llm.kernels.encoder import ID_TYPE
from larder.llm.kernels.huffman import CanonicalCode, code_lengths
from larder.llm.tokenization import ID_BYTES, BatchTokenizer, prepare_tokenizer_input
from larder.operators.numbering import partition_offset
from larder.sources.files import Folder

_DOCUMENT_FIELDS = "start bigint, doc_ids array<bigint>, doc_lengths array<bigint>"
_PLAIN_FRAME_SCHEMA = f"{_DOCUMENT_FIELDS}, part bigint, n_tokens bigint, ids binary"
_ENCODED_FRAME_SCHEMA = (
    f"{_DOCUMENT_FIELDS}, checkpoints array<bigint>, crc32 bigint, bits binary"
)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    max_code_length: int = 18,
    block_tokens: int = 256,
    frame_tokens: int = 1 << 18,
) -> None:
    """Tokenize `documents` (doc_id, text), append `end_id` to each, and write them to `path`.

    Texts are range-partitioned by `doc_id` in a single shuffle and tokenized once. The driver
    collects only one count per token id and one per partition. A frame holds up to `frame_tokens`
    tokens, or a single longer document. `path` must not already contain token files.

    Null text is treated as empty and produces only `end_id`. Every row is written: rows with the
    same `doc_id` are adjacent and ordered by text hash, and null ids sort last. Empty input
    produces a valid directory with no frames. Other columns are ignored.
    """
    folder = Folder(documents.sparkSession, path)
    tokenizer = BatchTokenizer(tokenizer_path, end_id)
    with temporary(_build_plain_frames(documents, tokenizer, frame_tokens)) as frames:
        counts = _count_token_ids(frames)
        bit_lengths = code_lengths(counts, max_code_length)
        partition_sizes = dict(frames.groupBy("part").sum("n_tokens").collect())
        with_global_offsets = frames.withColumn(
            "start", F.col("start") + partition_offset(frames.part, partition_sizes)
        )
        write_table(
            _encode_frames(with_global_offsets, bit_lengths, block_tokens),
            folder.path("frames"),
        )
    header = {
        "block_tokens": block_tokens,
        "end_id": end_id,
        "n_tokens": int(counts.sum()),
    }
    folder.create_json("code.json", {**header, "code_lengths": bit_lengths.tolist()})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents in `path` as doc_id, `start` (global token offset), `n_tokens` and `ids`.

    The job fails if a frame's decoded ids don't match its checksum.
    """
    folder = Folder(spark, path)
    header = folder.read_json("code.json")
    bit_lengths = np.array(header["code_lengths"], np.uint8)
    block_tokens = header["block_tokens"]

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = CanonicalCode(bit_lengths, block_tokens)
        for frame in (frame for batch in batches for frame in batch.to_struct_array()):
            start = frame["start"].as_py()
            doc_lengths = frame["doc_lengths"].values.to_numpy()
            offsets, checkpoints = (
                sizes_to_offsets(doc_lengths),
                frame["checkpoints"].values.to_numpy(),
            )
            ids = codec.decode(frame["bits"].as_py(), checkpoints, offsets[-1]).astype(
                ID_TYPE
            )
            if crc32(ids) != frame["crc32"].as_py():
                raise ValueError(f"the frame that starts at id {start} is damaged")
            yield pa.record_batch(
                {
                    "doc_id": frame["doc_ids"].values,
                    "start": start + offsets[:-1],
                    "n_tokens": doc_lengths,
                    "ids": [
                        ids[begin:end].tobytes() for begin, end in pairwise(offsets)
                    ],
                }
            )

    frames = spark.read.schema(_ENCODED_FRAME_SCHEMA).parquet(folder.path("frames"))
    return frames.mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _build_plain_frames(
    documents: DataFrame, tokenizer: BatchTokenizer, frame_tokens: int
) -> DataFrame:
    """Build frames of uncompressed token ids, with `start` relative to their partition (`part`)."""

    def build_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in split_batches(tokenizer(batches), "ids", frame_tokens * ID_BYTES):
            data, offsets = flatten_bytes(batch["ids"])
            yield pa.record_batch(
                {
                    "start": [start],
                    "doc_ids": to_list_array(
                        batch["doc_id"], np.array([0, batch.num_rows])
                    ),
                    "doc_lengths": [np.diff(offsets) // ID_BYTES],
                    "part": [TaskContext.get().partitionId()],
                    "n_tokens": [len(data) // ID_BYTES],
                    "ids": [data.tobytes()],
                }
            )
            start += len(data) // ID_BYTES

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        prepare_tokenizer_input(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return sorted_docs.mapInArrow(build_frames, _PLAIN_FRAME_SCHEMA)


def _count_token_ids(frames: DataFrame) -> np.ndarray:
    """Count the occurrences of each token id across all frames."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in split_batches(batches, "ids", 4 << 20):
            counts = np.bincount(
                flatten_bytes(batch["ids"])[0].view(ID_TYPE), minlength=len(total)
            )
            counts[: len(total)] += total
            total = counts
        yield pa.record_batch({"id": np.flatnonzero(total), "count": total[total > 0]})

    partial_counts = frames.select("ids").mapInArrow(
        count_partition, "id bigint, count bigint"
    )
    counts_by_id = dict(partial_counts.groupBy("id").sum("count").collect())
    return np.array(
        [
            counts_by_id.get(token_id, 0)
            for token_id in range(max(counts_by_id, default=-1) + 1)
        ],
        np.int64,
    )


def _encode_frames(
    frames: DataFrame, bit_lengths: np.ndarray, block_tokens: int
) -> DataFrame:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = CanonicalCode(bit_lengths, block_tokens)
        for frame in split_batches(batches, "ids", 0):
            ids = flatten_bytes(frame["ids"])[0].view(ID_TYPE)
            bits, checkpoints = codec.encode(ids)
            metadata = {
                name: frame[name] for name in ("start", "doc_ids", "doc_lengths")
            }
            encoded = {
                "checkpoints": [checkpoints],
                "crc32": [crc32(ids)],
                "bits": [bits],
            }
            yield pa.record_batch(metadata | encoded)

    return frames.mapInArrow(encode, _ENCODED_FRAME_SCHEMA)
