"""Document tokenization. Token ids are packed into a binary column as little-endian uint32."""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.kernels.batches import release_freed_memory, split_batches
from larder.llm.kernels.encoder import ID_TYPE, Encoder

ID_BYTES = ID_TYPE.itemsize

_MAX_BATCH_TEXT_BYTES = 4 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def prepare_tokenizer_input(documents: DataFrame) -> DataFrame:
    """Select the input columns for `BatchTokenizer`, replacing invalid UTF-8 with U+FFFD."""
    return documents.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )


class BatchTokenizer:
    """Maps batches of (doc_id, text) to batches of (doc_id, ids), appending `end_id` to each row.

    The tokenizer file is read on the driver and its contents are serialized with the tasks.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        self._definition = Path(tokenizer_path).read_text("utf-8")
        self._end = end_id.to_bytes(ID_BYTES, "little")

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches, "text", _MAX_BATCH_TEXT_BYTES):
            encoder = encoder or Encoder(self._definition)
            ids = pc.binary_join_element_wise(encoder(batch["text"]), self._end, b"")
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
        del encoder
        release_freed_memory()


def tokenize(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Return (doc_id, ids) for each document: the token ids of its full text, then `end_id`.

    Null text is treated as empty. Null and duplicate `doc_id` values pass through; other columns
    are ignored.
    """
    tokenizer = BatchTokenizer(tokenizer_path, end_id)
    return prepare_tokenizer_input(documents).mapInArrow(
        tokenizer, "doc_id bigint, ids binary"
    )
