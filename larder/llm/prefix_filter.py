"""Prune candidate document pairs by their rarest n-grams (prefix filtering, Chaudhuri et al., 2006).

Pages built from the same template collide in MinHash bands even when they are not similar. At
similarity t, however, a matching document lacks at most a fraction 1 - t of a document's n-grams.
Every match must therefore contain at least one n-gram from any larger subset, the document's
*probes*. A document whose probes are all rare only needs to be compared with the few documents that
contain them, however many others share its template.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.corpus import KEY_TYPE
from larder.llm.interim import temporary
from larder.llm.kernels.batches import flatten_bytes, split_batches
from larder.operators.joins import salted_join

MAX_DOCUMENT_FREQUENCY = 64

_MAX_BATCH_SET_BYTES = 2 << 20
_POSTING_SCHEMA = f"key {KEY_TYPE}, size bigint, shingle bigint, holders bigint"


@contextmanager
def rare_shingles(sets: DataFrame, threshold: float) -> Iterator[DataFrame]:
    """Yield postings for shingles that occur in at most `MAX_DOCUMENT_FREQUENCY` sets.

    There is one row per input set (key, shingles) and rare `shingle`, with the set's key and `size`,
    the shingle's document frequency (`holders`), and `is_probe`. A set with too few rare shingles
    has no probes at all. Rounding may add a probe, but never drops one.
    """
    prefix_length = F.ceil((1 - threshold) * F.col("size")) + 1
    key_window = Window.partitionBy("key")
    rank = F.row_number().over(key_window.orderBy("holders", "shingle"))
    is_probe = (rank <= prefix_length) & (
        F.count("*").over(key_window) >= prefix_length
    )
    with temporary(
        sets.select("key", "shingles").mapInArrow(_build_postings, _POSTING_SCHEMA)
    ) as postings_df:
        frequencies_df = postings_df.groupBy("shingle").agg(
            F.sum("holders").alias("holders")
        )
        is_rare = F.col("holders") <= MAX_DOCUMENT_FREQUENCY
        unaggregated_df = postings_df.filter(is_rare).drop("holders")
        rare_df = salted_join(
            unaggregated_df,
            frequencies_df.filter(is_rare).hint("merge"),
            ["shingle"],
            "key",
        )
        with temporary(rare_df.withColumn("is_probe", is_probe)) as flagged_df:
            yield flagged_df


def _build_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit a row per set and shingle, pre-aggregating shingles already common within a batch."""
    for batch in split_batches(batches, "shingles", _MAX_BATCH_SET_BYTES):
        data, offsets = flatten_bytes(batch["shingles"])
        shingles = data.view(np.int64)
        offsets = offsets // 8
        _, first_indices, inverse_indices, counts = np.unique_all(shingles)
        is_common = counts > MAX_DOCUMENT_FREQUENCY
        doc_counts = np.where(is_common[inverse_indices], 0, 1)
        doc_counts[first_indices[is_common]] = counts[is_common]
        posting_indices = np.flatnonzero(doc_counts)
        row_indices = np.searchsorted(offsets, posting_indices, "right") - 1
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                "size": np.diff(offsets)[row_indices],
                "shingle": shingles[posting_indices],
                "holders": doc_counts[posting_indices],
            }
        )
