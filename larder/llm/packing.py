"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Best fit depends only on chunk lengths, and there are at most `capacity` distinct lengths. The
corpus is therefore aggregated to a count per length, placements are planned for runs of
equal-length chunks, and each chunk looks up its placement by its rank within its length. Sequences
are filled exactly as in a single sequential pass over all chunks, regardless of corpus size.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.names import quoted
from larder.llm.interim import materialise
from larder.llm.tokenization import ID_BYTES, tokenize
from larder.sources.inputs import create_local_df

_MAX_SALTS = 1 << 16


def chunk_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize documents, append `end_id` and return chunks (doc_id, piece, start, length, ids).

    Only documents longer than `capacity` tokens are split, into full chunks and a remainder. Null
    or empty text yields one chunk containing just `end_id`. Rows with null or duplicate doc_ids are
    all kept; other columns are ignored.
    """
    n_tokens = F.octet_length("ids").cast("bigint") / ID_BYTES
    starts = F.sequence(F.lit(0), n_tokens.cast("bigint") - 1, F.lit(capacity))
    ids = F.substring(
        "ids", (F.col("start") * ID_BYTES + 1).cast("int"), capacity * ID_BYTES
    )
    length = F.least(n_tokens - F.col("start"), F.lit(capacity)).cast("bigint")
    return (
        tokenize(documents, tokenizer_path, end_id)
        .select("*", F.posexplode(starts).alias("piece", "start"))
        .select("doc_id", "piece", "start", length.alias("length"), ids.alias("ids"))
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, chunks_per_task: int = 200
) -> DataFrame:
    """Add `sequence_id` and `offset` to chunks (doc_id, piece, length) of 1 to `capacity` tokens.

    Sequences are numbered from 0 and filled contiguously from offset 0. Equal-length chunks are
    placed in an order determined by doc_id and piece, and duplicate rows each get their own
    position. Empty input yields empty output. Other columns are preserved, but an existing
    `sequence_id` or `offset` is replaced. Raises ValueError if a length is null or out of range.
    """
    passthrough_cols = [
        quoted(name) for name in chunks.columns if name not in ("sequence_id", "offset")
    ]
    chunks = materialise(
        chunks.select(
            F.struct(*passthrough_cols).alias("row"), F.col("length").cast("bigint")
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(chunks.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces don't have a length from 1 to {capacity}"
        )

    plan_schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan_df = create_local_df(
        chunks.sparkSession, best_fit_decreasing(counts, capacity), plan_schema
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", relative_rank, F.col("per_sequence")
    )
    offset = F.col("first_offset") + relative_rank % F.col("per_sequence") * F.col(
        "length"
    )
    return (
        _rank_within_length(chunks, counts, chunks_per_task)
        .join(F.broadcast(plan_df), "length")
        .filter(
            relative_rank.between(0, F.col("n_sequences") * F.col("per_sequence") - 1)
        )
        .select("row.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its chunks' ordered `doc_ids` and `lengths`."""
    chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            ids.alias("ids"),
        )
    )


class Placement(NamedTuple):
    """Assigns equal-length chunks from `first_rank` to a range of sequences, `per_sequence` each."""

    length: int
    first_rank: int
    first_sequence: int
    n_sequences: int
    per_sequence: int
    first_offset: int


class CapacitySegmentTree:
    """A segment tree over the free space, 0 to `capacity`, of open sequences.

    Each node stores the maximum free space of any sequence in its range.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)

    def mark(self, free_space: int, present: bool) -> None:
        """Record whether any sequence has exactly `free_space` tokens of capacity left."""
        node = self._leaves + free_space
        self._most[node] = free_space if present else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])

    def tightest(self, length: int) -> int | None:
        """Return the smallest free space that fits `length`, or None if there is none."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        return node - self._leaves


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> Iterator[Placement]:
    """Yield best-fit placements for `counts[length]` chunks of each length, longest first.

    A sequence that just received a chunk remains the best fit for the next equal-length chunk as
    long as it fits, so one step fills a whole range of sequences with the same free space. Each
    length adds at most two ranges, and fewer than sqrt(2 * capacity) distinct lengths fit into one,
    which bounds the number of placements regardless of the counts.
    """
    tree = CapacitySegmentTree(capacity)
    ranges_by_free_space = defaultdict(list)
    n_opened = 0
    for length, count in sorted(counts.items(), reverse=True):
        n_placed = 0
        while n_remaining := count - n_placed:
            free_space = tree.tightest(length) or capacity
            per_sequence = min(free_space // length, n_remaining)
            n_needed = n_remaining // per_sequence
            if free_space == capacity:
                assigned = range(n_opened, n_opened + n_needed)
                n_opened = n_opened + n_needed
            else:
                available = ranges_by_free_space[free_space].pop()
                assigned = available[:n_needed]
                if unassigned := available[n_needed:]:
                    ranges_by_free_space[free_space].append(unassigned)
                tree.mark(free_space, bool(ranges_by_free_space[free_space]))
            yield Placement(
                length,
                n_placed,
                assigned.start,
                len(assigned),
                per_sequence,
                capacity - free_space,
            )
            n_placed += len(assigned) * per_sequence
            ranges_by_free_space[free_space - per_sequence * length].append(assigned)
            tree.mark(free_space - per_sequence * length, True)


def _rank_within_length(
    chunks: DataFrame, counts: dict[int, int], chunks_per_task: int
) -> DataFrame:
    """Add each chunk's zero-based `rank` within its length, salting frequent lengths.

    There is one salt per length plus at most `_MAX_SALTS` more, which bounds both broadcasts.
    """
    bucket_size = max(chunks_per_task, sum(counts.values()) / _MAX_SALTS)
    salt_counts = [
        (length, math.ceil(count / bucket_size)) for length, count in counts.items()
    ]
    salt_counts = create_local_df(
        chunks.sparkSession, salt_counts, "length bigint, salts bigint"
    )
    salt = F.pmod(F.xxhash64("row.doc_id", "row.piece"), "salts")
    salted_df = chunks.join(F.broadcast(salt_counts), "length").withColumn("salt", salt)

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    offsets_df = (
        salted_df.groupBy("length", "salt").count().withColumn("earlier", rank_offset)
    )
    bucket_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = F.col("earlier") + F.row_number().over(bucket_window) - 1
    return salted_df.join(F.broadcast(offsets_df), ["length", "salt"]).withColumn(
        "rank", rank
    )
