from collections import Counter, defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm import packing, queries
from larder.llm.tokenization import resolve_tokenizer_path
from larder.sources.inputs import create_local_df
from tests.llm.support import (
    to_multiset,
    make_documents,
    read_sample_rows,
    reference_token_ids,
    random_text,
    with_conflicting_columns,
)

TOKENIZER = resolve_tokenizer_path("word_bpe_49k.json")
PIECE_SCHEMA = "doc_id bigint, piece int, length int"


def reference_fills(lengths, capacity: int) -> list[int]:
    fills = []
    for length in sorted(lengths, reverse=True):
        candidates = [fill for fill in fills if fill + length <= capacity]
        if candidates:
            fills.remove(max(candidates))
        fills.append(max(candidates, default=0) + length)
    return sorted(fills)


def validate_contiguous_fills(placements) -> list[int]:
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    assert list(sequences) == list(range(len(sequences)))
    return sorted(map(sum, sequences.values()))


def reference_pieces(rows, capacity: int) -> list[tuple]:
    return [
        (doc_id, start // capacity, start, len(chunk), np.array(chunk, "<u4").tobytes())
        for (doc_id, _), token_ids in zip(
            rows, reference_token_ids([text for _, text in rows], 0)
        )
        for start in range(0, len(token_ids), capacity)
        for chunk in [token_ids[start : start + capacity]]
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 16), st.integers(1, 12)), st.integers(16, 33))
def test_batched_placement_matches_per_chunk_best_fit(counts, capacity):
    placements = [
        (run.first_sequence + i, run.first_offset + slot * run.length, run.length)
        for run in packing.best_fit_decreasing(counts, capacity)
        for i in range(run.n_sequences)
        for slot in range(run.per_sequence)
    ]
    assert Counter(length for *_, length in placements) == counts
    assert validate_contiguous_fills(placements) == reference_fills(
        Counter(counts).elements(), capacity
    )


def test_packing_plan_stays_small_for_billions_of_chunks():
    counts = {length: 10**10 // (length + 7) for length in range(1, 2049)}
    assert len(list(packing.best_fit_decreasing(counts, 2048))) < 20_000


def test_chunks_packs_and_assembles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, random_text(5, 9000)),
    ]
    rows += [
        (6, "twice"),
        (6, "twice"),
        *((doc_id, "one hot length") for doc_id in range(10, 300)),
    ]
    chunks_df = packing.chunk_documents(
        make_documents(spark, rows, "ids", "length"), TOKENIZER, 0, 64
    )
    packed_df = packing.pack_chunks(
        with_conflicting_columns(chunks_df.drop("start"), "offset", "rank"), 64, 20
    ).cache()

    expected = reference_pieces(rows, 64)
    assert to_multiset(chunks_df) == to_multiset(expected)
    assert to_multiset(packed_df.select("doc_id", "ids")) == to_multiset(
        (row[0], row[-1]) for row in expected
    )
    assert packed_df.select("rank", "`a.b`").distinct().collect() == [
        ("extra", "extra")
    ]
    fills = validate_contiguous_fills(
        packed_df.select("sequence_id", "offset", "length").collect()
    )
    assert fills == reference_fills([row[3] for row in expected], 64)

    unpacked_chunks = [
        (doc_id, row.ids[4 * (end - length) : 4 * end])
        for row in packing.assemble_sequences(packed_df).collect()
        for doc_id, length, end in zip(
            row.doc_ids, row.lengths, accumulate(row.lengths)
        )
    ]
    assert to_multiset(unpacked_chunks) == to_multiset(
        packed_df.select("doc_id", "ids")
    )
    packed_df.unpersist()


def test_empty_input_returns_no_chunks(spark):
    chunks_df = packing.chunk_documents(make_documents(spark, []), TOKENIZER, 0, 64)
    assert packing.pack_chunks(chunks_df, 64).collect() == []


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="length"):
        packing.pack_chunks(create_local_df(spark, [(1, 0, length)], PIECE_SCHEMA), 64)


def test_query_matches_sequential_packing(spark, given_dir):
    actual = queries.best_fit_packing(spark, given_dir).collect()
    expected = reference_pieces(read_sample_rows("documents", "doc_id", "text"), 2048)
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        (*row[:4], crc32(row[4])) for row in expected
    )
    fills = validate_contiguous_fills(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert fills == reference_fills([row.length for row in actual], 2048)
