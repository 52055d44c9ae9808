from itertools import accumulate, product
from zlib import crc32

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from larder.llm import queries
from larder.llm.kernels.huffman import CanonicalCode, code_lengths
from larder.llm.token_files import read_token_files, write_token_files
from larder.llm.tokenization import resolve_tokenizer_path
from larder.sources.files import Folder
from tests.llm.support import (
    to_multiset,
    make_documents,
    read_sample_rows,
    reference_token_ids,
    random_text,
)

TOKENIZER = resolve_tokenizer_path("word_bpe_49k.json")


@pytest.mark.parametrize("limit", [3, 4, 5])
@pytest.mark.parametrize(
    "counts", [[1, 1, 2, 3, 5, 8], [7] * 6, [1, 1000, 1, 100, 10], [4, 9]]
)
def test_code_lengths_are_optimal_within_length_limit(counts, limit):
    candidates = product(range(1, limit + 1), repeat=len(counts))
    min_cost = min(
        np.dot(candidate, counts)
        for candidate in candidates
        if sum(0.5**bits for bits in candidate) <= 1
    )
    lengths = code_lengths(np.array(counts), limit)
    assert lengths.max() <= limit and (0.5**lengths).sum() == 1
    assert np.dot(lengths, counts) == min_cost


def test_rejects_insufficient_code_length_limit():
    with pytest.raises(ValueError):
        code_lengths(np.ones(5, np.int64), 2)


def test_codes_are_canonical():
    code = CanonicalCode(np.array([3, 1, 0, 3, 2]), block_tokens=2)
    bits, checkpoints = code.encode(np.array([1, 4, 0, 3, 1]))
    assert bits == bytes([0b0_10_110_11, 0b1_0_000000])
    assert checkpoints.tolist() == [0, 3, 9]


@pytest.mark.parametrize("count", [1, 63, 64, 65, 20_000])
@pytest.mark.parametrize("limit", [12, 24])
def test_blocks_decode_independently(count, limit):
    token_ids = np.random.default_rng(count).zipf(1.2, count) % 3000
    code = CanonicalCode(
        code_lengths(np.bincount(token_ids) ** 3, limit), block_tokens=64
    )
    bits, checkpoints = code.encode(token_ids)
    assert np.array_equal(code.decode(bits, checkpoints, count), token_ids)
    last_block = token_ids[64 * (len(checkpoints) - 1) :]
    assert np.array_equal(
        code.decode(bits, checkpoints[-1:], len(last_block)), last_block
    )


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (9, None),
        (-3, ""),
        (None, "no id"),
        (4, random_text(1, 60_000)),
        (5, "twice"),
        (5, "twice"),
    ]
    rows += [
        (5, "same id"),
        *((doc_id, random_text(doc_id, 40)) for doc_id in range(60, 10, -1)),
    ]
    write_token_files(
        make_documents(spark, rows, "ids"), tmp_path, TOKENIZER, 2, frame_tokens=500
    )

    actual = sorted(
        read_token_files(spark, tmp_path).collect(), key=lambda row: row.start
    )
    expected = zip(
        [doc_id for doc_id, _ in rows],
        reference_token_ids([text for _, text in rows], 2),
    )
    decoded = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual]
    assert to_multiset(decoded) == to_multiset(expected)
    assert [row.doc_id for row in actual] == [-3, 4, 5, 5, 5, 9, *range(11, 61), None]
    offsets = list(accumulate((row.n_tokens for row in actual), initial=0))
    assert [row.start for row in actual] == offsets[:-1]
    assert Folder(spark, tmp_path).read_json("code.json")["n_tokens"] == offsets[-1]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_round_trip_with_zero_or_one_distinct_token(spark, tmp_path, rows):
    write_token_files(make_documents(spark, rows), tmp_path, TOKENIZER, 2)
    expected = [(doc_id, doc_id - 1, 1, b"\2\0\0\0") for doc_id, _ in rows]
    assert to_multiset(read_token_files(spark, tmp_path)) == to_multiset(expected)


def test_detects_corrupt_frame(spark, tmp_path):
    write_token_files(
        make_documents(spark, [(1, random_text(1, 50))]),
        tmp_path / "good",
        TOKENIZER,
        2,
    )
    frames_df = spark.read.parquet(str(tmp_path / "good/frames"))
    # Drop the first byte to simulate corruption.
    frames_df.withColumn("bits", F.substring("bits", 2, 9999)).write.parquet(
        f"{tmp_path}/bad/frames"
    )
    (tmp_path / "bad/code.json").write_text((tmp_path / "good/code.json").read_text())
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, tmp_path / "bad").collect()


def test_query_matches_reference_token_ids(spark, given_dir, tmp_path):
    doc_ids, texts = zip(*sorted(read_sample_rows("documents", "doc_id", "text")))
    token_ids = reference_token_ids(texts, 2)
    checksums = [crc32(np.array(doc_tokens, "<u4")) for doc_tokens in token_ids]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert to_multiset(
        queries.huffman_token_files(spark, given_dir, str(tmp_path))
    ) == to_multiset(expected)
    compressed_bytes = (
        spark.read.parquet(f"{tmp_path}/frames").agg(F.sum(F.length("bits"))).first()[0]
    )
    assert 8 * compressed_bytes < 10 * sum(map(len, token_ids))
