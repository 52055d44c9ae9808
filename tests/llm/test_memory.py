"""Tests for the operators' off-heap memory usage during and after task execution."""

import mmap
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F

from larder.llm.interim import materialise
from larder.llm.kernels.factorization import FactorizationMachine, extract_term_sets
from larder.llm.queries import TOKENIZER
from larder.llm.tokenization import BatchTokenizer, resolve_tokenizer_path
from larder.llm.toxicity import ToxicityModel, _collect_training_sample


def test_materialise_limits_arrow_batch_size_and_preserves_session_config(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    texts_df = spark.range(2000, numPartitions=1).select(F.repeat(F.lit("word "), 2000))
    batch_sizes = [
        row.bytes
        for row in materialise(
            texts_df.mapInArrow(get_batch_sizes, "bytes bigint")
        ).collect()
    ]
    assert sum(batch_sizes) >= 20_000_000 and max(batch_sizes) < 4 << 20
    assert spark.conf.get(config_key) == original_value


def test_tokenizer_releases_memory_after_clearing_word_cache(monkeypatch):
    bytes_at_release = []

    class FakeMemoryPool:
        def release_unused(self):
            bytes_at_release.append(pa.total_allocated_bytes())

    monkeypatch.setattr(pa, "default_memory_pool", FakeMemoryPool)
    batch = pa.record_batch(
        {"doc_id": range(50_000), "text": [f"w{i}" for i in range(50_000)]}
    )
    tokenizer = BatchTokenizer(resolve_tokenizer_path(TOKENIZER), 0)
    (bytes_while_tokenizing,) = (pa.total_allocated_bytes() for _ in tokenizer([batch]))
    assert bytes_at_release and bytes_at_release[-1] < bytes_while_tokenizing


def test_scoring_udf_closure_excludes_model(spark, monkeypatch):
    pickle_sizes = []
    original_dumps = cloudpickle.dumps

    def spy_dumps(*args):
        pickle_sizes.append(len(pickled := original_dumps(*args)))
        return pickled

    monkeypatch.setattr(cloudpickle, "dumps", spy_dumps)
    fm = FactorizationMachine(
        0.0, np.zeros(50_000, np.float32), np.zeros((50_000, 8), np.float32)
    )
    score = ToxicityModel(np.arange(50_000), fm).score(F.lit("any text"))
    assert spark.range(1).select(score).first()[0] == 0.5
    assert max(pickle_sizes) < 100_000


def test_materialise_returns_freed_native_memory_to_os(spark):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    block_size = 96 << 10
    jvm_pid = spark._jvm.java.lang.ProcessHandle.current().pid()

    def is_resident(address: int) -> bool:
        with open(f"/proc/{jvm_pid}/pagemap", "rb", buffering=0) as pagemap:
            pagemap.seek(address // mmap.PAGESIZE * 8)
            return int.from_bytes(pagemap.read(8), sys.byteorder) >> 63 == 1

    # Warm up: a session's first write loads classes, which would reuse the freed blocks.
    materialise(spark.range(10))
    # Interleave live and freed blocks so the allocator cannot trim its heap automatically.
    blocks = sorted(platform.allocateMemory(block_size) for _ in range(600))
    for block in blocks[::2]:
        platform.setMemory(block, 1, block_size)
        platform.freeMemory(block)
    result_df = materialise(spark.range(10))
    num_resident = sum(is_resident(block + block_size // 2) for block in blocks[::2])
    for block in blocks[1::2]:
        platform.freeMemory(block)
    assert num_resident < 150 and result_df.count() == 10


def test_toxicity_sample_is_sorted_without_arrow_copies(spark):
    words = [f"w{i}" for i in range(500)]
    text_col = F.array_join(
        F.slice(F.lit(words), 1, F.col("id").cast("int")), " "
    ).alias("text")
    sample_df = spark.range(500).select(text_col, (-F.col("id")).alias("draw"))
    examples_df = sample_df.selectExpr(
        "*", "int(pmod(draw, 2)) AS label", "true AS sampled"
    )
    texts = pa.array([" ".join(words[:size]) for size in reversed(range(500))])
    vocabulary = np.unique(extract_term_sets(texts)[0])

    bytes_before = pa.default_memory_pool().total_bytes_allocated()
    terms, offsets, labels = _collect_training_sample(examples_df, vocabulary)
    assert (
        pa.default_memory_pool().total_bytes_allocated() - bytes_before
        < terms.nbytes / 2
    )
    assert all(
        map(np.array_equal, (terms, offsets), extract_term_sets(texts, vocabulary))
    )
    assert labels.tolist() == [1, 0] * 250
