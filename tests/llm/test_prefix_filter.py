from collections import Counter

import numpy as np
import pytest

from larder.llm.corpus import row_key
from larder.llm.prefix_filter import MAX_DOCUMENT_FREQUENCY, rare_shingles
from larder.sources.inputs import create_local_df
from tests.llm.support import to_multiset


@pytest.mark.parametrize("partitions", [1, 5])
def test_probes_are_rarest_shingles_and_meet_minimum_prefix_length(spark, partitions):
    rng = np.random.default_rng(1)
    shingle_sets = [
        {*range(80), *rng.integers(100, 3000, doc_id % 50).tolist()}
        for doc_id in range(150)
    ]
    rows = [
        (doc_id, np.array(sorted(shingles), np.int64).tobytes())
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    df = create_local_df(spark, rows, "doc_id bigint, shingles binary").repartition(
        partitions
    )
    with rare_shingles(
        df.withColumn("key", row_key(df, content="shingles")), 0.8
    ) as rare_df:
        actual = rare_df.select("key.id", "shingle", "holders", "is_probe").collect()

    doc_freq = Counter(shingle for shingles in shingle_sets for shingle in shingles)
    postings = [
        (doc_id, shingle, doc_freq[shingle])
        for doc_id, shingles in enumerate(shingle_sets)
        for shingle in shingles
    ]
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        row for row in postings if row[2] <= MAX_DOCUMENT_FREQUENCY
    )
    for doc_id, shingles in enumerate(shingle_sets):
        probe_freqs = [
            row.holders for row in actual if row.id == doc_id and row.is_probe
        ]
        other_freqs = [
            row.holders for row in actual if row.id == doc_id and not row.is_probe
        ]
        if probe_freqs:
            assert len(probe_freqs) > len(shingles) / 5 and max(probe_freqs) <= min(
                other_freqs, default=MAX_DOCUMENT_FREQUENCY
            )
        else:
            assert len(other_freqs) < len(shingles) / 5 + 2
