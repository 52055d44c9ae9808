import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm import queries
from larder.llm.kernels.suffixes import build_suffix_array
from larder.llm.substring_dedup import remove_repeated_substrings
from tests.llm.support import to_multiset, make_documents, read_sample_rows, random_text


def brute_force_substring_dedup(rows, width: int) -> list[tuple]:
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        encoded[i : i + width]
        for encoded in encoded_texts
        for i in range(len(encoded) - width + 1)
    )
    results = []
    for (doc_id, _), encoded in zip(rows, encoded_texts):
        duplicate_mask = bytearray(len(encoded))
        for i in range(len(encoded) - width + 1):
            if window_counts[encoded[i : i + width]] > 1:
                duplicate_mask[i : i + width] = b"x" * width
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(encoded, duplicate_mask)
            if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(encoded),
                len(encoded) - len(deduplicated),
                spans,
                deduplicated,
            )
        )
    return results


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=30), st.integers(1, 5))
def test_suffix_array_matches_naive_sort(pattern, repeats):
    symbols = pattern * repeats
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols)).tolist() == expected


def test_matches_brute_force_on_edge_case_rows(spark, is_huge):
    max_anchor_bytes = 700 if is_huge else 1 << 19
    passage = random_text(1, 90)
    boundary_text = random_text(2, 60).replace("é", "e")
    fragment = random_text(3, 24)
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (5, "a" * 200),
        (6, "b" * 201),
    ]
    rows += [
        (7, "é\0" * 5000),
        (8, f"{random_text(8, 50)}|{random_text(9, 9)}|{random_text(8, 50)}"),
    ]
    rows += [
        (9, f"<{boundary_text[:200]}>"),
        (10, f"[{boundary_text[:200]}]"),
        (11, f"({boundary_text[1:200]})"),
    ]
    rows += [(12, fragment), (13, fragment.upper()), (14, fragment + fragment.upper())]
    rows += [
        (15, random_text(15, 80)),
        (15, random_text(15, 80)),
        (15, random_text(16, 80)),
        (None, passage),
    ]
    rows += [(None, random_text(17, 80)), (18, random_text(18, 60_000) + passage)]
    rows += [
        (doc_id, random_text(doc_id, 20) + passage + random_text(-doc_id * 1000, 20))
        for doc_id in range(20, 50)
    ]
    result_df = remove_repeated_substrings(
        make_documents(spark, rows, "body", "kept"), 200, max_anchor_bytes
    )
    assert to_multiset(result_df) == to_multiset(brute_force_substring_dedup(rows, 200))


@pytest.mark.parametrize("width", [1, 14])
def test_matches_brute_force_on_binary_alphabet(spark, width):
    rng = random.Random(width)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(120))))
        for doc_id in range(40)
    ]
    result_df = remove_repeated_substrings(
        make_documents(spark, rows), width, max_anchor_bytes=2000
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_substring_dedup(rows, width)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, given_dir):
    reference_rows = brute_force_substring_dedup(
        read_sample_rows("documents", "doc_id", "text"), 200
    )
    expected = [
        (*fields, len(spans), sha256(deduplicated).hexdigest())
        for *fields, spans, deduplicated in reference_rows
    ]
    assert to_multiset(queries.repeated_substrings(spark, given_dir)) == to_multiset(
        expected
    )
