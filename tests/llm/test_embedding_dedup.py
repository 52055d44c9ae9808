import numpy as np
import pytest

from larder.llm.embedding_dedup import link_similar_embeddings
from larder.llm.kernels.quantised import find_candidate_pairs, quantise
from larder.sources.inputs import create_local_df
from tests.llm.support import (
    to_multiset,
    brute_force_components,
    with_conflicting_columns,
)


def make_embeddings(spark, rows):
    df = create_local_df(spark, rows, "vec_id bigint, embedding array<double>")
    return with_conflicting_columns(df.repartition(3), "block", "n_links")


def brute_force_duplicates(rows) -> list[tuple]:
    def normalise(vector):
        values = np.array(vector or [0], float)
        if not (np.isfinite(values).all() and values.any()):
            return np.zeros(0)
        values /= np.abs(values).max()
        return values / np.linalg.norm(values)

    unit_vectors = [normalise(vector) for _, vector in rows]
    return brute_force_components(
        [vec_id for vec_id, _ in rows],
        lambda a, b: len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= 0.95,
    )


@pytest.mark.parametrize("dimensions", [2, 64, 1500])
def test_bounds_prune_dissimilar_pairs_without_false_negatives(dimensions):
    rng = np.random.default_rng(dimensions)
    centres = rng.standard_t(2, (10, dimensions))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    vectors = rng.normal(np.repeat(centres, 120, axis=0), 0.23 / np.sqrt(dimensions))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarity = np.triu(unit_vectors @ unit_vectors.T, 1)
    codes = quantise(vectors)
    pair_counts = np.zeros((1200, 1200))
    for left_indices, right_indices in find_candidate_pairs(codes, codes, 0.95):
        pair_counts[left_indices, right_indices] += 1
    assert (similarity >= 0.95).any() and (pair_counts[similarity >= 0.95] == 1).all()
    assert not pair_counts[similarity < 0.7].any()


def test_links_match_brute_force_on_edge_case_rows(spark, is_huge):
    rng = np.random.default_rng(1)
    near_threshold = np.ones(16) + rng.normal(0, 0.3, (150, 16))
    edge_cases = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [np.nan, 1.0],
    ]
    edge_cases += [
        [np.inf, 1.0],
        [np.inf, 1.0],
        [1e300, 1e300, 0.0],
        [1e-300, 1e-300, -0.0],
        [-1.0, -1, 0],
    ]
    arc = [[np.cos(angle), np.sin(angle)] for angle in np.arange(0, 3, 0.3)]
    rows = list(
        enumerate(
            [*edge_cases, *arc, *near_threshold.tolist(), *[[3.0, 4.0, 5.0, 6.0]] * 60]
        )
    )
    rows += [(None, [6.0, 8.0, 10.0, 12.0]), (None, [5.0]), (7, [-2.0]), (7, [-2.0])]
    result_df = link_similar_embeddings(
        make_embeddings(spark, rows), 0.95, block_size=40 if is_huge else 1000
    )
    assert to_multiset(result_df.drop("kept")) == to_multiset(
        brute_force_duplicates(rows)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_valid_vectors(spark, rows):
    assert link_similar_embeddings(make_embeddings(spark, rows)).collect() == [
        (1, 0, 1, True)
    ] * len(rows)
