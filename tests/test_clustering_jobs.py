"""Tests for the clustering jobs, using brute-force k-means and clustering quality invariants."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from larder.operators.edits import rescore
from larder.operators.models import ClusterModel, load_centroids
from larder.plans import capacity, capacity_sql, clustering, datasets, workflow
from larder.plans.features_sql import SCALED_EDITS
from larder.plans.workflow_sql import STANDARDISED_FEATURES
from larder.schemas import FEATURES
from larder.sources.inputs import read_input
from larder.sources.tables import ParquetTable, BucketedTable
from tests import brute_force
from tests.brute_force import (
    assert_good_clustering,
    pairwise_squared_distances,
    best_kmeans_cost,
    to_matrix,
    read_valid_vectors,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    sample_data_dir,
    to_tuples,
    run_sql,
)


def group_by_first_column(df) -> dict:
    groups = defaultdict(list)
    for row in sorted(df.collect()):
        groups[row[0]].append(row)
    return groups


def assert_counts_and_cost(points: np.ndarray, model_rows: list) -> np.ndarray:
    """Check a model's cluster sizes and cost against its centroids; return each point's label."""
    distances = pairwise_squared_distances(
        points, to_matrix(row.centroid for row in model_rows)
    )
    labels = distances.argmin(axis=1)
    assert [row.prediction for row in model_rows] == list(range(len(model_rows)))
    assert [row.centroid for row in model_rows] == sorted(
        row.centroid for row in model_rows
    )
    assert [row.point_count for row in model_rows] == np.bincount(
        labels, minlength=len(model_rows)
    ).tolist()
    assert [row.cost for row in model_rows] == pytest.approx(
        [distances.min(axis=1).sum()] * len(model_rows)
    )
    return labels


def test_model_step_clusters_every_valid_vector(spark, data_dir):
    vectors = read_valid_vectors(data_dir)
    predictions = to_tuples(workflow.cluster_products(spark, data_dir))
    assert sorted(id_ for id_, _ in predictions) == sorted(vectors)
    assert_good_clustering(
        to_matrix(vectors.values()), [dict(predictions)[id_] for id_ in vectors]
    )


def test_wide_vector_clustering_achieves_most_of_reference_cost_reduction(
    spark, given_dir
):
    vectors = read_valid_vectors(given_dir, "embeddings", 64)
    predictions = dict(to_tuples(clustering.cluster_wide_vectors(spark, given_dir)))
    points = to_matrix(vectors.values(), 64)
    labels = np.array([predictions[id_] for id_ in vectors])
    assert_good_clustering(points, labels)
    baseline_cost = points.var(axis=0).sum() * len(points)
    cost = sum(
        points[labels == k].var(axis=0).sum() * (labels == k).sum() for k in range(5)
    )
    assert baseline_cost - cost >= 0.75 * (baseline_cost - best_kmeans_cost(points, 5))


def test_invalid_wide_vectors_are_excluded(spark, odd_dir, empty_dir):
    for data_dir in (odd_dir, empty_dir):
        predictions = to_tuples(clustering.cluster_wide_vectors(spark, data_dir))
        assert sorted(id_ for id_, _ in predictions) == sorted(
            read_valid_vectors(data_dir, "embeddings", 64)
        )


def test_refit_matches_lloyds_algorithm_and_saves_centroids(spark, data_dir, tmp_path):
    points = to_matrix(read_valid_vectors(data_dir).values())
    initial_centroids = datasets.load_saved_models(spark, data_dir)["current"].positions
    centroids, trace = brute_force.run_lloyd(points, initial_centroids)
    distances = pairwise_squared_distances(points, centroids)
    cluster_masks = [
        distances.argmin(axis=1) == cluster_id for cluster_id in range(len(centroids))
    ]
    expected = [
        (
            cluster_id,
            centroids[cluster_id].tolist(),
            len(trace),
            int(mask.sum()),
            distances[mask, cluster_id].sum(),
        )
        for cluster_id, mask in enumerate(cluster_masks)
    ]
    result_df = clustering.refit_from_saved_centroids(spark, data_dir, str(tmp_path))
    assert_same_rows(to_tuples(result_df), expected)
    saved_models = load_centroids(
        ParquetTable(spark, f"{tmp_path}/centroids_refitted").read()
    )
    np.testing.assert_allclose(saved_models["refitted"].positions, centroids)


def test_convergence_trace_matches_lloyds_algorithm_for_every_model(spark, data_dir):
    points = to_matrix(read_valid_vectors(data_dir).values())
    expected = [
        (name, iteration, *metrics)
        for name, model in datasets.load_saved_models(spark, data_dir).items()
        for iteration, metrics in enumerate(
            brute_force.run_lloyd(points, model.positions)[1], 1
        )
        if len(points)
    ]
    assert_same_rows(to_tuples(clustering.convergence_trace(spark, data_dir)), expected)


def test_selects_k_with_highest_silhouette_score(spark, data_dir):
    points = to_matrix(read_valid_vectors(data_dir).values())
    models = group_by_first_column(clustering.choose_cluster_count(spark, data_dir))
    assert list(models) == (list(range(2, 11)) if len(points) else [])
    scores = {}
    for k, model_rows in models.items():
        labels = assert_counts_and_cost(points, model_rows)
        scores[k] = np.mean(
            [score for _, score in brute_force.silhouettes(points, labels)]
        )
        assert len(model_rows) == k
        assert model_rows[0].silhouette == pytest.approx(scores[k])
        assert model_rows[0].cost <= 1.3 * best_kmeans_cost(points, k, starts=10)
    chosen_ks = [
        row.k for model_rows in models.values() for row in model_rows if row.chosen
    ]
    best_k = max(scores, key=scores.get, default=0)
    assert chosen_ks == [best_k] * best_k


def test_lowest_cost_restart_is_flagged_and_saved(spark, data_dir, tmp_path):
    points = to_matrix(read_valid_vectors(data_dir).values())
    models = group_by_first_column(
        clustering.best_of_restarts(spark, data_dir, str(tmp_path))
    )
    assert list(models) == ([1, 2, 3, 4, 5] if len(points) else [])
    for model_rows in models.values():
        assert_counts_and_cost(points, model_rows)
    best_rows = min(
        models.values(), key=lambda model_rows: model_rows[0].cost, default=[]
    )
    assert [
        row for model_rows in models.values() for row in model_rows if row.best
    ] == best_rows
    assert all(row.cost <= 1.1 * best_kmeans_cost(points, 5) for row in best_rows[:1])
    saved_rows = sorted(
        ParquetTable(spark, f"{tmp_path}/centroids_best").read().collect()
    )
    assert [row.centroid for row in saved_rows] == [row.centroid for row in best_rows]


@pytest.mark.parametrize("at_least, chance", [(2000, None), (10, 0.1)])
def test_fit_on_sample_uses_expected_sample_size_and_clusters_all_vectors(
    spark, at_least, chance
):
    data_dir = sample_data_dir("sf0.01")
    vectors = read_valid_vectors(data_dir)
    rows = clustering.fit_on_sample_assign_all(
        spark, data_dir, at_least=at_least
    ).collect()
    assert sorted(row.id for row in rows) == sorted(vectors)
    expected_size = chance * len(vectors) if chance else at_least
    assert sum(row.in_sample for row in rows) == pytest.approx(expected_size, rel=0.15)
    points = to_matrix(vectors[row.id] for row in rows)
    labels = [row.prediction for row in rows]
    assert_good_clustering(points, labels, settled_share=0.9, excess=2)


def test_small_table_is_sampled_in_full(spark, odd_dir, empty_dir):
    rows = clustering.fit_on_sample_assign_all(spark, odd_dir).collect()
    assert [row.in_sample for row in rows] == [True] * len(read_valid_vectors(odd_dir))
    assert clustering.fit_on_sample_assign_all(spark, empty_dir).count() == 0


def test_reloaded_model_scores_edits(spark, data_dir, tmp_path):
    model_rows = sorted(
        clustering.train_save_and_score(spark, data_dir, str(tmp_path)).collect()
    )
    training_points = to_matrix(
        run_sql(data_dir, STANDARDISED_FEATURES)["features"].to_pylist()
    )
    assert len(model_rows) == (5 if len(training_points) else 0)
    if not model_rows:
        return
    centroids = to_matrix(row.centroid for row in model_rows)
    distances = pairwise_squared_distances(training_points, centroids)
    assert distances.min(axis=1).sum() <= 1.3 * best_kmeans_cost(training_points, 5)
    assert [row.training_count for row in model_rows] == np.bincount(
        distances.argmin(axis=1)
    ).tolist()

    edits = run_sql(data_dir, SCALED_EDITS).to_pydict()
    edit_labels = (
        pairwise_squared_distances(to_matrix(edits["features"]), centroids)
        .argmin(axis=1)
        .tolist()
    )
    assert [row.edit_count for row in model_rows] == [
        Counter(edit_labels)[k] for k in range(5)
    ]
    predictions_df = ParquetTable(spark, f"{tmp_path}/edit_predictions").read()
    assert_same_rows(to_tuples(predictions_df), zip(edits["edit_id"], edit_labels))

    saved_model = ClusterModel.from_frame(
        ParquetTable(spark, f"{tmp_path}/cluster_model").read()
    )
    raw_points = to_matrix(
        datasets.read_training_rows(spark, data_dir).select(*FEATURES).collect()
    )
    assert saved_model.scaler.features == FEATURES
    unscaled_centroids = centroids * raw_points.std(axis=0, ddof=1) + raw_points.mean(
        axis=0
    )
    np.testing.assert_allclose(
        [row.raw_centroid for row in model_rows], unscaled_centroids, atol=1e-9
    )


def test_rescoring_updates_table_and_is_idempotent(spark, odd_dir, tmp_path):
    changes = clustering.rescore_changed_products(
        spark, odd_dir, str(tmp_path)
    ).collect()
    model = datasets.load_current_model(spark, odd_dir)
    products_df = read_input(spark, odd_dir, "products_raw")
    expected = dict(to_tuples(model.score(products_df).select("id", "prediction")))
    expected.update((change.id, change.new_prediction) for change in changes)
    expected = [pair for pair in expected.items() if pair[1] is not None]
    assert any(change.old_prediction is None for change in changes)
    assert any(change.new_prediction is None for change in changes)

    clustered_table = BucketedTable(spark, f"{tmp_path}/products_clustered")
    assert_same_rows(to_tuples(clustered_table.read()), expected)
    rescore(
        clustered_table, products_df, read_input(spark, odd_dir, "product_edits"), model
    )
    assert_same_rows(to_tuples(clustered_table.read()), expected)


def test_containers_are_clustered_by_standardised_usage(spark, data_dir):
    result_df = capacity.cluster_containers_by_usage(spark, data_dir)
    assert_matches_sql(
        result_df.drop("prediction"), data_dir, capacity_sql.USAGE_PER_CONTAINER
    )
    if rows := result_df.collect():
        usage = to_matrix(
            (row.peak_bytes, row.mean_bytes, np.log1p(row.life_seconds)) for row in rows
        )
        points = (usage - usage.mean(axis=0)) / usage.std(axis=0, ddof=1)
        assert_good_clustering(points, [row.prediction for row in rows])
