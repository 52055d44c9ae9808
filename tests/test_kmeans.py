import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from larder.operators import models
from larder.operators import points as points_module
from larder.operators.kmeans import (
    fit_centroids,
    fit_models,
    initialise_centroids,
    refine_centroids,
)
from larder.operators.points import cached_points
from larder.plans import datasets, workflow
from larder.sources.inputs import read_input, create_local_df
from tests.brute_force import pairwise_squared_distances, best_kmeans_cost


def make_vectors_df(spark, vectors):
    return create_local_df(
        spark, enumerate(vectors), "id bigint, features array<double>"
    )


def make_blobs(num_points: int = 3000) -> np.ndarray:
    rng = np.random.default_rng(3)
    return rng.normal(size=(num_points, 3)) + rng.choice(
        rng.normal(0, 4, (7, 3)), num_points
    )


def test_cost_is_no_worse_than_mllib(spark):
    vectors_df = make_vectors_df(spark, make_blobs())
    cost = (
        pairwise_squared_distances(make_blobs(), fit_centroids(vectors_df, 3).positions)
        .min(axis=1)
        .sum()
    )
    mllib_model = KMeans(k=5, seed=1).fit(
        vectors_df.withColumn("features", array_to_vector("features"))
    )
    assert cost <= 1.01 * mllib_model.summary.trainingCost


def test_fit_is_independent_of_row_order_and_partitioning(spark):
    vectors_df = make_vectors_df(spark, np.random.default_rng(1).random((2000, 3)))
    single_partition_fit = fit_centroids(vectors_df.coalesce(1), 3)
    repartitioned_fit = fit_centroids(
        vectors_df.repartition(7).sortWithinPartitions("features"), 3
    )
    np.testing.assert_allclose(
        single_partition_fit.positions, repartitioned_fit.positions
    )
    assert not np.allclose(
        single_partition_fit.positions, fit_centroids(vectors_df, 3, seed=2).positions
    )


def test_finds_rare_outliers_of_different_magnitudes(spark):
    outliers = [[1e9, 0, 0]] * 60 + [[0, 1e6, 0], [0, 0, -1e4]]
    vectors = np.vstack([make_blobs(), [[0.5, 0.5, 0.5]] * 1500, outliers])
    cost = (
        pairwise_squared_distances(
            vectors, fit_centroids(make_vectors_df(spark, vectors), 3).positions
        )
        .min(axis=1)
        .sum()
    )
    assert cost <= 1.05 * best_kmeans_cost(vectors, 5, starts=10)


def test_avoids_local_optima_with_scattered_outliers(spark):
    rng = np.random.default_rng(5)
    vectors = np.vstack([rng.normal(0, 1e-3, (1000, 3)), rng.normal(0, 5, (12, 3))])
    cost = (
        pairwise_squared_distances(
            vectors, fit_centroids(make_vectors_df(spark, vectors), 3).positions
        )
        .min(axis=1)
        .sum()
    )
    assert cost <= 1.2 * best_kmeans_cost(vectors, 5, starts=200)


@pytest.mark.parametrize("distinct", [0, 1, 2, 5])
def test_up_to_k_distinct_vectors_each_become_a_centroid(spark, distinct):
    vectors = [[0.1 * i, 1e-7, -0.3] for i in range(distinct)]
    centroids = fit_centroids(make_vectors_df(spark, vectors[:1] * 500 + vectors), 3)
    np.testing.assert_allclose(centroids.positions, np.reshape(vectors, (-1, 3)))


def test_partial_sums_from_many_tasks_are_aggregated_via_shuffle(spark, monkeypatch):
    monkeypatch.setattr(points_module, "_MAX_DIRECT_SUMS", 2)
    with cached_points(
        make_vectors_df(spark, make_blobs()).repartition(6), 3
    ) as points:
        total = points.add_up(lambda block: block.sum(axis=1), (3,))
        centroids_via_shuffle = initialise_centroids(points, [5], restarts=2)
        monkeypatch.undo()
        np.testing.assert_allclose(
            centroids_via_shuffle, initialise_centroids(points, [5], restarts=2)
        )
    np.testing.assert_allclose(total, make_blobs().sum(axis=0))


def test_restarts_differ_and_stop_only_on_convergence_or_max_iterations(
    spark, given_dir
):
    with cached_points(datasets.read_feature_vectors(spark, given_dir), 3) as points:
        initial_centroids = initialise_centroids(points, [5], restarts=5)
        fits = refine_centroids(points, initial_centroids)
    assert (
        len(
            {
                np.sort(centroids, axis=None).round(9).tobytes()
                for centroids in initial_centroids
            }
        )
        == 5
    )
    with cached_points(
        make_vectors_df(spark, np.random.default_rng(1).random((20_000, 3))), 3
    ) as points:
        fits += refine_centroids(points, initialise_centroids(points, [5, 9]))
    assert all(fit.last_move <= 1e-4 or len(fit.iterations) == 20 for fit in fits)
    assert max(len(fit.iterations) for fit in fits) == 20


def test_multi_file_input_is_fitted_in_parallel_with_same_result(
    spark, given_dir, tmp_path
):
    features_df = read_input(spark, given_dir, "products_features")
    features_df.repartition(4).write.parquet(f"{tmp_path}/products_features.parquet")
    with cached_points(
        datasets.read_feature_vectors(spark, str(tmp_path)), 3
    ) as points:
        assert points.tasks == 4
    multi_file_df, single_file_df = (
        workflow.cluster_products(spark, str(path)) for path in (tmp_path, given_dir)
    )
    assert sorted(multi_file_df.collect()) == sorted(single_file_df.collect())


def test_centroid_limit_applies_only_to_requested_model(spark, given_dir, monkeypatch):
    monkeypatch.setattr(models, "MAX_SAVED_CENTROIDS", 5)
    assert datasets.load_saved_model(spark, given_dir, "current").numbers == (
        0,
        1,
        2,
        3,
        4,
    )


def test_sampling_favours_distant_points_and_skips_existing_centroids(spark):
    vectors = [[0.0]] * 1000 + [[1.0]] * 9000 + [[3.0]] * 1000
    with cached_points(make_vectors_df(spark, vectors), 1) as points:
        sampled = points.draw(200, [(np.array([[0.0]]), 5)])[0].ravel().tolist()
    assert sampled.count(0.0) == 0
    assert sampled.count(3.0) == pytest.approx(100, abs=25)


def test_fit_is_unchanged_after_cache_eviction(spark):
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    with cached_points(make_vectors_df(spark, make_blobs()), 3) as points:
        expected = fit_models(points, [5])
        for rdd in list(get_persistent_rdds().values()):
            rdd.unpersist(True)
        np.testing.assert_array_equal(fit_models(points, [5]), expected)


def test_cached_points_are_unpersisted_on_error(spark):
    initial_rdd_count = spark.sparkContext._jsc.getPersistentRDDs().size()
    with pytest.raises(KeyError), cached_points(
        make_vectors_df(spark, make_blobs(10)), 3
    ):
        raise KeyError
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= initial_rdd_count
