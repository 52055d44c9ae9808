import numpy as np
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector

from larder.operators import clusters, kmeans
from larder.operators.models import Centroids
from larder.operators.points import cached_points
from larder.operators.silhouette import model_silhouettes, point_silhouettes
from larder.sources.inputs import create_local_df
from tests import brute_force
from tests.support import assert_same_rows, to_tuples


def make_labelled_df(spark, vectors, labels):
    rows = [(id_, *pair) for id_, pair in enumerate(zip(vectors, labels))]
    return create_local_df(
        spark, rows, "id bigint, features array<double>, prediction int"
    )


@pytest.mark.parametrize(
    "dimensions, clusters_per_pass", [(3, 100), (64, 100), (3, 2), (64, 2)]
)
def test_point_silhouettes_match_brute_force(spark, dimensions, clusters_per_pass):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(60, dimensions))
    labels = np.append(rng.choice([-4, 0, 0, 3, 9], 59), 77)
    actual = point_silhouettes(
        make_labelled_df(spark, vectors, labels), dimensions, clusters_per_pass
    )
    scores = brute_force.silhouettes(vectors, labels)
    assert_same_rows(
        to_tuples(actual), [(i, int(labels[i]), *scores[i]) for i in range(60)]
    )


def test_mean_silhouette_matches_mllib(spark):
    vectors_df = make_labelled_df(
        spark, np.random.default_rng(4).normal(size=(500, 3)), [0] * 500
    )
    centroids = np.array([[1.0, 0, 0], [0, 1, 0], [0, 0, -1], [99, 99, 99]])
    with cached_points(vectors_df, 3) as points:
        actual = model_silhouettes(
            points, kmeans.collect_cluster_stats(points, [centroids[2:], centroids])
        )
    predictions = Centroids.numbered(centroids).assign(vectors_df)
    predictions = predictions.withColumn("features", array_to_vector("features"))
    assert actual == [None, pytest.approx(ClusteringEvaluator().evaluate(predictions))]


def test_silhouette_is_null_for_single_cluster(spark):
    actual = point_silhouettes(make_labelled_df(spark, [[0.0], [1.0]], [4, 4]), 1)
    assert_same_rows(to_tuples(actual), [(0, 4, None, None), (1, 4, None, None)])


def test_identical_points_score_zero_and_ties_break_by_lowest_cluster_id(spark):
    actual = point_silhouettes(make_labelled_df(spark, [[0.1]] * 9, [0, 1, 2] * 3), 1)
    assert {row[1:] for row in to_tuples(actual)} == {
        (0, 1, 0.0),
        (1, 0, 0.0),
        (2, 0, 0.0),
    }


def test_renumbering_orders_by_mean_and_puts_empty_clusters_last(spark):
    points = make_labelled_df(
        spark, [[2.0, 0.0], [1.0, 5.0], [1.0, 4.0], [2.0, 0.0], None], [7, 1, 8, 3, 0]
    )
    actual = clusters.renumber(points, points.dropna())
    assert sorted(to_tuples(actual)) == [
        (0, 7, 3),
        (1, 1, 1),
        (2, 8, 0),
        (3, 3, 2),
        (4, 0, 4),
    ]


def test_adjusted_rand_index_matches_known_values(spark):
    cases = {
        "renumbered": ([0, 0, 1, 1], [5, 5, 2, 2], 1.0),
        "split": ([0, 0, 1, 1], [0, 0, 1, 2], 4 / 7),
        "crossed": ([0, 0, 1, 1], [0, 1, 0, 1], -0.5),
        "one cluster": ([0, 0, 0], [1, 1, 1], 1.0),
        "all alone": ([0, 1, 2], [2, 1, 0], 1.0),
        "one point": ([0], [0], None),
    }
    rows = [(name, *pair) for name, (a, b, _) in cases.items() for pair in zip(a, b)]
    labels = create_local_df(spark, rows, "name string, a int, b int")
    expected = [(name, len(a), ari) for name, (a, _, ari) in cases.items()]
    assert_same_rows(
        to_tuples(clusters.compute_adjusted_rand_index(labels, "a", "b", by="name")),
        expected,
    )
