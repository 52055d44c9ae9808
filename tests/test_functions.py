import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.functions import clock, distance, text
from larder.functions.validity import invalid_vector_reason
from larder.sources.inputs import create_local_df
from tests.brute_force import pairwise_squared_distances


def evaluate(spark, expr, values, data_type: str) -> list:
    """Evaluate `expr` for each of `values`, supplied as column `x`."""
    df = create_local_df(spark, zip(values), f"x {data_type}")
    return [row[0] for row in df.select(expr).collect()]


def test_time_grids_align_to_origin_including_before_epoch(spark):
    x, origin = F.col("x"), F.lit(3)
    rounded = F.array(
        clock.floor_to(x, 10), clock.ceil_to(x, 10), clock.ceil_to(x, 10, origin)
    )
    expected = [[-20, -10, -7], [0, 0, 3], [10, 20, 13]]
    assert evaluate(spark, rounded, [-11, 0, 13], "long") == expected
    points = clock.grid_points(x, F.lit(23), 10, origin)
    assert evaluate(spark, points, [-7, 23, 24], "long") == [
        [-7, 3, 13, 23],
        [23],
        None,
    ]


def test_day_boundary_is_midnight_utc(spark):
    max_epoch_day = (date.max - date(1970, 1, 1)).days
    timestamps = [-1, 0, max_epoch_day * clock.DAY - 1]
    expected = [date(1969, 12, 31), date(1970, 1, 1), date(9999, 12, 30)]
    assert evaluate(spark, clock.utc_day(F.col("x")), timestamps, "long") == expected


def test_infers_narrowest_type_for_strings(spark):
    cases = {
        "int": ["0", "+7", "-2147483648", "007"],
        "bigint": ["2147483648", "-9223372036854775808"],
        "double": ["9223372036854775808", "1.", ".5", "1e-3", "NaN"],
        "string": ["2d", "0x10", " 1", "1\n", "nan", "1e", "-", "١"],
    }
    for data_type, values in cases.items():
        ranks = evaluate(spark, text.narrowest_type(F.col("x")), values, "string")
        assert {text.TYPE_INFERENCE_ORDER[rank] for rank in ranks} == {data_type}


def test_list_entries_are_trimmed_lowercased_and_deduplicated(spark):
    values = [None, " , ", " Tea ,TEA,, green  tea,\ttea"]
    actual = evaluate(spark, text.parse_comma_separated(F.col("x")), values, "string")
    assert actual == [[], [], ["tea", "green  tea", "\ttea"]]


def test_invalid_vector_reason_reports_first_failed_check(spark):
    vectors = [
        [0, 1],
        None,
        [],
        [None],
        [math.nan, None],
        [1, math.nan],
        [-math.inf, 1],
    ]
    expected = [
        None,
        "null_array",
        *["wrong_length"] * 2,
        "null_element",
        *["not_finite"] * 2,
    ]
    assert (
        evaluate(spark, invalid_vector_reason("x", 2), vectors, "array<double>")
        == expected
    )


@pytest.mark.parametrize("count", [4, 40], ids=["generated code", "arrow batches"])
def test_nearest_centre_breaks_ties_by_lowest_id_and_propagates_nulls(spark, count):
    rng = np.random.default_rng(0)
    centroids = np.repeat(rng.normal(size=(count // 2, 3)), 2, axis=0)
    vectors = rng.normal(size=(50, 3))
    cluster_ids = range(10, 10 + count)
    nearest = distance.nearest_centre("x", cluster_ids, centroids)
    fields = F.array(nearest["number"], nearest["distance"])
    null_result, *actual = evaluate(spark, fields, [None, *vectors], "array<double>")
    expected = pairwise_squared_distances(vectors, centroids)
    assert null_result == [None, None]
    assert [cluster_id for cluster_id, _ in actual] == (
        expected.argmin(axis=1) + 10
    ).tolist()
    assert [min_distance for _, min_distance in actual] == pytest.approx(
        expected.min(axis=1)
    )
