"""Tests that sketch-based jobs match the exact values within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from larder.plans import (
    capacity,
    capacity_sql,
    reports,
    reports_sql,
    upkeep,
    upkeep_sql,
)
from tests.support import sample_data_dir, to_tuples, run_sql


@pytest.fixture
def given_dir():
    """Use a dataset large enough to trigger sketch compression."""
    return sample_data_dir("sf0.1")


def assert_quantiles(
    quantiles: dict[float, float], sorted_values: list[float], rank_error: float
) -> None:
    for probability, value in quantiles.items():
        lower_rank = bisect_left(sorted_values, value)
        upper_rank = bisect_right(sorted_values, value)
        assert lower_rank < upper_rank, f"{value} is none of the values"
        assert lower_rank <= (probability + rank_error) * len(sorted_values) + 1
        assert upper_rank >= (probability - rank_error) * len(sorted_values) - 1


def test_nutrient_quantiles(spark, data_dir):
    exact = sorted(to_tuples(run_sql(data_dir, reports_sql.FEATURE_VALUES_PER_CLUSTER)))
    estimates = sorted(reports.cluster_nutrient_quantiles(spark, data_dir).collect())
    for row, (prediction, feature, values) in zip(estimates, exact, strict=True):
        assert row[:3] == (prediction, feature, len(values))
        assert_quantiles({0.1: row.p10, 0.5: row.p50, 0.9: row.p90}, values, 0.01)


def test_step_memory_quantiles(spark, data_dir):
    exact = sorted(to_tuples(run_sql(data_dir, capacity_sql.MEMORY_VALUES_PER_STEP)))
    estimates = sorted(capacity.step_memory_quantiles(spark, data_dir).collect())
    for row, (step, values) in zip(estimates, exact, strict=True):
        assert row[:3] == (step, len(values), values[-1])
        assert_quantiles({0.5: row.p50, 0.95: row.p95, 0.99: row.p99}, values, 0.002)


def test_active_series(spark, data_dir):
    exact = sorted(to_tuples(run_sql(data_dir, upkeep_sql.EXACT_ACTIVE_SERIES)))
    estimates = sorted(to_tuples(upkeep.active_series_estimate(spark, data_dir)))
    for row, expected in zip(estimates, exact, strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
