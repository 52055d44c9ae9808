"""Worked examples for the time-series operators, and tests for salted views of a hot pod."""

import pytest

from larder.functions.clock import SECOND
from larder.operators import series
from larder.operators.views import Views
from larder.plans import dashboard, dashboard_sql
from larder.plans.datasets import read_job_samples
from larder.schemas import JOB_CPU, JOB_MEMORY
from larder.sources.inputs import read_input, create_local_df
from larder.sources.tables import ParquetTable
from tests.support import assert_same_rows, final_plan, to_tuples, run_sql

SLICE_END = series.SLICE_DURATION // SECOND


def readings(spark, *samples: tuple[float, float]):
    """Build a single series from (second, value) pairs, with its only label set to null."""
    rows = [(None, round(second * SECOND), value) for second, value in samples]
    return create_local_df(spark, rows, "label string, us long, value double")


def collect_in_seconds(df) -> list[tuple]:
    return sorted((us / SECOND, *rest) for _, us, *rest in to_tuples(df))


def test_counter_decrease_is_treated_as_reset(spark):
    df = readings(spark, (0, 1), (10, 3), (10, 4), (20, 2), (30, 5), (30, 5))
    expected = [(10, 3, False), (20, 2, True), (30, 3, False)]
    assert (
        collect_in_seconds(series.compute_increases(df, ["label"]).drop("duration"))
        == expected
    )


def test_linear_counter_has_constant_rate_across_slices_and_gaps(spark):
    seconds = [
        0,
        10,
        *(SLICE_END + offset for offset in (-40, -5, 0, 5)),
        9 * SLICE_END - 1,
        1e6,
    ]
    rates = series.rates_at_samples(
        readings(spark, *((t, 2 * t) for t in seconds)), ["label"]
    )
    assert collect_in_seconds(rates) == [(t, 2.0) for t in seconds[1:]]


def test_corrupt_value_does_not_affect_rates_beyond_lookback(spark):
    df = readings(spark, (0, 0), (10, 1e300), *((t, t / 4) for t in range(20, 80, 10)))
    assert collect_in_seconds(series.rates_at_samples(df, ["label"]))[4:] == [
        (50, 0.25),
        (60, 0.25),
        (70, 0.25),
    ]


def test_rate_spans_handle_thousands_of_samples_per_lookback(spark):
    df = spark.range(100_000).selectExpr(
        "'a' AS label", "id * 1000 AS us", "id / 500 AS value"
    )
    spans = series.rate_spans(df, ["label"])
    assert spans.selectExpr("min(value)", "max(value)").first() == pytest.approx((2, 2))


def test_lookback_window_excludes_start_and_includes_end(spark):
    start = SLICE_END - 30
    df = readings(spark, (start, 0), (start + 10, 10), (start + 20, 40))
    rates = series.resample_to_grid(
        series.rate_spans(df, ["label"]), ["label"], 10 * SECOND
    )
    assert collect_in_seconds(rates) == list(
        zip(range(start + 10, start + 50, 10), [1, 2, 2, 3])
    )
    values = series.resample_to_grid(
        series.gauge_spans(df, ["label"]), ["label"], 10 * SECOND
    )
    assert collect_in_seconds(values) == list(
        zip(range(start, start + 50, 10), [0, 10, 40, 40, 40])
    )


def test_gap_must_strictly_exceed_threshold(spark):
    df = readings(
        spark, *((t, 0) for t in (-31, 0, 30, 30, 60.000001, 61, 299, 301, 5000))
    )
    gaps_df = series.gaps(df, ["label"], longer_than=30 * SECOND)
    gaps = [(start, end / SECOND) for start, end in collect_in_seconds(gaps_df)]
    assert gaps == [(-31, 0), (30, 60.000001), (61, 299), (301, 5000)]


def test_view_forward_fills_last_sample_from_before_its_range_and_slice(spark):
    pod_exprs = ("'etl' AS namespace", "'busy' AS pod")
    samples = spark.range(1).selectExpr(
        *pod_exprs, "'c' AS container_id", "-1L AS us", "7D AS value"
    )
    requests = spark.range(1).selectExpr(
        "id AS request_id",
        *pod_exprs,
        "timestamp_seconds(0) AS range_start",
        "TIMESTAMP '9999-01-01' AS range_end",
        "0 AS step_seconds",
    )
    actual = Views(requests).values_on_grid(samples, series.gauge_spans)
    assert collect_in_seconds(actual.select("request_id", "us", "value")) == [
        (0, 7),
        (10, 7),
        (20, 7),
    ]


@pytest.mark.parametrize(
    "selector, answer",
    [
        (JOB_MEMORY, Views.peak_in_range),
        (JOB_MEMORY, lambda views, df: views.values_on_grid(df, series.gauge_spans)),
        (JOB_CPU, lambda views, df: views.peak_on_grid(df, series.rate_spans)),
    ],
    ids=["peak in range", "values on grid", "peak on grid"],
)
def test_salted_views_match_unsalted_results(spark, odd_dir, selector, answer):
    requests = read_input(spark, odd_dir, "panel_requests")
    samples = read_job_samples(spark, odd_dir, selector)
    salted_df = answer(Views(requests, views_per_salt=1), samples)
    assert "salt" in final_plan(salted_df)
    assert_same_rows(to_tuples(salted_df), to_tuples(answer(Views(requests), samples)))


def test_refresh_publishes_filter_options_and_profiles(spark, given_dir, tmp_path):
    dashboard.pod_monitor_refresh(spark, given_dir, str(tmp_path))

    def read_published(table_name: str) -> list[tuple]:
        return to_tuples(ParquetTable(spark, f"{tmp_path}/{table_name}").read())

    def query_expected(sql: str) -> list[tuple]:
        return to_tuples(run_sql(given_dir, sql))

    pods = query_expected(dashboard_sql.POD_PEAKS)
    assert_same_rows(read_published("pods"), pods)
    assert_same_rows(read_published("namespaces"), {pod[:1] for pod in pods})
    assert_same_rows(
        read_published("memory_profile"), query_expected(dashboard_sql.MEMORY_LINES)
    )
    assert_same_rows(
        read_published("cpu_profile"), query_expected(dashboard_sql.CPU_LINES)
    )
