"""Job tests on small synthetic inputs with hand-computed results for ties, nulls and boundaries."""

import math
from datetime import date, timedelta

import pytest

from larder.plans import capacity, dashboard, evaluation, features, reports
from larder.schemas import JOB_CPU, JOB_MEMORY, NUTRIENTS, TEXT_COLUMNS
from larder.sources.tables import ParquetTable
from tests.odd_tables import MIDNIGHT
from tests.support import assert_same_rows, to_tuples, write_tables

EVE, DAY = date(2025, 5, 5), date(2025, 5, 6)
MIB = 1 << 20


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: to_tuples(job(spark, write_tables(tmp_path, **tables)))


def timestamp_at(offset_seconds: float):
    return MIDNIGHT + timedelta(seconds=offset_seconds)


def make_samples(selector, *samples, **labels) -> list[dict]:
    series_labels = {
        **selector,
        "namespace": "n",
        "pod": "p",
        "container_id": "c",
        **labels,
    }
    return [
        {
            **series_labels,
            "ts": timestamp_at(t),
            "received_at": timestamp_at(t),
            "value": value,
        }
        for t, value in samples
    ]


def make_views(*ranges, **overrides) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "namespace": "n",
            "pod": "p",
            "step_seconds": step,
            **overrides,
        }
        | {"range_start": timestamp_at(start), "range_end": timestamp_at(end)}
        for request_id, start, end, step in ranges
    ]


def make_attempt(
    attempt_id: int, step: str, start: float = 0, end: float | None = None, **overrides
) -> dict:
    timestamps = {
        "started_at": timestamp_at(start),
        "finished_at": end and timestamp_at(end),
    }
    return {
        "attempt_id": attempt_id,
        "run_id": 1,
        "step": step,
        "attempt": 1,
        **timestamps,
        **overrides,
    }


def make_product(**overrides) -> dict:
    defaults = dict.fromkeys(TEXT_COLUMNS, "x") | dict.fromkeys(NUTRIENTS, 1.0)
    return {**defaults, "last_modified_t": 1, **overrides}


def make_clustered_tables(column: str, *members) -> dict[str, list[dict]]:
    """Build product tables where `members[i]` gives product i's cluster ID and `column` value."""
    rows = [
        {"id": id_, "prediction": cluster_id, column: value}
        for id_, (cluster_id, value) in enumerate(members)
    ]
    predictions = [row for row in rows if row["prediction"] is not None]
    return {
        "products_raw": rows,
        "products_features": rows,
        "products_predictions": predictions,
    }


def test_run_without_end_time_has_null_duration(run):
    attempts = [
        make_attempt(1, "load", 0, 10, exit_code=1),
        make_attempt(2, "load", 20, 45, exit_code=0, attempt=2),
        make_attempt(3, "ingest", 0, 10, exit_code=0, run_id=2),
        make_attempt(4, "extract", 20, run_id=2),
        make_attempt(5, "ingest", 5, run_id=3),
        make_attempt(6, "model", 5, 8, exit_code=137, run_id=3),
    ]
    assert sorted(run(capacity.workflow_run_outcomes, step_attempts=attempts)) == [
        (1, timestamp_at(0), 45, 1, "load", "succeeded"),
        (2, timestamp_at(0), None, 0, "extract", "unfinished"),
        (3, timestamp_at(5), 3, 0, "model", "failed"),
    ]


def test_step_resource_usage_and_recommended_limits(run):
    tables = {
        "step_attempts": [
            make_attempt(
                1, "model", container_id="c", memory_limit=1024 * MIB, cpu_limit=2.0
            ),
            make_attempt(2, "model", container_id="d", memory_limit=0, exit_code=137),
            make_attempt(3, "load"),
        ],
        "metric_samples": make_samples(
            JOB_MEMORY, (0, 100), (10, 512 * MIB), (20, math.inf)
        )
        + make_samples(JOB_CPU, (0, 5), (10, 7), (10, 11), (20, 4))
        + make_samples(JOB_MEMORY, (0, 2 * MIB), container_id="d", container=None)
        + make_samples(JOB_CPU, (0, 9), container_id="d"),
    }
    assert sorted(run(capacity.step_resource_usage, **tables)) == [
        (1, 1, "model", 512 * MIB, 10, 0.5, 0.5, 0.25),
        (2, 1, "model", 2 * MIB, None, None, None, None),
        (3, 1, "load", None, None, None, None, None),
    ]
    assert sorted(run(capacity.recommend_step_limits, **tables)) == [
        ("load", 0, 0, None, None, None, None),
        ("model", 2, 1, 1024 * MIB, 512 * MIB, 768 * MIB, 0.5),
    ]


def test_peak_memory_excludes_range_start_and_does_not_sum_containers(run):
    samples = make_samples(JOB_MEMORY, (0, 9), (10, 2), (20, 5), (30, math.nan))
    samples += make_samples(JOB_MEMORY, (20, 4), container_id="d")
    samples += make_samples(JOB_MEMORY, (5, 7), pod=None)
    requests = make_views(
        (1, 0, 20, 10), (2, 0, 19.999, 10), (3, -1, 4e7, 10), (4, 20, 0, 10)
    )
    requests += make_views((5, 20, 30, 10)) + make_views((6, 0, 20, 10), pod=None)
    actual = run(
        dashboard.panel_peak_memory, metric_samples=samples, panel_requests=requests
    )
    assert dict(actual) == {1: 5, 2: 2, 3: 9, 4: None, 5: None, 6: None}


def test_peak_cpu_is_evaluated_only_at_grid_points(run):
    samples = make_samples(JOB_CPU, (0, 0), (10, 10), (20, 40))
    requests = make_views(
        (1, 10, 40, None),
        (2, 10, 39, 0),
        (3, 10, 49, 40),
        (4, 50, 90, 1),
        (5, 40, 10, 1),
    )
    requests += make_views((6, -4e7, 4e7, 20))
    actual = run(
        dashboard.panel_peak_cpu, metric_samples=samples, panel_requests=requests
    )
    assert dict(actual) == {1: 3, 2: 2, 3: 1, 4: None, 5: None, 6: 3}


@pytest.mark.parametrize("spike", [1e20, 1e300])
def test_spike_on_large_counter_does_not_affect_later_rates(
    spark, run, tmp_path, spike
):
    """The drop after the spike is a counter reset, so the last increases are 5030, 10 and 10."""
    values = [5000, 5010, spike, 5030, 5040, 5050]
    tables = {"metric_samples": make_samples(JOB_CPU, *zip(range(10, 70, 10), values))}
    tables["panel_requests"] = make_views((1, 60, 60, 10))
    actual = [
        row for row in run(dashboard.cpu_rate, **tables) if timestamp_at(60) in row
    ]
    actual += run(dashboard.panel_cpu_profile, **tables) + run(
        dashboard.panel_peak_cpu, **tables
    )
    dashboard.pod_monitor_refresh(spark, str(tmp_path), f"{tmp_path}/out")
    stored_rows = to_tuples(ParquetTable(spark, f"{tmp_path}/out/cpu_profile").read())
    actual += [row for row in stored_rows if timestamp_at(60) in row]
    assert [row[-1] for row in actual] == pytest.approx([5050 / 30] * 4)


def test_daily_peak_memory_per_namespace_and_series(run):
    samples = make_samples(
        JOB_MEMORY, (-15, 1), (-15, 4), (20, 4), (100, 4), namespace=None
    )
    samples += make_samples(
        JOB_MEMORY, (41, 3), (101, 3), namespace=None, container_id="d"
    )
    samples += make_samples(JOB_MEMORY, (0, 50), (10, math.inf), container="wait")
    assert_same_rows(
        run(capacity.namespace_peak_memory, metric_samples=samples),
        [
            (None, EVE, 4.0, timestamp_at(-10), 1),
            (None, DAY, 7.0, timestamp_at(110), 2),
        ],
    )
    assert_same_rows(
        run(capacity.series_peak_memory, metric_samples=samples),
        [
            (None, "p", "main", "c", EVE, 4.0, timestamp_at(-15)),
            (None, "p", "main", "c", DAY, 4.0, timestamp_at(20)),
            (None, "p", "main", "d", DAY, 3.0, timestamp_at(41)),
            ("n", "p", "wait", "c", DAY, 50.0, timestamp_at(0)),
        ],
    )


def test_series_are_selected_by_exact_label_match(run):
    matching_labels = {"pod": None, "extra_labels": {"zone": "zone-b"}}
    samples = make_samples(
        JOB_CPU, (0, 9), (10, 2), (10, 3), (20, None), **matching_labels
    )
    for labels in (None, {}, {"zone": "Zone-B"}):
        samples += make_samples(JOB_CPU, (30, 1), pod=None, extra_labels=labels)
    actual = run(dashboard.select_series_by_labels, metric_samples=samples)
    assert actual == [
        (JOB_CPU["metric"], "n", None, "c", 2, timestamp_at(0), timestamp_at(10), 3)
    ]


def test_only_nulls_and_nans_count_as_missing(run):
    rows = [
        make_product(id=1, code="", brands="NaN", salt_100g=math.inf),
        make_product(id=2, fat_100g=math.nan),
        make_product(id=3, fat_100g=None, code=None),
    ]
    actual = {
        name: counts
        for name, *counts in run(features.missing_value_profile, products_raw=rows)
    }
    assert (actual.pop("fat_100g"), actual.pop("code")) == (
        [1, 1, 1, 3, 1],
        [1, 0, 0, 3, 1],
    )
    assert list(actual.values()) == [[0, 0, 0, 3, 1]] * 11


def test_nutrient_plausibility_bounds_are_inclusive(run):
    rows = [
        make_product(
            id=1, energy_kcal_100g=900, fat_100g=100, salt_100g=0, sugars_100g=math.nan
        ),
        make_product(
            id=2, code=None, energy_kcal_100g=101, fat_100g=100.5, salt_100g=-math.inf
        ),
    ]
    assert sorted(run(features.implausible_nutrients, products_raw=rows)) == [
        (2, "fat_100g", None, 100.5, "too_high"),
        (2, "salt_100g", None, -math.inf, "negative"),
    ]


def test_drift_deduplicates_edits_and_groups_by_utc_day(run):
    rows = [make_product(id=fat, fat_100g=fat) for fat in (2, 4, 6)] + [
        make_product(id=9, code=None)
    ]
    edits = [(1, -1, 8), (1, -1, 8), (2, 0, 2), (3, 5, 6), (4, 5, math.nan)]
    edits = [
        make_product(edit_id=id_, received_at=timestamp_at(t), fat_100g=fat)
        for id_, t, fat in edits
    ]
    actual = run(features.feature_drift_by_day, products_raw=rows, product_edits=edits)
    expected = [
        (EVE, "fat_100g", 1, 2.0, None),
        (DAY, "fat_100g", 2, 0.0, math.sqrt(2)),
    ]
    for constant_feature in NUTRIENTS[:2]:
        expected += [
            (EVE, constant_feature, 1, 0.0, None),
            (DAY, constant_feature, 2, 0.0, 0.0),
        ]
    assert_same_rows(actual, expected)


def test_migration_breaks_ties_by_lowest_cluster_id_and_keeps_nulls(run):
    members = [
        (1, [1, 0, 0]),
        (1, [2, 0, 0]),
        (1, [3, 0, 0]),
        (1, [1, 0]),
        (None, [0, 0, 0]),
    ]
    tables = make_clustered_tables("features", *members, (None, None))
    centroids = [
        {"model_name": "current", "prediction": n, "centroid": [2 * n, 0, 0]}
        for n in (0, 1)
    ]
    actual = run(evaluation.cluster_migration, **tables, model_centroids=centroids)
    assert_same_rows(
        actual, [(1, 0, 1, 0.25), (1, 1, 2, 0.5), (1, None, 1, 0.25), (None, 0, 1, 1.0)]
    )


def test_nutrition_profile_uses_only_finite_values(run):
    members = [(0, -1), (0, 1), (0, 3), (0, math.inf), (1, 500), (2, None), (None, 7)]
    actual = run(
        reports.cluster_nutrition_profile, **make_clustered_tables("fat_100g", *members)
    )
    assert len(actual) == 18
    assert sorted(row for row in actual if row[1] == "fat_100g") == [
        (0, "fat_100g", 4, 3, 1, 2, -1, 3),
        (1, "fat_100g", 1, 1, 500, None, 500, 500),
        (2, "fat_100g", 1, 0, None, None, None, None),
    ]


def test_top_categories_deduplicate_per_product_and_break_ties_by_name(run):
    members = [(0, "Z, z ,,é"), (0, "z"), (0, None), (0, ",".join("jihgfedcba"))]
    actual = sorted(
        run(
            reports.cluster_top_categories,
            **make_clustered_tables("categories", *members),
        )
    )
    tied_rows = [(0, rank, name, 1, 0.25) for rank, name in enumerate("abcdefghi", 2)]
    assert actual == [(0, 1, "z", 2, 0.5), *tied_rows]


def test_dominant_cluster_per_brand_breaks_ties_by_lowest_id(run):
    members = [
        (3, "A,a"),
        (1, " a , B"),
        (2, "b"),
        (2, "b,"),
        (2, "b"),
        (0, None),
        (None, "a"),
    ]
    assert sorted(
        run(reports.brand_cluster_mix, **make_clustered_tables("brands", *members))
    ) == [
        ("a", 1, 1, 0.5, True),
        ("a", 3, 1, 0.5, False),
        ("b", 1, 1, 0.25, False),
        ("b", 2, 3, 0.75, True),
    ]


def test_exemplars_break_ties_by_id_and_exclude_unknown_products(run):
    tables = make_clustered_tables(
        "features", *((0, [(-1) ** id_, 0, 0]) for id_ in range(12)), (0, [0, 0, 0])
    )
    tables["products_raw"] = tables["products_raw"][1:]
    tied_rows = [(0, id_ + 1, id_, 1.0, None, None) for id_ in range(1, 10)]
    assert_same_rows(
        run(reports.cluster_exemplars, **tables),
        [(0, 1, 12, 0.0, None, None), *tied_rows],
    )


def test_outlier_distance_must_strictly_exceed_three_radii(run):
    """A single point in a cluster with n identical points has a squared distance ratio of n."""
    members = [
        (0, [11, 0, 0]),
        *[(0, [0, 0, 0])] * 10,
        (1, [10, 0, 0]),
        *[(1, [0, 0, 0])] * 9,
    ]
    actual = run(
        reports.cluster_outliers,
        **make_clustered_tables("features", *members, *[(2, [0.1] * 3)] * 3),
    )
    assert_same_rows(actual, [(0, 0, 100.0, 10.0)])
