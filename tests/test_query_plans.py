"""Tests for the physical plan properties that determine job cost on large tables."""

import re

import pytest

from larder.operators import series, views
from larder.operators.sample_store import MemoryRollup
from larder.plans import (
    capacity,
    dashboard,
    datasets,
    features,
    reports,
    upkeep,
)
from larder.schemas import JOB_CPU, JOB_MEMORY
from larder.sources.inputs import read_input
from larder.sources.scratch import materialize
from tests.support import final_plan


@pytest.fixture(autouse=True)
def as_if_large(configure):
    """Simulate large tables by preventing Spark from broadcasting them automatically."""
    configure("spark.sql.autoBroadcastJoinThreshold", "256")
    configure("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "2000")


def test_scan_pushes_down_label_filters_and_prunes_columns(spark, given_dir):
    plan = final_plan(dashboard.list_namespaces(spark, given_dir))
    assert "EqualTo(metric,container_memory_working_set_bytes)" in plan
    assert "EqualTo(container,main)" in plan
    assert "ReadSchema: struct<namespace:string,container:string,metric:string>" in plan


@pytest.mark.parametrize(
    "job, scans",
    [
        (dashboard.cpu_rate, 1),
        (dashboard.panel_peak_memory, 1),
        (dashboard.panel_peak_cpu, 2),
        (dashboard.panel_cpu_profile, 2),
        (capacity.daily_cpu_seconds, 1),
        (capacity.step_resource_usage, 2),
        (upkeep.scrape_gaps, 1),
    ],
)
def test_shuffle_reuse_avoids_rescanning_samples(spark, given_dir, job, scans):
    assert (
        len(re.findall("FileScan .*metric_samples", final_plan(job(spark, given_dir))))
        == scans
    )


@pytest.mark.parametrize(
    "job",
    [
        dashboard.panel_peak_memory,
        dashboard.panel_peak_cpu,
        dashboard.panel_cpu_profile,
        capacity.namespace_peak_memory,
        capacity.step_resource_usage,
        reports.brand_cluster_mix,
    ],
    ids=lambda job: job.__name__,
)
def test_no_cross_joins_single_partitions_or_non_bucket_broadcasts(
    spark, given_dir, job
):
    plan = final_plan(job(spark, given_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|SinglePartition", plan)
    assert all(
        "key_bucket" in line
        for line in plan.splitlines()
        if "BroadcastHashJoin" in line
    )


def test_exemplars_apply_window_group_limit_before_shuffle(spark, given_dir):
    plan = final_plan(reports.cluster_exemplars(spark, given_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_late_merge_scans_and_aggregates_only_affected_windows(
    spark, given_dir, tmp_path, monkeypatch
):
    rollup = MemoryRollup(spark, str(tmp_path))
    plans = []
    monkeypatch.setattr(rollup.table, "upsert", lambda df: plans.append(final_plan(df)))
    samples = datasets.metric_samples(spark, given_dir)
    late_df = materialize(
        series.filter_by_labels(samples, JOB_MEMORY).filter("value < 1e99").limit(1)
    )
    rollup.merge(late_df, samples)
    above_join, below_join = re.split(
        r"(?:SortMerge|ShuffledHash)Join \[window#\d+\].*LeftSemi", plans[0]
    )
    assert "max(value" in above_join and "max(value" not in below_join
    assert re.search(
        r"PushedFilters: [^\]]*GreaterThanOrEqual\(ts,.*LessThanOrEqual\(ts,",
        below_join,
    )


def test_hot_pod_views_scan_samples_twice(spark, given_dir, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(final_plan(df))
        return materialize(df)

    monkeypatch.setattr(views, "materialize", materialize_spy)
    salted_views = views.Views(
        read_input(spark, given_dir, "panel_requests"), views_per_salt=1
    )
    samples = datasets.read_job_samples(spark, given_dir, JOB_CPU)
    plans.append(final_plan(salted_views.peak_on_grid(samples, series.rate_spans)))
    assert [len(re.findall(r"FileScan.*metric_samples", plan)) for plan in plans] == [
        1,
        1,
    ]
