"""Tests that streaming results are unaffected by micro-batch boundaries, failures and restarts."""

import os
from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from larder.operators.models import Centroids, ClusterModel
from larder.operators.scaling import Moments, Scaler
from larder.plans.datasets import load_saved_models
from larder.plans.features_sql import SCALED_EDITS
from larder.schemas import JOB_CPU
from larder.sources.files import Folder
from larder.sources.inputs import BATCH_SIZE_SETTING, stream_input
from larder.sources.tables import ParquetTable
from larder.streaming import metrics, metrics_sql, products, products_sql
from larder.streaming.job import is_pending
from tests.brute_force import pairwise_squared_distances, to_matrix
from tests.odd_tables import HEADER, MIDNIGHT, make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_tuples,
    run_sql,
    write_rows,
)

EDITS, SAMPLES = "product_edits", "metric_samples"

# Job -> (source table, number of tables written per batch, reference SQL for the final result).
JOBS = {
    products.stream_score_edits: (EDITS, 1, products_sql.LATEST_EDIT_CLUSTERS),
    products.stream_scaler_moments: (
        EDITS,
        2,
        products_sql.MOMENTS_OF_PRODUCTS_AND_EDITS,
    ),
    metrics.stream_ingest_samples: (SAMPLES, 2, metrics_sql.INGESTED_SAMPLE_COUNTS),
    metrics.stream_peak_memory: (SAMPLES, 1, metrics_sql.SLIDING_MEMORY_PEAKS),
    metrics.stream_cpu_rate: (SAMPLES, 4, metrics_sql.HALF_MINUTE_CPU_RATES),
    metrics.stream_memory_limit_alerts: (
        SAMPLES,
        1,
        metrics_sql.ATTEMPTS_NEAR_MEMORY_LIMIT,
    ),
}
parametrize_jobs = pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)


def run_until_stopped(run_job, after_commit: bool) -> None:
    """Run a job and inject a failure just before or just after its next table commit."""
    original_commit = Folder.create_json

    def failing_commit(folder, name, content):
        if after_commit:
            original_commit(folder, name, content)
        raise OSError("made-up stop")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "create_json", failing_commit)
        with pytest.raises(StreamingQueryException, match="made-up stop"):
            run_job()


@parametrize_jobs
def test_result_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, JOBS[job][2])


@parametrize_jobs
def test_result_is_independent_of_order_batching_and_restarts(
    spark, tmp_path, configure, job
):
    source, num_tables_written, reference_sql = JOBS[job]
    tables = make_edge_case_tables()
    source_rows = tables.pop(source)
    for name, rows in tables.items():
        write_rows(tmp_path / f"{name}.parquet", name, rows)

    def write_input_file(part: int) -> None:
        """Write an input file with a modification time a month earlier than the previous file's."""
        path = tmp_path / f"{source}.parquet" / f"{part}.parquet"
        write_rows(path, source, source_rows[part::3])
        mtime = (MIDNIGHT - timedelta(days=30 * part)).timestamp()
        os.utime(path, (mtime, mtime))

    def run_job():
        return job(spark, str(tmp_path), str(tmp_path / "out"))

    configure(BATCH_SIZE_SETTING, "1")
    write_input_file(0)
    run_job()
    write_input_file(1)
    run_until_stopped(run_job, after_commit=False)
    for _ in range(num_tables_written):
        run_until_stopped(run_job, after_commit=True)
    write_input_file(2)
    assert_matches_sql(run_job(), str(tmp_path), reference_sql)


@pytest.mark.parametrize(
    "job", [products.stream_score_edits, products.stream_scaler_moments]
)
def test_restart_does_not_refit_from_raw_table(spark, odd_dir, tmp_path, job):
    tables = make_edge_case_tables()
    write_rows(
        tmp_path / "model_centroids.parquet",
        "model_centroids",
        tables["model_centroids"],
    )
    for part, raw_rows in enumerate([tables["products_raw"], []]):
        write_rows(tmp_path / "products_raw.parquet", "products_raw", raw_rows)
        write_rows(
            tmp_path / f"{EDITS}.parquet" / f"{part}.parquet",
            EDITS,
            tables[EDITS][part::2],
        )
        result = job(spark, str(tmp_path), str(tmp_path / "out"))
    assert_matches_sql(result, odd_dir, JOBS[job][2])


def test_seeding_archived_exports_is_idempotent(spark, data_dir, tmp_path):
    initial_rows = to_tuples(products.stream_seed_csv(spark, data_dir, str(tmp_path)))
    rerun_df = products.stream_seed_csv(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        rerun_df.drop("id"), data_dir, products_sql.STREAMED_PRODUCTS_WITHOUT_IDS
    )
    assert_same_rows(to_tuples(rerun_df), initial_rows)
    assert len({row[0] for row in initial_rows}) == len(initial_rows)


def test_ids_stay_unique_and_stable_as_exports_arrive(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_job():
        seeded_df = products.stream_seed_csv(
            spark, "", str(tmp_path / "out"), str(input_dir)
        )
        return set(to_tuples(seeded_df.select("id", "file_name", "code")))

    (input_dir / "a b+c.csv").write_text(f"{HEADER}\n1\n1\n")
    initial_rows = run_job()
    (input_dir / "d.csv").write_text(f"{HEADER}\n2\n")
    run_until_stopped(run_job, after_commit=False)
    run_until_stopped(run_job, after_commit=True)
    (input_dir / "e.csv").write_text(f"{HEADER}\n3\n")
    final_rows = run_job()
    assert initial_rows < final_rows
    assert len({row[0] for row in final_rows}) == 4
    expected = [("a b+c.csv", "1"), ("a b+c.csv", "1"), ("d.csv", "2"), ("e.csv", "3")]
    assert sorted(row[1:] for row in final_rows) == expected


def test_running_query_ingests_new_files_and_allows_concurrent_reads(
    spark, odd_dir, tmp_path
):
    samples = make_edge_case_tables()[SAMPLES]
    output_dir = str(tmp_path / "out")
    input_dir = tmp_path / f"{SAMPLES}.parquet"
    write_rows(input_dir / "first", SAMPLES, samples[::2])
    stream = stream_input(spark, str(tmp_path), SAMPLES)
    query = metrics.LivePeakMemory(spark, output_dir).start(
        stream, processingTime="1 second"
    )
    try:
        reader = metrics.LivePeakMemory(spark, output_dir)
        query.processAllAvailable()
        write_rows(tmp_path / "second", SAMPLES, samples[1::2])
        (tmp_path / "second").rename(input_dir / "second")
        # The first call can return after a directory listing that began before the file arrived.
        for _ in range(2):
            query.processAllAvailable()
        assert_matches_sql(reader.result(), odd_dir, metrics_sql.SLIDING_MEMORY_PEAKS)
    finally:
        query.stop()


def test_late_sample_updates_only_its_window_and_the_next_across_multi_day_gap(
    spark, tmp_path
):
    def ingest_file(file_name: str, *samples: tuple[int, float]) -> list[tuple]:
        points = [
            (MIDNIGHT + timedelta(seconds=second), value) for second, value in samples
        ]
        rows = [
            {**JOB_CPU, "container_id": "c", "ts": ts, "value": value}
            for ts, value in points
        ]
        write_rows(
            tmp_path / "metric_samples.parquet" / file_name, "metric_samples", rows
        )
        rates = to_tuples(
            job.catch_up(stream_input(spark, str(tmp_path), "metric_samples"))
        )
        return sorted(
            ((end - MIDNIGHT).total_seconds(), cores) for *_, end, cores in rates
        )

    job = metrics.LiveCpuRate(spark, str(tmp_path / "out"))
    linear_samples = [(second, second) for second in (0, 300_000, 600_000)]
    assert ingest_file("first", *linear_samples) == [(300_000, 1), (600_000, 1)]
    assert ingest_file("late", (60_000, 180_000)) == [
        (60_000, 3),
        (300_000, 0.5),
        (600_000, 1),
    ]
    assert job.rates.last_written().count() == 2


def test_on_time_batch_does_not_read_old_slices(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.maxMetadataStringLength", "2000")
    job = metrics.LiveCpuRate(spark, str(tmp_path / "out"))
    plans = []
    original_upsert = job.rates.upsert

    def upsert_spy(rates, **properties):
        plans.append(rates._jdf.queryExecution().executedPlan().toString())
        original_upsert(rates, **properties)

    monkeypatch.setattr(job.rates, "upsert", upsert_spy)
    monkeypatch.setattr(
        job.slice_ends, "read_unmerged", lambda: pytest.fail("history was read")
    )
    for batch_id in range(6):
        seconds = range(600 * batch_id + 30, 600 * batch_id + 630, 30)
        samples = [
            {"ts": MIDNIGHT + timedelta(seconds=t), "value": 2 * t} for t in seconds
        ]
        write_rows(
            tmp_path / str(batch_id), SAMPLES, [JOB_CPU | row for row in samples]
        )
        job.apply(job.prepare(spark.read.parquet(f"{tmp_path}/{batch_id}")), batch_id)
    last_slice = int(MIDNIGHT.timestamp() + 2700) * 1_000_000
    assert f"GreaterThanOrEqual(slice,{last_slice})" in plans[-1]
    assert job.rates.last_written().count() == 30
    assert [row.cores for row in job.result().collect()] == [2] * 119


def test_each_edit_updates_centroids_exactly_once(spark, tmp_path):
    def write_edits(file_name: str, *edits: tuple[int, int, float]) -> None:
        rows = [
            {
                "edit_id": edit_id,
                "received_at": MIDNIGHT + timedelta(days=day),
                "fat_100g": fat,
            }
            for edit_id, day, fat in edits
        ]
        write_rows(
            tmp_path / "product_edits.parquet" / file_name, "product_edits", rows
        )

    def run_job() -> list[tuple]:
        job = products.StreamingKMeans(
            spark, f"{tmp_path}/out", model, lambda: {0: 2}, decay=0.5
        )
        return to_tuples(
            job.catch_up(stream_input(spark, str(tmp_path), "product_edits"))
        )

    scaler = Scaler({"fat_100g": Moments(2, 0.0, 1.0)})
    model = ClusterModel(scaler, Centroids.numbered(np.array([[0.0], [10.0]])))
    write_edits("backlog", (1, 0, 4.0), (1, 0, 4.0), (2, 30, 5.5), (3, 1, float("nan")))
    # A batch is one update however many days it spans, so both edits use the initial centroids.
    assert_same_rows(run_job(), [(0, [2.0], 2.0, 1, 2.0), (1, [5.5], 1.0, 1, 4.5)])
    write_edits("next", (1, 0, 4.0), (4, 31, 4.0))
    for _ in range(2):
        run_until_stopped(run_job, after_commit=True)
    assert_same_rows(run_job(), [(0, [2.0], 1.0, 1, 2.0), (1, [4.5], 1.5, 2, 5.5)])


def test_centroid_updates_reduce_inertia_on_streamed_edits(spark, data_dir):
    updated = sorted(products.stream_centroid_updates(spark, data_dir).collect())
    edits = to_matrix(run_sql(data_dir, SCALED_EDITS)["features"].to_pylist())
    assert sum(row.edit_count for row in updated) == len(edits)
    distances_before = pairwise_squared_distances(
        edits, load_saved_models(spark, data_dir)["current"].positions
    )
    distances_after = pairwise_squared_distances(
        edits, to_matrix(row.centroid for row in updated)
    )
    assert distances_after.min(axis=1).sum() < distances_before.min(
        axis=1
    ).sum() or not len(edits)


def test_detects_lost_checkpoint(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path))
    table.replace(spark.range(1), batch_id=4)
    assert (is_pending(table, 4), is_pending(table, 5)) == (False, True)
    with pytest.raises(RuntimeError, match="checkpoint"):
        is_pending(table, 0)
