"""Tests for retention on sample stores that persist across runs."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

from larder.operators.sample_store import DeduplicatedSampleStore, expire, sample_store
from larder.plans import upkeep, upkeep_sql
from larder.sources.inputs import read_input
from larder.sources.tables import ParquetTable
from larder.streaming import metrics
from tests.odd_tables import RETENTION_CUTOFF, make_edge_case_tables
from tests.support import assert_matches_sql, assert_same_rows, to_tuples, write_rows

NOW = RETENTION_CUTOFF + timedelta(days=14)


def count_files_per_folder(root: Path) -> Counter:
    return Counter(f"file:{path.parent}" for path in root.rglob("*.parquet"))


def test_reopened_store_reports_all_folders_pending_removal(
    spark, given_dir, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    samples = read_input(spark, given_dir, "metric_samples")
    sample_store(spark, str(tmp_path)).append(samples.repartition(32))
    assert set(count_files_per_folder(tmp_path).values()) == {1}

    store = sample_store(spark, str(tmp_path))
    pending_removal = expire(store, NOW)
    assert (
        store.read().count() == samples.filter(samples.ts >= RETENTION_CUTOFF).count()
    )
    in_use = [store.folder.path(name) for name in store.pointer.folders]
    assert pending_removal and sorted(pending_removal + in_use) == sorted(
        count_files_per_folder(tmp_path)
    )


def test_stream_expires_samples_and_replay_does_not_restore_them(spark, tmp_path):
    def ingest_file(file_name: str, **job_kwargs) -> list[tuple]:
        rows = make_edge_case_tables()["metric_samples"]
        write_rows(
            tmp_path / "metric_samples.parquet" / file_name, "metric_samples", rows
        )
        metrics.stream_ingest_samples(
            spark, str(tmp_path), f"{tmp_path}/out", **job_kwargs
        )
        stored_df = DeduplicatedSampleStore(
            spark, f"{tmp_path}/out/sample_ingest/samples"
        ).read()
        return to_tuples(stored_df.drop("copies"))

    all_rows = ingest_file("first")
    retained_rows = [row for row in all_rows if row[-2] >= RETENTION_CUTOFF]
    assert len(retained_rows) < len(all_rows)
    assert_same_rows(ingest_file("replay", now=NOW), retained_rows)
    assert (
        ParquetTable(spark, f"{tmp_path}/out/sample_ingest/awaiting_removal")
        .read()
        .count()
    )


def test_successive_runs_match_sql_and_leave_one_folder_per_day(
    spark, data_dir, tmp_path
):
    report = upkeep.maintain_sample_store(spark, data_dir, str(tmp_path))
    assert_matches_sql(report, data_dir, upkeep_sql.STORE_AFTER_EACH_RUN)
    store = DeduplicatedSampleStore(spark, f"{tmp_path}/samples")
    assert len(store.pointer.folders) == len(store.days())
    pending_removal = ParquetTable(spark, f"{tmp_path}/awaiting_removal").read()
    assert pending_removal.count() == len(store.unused_folders())
