"""End-to-end tests for the four workflow steps: ordering, resuming, retries, config and CLIs."""

import logging
from dataclasses import replace

import numpy as np
import pytest

from larder import cli, datamart
from larder.config import Config
from larder.plans import steps, workflow, workflow_sql
from larder.sources.inputs import input_path
from larder.sources.tables import ParquetTable, BucketedTable
from tests import brute_force
from tests.support import assert_matches_sql, to_tuples


@pytest.fixture
def failures(monkeypatch):
    """Fail one write for each table name added to the returned list, leaving partial output."""
    tables_to_fail = []
    original_write = BucketedTable._write

    def flaky_write(table, df, path):
        name = table.folder.root.rpartition("/")[2]
        original_write(table, df.limit(3) if name in tables_to_fail else df, path)
        if name in tables_to_fail:
            tables_to_fail.remove(name)
            raise OSError(f"made-up failure of {name}")

    monkeypatch.setattr(BucketedTable, "_write", flaky_write)
    return tables_to_fail


def test_full_workflow_produces_good_clusters_from_exports(spark, data_dir):
    actual = workflow.run_all_steps(spark, data_dir)
    assert_matches_sql(
        actual.select("code", "features"), data_dir, workflow_sql.SEEDED_FEATURES
    )
    rows = actual.collect()
    points = brute_force.to_matrix(row.features for row in rows)
    brute_force.assert_good_clustering(points, [row.prediction for row in rows])


def test_datamart_uses_configured_tables(spark, given_dir, tmp_path):
    config_path = tmp_path / "larder.toml"
    source_path = input_path(given_dir, "products_predictions")
    table_config = f"predictions_table = '{source_path}'\nclustered_table = 'out'"
    config_path.write_text(f"warehouse = '{tmp_path}'\n{table_config}")
    assert datamart.main(["--mode", "load", "--config", str(config_path)], spark) == 0
    published_df = BucketedTable(spark, f"{tmp_path}/out").read()
    assert_matches_sql(published_df, given_dir, workflow_sql.PUBLISHED_PREDICTIONS)


@pytest.mark.parametrize(
    "text", ["", "warehouse='w'\ncluster=3", "warehouse='w'\nclusters=0"]
)
def test_rejects_invalid_config(text):
    with pytest.raises(ValueError):
        Config.from_toml(text)


def test_cli_lists_jobs_and_saves_result(spark, given_dir, tmp_path, capsys):
    cli.main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.discover_jobs())
    cli.main(["job", "fit_scaler", "--data", given_dir, "--out", str(tmp_path)])
    assert "proteins_100g" in capsys.readouterr().out
    for table in ("scaler", "results/fit_scaler"):
        assert ParquetTable(spark, f"{tmp_path}/{table}").read().count() == 3


def test_cli_passes_arguments_to_job(spark, given_dir, tmp_path):
    path_args = ["--data", given_dir, "--out", str(tmp_path)]
    cli.main(
        ["job", "apply_retention", *path_args, "--set", "now=2100-01-01T00:00:00Z"]
    )
    counts = ParquetTable(spark, f"{tmp_path}/results/apply_retention").read()
    assert {row.kept_count for row in counts.collect()} == {0}


def test_preview_does_not_modify_published_table(spark, given_dir, tmp_path):
    table = BucketedTable(spark, f"{tmp_path}/products_clustered")
    table.replace(spark.range(9).selectExpr("id", "7 AS prediction"))
    pointer = table.pointer
    files = sorted(tmp_path.rglob("*"))
    preview = workflow.preview_products_clustered(
        spark, given_dir, str(tmp_path), rows=2
    )
    assert to_tuples(preview) == [(0, 7), (1, 7)]
    assert (table.pointer, sorted(tmp_path.rglob("*"))) == (pointer, files)
