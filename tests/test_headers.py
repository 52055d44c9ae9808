"""Tests for CSV exports with differing headers. All lines are synthetic."""

import csv
import math
from datetime import UTC, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from larder.config import Config
from larder.plans import steps, workflow
from larder.schemas import EXPORTED_FEATURES
from larder.sources import exports
from larder.sources.tables import ParquetTable
from tests import brute_force
from tests.odd_tables import HEADER
from tests.support import assert_same_rows, to_tuples, write_tables


def make_archive_rows(**files: list[str]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


@pytest.fixture(scope="module")
def wide_records(given_dir) -> list[dict]:
    """Parse the sample wide export with `csv.reader` and return each record's non-empty fields."""
    lines = pq.read_table(f"{given_dir}/wide_export_csv.parquet").to_pylist()
    headers = {
        row["file_name"]: row["line_text"].split(",")
        for row in lines
        if row["line_no"] == 1
    }
    return [
        {name: text for name, text in zip(headers[row["file_name"]], fields) if text}
        for row in lines
        if row["line_no"] > 1 and row["line_text"]
        for fields in csv.reader([row["line_text"]], escapechar="\\", doublequote=False)
    ]


def test_fields_map_to_per_file_headers_and_one_mismatch_widens_column_type(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exports, "_LINES_PER_PIECE", 2)
    lines = make_archive_rows(
        a=[
            'n,"a-b,c",when,ok,mixed',
            "1,007,2024-02-29T23:59:59Z,true,true",
            "",
            '2,""',
            '2,""',
        ],
        b=[
            'mixed,id,"a-b,c",n,x',
            "2024-02-29T23:59:59Z,5, x ,2147483648,NaN",
            ",,,,3",
        ],
        c=["never"],
    )
    data_dir = write_tables(tmp_path / "in", wide_export_csv=lines)
    seeded_df = workflow.seed_with_inferred_types(spark, data_dir, str(tmp_path))
    result_df = seeded_df.select("n", "`a_b,c`", "when", "ok", "mixed", "x", "never")
    expected_types = [
        "bigint",
        "string",
        "timestamp",
        "boolean",
        "string",
        "double",
        "string",
    ]
    assert [data_type for _, data_type in result_df.dtypes] == expected_types
    assert_same_rows(
        to_tuples(result_df),
        [
            (
                1,
                "007",
                datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC),
                True,
                "true",
                None,
                None,
            ),
            *[(2, *[None] * 6)] * 2,
            (1 << 31, " x ", None, None, "2024-02-29T23:59:59Z", math.nan, None),
            (*[None] * 5, 3.0, None),
        ],
    )
    assert seeded_df.select("id").dropna().distinct().count() == 5
    assert "a-b,c" in ParquetTable(spark, f"{tmp_path}/products_raw").read().columns


def test_header_is_read_once_for_file_with_multiple_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "100")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    (tmp_path / "a b+.csv").write_text("\nx,y\n" + "1,2\n" * 100)
    headers_df = exports.read_headers(spark, str(tmp_path)).drop("path")
    assert to_tuples(headers_df) == [("a b+.csv", ["x", "y"])]


def test_duplicate_column_name_is_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y,X\n1,2,3\n")
    with pytest.raises(ValueError, match="repeat a name"):
        exports.read_fields(spark, str(tmp_path))


def test_seeding_rejects_mismatched_header_and_writes_nothing(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/good.csv").write_text(f"{HEADER}\n1\n")
    (tmp_path / "in/bad.csv").write_text(HEADER.replace("fat", "Fat") + "\n1\n")
    config = Config(str(tmp_path / "out"), str(tmp_path / "in"))
    with pytest.raises(ValueError, match=r"bad.csv .* lacks \['fat_100g'\]"):
        steps.seed(spark, config)
    assert not (tmp_path / "out").exists()


def test_model_report_matches_reference_for_complete_records(
    spark, given_dir, wide_records
):
    preview = []
    report_rows = sorted(
        workflow.run_with_model_report(spark, given_dir, None, preview.extend).collect()
    )
    assert [list(row) for row in preview] == [["id", "prediction"]] * 5
    complete_rows = [
        [float(row[name]) for name in EXPORTED_FEATURES]
        for row in wide_records
        if len(row) == 22
        and not any(
            row[name] == "NaN" for name in row if name.endswith(("_100g", "_quantity"))
        )
    ]
    points = (complete_rows - np.mean(complete_rows, axis=0)) / np.std(
        complete_rows, axis=0, ddof=1
    )
    distances = brute_force.pairwise_squared_distances(
        points, brute_force.to_matrix(row.centroid for row in report_rows)
    )
    assert [row.product_count for row in report_rows] == np.bincount(
        distances.argmin(axis=1)
    ).tolist()
    assert distances.min(axis=1).sum() <= 1.3 * brute_force.best_kmeans_cost(
        points, 5, starts=10
    )
    assert {row[3:6] for row in report_rows} == {
        (len(wide_records), len(complete_rows), 0)
    }
    scores = [
        score for _, score in brute_force.silhouettes(points, distances.argmin(axis=1))
    ]
    assert report_rows[0].silhouette == pytest.approx(np.mean(scores))
