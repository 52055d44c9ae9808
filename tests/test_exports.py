"""Tests for reading and validating CSV exports. All lines, valid or malformed, are synthetic."""

import gzip

import pytest

from larder.plans import workflow, workflow_sql
from larder.sources.exports import read_products, unpack_archive
from larder.sources.inputs import read_input
from tests.odd_tables import HEADER
from tests.support import assert_matches_sql, to_tuples, write_tables

NUMBERS = "7,1,2,3,4,5,6"


def write_archive(folder, lines: list[str]) -> str:
    numbered_lines = enumerate([HEADER, *lines], 1)
    rows = [
        {"file_name": "a.csv", "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]
    return write_tables(folder, product_csv=rows)


def test_seeding_loads_every_record_with_unique_id(spark, data_dir):
    seeded_df = workflow.seed_products_raw(spark, data_dir)
    assert_matches_sql(
        seeded_df.drop("id"), data_dir, workflow_sql.SEEDED_PRODUCTS_WITHOUT_IDS
    )
    assert seeded_df.columns[0] == "id"
    assert seeded_df.select("id").dropna().distinct().count() == seeded_df.count()


def test_plain_and_gzip_files_are_read_together(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f'{HEADER}\r\n007,"a \\"b\\", c",,"",x,y,1.5,traces\r\n'
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n8,é,,,,,{NUMBERS},9\n".encode())
    )
    assert sorted(to_tuples(read_products(spark, str(tmp_path)))) == [
        ("007", 'a "b", c', None, None, "x", "y", *[None] * 7),
        ("8", "é", None, None, None, None, 7, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0),
    ]


@pytest.mark.parametrize("keep_names", [False, True])
def test_unpack_archive_preserves_lines_verbatim(spark, tmp_path, keep_names):
    lines = [
        '"open',
        "#hash",
        " padded ",
        "\0nul",
        "\\",
        '""',
        "a\tb",
        "\u2028",
        "x" * 100_000,
    ]
    archive_df = read_input(
        spark, write_archive(tmp_path / "tables", lines), "product_csv"
    )
    unpack_archive(archive_df, str(tmp_path / "files"), keep_names)
    (csv_path,) = (tmp_path / "files").rglob("*.csv")
    header, *actual_lines = (
        csv_path.read_bytes().decode().removesuffix("\n").split("\n")
    )
    assert (header, sorted(actual_lines)) == (HEADER, sorted(lines))
