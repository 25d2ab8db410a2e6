"""CSV files read in small blocks against Python's csv module; all files are made up for the test."""

from __future__ import annotations

import random

import pytest

from tillwise.sources import csv_files, uploads


def made_up_file(rng, end):
    """Rows of odd cells: quotes, commas and line breaks inside quotes, stray quotes, blank lines."""
    cells = ["", "a", " b ", '5" pipe', '"x, y"', '"two\nlines"', '"two\r\nlines, ""quoted"""', '""', '"""\n"""', "é",
             '"a"b', '"\n\n"', '","', ' "q"', '"\r"']
    rows = [",".join(rng.choice(cells) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(0, 120))]
    return end.join(rng.choice([row, row, row, row + end, "  " + end + row]) for row in rows) + rng.choice(["", end, end * 3])


@pytest.fixture
def small_blocks(spark):
    """Blocks of 64 bytes, so that rows and quotes run across them."""
    names = {"spark.sql.files.maxPartitionBytes": "64", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_blocks_give_the_rows_of_whole_files(spark, tmp_path, small_blocks):
    rng, want = random.Random(5), {}
    for number in range(12):
        body = made_up_file(rng, ["\n", "\r\n", "\r"][number % 3]).encode("latin-1")
        (tmp_path / f"file+{number} %.csv").write_bytes(body)
        want.update({(f"file+{number} %.csv", line): fields for line, fields in uploads.csv_rows(body) or [(0, [])]})
    (tmp_path / "blank.csv").write_bytes(b"\n \n")
    want["blank.csv", 0] = []
    rows = csv_files.read_csv_rows(spark, str(tmp_path)).collect()
    assert len(rows) == len(want)
    assert {(row.file_name, row.line_no): row.fields for row in rows} == want


def test_a_large_file_is_read_by_many_tasks(spark, tmp_path, small_blocks):
    (tmp_path / "long.csv").write_text("Invoice\n" + "".join(f"{n}\n" for n in range(500)))
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    rows = csv_files.read_csv_rows(spark, str(tmp_path)).filter("line_no > 0").collect()
    assert all(row.fields == [str(row.line_no - 1)] for row in rows) and len(rows) == 500
