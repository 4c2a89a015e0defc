"""Transactions read from CSV files, and the audit over them. The rows are made up for the test."""

import datetime as dt
import random

import pytest

from ledgerscope.operators.validate import AuditGateError
from ledgerscope.sources import csv_files
from ledgerscope.sources.csv_files import read_csv_files

LEDGER = (
    "row_id,Date,Amount,Description,Transaction_ID\n"
    '1,2023-04-05,10.5,"Rent, ""May""\nsecond line",TX0000000001\n'
    "2,04/06/2023,1e3,  outer  ,\n"
)
MORE = "Transaction_ID,Reference,Description,row_id,Amount,Date\nTX0000000002,r,Fuel,3,7,2023-04-07 08:09:10\n"


def test_columns_bind_by_each_files_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(LEDGER)
    (tmp_path / "b.csv").write_text(MORE)
    want = [
        (1, dt.datetime(2023, 4, 5), 10.5, 'Rent, "May"\nsecond line', "TX0000000001"),
        (2, dt.datetime(2023, 4, 6), 1000.0, "  outer  ", None),
        (3, dt.datetime(2023, 4, 7, 8, 9, 10), 7.0, "Fuel", "TX0000000002"),
    ]
    assert sorted(map(tuple, read_csv_files(spark, str(tmp_path)).collect())) == want
    assert sorted(map(tuple, read_csv_files(spark, str(tmp_path / "a.csv")).collect())) == want[:2]


def test_one_file_is_read_in_many_blocks(spark, tmp_path):
    """Blocks of 64 bytes begin anywhere: in quoted fields, between quotes, at empty lines."""
    rng = random.Random(3)
    pieces = ["a", " ", ",", "\n", '"', '""', "\n\n", "x,y", "5", "é", ',"', '"\n', "line, two\n"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(600)]
    odd = 'inner " quote'  # not quoted itself, so its quote is text
    rows = [(i, t if i % 7 else odd) for i, t in enumerate(texts)]
    for name, end in (("a.csv", "\n"), ("b.csv", "\r\n")):
        with open(tmp_path / name, "w", newline="") as file:
            file.write("Description,row_id,Date,Amount,Transaction_ID" + end)
            for i, text in rows:
                quoted = text if text == odd else '"' + text.replace('"', '""') + '"'
                file.write(f"{quoted},{i + (10_000 if name == 'b.csv' else 0)},,,TX{i}{end}" + end * (i % 50 == 0))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64b")
        got = read_csv_files(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).select("_metadata.file_block_start").distinct().count() > 100
        found = {r["row_id"]: (r["Description"], r["Transaction_ID"]) for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {i + more: (text or None, f"TX{i}") for i, text in rows for more in (0, 10_000)}


def test_headers_are_read_without_splitting_other_records(spark, tmp_path):
    """Only first lines are needed, unless one ends inside a quoted field."""
    (tmp_path / "a.csv").write_text("\n\r\nDate,Amount,Transaction_ID\r\n" + '"x\ny",1,TX1\n' * 3)
    assert [r["column_name"] for r in csv_files.missing_columns(spark, str(tmp_path)).collect()] == ["Description"]
    plan = csv_files.missing_columns(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan
    (tmp_path / "b.csv").write_text('"My\nown",Description,Amount,Transaction_ID\n1,a,2,TX2\n')
    lacking = csv_files.missing_columns(spark, str(tmp_path)).collect()
    assert sorted((r["file"][-5:], r["column_name"]) for r in lacking) == [("a.csv", "Description"), ("b.csv", "Date")]


def test_rows_without_ids_are_numbered_in_reading_order(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text("Description,Date,Amount,Transaction_ID\n" + "".join(f'"{name}\n{i}",,,\n' for i in range(30)))
    rows = read_csv_files(spark, str(tmp_path)).orderBy("row_id").collect()
    assert [r["Description"] for r in rows] == [f"{name}\n{i}" for name in "ab" for i in range(30)]
    assert len({r["row_id"] for r in rows}) == 60
