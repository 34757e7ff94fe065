"""Loading CSV export files from a folder: made-up files, restarts, and files of several splits."""

from __future__ import annotations

import tempfile
from decimal import Decimal
from pathlib import Path

import pytest

from retailhouse.plans.csv_load import CsvLoads
from retailhouse.plans.warehouse import Warehouse
from retailhouse.schemas import RAW_FIELDS
from retailhouse.sources import csv_files
from tests.records import BASE

HEADER = ",".join(RAW_FIELDS)


def line(**fields) -> str:
    """A made-up record as a CSV line."""
    return ",".join('"' + v.replace('"', '""') + '"' if '"' in v else v for v in {**BASE, **fields}.values())


def export(folder: str, name: str, *lines: str, end: str = "\n") -> None:
    path = Path(folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(text + end for text in (HEADER, *lines)).encode())


@pytest.fixture
def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def places(loads: CsvLoads) -> dict:
    return {(r.FileName, r.LineNo): r.Sales for r in loads.silver().collect()}


def test_files_load_once_in_order_of_their_names(spark, folder):
    inbox = f"{folder}/in box+1"
    export(inbox, "b.csv", line(row_id="1", sales="9"), line(row_id="2"))
    export(inbox, "a/x 1%.csv", line(row_id="1", sales="5"), line(row_id="3"))
    export(inbox, "bad.csv", line(row_id="4"), line(row_id="5") + ",more", line(row_id="6") + ",more")
    export(inbox, "crlf.csv", line(row_id="7"), end="\r\n")
    export(inbox, "empty.csv")
    loads = CsvLoads(spark, f"{folder}/warehouse")
    assert loads.load(inbox) == ["a/x 1%.csv", "b.csv", "bad.csv", "crlf.csv", "empty.csv"]
    expected = {("a/x 1%.csv", 2): Decimal(5), ("a/x 1%.csv", 3): Decimal(100), ("b.csv", 3): Decimal(100), ("crlf.csv", 2): Decimal(100)}
    assert places(loads) == expected
    assert [tuple(r) for r in loads.rejected_files().collect()] == [("bad.csv", 3)]
    assert loads.silver().where("FileName = 'crlf.csv'").first().Profit is None

    again = CsvLoads(spark, f"{folder}/warehouse")
    assert again.load(inbox) == [] and places(again) == expected
    export(inbox, "a/later.csv", line(row_id="2", sales="7"), line(row_id="8", sales="8"))
    assert again.load(inbox) == ["a/later.csv"]
    assert places(again) == expected | {("a/later.csv", 3): Decimal(8)}


def test_a_stopped_load_is_finished_without_loading_twice(spark, folder, monkeypatch):
    export(f"{folder}/inbox", "a.csv", line(row_id=""), line(row_id="1"))
    export(f"{folder}/inbox", "b.csv", line(row_id=""))

    def stop(*_):
        raise RuntimeError("stopped")

    for step in ("append_loads", "rebuild_silver"):
        with monkeypatch.context() as stopped:
            stopped.setattr(Warehouse, step, stop)
            with pytest.raises(RuntimeError):
                CsvLoads(spark, f"{folder}/warehouse").load(f"{folder}/inbox")
    loads = CsvLoads(spark, f"{folder}/warehouse")
    loads.load(f"{folder}/inbox")
    bronze = loads.warehouse.bronze()
    assert sorted((r.load_id, r.line_no) for r in bronze.collect()) == [(1, 2), (1, 3), (2, 2)]
    assert places(loads) == {("a.csv", 3): Decimal(100)}


def test_lines_are_numbered_across_splits(spark, folder):
    for name in ("a.csv", "b.csv"):
        export(folder, name, *(line(row_id=str(n)) for n in range(2, 500)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        paths = csv_files.files_below(spark, folder)
        csv_files.read_records(spark, folder, list(paths.values())).write.parquet(f"{folder}/records")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    records = csv_files.with_line_numbers(spark.read.parquet(f"{folder}/records"))
    assert records.select("split_start").distinct().count() > 5
    assert records.where("line_no > 1 and row_id = line_no").count() == 2 * 498 and records.count() == 2 * 499
