"""Cells without the value of their kind, and catalogs that do not declare a table."""

from __future__ import annotations

import datetime as dt

import pytest

from meterwise.operators import sheet, validation

CELL = "file string, file_time timestamp, row int, col int, kind string, num double, text string, dt timestamp_ntz"
DAY = dt.datetime(2025, 3, 1)


def test_a_time_cell_without_a_number_keeps_its_row(spark):
    cells = [("f", DAY, row, 1, "datetime", None, None, DAY) for row in (40, 41, 42)]
    cells += [("f", DAY, 40, 2, "number", None, None, None), ("f", DAY, 41, 2, "number", 0.0, None, None), ("f", DAY, 42, 2, "number", 0.5, None, None)]
    parts = sheet.row_parts(spark.createDataFrame(cells, CELL))
    rows = {r["row"]: r["timestamp"] for r in sheet.row_timestamps(parts, strict=True).collect()}
    assert rows == {40: None, 42: dt.datetime(2025, 3, 1, 12)}


def test_cells_without_their_value_are_missing(spark):
    cells = [(1, "number", None, None), (2, "bool", None, None), (3, "string", None, None), (4, "string", None, " "), (5, "number", 0.0, None), (6, "error", None, None)]
    kept = validation.drop_missing(spark.createDataFrame(cells, "col int, kind string, num double, text string"))
    assert {r["col"] for r in kept.collect()} == {4, 5, 6}
