"""Golden cases for the cell parsers, value parser, buckets and checks, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise.functions.buckets import minute_bucket, month_end, month_key, month_start, time_bucket
from meterwise.functions.timeparse import parse_date, parse_time_seconds, reading_timestamp, strict_time_seconds
from meterwise.functions.values import cell_text, parse_value
from meterwise.operators.validation import drop_missing, range_verdict

CELL = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("num", T.DoubleType()),
    T.StructField("text", T.StringType()),
    T.StructField("dt", T.TimestampNTZType()),
])


def _eval(spark, rows, fn):
    df = spark.createDataFrame(rows, CELL)
    out = df.select(fn(F.col("kind"), F.col("num"), F.col("text"), F.col("dt")).alias("out"))
    return [r["out"] for r in out.collect()]


def test_parse_date_by_kind(spark):
    rows = [
        ("number", 45000.75, None, None),  # serial days after 1899-12-30, fraction dropped
        ("datetime", None, None, dt.datetime(2024, 5, 6, 13, 0)),
        ("string", None, "2024/5/6", None),
        ("string", None, "2024-05-06", None),
        ("string", None, "20240506", None),
        ("string", None, "5/6/2024", None),
        ("string", None, "not a date", None),
        ("bool", 1.0, None, None),
        (None, None, None, None),
    ]
    got = _eval(spark, rows, parse_date)
    d = dt.date(2024, 5, 6)
    assert got == [dt.date(2023, 3, 15), d, d, d, d, d, None, None, None]


def test_parse_time_by_kind(spark):
    rows = [
        ("number", 0.5, None, None),
        ("number", 780 / 86400, None, None),
        ("number", 1.0, None, None),
        ("number", -0.1, None, None),
        ("time", None, None, dt.datetime(1899, 12, 30, 13, 14, 15)),
        ("string", None, "8:05", None),
        ("string", None, "8", None),
        ("string", None, "1:02:03:04", None),
        ("string", None, "24:00", None),
        ("string", None, "12:60", None),
        ("string", None, "1:02:03.5", None),
    ]
    assert _eval(spark, rows, parse_time_seconds) == [
        43200, 780, None, None, 47655, 29100, 28800, 3723, None, None, None,
    ]


def test_strict_time_lands_one_second_early(spark):
    got = _eval(spark, [("number", 780 / 86400, None, None), ("number", 0.5, None, None)], strict_time_seconds)
    assert got == [779, 43200]


def test_reading_timestamp_is_labelled_utc(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 2), 3600), (None, 5), (dt.date(2024, 1, 2), None)],
                               "d date, s int")
    got = [r[0] for r in df.select(reading_timestamp(F.col("d"), F.col("s"))).collect()]
    assert got == [dt.datetime(2024, 1, 2, 1, 0), None, None]


def test_parse_value_keeps_zero_and_rejects_dirty_text(spark):
    rows = [
        ("number", 0.0, None, None),
        ("bool", 1.0, None, None),
        ("bool", 0.0, None, None),
        ("string", None, " 12.5 ", None),
        ("string", None, "１２", None),
        ("string", None, "1e3", None),
        ("string", None, "1,000", None),
        ("string", None, "nan", None),
        ("string", None, "1d", None),
        ("error", None, "#DIV/0!", None),
    ]
    got = _eval(spark, rows, lambda k, n, t, s: parse_value(k, n, t))
    assert got == [0.0, 1.0, 0.0, 12.5, 12.0, 1000.0, None, None, None, None]


def test_cell_text_renders_every_kind(spark):
    rows = [
        ("number", 3.0, None, None),
        ("number", 2.5, None, None),
        ("bool", 0.0, None, None),
        ("datetime", None, None, dt.datetime(2024, 1, 2, 3, 4, 5)),
        ("time", None, None, dt.datetime(1899, 12, 30, 3, 4, 5)),
        ("error", None, "#N/A", None),
    ]
    assert _eval(spark, rows, cell_text) == ["3", "2.5", "FALSE", "2024-01-02 03:04:05", "03:04:05", "#N/A"]


def test_buckets_and_month_bounds(spark):
    ts = dt.datetime(2024, 3, 31, 23, 59, 59, 500000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    row = df.select(
        minute_bucket(F.col("ts")).alias("m"),
        time_bucket(F.col("ts"), 300).alias("five"),
        time_bucket(F.col("ts"), 1800).alias("half"),
        month_key(F.col("ts")).alias("key"),
        month_start(F.col("ts")).alias("start"),
        month_end(F.col("ts")).alias("end"),
    ).collect()[0]
    assert row["m"] == dt.datetime(2024, 3, 31, 23, 59)
    assert row["five"] == dt.datetime(2024, 3, 31, 23, 55)
    assert row["half"] == dt.datetime(2024, 3, 31, 23, 30)
    assert row["key"] == "2024_03"
    assert (row["start"], row["end"]) == (dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1))


@pytest.mark.parametrize("value, lo, hi, want", [
    (10.0, 10.0, 20.0, "ok"),
    (20.0, 10.0, 20.0, "ok"),
    (9.999, 10.0, 20.0, "below_min"),
    (20.001, 10.0, 20.0, "above_max"),
    (-1e9, None, 20.0, "ok"),
    (1e9, 10.0, None, "ok"),
    (7.0, 10.0, 5.0, "below_min"),  # the minimum is tested first
    (float("inf"), 10.0, 20.0, "above_max"),
])
def test_range_verdict(spark, value, lo, hi, want):
    df = spark.createDataFrame([(value, lo, hi)], "v double, lo double, hi double")
    got = df.select(range_verdict(F.col("v"), F.col("lo"), F.col("hi"))).collect()[0][0]
    assert got == want


def test_drop_missing_keeps_zero_and_false(spark):
    rows = [
        ("number", 0.0, None, None),
        ("bool", 0.0, None, None),
        ("number", float("nan"), None, None),
        ("number", None, None, None),
        ("string", None, "", None),
        ("string", None, "x", None),
        (None, None, None, None),
    ]
    kept = drop_missing(spark.createDataFrame(rows, CELL)).collect()
    assert [(r["kind"], r["num"], r["text"]) for r in kept] == [
        ("number", 0.0, None), ("bool", 0.0, None), ("string", None, "x"),
    ]
