"""Upsert, reset flags and pooling rules, on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meterwise.operators.rollups import flag_resets, gauge_stats, last_per_bucket
from meterwise.operators.upsert import latest_updates, upsert

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _t(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_latest_delivery_wins_per_key(spark):
    updates = spark.createDataFrame([
        (_t(0), 1, 1.0, _t(10), "a.xlsx", 40, 4),
        (_t(0), 1, 2.0, _t(20), "a.xlsx", 40, 4),   # later file time wins
        (_t(0), 1, 3.0, _t(20), "a.xlsx", 41, 4),   # then the later row
        (_t(1), 1, 5.0, _t(20), "b.xlsx", 40, 4),
        (_t(1), 1, 6.0, _t(20), "c.xlsx", 40, 4),   # then the greater name
        (_t(1), 1, 6.0, _t(20), "c.xlsx", 40, 4),   # a repeated row changes nothing
    ], "timestamp timestamp, tag_id long, value double, file_time timestamp, file string, row int, col int")
    got = _rows(latest_updates(updates), "timestamp", "tag_id", "value")
    assert got == [(_t(0).replace(tzinfo=None), 1, 3.0), (_t(1).replace(tzinfo=None), 1, 6.0)]


def test_upsert_inserts_replaces_keeps_and_is_idempotent(spark):
    schema = "timestamp timestamp, tag_id long, value double"
    current = spark.createDataFrame([(_t(0), 1, 1.0), (_t(1), 1, 1.0), (_t(0), 2, 0.0)], schema)
    updates = spark.createDataFrame([(_t(1), 1, 9.0), (_t(2), 1, 0.0)], schema)
    once = upsert(current, updates)
    twice = upsert(once, updates)
    want = sorted([(_t(0), 1, 1.0), (_t(1), 1, 9.0), (_t(0), 2, 0.0), (_t(2), 1, 0.0)])
    want = [(a.replace(tzinfo=None), b, c) for a, b, c in want]
    assert _rows(once, "timestamp", "tag_id", "value") == want
    assert _rows(twice, "timestamp", "tag_id", "value") == want
    assert _rows(upsert(current, updates.limit(0)), "timestamp", "tag_id", "value") == _rows(
        current, "timestamp", "tag_id", "value")


def test_reset_flags_follow_previous_non_empty_bucket(spark):
    closing = spark.createDataFrame([
        (1, _t(0), 10.0), (1, _t(30), 12.0), (1, _t(60), 5.0), (1, _t(90), 5.0),
        (1, _t(600), 4.0),              # across a gap, still compared
        (2, _t(0), 1.0), (2, _t(30), 0.5),
    ], "tag_id long, bucket timestamp, last_value double")
    got = _rows(flag_resets(closing), "tag_id", "bucket", "reset")
    assert [r[2] for r in got] == [False, False, True, False, True, False, True]


def test_last_per_bucket_is_latest_not_largest(spark):
    readings = spark.createDataFrame([
        (1, _t(0), 100.0), (1, _t(10), 50.0), (1, _t(29.9), 70.0), (1, _t(30), 1.0),
    ], "tag_id long, timestamp timestamp, value double")
    got = _rows(last_per_bucket(readings, 1800), "bucket", "last_value")
    assert [v for _, v in got] == [70.0, 1.0]


def test_gauge_pools_tags_and_counts_sum_across_widths(spark):
    keys = dict(building_id=1, building_name="B", location_id=7, location_name="L", floor="1F",
                measure_type_id=3, measure_type_name="温度")
    rows = [dict(keys, tag_id=tag, timestamp=_t(m), value=v)
            for tag, m, v in [(1, 0.1, 20.0), (2, 0.5, 22.0), (1, 1.2, 21.0), (2, 4.9, 23.0), (1, 5.0, 30.0)]]
    readings = spark.createDataFrame(rows)
    one = gauge_stats(readings, 60)
    five = gauge_stats(readings, 300)
    first = one.filter(F.col("time_bucket") == F.lit(_t(0))).collect()[0]
    assert (first["sample_count"], first["avg_value"], first["min_value"], first["max_value"]) == (2, 21.0, 20.0, 22.0)
    single = one.filter(F.col("time_bucket") == F.lit(_t(5))).collect()[0]
    assert single["stddev_value"] is None
    assert one.agg(F.sum("sample_count")).collect()[0][0] == five.agg(F.sum("sample_count")).collect()[0][0] == 5
