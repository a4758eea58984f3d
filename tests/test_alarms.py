"""Alarms from readings that arrive in any order equal those of all readings in order of time."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.plans.store import Store
from meterwise.session import fresh_dir
from meterwise.streaming import alarms

START = dt.datetime(2025, 1, 30, 20, 0)
RANDOM = random.Random(4)
# Bounds and activity of each tag; tag 4 never reports and tag 5 is not registered.
TAGS = {1: (0, 10, True), 2: (None, 10, True), 3: (0, 10, None), 4: (0, 10, True)}


@pytest.fixture(scope="module")
def readings():
    minutes = {tag: sorted(RANDOM.sample(range(0, 6000, 7), 120)) for tag in (1, 2, 3, 5)}
    return [(START + dt.timedelta(minutes=m), tag, RANDOM.choice([0.0, 5.0, 10.0, 11.0, -1.0, math.nan])) for tag, times in minutes.items() for m in times]


def expected(readings):
    now, found, hour = max(t for t, *_ in readings), set(), dt.timedelta(hours=1)
    for tag, (low, high, active) in TAGS.items():
        own = sorted((t, v) for t, i, v in readings if i == tag) if active else []
        inside = [(low is None or v >= low) and (high is None or v <= high) for _, v in own]
        for i, (time, _) in enumerate(own):
            following = own[i + 1][0] if i + 1 < len(own) else None
            if (following or now) - time > hour:
                found.add((tag, f"T{tag}", "silent", time + hour, following))
            if not inside[i] and (i == 0 or inside[i - 1]):
                found.add((tag, f"T{tag}", "out_of_bounds", time, next((t for (t, _), ok in list(zip(own, inside))[i:] if ok), None)))
    return found


def _store(spark):
    store = Store(spark, fresh_dir(spark, "alarms"))
    rows = [(tag, 1, 1, 1, f"T{tag}", low, high, active, None, None) for tag, (low, high, active) in TAGS.items()]
    tags = spark.createDataFrame(rows, ", ".join(f"{f.name} {f.dataType.simpleString().replace('decimal(10,3)', 'int')}" for f in schemas.TAGS))
    store.replace_table("tags", tags)
    return store


def _alarms(store):
    rows = store.read("alarms").collect()
    assert len(rows) == len(set(rows))
    return set(map(tuple, rows))


def test_late_readings_correct_earlier_alarms(spark, readings):
    store = _store(spark)
    shuffled = RANDOM.sample(readings, len(readings))
    for number, part in enumerate((shuffled[:200], shuffled[200:], shuffled[200:])):
        # The last batch is delivered twice, as after a crash.
        alarms.alarm_batch(store)(spark.createDataFrame(part, schemas.MEASUREMENTS), min(number, 1))
        assert _alarms(store) == expected(shuffled[:200] if number == 0 else readings)


def test_a_restarted_stream_goes_on_where_it_ended(spark, readings):
    store, landing, checkpoint = _store(spark), fresh_dir(spark, "readings"), fresh_dir(spark, "checkpoint")
    for part in (readings[1::2], readings[::2]):
        spark.createDataFrame(part, schemas.MEASUREMENTS).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schemas.MEASUREMENTS).parquet(landing)
        alarms.start_alarms(stream, store, checkpoint, available_now=True).awaitTermination()
    assert _alarms(store) == expected(readings)
    assert store.measurements().agg(F.count("*")).first()[0] == len(readings)
