"""Consumption and outages over hand-made readings."""

from __future__ import annotations

import datetime as dt

from meterwise.operators import usage
from meterwise.operators.rollups import ENERGY

START = dt.datetime(2025, 3, 1, 14, 0)
CATALOG = "tag_id long, tag_code string, building_id long, building_name string, location_name string, floor string, measure_type_name string, unit string, is_active boolean"


def _catalog(spark):
    rows = [(1, "A", 7, "East", "Hall", "1F", ENERGY, "kWh", True), (2, "B", 7, "East", "Hall", "1F", ENERGY, "MWh", True),
            (3, "C", 7, "East", "Hall", "1F", ENERGY, "J", True), (4, "D", 8, "West", "Roof", "RF", "CO2", "ppm", True)]
    return spark.createDataFrame(rows, CATALOG)


def _readings(spark, values):
    rows = [(START + dt.timedelta(minutes=m), tag, float(v)) for tag, series in values.items() for m, v in series]
    return spark.createDataFrame(rows, "timestamp timestamp, tag_id long, value double")


def test_energy_crosses_resets_and_skips_glitches(spark):
    # 14:00 UTC is 23:00 in Tokyo, so the third half hour falls on the next day.
    meter = [(0, 10), (30, 12), (60, 900), (90, 15), (120, -1), (150, 4), (180, 5)]
    found = usage.energy_per_day(_readings(spark, {1: meter, 2: [(0, 1), (60, 1.5)], 3: [(0, 1), (60, 9)]}), _catalog(spark))
    rows = sorted((str(r["day"]), r["meters"], r["consumption_kwh"]) for r in found.collect())
    assert rows == [("2025-03-01", 1, 2.0), ("2025-03-02", 2, 3.0 + 4.0 + 1.0 + 500.0)]


def test_outages_are_longer_than_an_hour(spark):
    found = usage.outages(_readings(spark, {1: [(0, 1), (60, 1), (121, 1)], 2: [(5, 1)], 9: [(130, 1)]}), _catalog(spark))
    at = lambda m: START + dt.timedelta(minutes=m)
    got = {(r["tag_id"], r["silent_from"], r["silent_until"]) for r in found.collect()}
    assert got == {(1, at(60), at(121)), (2, at(5), None), (3, None, None), (4, None, None)}
