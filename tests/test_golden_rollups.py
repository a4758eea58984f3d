"""The five rollups of a small building, worked out by hand, when July's readings arrive after August's."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.operators.dashboard import dashboard
from meterwise.plans.refresh import refresh_rollups, restate_months, stored_rollups
from meterwise.plans.store import Store
from meterwise.session import fresh_dir

AS_OF = dt.date(2025, 8, 2)
NOW = dt.datetime(2025, 8, 2, tzinfo=dt.timezone.utc)
BUILDINGS = [(1, "A棟"), (2, "B棟")]
LOCATIONS = [(1, 1, "Office", "1F"), (2, 1, "Plant room", "B1")]
TYPES = [(1, "温度", "℃"), (2, "湿度", "%"), (3, "電力", "kW"), (4, "積算電力", "kWh")]
# tag, building, location, type, code, active
TAGS = [(1, 1, 1, 1, "Tag0059", True), (2, 1, 1, 2, "Tag0058", True), (3, 1, 1, 1, "Tag0061", True),
        (4, 1, 2, 2, "Tag0060", False), (5, 1, 2, 3, "Tag0019", True), (6, 2, 2, 3, "Tag0020", True),
        (7, 1, 2, 4, "Tag0009", True), (8, 1, 2, 4, "Tag0010", True)]
JULY = [(1, "23:00:00", 20), (1, "23:00:30", 22), (1, "23:04:59", 26), (1, "23:05:00", 30), (2, "23:00:00", 55),
        (3, "23:00:59", 24), (4, "23:00:00", 60), (5, "23:00:10", 10), (6, "23:00:10", 14), (7, "23:00:00", 100),
        (7, "23:29:59", 110), (7, "23:30:00", 110), (8, "23:15:00", 500), (99, "23:00:00", 1)]
AUGUST = [(7, "00:10:00", 5), (7, "02:00:00", 9), (7, "02:30:00", 8)]


def _table(spark, rows, names):
    schema = schemas.TABLE_SCHEMAS
    fields = {f.name: f.dataType for t in schemas.CATALOG_TABLES for f in schema[t].fields}
    df = spark.createDataFrame(rows, names)
    return df.select(*(F.col(n).cast(fields[n]).alias(n) for n in names))


def _padded(df, name):
    """The table with its remaining columns null."""
    return df.select(*(F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in schemas.TABLE_SCHEMAS[name].fields))


def _delivery(spark, day, rows):
    readings = spark.createDataFrame([(tag, f"{day} {time}", float(v)) for tag, time, v in rows], "tag_id long, at string, value double")
    return readings.select(F.to_timestamp("at").alias("timestamp"), "tag_id", "value", F.lit(NOW).alias("file_time"),
                           F.lit("a.xlsx").alias("file"), F.lit(40).alias("row"), F.lit(4).alias("col"))


def _store(spark):
    store = Store(spark, fresh_dir(spark, "golden"))
    catalog = {
        "buildings": (BUILDINGS, ["building_id", "building_name"]),
        "locations": (LOCATIONS, ["location_id", "building_id", "location_name", "floor"]),
        "measure_types": (TYPES, ["measure_type_id", "measure_type_name", "unit"]),
        "tags": (TAGS, ["tag_id", "building_id", "location_id", "measure_type_id", "tag_code", "is_active"]),
    }
    store.import_tables({name: _padded(_table(spark, *table), name) for name, table in catalog.items()})
    return store


def test_rollups_match_the_worked_example(spark):
    store = _store(spark)
    store.upsert_measurements(_delivery(spark, "2025-08-01", AUGUST))
    refresh_rollups(store, AS_OF, NOW)
    restate_months(store, AS_OF, store.upsert_measurements(_delivery(spark, "2025-07-31", JULY)), NOW)

    def gauge(name):
        return sorted(
            (f"{r['time_bucket']:%H:%M}", r["building_id"], r["location_id"], r["avg_value"], r["min_value"], r["max_value"],
             r["sample_count"], r["stddev_value"] and round(r["stddev_value"], 6)) for r in store.rollup(name).collect())

    assert gauge("temp_1min") == [
        ("23:00", 1, 1, 22, 20, 24, 3, 2), ("23:04", 1, 1, 26, 26, 26, 1, None), ("23:05", 1, 1, 30, 30, 30, 1, None)]
    assert gauge("temp_5min") == [("23:00", 1, 1, 23, 20, 26, 4, 2.581989), ("23:05", 1, 1, 30, 30, 30, 1, None)]
    assert gauge("humid_5min") == [("23:00", 1, 1, 55, 55, 55, 1, None)]
    assert gauge("power_1min") == [("23:00", 1, 2, 10, 10, 10, 1, None), ("23:00", 2, 2, 14, 14, 14, 1, None)]
    closing = store.rollup("integrated_power_30min").orderBy("tag_id", "half_hour_bucket").collect()
    assert [(r["tag_id"], f"{r['half_hour_bucket']:%H:%M}", r["last_value"], r["monthly_reset"]) for r in closing] == [
        (7, "23:00", 110, False), (7, "23:30", 110, False), (7, "00:00", 5, True), (7, "02:00", 9, False),
        (7, "02:30", 8, True), (8, "23:00", 500, False)]
    assert dashboard(stored_rollups(store)).count() == 14


def test_restated_resets_equal_those_of_a_full_refresh(spark):
    """Corrections set and clear the flags of later months, also where a month lies between."""
    store = _store(spark)
    for day, rows in {
        "2025-03-05": [(7, "01:00:00", 50), (8, "01:00:00", 50)],
        "2025-05-05": [(7, "01:00:00", 60), (7, "02:00:00", 70), (8, "01:00:00", 40)],
        "2025-06-05": [(7, "01:00:00", 80), (7, "02:00:00", 75), (8, "01:00:00", 45), (8, "02:00:00", 46)],
    }.items():
        store.upsert_measurements(_delivery(spark, day, rows))
    refresh_rollups(store, AS_OF, NOW)
    resets = lambda: sorted((r["tag_id"], f"{r['half_hour_bucket']:%m-%d %H}") for r in store.rollup("integrated_power_30min").where("monthly_reset").collect())
    rows = lambda: sorted(map(tuple, store.rollup("integrated_power_30min").collect()))
    assert resets() == [(7, "06-05 02"), (8, "05-05 01")]
    before = store.state()["rollups/integrated_power_30min"]
    touched = store.upsert_measurements(_delivery(spark, "2025-03-05", [(7, "05:00:00", 65), (8, "05:00:00", 30)]))
    restate_months(store, AS_OF, touched, NOW)
    after, restated = store.state()["rollups/integrated_power_30min"], rows()
    assert resets() == [(7, "05-05 01"), (7, "06-05 02"), (8, "03-05 05")]
    assert {month for month in after if after[month] != before[month]} == {"2025_03", "2025_05"}
    refresh_rollups(store, AS_OF, NOW)
    assert rows() == restated
