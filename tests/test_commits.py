"""Stores change as a whole or not at all, and the latest delivery wins in any order."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from meterwise.operators.validation import rejected_by_versions
from meterwise.plans.store import Store
from meterwise.session import fresh_dir

UTC = dt.timezone.utc
NOW = dt.datetime(2025, 1, 1, tzinfo=UTC)
UPDATE = "timestamp timestamp, tag_id long, value double, file_time timestamp, file string, row int, col int"


def _update(spark, month: int, value: float, day: int, file: str = "a.xlsx"):
    return spark.createDataFrame(
        [(dt.datetime(2024, month, 1, tzinfo=UTC), 1, value, dt.datetime(2024, 9, day, tzinfo=UTC), file, 40, 4)], UPDATE)


def _values(store):
    return sorted((r["month"], r["value"]) for r in store.measurements().collect())


def test_job_that_dies_changes_nothing_and_can_be_repeated(spark):
    store = Store(spark, fresh_dir(spark, "dies"))
    store.upsert_measurements(_update(spark, 1, 1.0, 1))

    def job(dies: bool):
        with store.transaction():
            store.upsert_measurements(_update(spark, 1, 2.0, 2))
            store.upsert_measurements(_update(spark, 2, 3.0, 2))
            assert _values(store) == [("2024_01", 2.0), ("2024_02", 3.0)]
            if dies:
                raise InterruptedError

    with pytest.raises(InterruptedError):
        job(dies=True)
    assert _values(store) == [("2024_01", 1.0)]
    assert store.replaced_folders()
    job(dies=False)
    assert _values(Store(spark, store.root)) == [("2024_01", 2.0), ("2024_02", 3.0)]


def test_older_delivery_never_replaces_a_newer_one(spark):
    updates = [_update(spark, 1, 1.0, 1), _update(spark, 1, 5.0, 5), _update(spark, 1, 5.5, 5, "b.xlsx")]
    for order in ([0, 1, 2], [2, 1, 0], [1, 2, 0]):
        store = Store(spark, fresh_dir(spark, "order"))
        # An imported reading has no delivery, so any delivery replaces it.
        store.write_measurements(updates[0].select("timestamp", "tag_id", "value").replace(1.0, 99.0, "value"))
        for i in order:
            store.upsert_measurements(updates[i])
        assert _values(store) == [("2024_01", 5.5)]


CATALOG = {
    "tbl_buildings": [["building_id", "building_name"], [1, "Depot"]],
    "tbl_locations": [["location_id", "building_id.1", "location_name", "floor"], [7, 1, "Hall", 2]],
    "tbl_measure_types": [["measure_type_id", "measure_type_name", "unit"], [3, "CO2", "ppm"]],
    "tbl_tags": [["tag_id", "building_id", "location_id", "measure_type_id", "tag_code", "min_value", "max_value", "is_active"],
                 [11, 1, 7, 3, "T-1", 0, None, True]],
}
