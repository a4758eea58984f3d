"""Backlogs, the outcome of each file, and searches of the catalog. All files and sensors are made up."""

from __future__ import annotations

import datetime as dt

from meterwise import schemas
from meterwise.operators.catalog import find_tags

NOW = dt.datetime(2027, 1, 1, 6, 30, tzinfo=dt.timezone.utc)
SENT = dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc)
DAY = 45717


def _listing(spark, files: dict[str, bytes]):
    return spark.createDataFrame([(path, SENT, len(content), content) for path, content in files.items()], schemas.FILES)


def test_tags_are_found_under_any_node(spark):
    names = "tag_id, tag_code, building_id, building_name, location_id, location_name, floor, measure_type_id, measure_type_name, is_active".split(", ")
    rows = [(1, "A", 1, "x", 10, "hall", "1F", 5, "t", True), (2, "B", 1, "x", 11, "lab", "2F", 5, "t", False),
            (3, "C", 1, "x", 11, "lab", "2F", 6, "h", None), (4, "D", 2, "y", 20, "hall", "2F", 5, "t", True)]
    flat = spark.createDataFrame(rows, names)
    found = lambda **node: {r["tag_id"] for r in find_tags(flat, **node).collect()}
    assert found() == {1, 2, 3, 4} and found(building_id=1) == {1, 2, 3} and found(floor="2F") == {2, 3, 4}
    assert found(building_id=1, floor="2F", measure_type_id=5) == {2} and found(location_id=11) == {2, 3}
    assert found(building_id=9) == set()
