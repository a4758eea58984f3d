"""Explicit Spark schemas for every stored and intermediate table.

All reads go through these schemas so that a file with an unexpected layout
fails loudly instead of being silently re-inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampType()
NTZ = T.TimestampNTZType()
BOUND = T.DecimalType(10, 3)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BUILDINGS = _struct(
    ("building_id", T.LongType()),
    ("building_name", T.StringType()),
    ("created_at", TS),
    ("updated_at", TS),
)

LOCATIONS = _struct(
    ("location_id", T.LongType()),
    ("building_id", T.LongType()),
    ("location_name", T.StringType()),
    ("floor", T.StringType()),
    ("created_at", TS),
    ("updated_at", TS),
)

MEASURE_TYPES = _struct(
    ("measure_type_id", T.LongType()),
    ("measure_type_name", T.StringType()),
    ("unit", T.StringType()),
    ("created_at", TS),
    ("updated_at", TS),
)

TAGS = _struct(
    ("tag_id", T.LongType()),
    ("building_id", T.LongType()),
    ("location_id", T.LongType()),
    ("measure_type_id", T.LongType()),
    ("tag_code", T.StringType()),
    ("min_value", BOUND),
    ("max_value", BOUND),
    ("is_active", T.BooleanType()),
    ("created_at", TS),
    ("updated_at", TS),
)

MEASUREMENTS = _struct(
    ("timestamp", TS),
    ("tag_id", T.LongType()),
    ("value", T.DoubleType()),
)

# One row per non-blank cell of a decoded workbook sheet.
CELLS = _struct(
    ("file", T.StringType()),
    ("file_time", TS),
    ("sheet", T.StringType()),
    ("row", T.IntegerType()),
    ("col", T.IntegerType()),
    ("kind", T.StringType()),
    ("num", T.DoubleType()),
    ("text", T.StringType()),
    ("dt", NTZ),
)

RANGES = _struct(
    ("file", T.StringType()),
    ("sheet", T.StringType()),
    ("table_name", T.StringType()),
    ("first_row", T.IntegerType()),
    ("first_col", T.IntegerType()),
    ("last_row", T.IntegerType()),
    ("last_col", T.IntegerType()),
)

# The shape of Spark's binaryFile listing, which is also how file arrivals look.
FILES = _struct(
    ("path", T.StringType()),
    ("modification_time", TS),
    ("length", T.LongType()),
    ("content", T.BinaryType()),
)

GAUGE_ROLLUP = _struct(
    ("time_bucket", TS),
    ("building_id", T.LongType()),
    ("building_name", T.StringType()),
    ("location_id", T.LongType()),
    ("location_name", T.StringType()),
    ("floor", T.StringType()),
    ("measure_type_id", T.LongType()),
    ("measure_type_name", T.StringType()),
    ("avg_value", T.DoubleType()),
    ("min_value", T.DoubleType()),
    ("max_value", T.DoubleType()),
    ("sample_count", T.LongType()),
    ("stddev_value", T.DoubleType()),
)

COUNTER_ROLLUP = _struct(
    ("half_hour_bucket", TS),
    ("building_id", T.LongType()),
    ("building_name", T.StringType()),
    ("location_id", T.LongType()),
    ("location_name", T.StringType()),
    ("floor", T.StringType()),
    ("tag_id", T.LongType()),
    ("last_value", T.DoubleType()),
    ("last_timestamp", TS),
    ("monthly_reset", T.BooleanType()),
)

# One sketch of the values of each hour, building, location and measure type.
HOURLY_SUMMARIES = _struct(
    ("hour", TS),
    ("building_id", T.LongType()),
    ("location_id", T.LongType()),
    ("measure_type_id", T.LongType()),
    ("sample_count", T.LongType()),
    ("sketch", T.BinaryType()),
)

# What the alarms need of the readings: each hour's first and last one, and where a tag left its bounds or came back.
READING_SPANS = _struct(("tag_id", T.LongType()), ("first", TS), ("last", TS))
BOUND_CHANGES = _struct(("tag_id", T.LongType()), ("timestamp", TS), ("outside", T.BooleanType()))

ALARMS = _struct(
    ("tag_id", T.LongType()),
    ("tag_code", T.StringType()),
    ("kind", T.StringType()),
    ("opened_at", TS),
    ("closed_at", TS),
)

# A closed day's readings of each tag, and those that came after it was closed.
DAILY_FIGURES = _struct(
    ("day", T.DateType()),
    ("tag_id", T.LongType()),
    ("readings", T.LongType()),
    ("min_value", T.DoubleType()),
    ("max_value", T.DoubleType()),
    ("avg_value", T.DoubleType()),
)
LATE_READINGS = _struct(
    ("file", T.StringType()),
    ("file_time", TS),
    ("row", T.IntegerType()),
    ("col", T.IntegerType()),
    ("tag_id", T.LongType()),
    ("timestamp", TS),
    ("value", T.DoubleType()),
    ("arrived_at", TS),
)

DASHBOARD = _struct(
    ("time_bucket", TS),
    ("building_name", T.StringType()),
    ("location_name", T.StringType()),
    ("floor", T.StringType()),
    ("data_type", T.StringType()),
    ("value", T.DoubleType()),
    ("min_value", T.DoubleType()),
    ("max_value", T.DoubleType()),
    ("sample_count", T.LongType()),
)

REJECTS = _struct(
    ("file", T.StringType()),
    ("file_time", TS),
    ("row", T.IntegerType()),
    ("col", T.IntegerType()),
    ("tag_code", T.StringType()),
    ("raw_value", T.StringType()),
    ("reason", T.StringType()),
)

OUTCOMES = _struct(
    ("path", T.StringType()),
    ("modification_time", TS),
    ("length", T.LongType()),
    ("status", T.StringType()),
    ("error", T.StringType()),
    ("valid_tags", T.LongType()),
    ("rows_processed", T.LongType()),
    ("readings", T.LongType()),
    ("archive_name", T.StringType()),
    ("processed_at", TS),
)

# One row per catalog workbook that was tried; counts compare it with the catalog before it.
CATALOG_REVISIONS = _struct(
    ("path", T.StringType()),
    ("modification_time", TS),
    ("status", T.StringType()),
    ("reason", T.StringType()),
    ("violations", T.LongType()),
    ("tags_added", T.LongType()),
    ("tags_removed", T.LongType()),
    ("tags_changed", T.LongType()),
)

REVISION_VIOLATIONS = _struct(
    ("path", T.StringType()),
    ("modification_time", TS),
    ("table_name", T.StringType()),
    ("rule", T.StringType()),
    ("key_value", T.StringType()),
    ("n", T.LongType()),
)

# What a revision changed about a tag; ``since`` is null for the tags before the first revision.
TAG_VERSIONS = _struct(
    ("tag_id", T.LongType()),
    ("since", TS),
    ("path", T.StringType()),
    ("registered", T.BooleanType()),
    ("min_value", BOUND),
    ("max_value", BOUND),
)

# Files with the instant at which each one came in.
ARRIVALS = T.StructType(FILES.fields + [T.StructField("arrived_at", TS)])

# Names of the stored tables, by schema.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "buildings": BUILDINGS,
    "locations": LOCATIONS,
    "measure_types": MEASURE_TYPES,
    "tags": TAGS,
    "measurements": MEASUREMENTS,
    "sheet_cells": CELLS,
    "sheet_ranges": RANGES,
    "logger_files": FILES,
    "catalog_files": FILES,
    "arrivals": ARRIVALS,
    "catalog_revisions": CATALOG_REVISIONS,
    "revision_violations": REVISION_VIOLATIONS,
    "tag_versions": TAG_VERSIONS,
    "alarms": ALARMS,
}

CATALOG_TABLES = ("buildings", "locations", "measure_types", "tags")
REVISION_TABLES = ("catalog_revisions", "revision_violations", "tag_versions")


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
