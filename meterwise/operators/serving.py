"""Lookups served from stored readings and rollups."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.buckets import month_key
from meterwise.session import broadcast_if_small


def _in_range(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows in ``[start, end)``. Stored tables have a ``month``, which is bounded too, so others stay unread."""
    c = F.col(column)
    if "month" in df.columns:
        df = df.filter((F.col("month") >= month_key(F.lit(start))) & (F.col("month") <= month_key(F.lit(end))))
    return df.filter((c >= F.lit(start)) & (c < F.lit(end)))


def newest_first_positions(readings: DataFrame) -> DataFrame:
    """Add ``pos``, the 1-based rank of each reading within its tag, newest first.

    Exact and skew-safe: readings are ranked within (tag, day) groups, and each
    group is offset by the number of the tag's readings on later days, taken from
    a small per-day count table. So one very busy tag is spread over as many
    tasks as it has days instead of landing in one.
    """
    day = F.date_trunc("day", F.col("timestamp"))
    dated = readings.withColumn("_day", day)
    per_day = dated.groupBy("tag_id", "_day").agg(F.count(F.lit(1)).alias("_n"))
    later = Window.partitionBy("tag_id").orderBy(F.col("_day").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_day.withColumn("_offset", F.coalesce(F.sum("_n").over(later), F.lit(0))).select(
        "tag_id", "_day", "_offset"
    )
    within = Window.partitionBy("tag_id", "_day").orderBy(F.col("timestamp").desc())
    ranked = dated.withColumn("_rn", F.row_number().over(within))
    return ranked.join(offsets, ["tag_id", "_day"], "inner").withColumn(
        "pos", (F.col("_offset") + F.col("_rn")).cast("int")
    ).drop("_day", "_rn", "_offset")


def tag_history(
    measurements: DataFrame,
    tag_ids: Iterable[int] | DataFrame | None,
    start: dt.datetime,
    end: dt.datetime,
    n: int | None = None,
) -> DataFrame:
    """Readings of chosen tags with ``start <= timestamp < end``, newest first per tag.

    ``tag_ids`` is a list of ids (pushed to the Parquet scan), a DataFrame with
    a ``tag_id`` column (a semi-join, for sets too large to inline), or None for
    every tag. The month partition column is bounded too. With ``n``, only the
    n latest per tag are kept, as a window top-k that Spark limits per
    partition before the shuffle.
    """
    rows = measurements
    if isinstance(tag_ids, DataFrame):
        rows = rows.join(broadcast_if_small(tag_ids.select("tag_id").distinct()), "tag_id", "left_semi")
    elif tag_ids is not None:
        rows = rows.filter(F.col("tag_id").isin(list(tag_ids)))
    rows = _in_range(rows, "timestamp", start, end)
    rows = rows.select("tag_id", "timestamp", "value")
    if n is None:
        ranked = newest_first_positions(rows)
    else:
        w = Window.partitionBy("tag_id").orderBy(F.col("timestamp").desc())
        ranked = rows.withColumn("pos", F.row_number().over(w).cast("int")).filter(F.col("pos") <= n)
    return ranked.select("tag_id", "pos", "timestamp", "value")


def latest_readings(measurements: DataFrame, tags: DataFrame) -> DataFrame:
    """The most recent reading of every tag id with readings, registered or not."""
    latest = measurements.groupBy("tag_id").agg(
        F.max("timestamp").alias("timestamp"),
        F.max_by("value", "timestamp").alias("value"),
    )
    codes = broadcast_if_small(tags.select("tag_id", "tag_code"))
    return latest.join(codes, "tag_id", "left").select("tag_id", "tag_code", "timestamp", "value")


def rollup_slice(
    rollup: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    building_id: int,
    floor: str | None = None,
    measure_type_id: int | None = None,
    newest_first: bool = True,
) -> DataFrame:
    """Gauge-rollup rows of one building in ``[start, end)``, optionally one floor or type."""
    rows = _in_range(rollup, "time_bucket", start, end).filter(F.col("building_id") == F.lit(building_id))
    if floor is not None:
        rows = rows.filter(F.col("floor") == F.lit(floor))
    if measure_type_id is not None:
        rows = rows.filter(F.col("measure_type_id") == F.lit(measure_type_id))
    if newest_first:
        rows = rows.orderBy(F.col("time_bucket").desc(), "location_id", "measure_type_id")
    return rows
