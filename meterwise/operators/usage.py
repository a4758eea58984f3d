"""What the stored readings say about consumption and about silent sensors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.buckets import HALF_HOUR
from meterwise.operators.rollups import ENERGY, last_per_bucket
from meterwise.session import broadcast_if_small

KWH_PER_UNIT = {"kWh": 1.0, "MWh": 1000.0}
LOCAL_TIME = "Asia/Tokyo"
SILENCE_SECONDS = 3600


def consumptions(readings: DataFrame, catalog: DataFrame, time_zone: str = LOCAL_TIME) -> DataFrame:
    """``day, tag_id, kwh``: what each energy meter used between two closing values.

    ``catalog`` is the flat tag dimension. Negative and infinite values are
    dropped, then single spikes: a value above the next one, which itself is not
    below the one before. Where a value falls, the meter restarted at zero. A
    consumption counts on the local day in which its half hour begins.
    """
    factor = F.create_map(*(F.lit(x) for pair in KWH_PER_UNIT.items() for x in pair))
    meters = catalog.where(F.col("measure_type_name") == ENERGY).select("tag_id", factor[F.col("unit")].alias("factor"), "is_active")
    meters = broadcast_if_small(meters.where("factor is not null and is_active").drop("is_active"))
    by_time = Window.partitionBy("tag_id").orderBy("bucket")
    before, after, value = F.lag("last_value").over(by_time), F.lead("last_value").over(by_time), F.col("last_value")
    closing = last_per_bucket(readings.join(meters, "tag_id"), HALF_HOUR, ["factor"])
    steady = (
        closing.where((value >= 0) & (value < float("inf")))
        .withColumn("spike", F.coalesce((value > after) & (after >= before), F.lit(False)))
        .where("not spike")
    )
    used = F.when(value < F.col("before"), value).otherwise(value - F.col("before"))
    return steady.withColumn("before", before).where("before is not null").select(
        F.to_date(F.from_utc_timestamp("bucket", time_zone)).alias("day"), "tag_id", (used * F.col("factor")).alias("kwh")
    )


def energy_per_day(readings: DataFrame, catalog: DataFrame, time_zone: str = LOCAL_TIME) -> DataFrame:
    """Consumption per building and local day, with the number of meters behind it."""
    places = broadcast_if_small(catalog.select("tag_id", "building_id", "building_name"))
    return (
        consumptions(readings, catalog, time_zone).join(places, "tag_id")
        .groupBy("day", "building_id", "building_name")
        .agg(F.countDistinct("tag_id").alias("meters"), F.sum("kwh").alias("consumption_kwh"))
    )


# The levels of the energy report, each with the columns that it adds to the one before.
REPORT_LEVELS = {"total": [], "building": ["building_id"], "floor": ["floor"], "location": ["location_id"]}


def energy_report(readings: DataFrame, catalog: DataFrame, time_zone: str = LOCAL_TIME) -> DataFrame:
    """Consumption per local month by building, floor and location, with all subtotals and the total.

    Each meter is summed first. As it stands at one location, every level then adds up and
    counts whole meters, all in one pass. ``level`` tells a subtotal from a place without a name.
    """
    places = broadcast_if_small(catalog.select("tag_id", "building_id", "floor", "location_id"))
    month = F.date_format("day", "yyyy_MM").alias("month")
    meters = consumptions(readings, catalog, time_zone).groupBy(month, "tag_id").agg(F.sum("kwh").alias("kwh")).join(places, "tag_id")
    columns, sets = ["month"], []
    for added in REPORT_LEVELS.values():
        columns = columns + added
        sets.append([F.col(c) for c in columns])
    # Columns that are summed over: none at the last level, three at the first.
    summed = sum((F.grouping(c).cast("int") for c in columns[1:]), F.lit(0))
    level = F.element_at(F.array(*(F.lit(name) for name in reversed(REPORT_LEVELS))), summed + 1)
    return meters.groupingSets(sets, *(F.col(c) for c in columns)).agg(
        level.alias("level"), F.count("*").alias("meters"), F.sum("kwh").alias("consumption_kwh")
    ).select("month", "level", *columns[1:], "meters", "consumption_kwh")


def hourly_spans(readings: DataFrame, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """``tag_id, first, last``: the first and last reading of each hour that has any."""
    hour = F.floor(F.unix_micros("timestamp") / (silence_seconds * 1_000_000))
    return readings.groupBy("tag_id", hour.alias("hour")).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")).drop("hour")


def silences(spans: DataFrame, now: Column, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """``tag_id, silent_from, silent_until``: spans without readings; the last of a tag is open if it lasts until ``now``."""
    following = F.lead("first").over(Window.partitionBy("tag_id").orderBy("first"))
    return (
        spans.withColumn("silent_until", following)
        .where(F.unix_micros(F.coalesce(F.col("silent_until"), now)) - F.unix_micros("last") > silence_seconds * 1_000_000)
        .select("tag_id", F.col("last").alias("silent_from"), "silent_until")
    )


def outages(readings: DataFrame, catalog: DataFrame, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Spans longer than ``silence_seconds`` in which an active tag has no reading.

    The last span of a tag is open if it lasts until the newest reading of any
    tag. A tag that never reported has one row without times. Readings are first
    reduced to the first and last of each hour, so that a busy tag leaves few
    rows; a longer silence always lies between two hours' readings or inside none.
    """
    now = F.lit(readings.agg(F.max("timestamp")).first()[0]).cast("timestamp")
    active = catalog.where("is_active").select("tag_id", "tag_code", "building_name", "location_name", "floor")
    spans = hourly_spans(readings, silence_seconds)
    silent = silences(spans.join(broadcast_if_small(active.select("tag_id")), "tag_id", "left_semi"), now, silence_seconds)
    never = active.join(spans.select("tag_id").distinct(), "tag_id", "left_anti").select(
        "tag_id", F.lit(None).cast("timestamp").alias("silent_from"), F.lit(None).cast("timestamp").alias("silent_until")
    )
    return active.join(silent.union(never), "tag_id").select(*active.columns, "silent_from", "silent_until")
