"""Time-bucketed rollups of readings.

Gauge rollups pool every active sensor of one measure type at one location and
compute average, extremes, count and sample standard deviation per bucket.
The counter rollup keeps each meter's closing value per half hour and flags a
reset wherever the closing value falls.

All aggregates are partial-then-final hash aggregates, so a tag or bucket that
holds a large share of the readings is combined map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.buckets import FIVE_MINUTES, HALF_HOUR, MINUTE, month_key, time_bucket
from meterwise.operators.enrich import within_horizon
from meterwise.session import broadcast_if_small, tasks_for

# Measure-type names as stored in the catalog, and the dashboard labels.
TEMPERATURE = "温度"
HUMIDITY = "湿度"
POWER = "電力"
ENERGY = "積算電力"
LABEL_TEMP_1MIN = "温度_1分"
LABEL_TEMP_5MIN = "温度_5分"

GAUGE_KEYS = [
    "time_bucket", "building_id", "building_name", "location_id", "location_name", "floor",
    "measure_type_id", "measure_type_name",
]
GAUGE_COLUMNS = GAUGE_KEYS + ["avg_value", "min_value", "max_value", "sample_count", "stddev_value"]
COUNTER_COLUMNS = [
    "half_hour_bucket", "building_id", "building_name", "location_id", "location_name", "floor",
    "tag_id", "last_value", "last_timestamp", "monthly_reset",
]


@dataclass(frozen=True)
class GaugeSpec:
    name: str
    measure: str
    width: int
    label: str


GAUGES = (
    GaugeSpec("temp_1min", TEMPERATURE, MINUTE, LABEL_TEMP_1MIN),
    GaugeSpec("temp_5min", TEMPERATURE, FIVE_MINUTES, LABEL_TEMP_5MIN),
    GaugeSpec("humid_5min", HUMIDITY, FIVE_MINUTES, HUMIDITY),
    GaugeSpec("power_1min", POWER, MINUTE, POWER),
)
COUNTER = "integrated_power_30min"
ROLLUPS = tuple(g.name for g in GAUGES) + (COUNTER,)
GAUGE_BY_NAME = {g.name: g for g in GAUGES}
# Grouped under their names, a task's readings take about a kilobyte each.
READINGS_PER_TASK = 150_000


def rollup_input(measurements: DataFrame, flat: DataFrame, measures: list[str], as_of: dt.date | str) -> DataFrame:
    """Readings of active tags of the given measure-type names, within the horizon.

    The catalog is filtered before the join, so only the tags that matter are
    shipped to the executors.
    """
    facts = within_horizon(measurements, as_of)
    return facts.drop("month").join(_rollup_tags(flat, measures), "tag_id", "inner")


def _active_tags(flat: DataFrame, measures: list[str]) -> DataFrame:
    return flat.filter((F.col("is_active") == F.lit(True)) & F.col("measure_type_name").isin(measures)).select("tag_id", *GAUGE_KEYS[1:])


def _rollup_tags(flat: DataFrame, measures: list[str]) -> DataFrame:
    return broadcast_if_small(_active_tags(flat, measures))


def _gauge_aggs() -> list[Column]:
    v = F.col("value")
    return [
        F.avg(v).alias("avg_value"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.count(F.lit(1)).alias("sample_count"),
        F.stddev_samp(v).alias("stddev_value"),
    ]


def gauge_stats(readings: DataFrame, width: int) -> DataFrame:
    """Pooled statistics per bucket, building, location and measure type."""
    bucketed = readings.withColumn("time_bucket", time_bucket(F.col("timestamp"), width))
    return bucketed.groupBy(*GAUGE_KEYS).agg(*_gauge_aggs()).select(*GAUGE_COLUMNS)


def gauge_rollup(measurements: DataFrame, flat: DataFrame, measure: str, width: int, as_of: dt.date | str) -> DataFrame:
    """Gauge rollup of one measure-type name at one bucket width (60 is the UTC minute)."""
    return gauge_stats(rollup_input(measurements, flat, [measure], as_of), width)


def temp_1min(measurements: DataFrame, flat: DataFrame, as_of) -> DataFrame:
    return gauge_rollup(measurements, flat, TEMPERATURE, MINUTE, as_of)


def temp_5min(measurements: DataFrame, flat: DataFrame, as_of) -> DataFrame:
    return gauge_rollup(measurements, flat, TEMPERATURE, FIVE_MINUTES, as_of)


def humid_5min(measurements: DataFrame, flat: DataFrame, as_of) -> DataFrame:
    return gauge_rollup(measurements, flat, HUMIDITY, FIVE_MINUTES, as_of)


def power_1min(measurements: DataFrame, flat: DataFrame, as_of) -> DataFrame:
    return gauge_rollup(measurements, flat, POWER, MINUTE, as_of)


def last_per_bucket(readings: DataFrame, width: int, keys: list[str] | None = None) -> DataFrame:
    """The latest reading per tag and bucket: ``bucket, tag_id, last_value, last_timestamp``.

    Latest by time, not largest by value. ``keys`` are extra columns carried
    along that the tag determines.
    """
    extra = keys or []
    bucketed = readings.withColumn("bucket", time_bucket(F.col("timestamp"), width))
    return bucketed.groupBy("bucket", "tag_id", *extra).agg(
        F.max_by("value", "timestamp").alias("last_value"),
        F.max("timestamp").alias("last_timestamp"),
    )


def flag_resets(closing: DataFrame, bucket: str = "bucket", value: str = "last_value", out: str = "reset") -> DataFrame:
    """Flag a bucket whose closing value is below the tag's previous non-empty bucket.

    Any fall counts, across any gap; the tag's first bucket and equal values do
    not. Each tag's window holds one row per bucket with data, so its size is
    bounded by the time span, not by the number of readings.
    """
    w = Window.partitionBy("tag_id").orderBy(bucket)
    previous = F.lag(value).over(w)
    return closing.withColumn(out, F.coalesce(previous > F.col(value), F.lit(False)))


def integrated_power_30min(measurements: DataFrame, flat: DataFrame, as_of) -> DataFrame:
    """Closing value, its time and the reset flag per energy meter and half hour."""
    readings = rollup_input(measurements, flat, [ENERGY], as_of)
    keys = ["building_id", "building_name", "location_id", "location_name", "floor"]
    closing = last_per_bucket(readings, HALF_HOUR, keys).withColumnRenamed("bucket", "half_hour_bucket")
    return flag_resets(closing, "half_hour_bucket", "last_value", "monthly_reset").select(*COUNTER_COLUMNS)


def _spec_array(measure: Column) -> Column:
    def spec(name: str, width: int) -> Column:
        return F.struct(F.lit(name).alias("rollup"), F.lit(width).alias("width"))

    by_measure: dict[str, list[Column]] = {}
    for g in GAUGES:
        by_measure.setdefault(g.measure, []).append(spec(g.name, g.width))
    by_measure.setdefault(ENERGY, []).append(spec(COUNTER, HALF_HOUR))
    expr = None
    for name, specs in by_measure.items():
        cond = measure == F.lit(name)
        expr = F.when(cond, F.array(*specs)) if expr is None else expr.when(cond, F.array(*specs))
    return expr


def bucket_stats(measurements: DataFrame, flat: DataFrame, as_of, names: Iterable[str] = ROLLUPS,
                 in_order: bool = False) -> DataFrame:
    """The bucket aggregates of all five rollups, or of those named, in one scan and one shuffle.

    Each reading is routed to the rollups of its measure type (a temperature
    reading feeds both the one- and five-minute rollups), bucketed at that
    rollup's width and aggregated once. Counter rows are keyed by tag; gauge
    rows pool their tags. The result carries a ``rollup`` column and a ``month``
    key of its bucket, and feeds :func:`gauge_part` and the dashboard.

    The readings are shuffled by half hour, which holds whole buckets of every width, before they
    get their names and are grouped: most buckets have a reading or two, so aggregates would be
    many times larger than the readings. With ``in_order``, each task has one span of time.
    """
    measures = sorted({g.measure for g in GAUGES if g.name in names} | ({ENERGY} if COUNTER in names else set()))
    facts = within_horizon(measurements, as_of).select("timestamp", "tag_id", "value")
    wanted = facts.join(_rollup_tags(flat, measures).select("tag_id"), "tag_id", "left_semi")
    half_hour = time_bucket(F.col("timestamp"), HALF_HOUR)
    spread = wanted.repartitionByRange if in_order else wanted.repartition
    # The half hour is worked out again on arrival, as it would add a tenth to what is moved.
    moved = spread(tasks_for(wanted, READINGS_PER_TASK), half_hour).withColumn("half_hour", half_hour)
    readings = rollup_input(moved, flat, measures, as_of)
    routed = readings.withColumn("spec", F.explode(_spec_array(F.col("measure_type_name")))).where(F.col("spec.rollup").isin(*names))
    width_us = F.col("spec.width").cast("long") * F.lit(1_000_000)
    us = F.unix_micros(F.col("timestamp"))
    is_counter = F.col("spec.rollup") == F.lit(COUNTER)
    keyed = routed.select(
        F.col("spec.rollup").alias("rollup"),
        F.timestamp_micros(us - F.pmod(us, width_us)).alias("time_bucket"),
        *GAUGE_KEYS[1:],
        F.when(is_counter, F.col("tag_id")).alias("tag_id"),
        "half_hour",
        "timestamp",
        "value",
    )
    stats = keyed.groupBy("half_hour", "rollup", *GAUGE_KEYS, "tag_id").agg(
        *_gauge_aggs(),
        F.max_by("value", "timestamp").alias("last_value"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return stats.drop("half_hour").withColumn("month", month_key(F.col("time_bucket")))


def gauge_part(stats: DataFrame, name: str) -> DataFrame:
    """One gauge rollup from :func:`bucket_stats` output (with its ``month`` key)."""
    return stats.filter(F.col("rollup") == F.lit(name)).select(*GAUGE_COLUMNS, "month")


def closing_values(measurements: DataFrame, flat: DataFrame, as_of: dt.date | str) -> DataFrame:
    """``half_hour_bucket, tag_id, last_value, last_timestamp, month`` of the active energy meters, without names."""
    facts = within_horizon(measurements, as_of).select("timestamp", "tag_id", "value")
    metered = facts.join(_rollup_tags(flat, [ENERGY]).select("tag_id"), "tag_id", "left_semi")
    closing = last_per_bucket(metered, HALF_HOUR).withColumnRenamed("bucket", "half_hour_bucket")
    return closing.withColumn("month", month_key(F.col("half_hour_bucket")))


def counter_part(flagged: DataFrame, flat: DataFrame) -> DataFrame:
    """The counter rollup with its ``month`` key, in spans of time, from :func:`closing_values` with reset flags.

    Rows get their names last, as these are several times larger than the values. Of a meter that is
    registered at several places, the rows of the first one carry the flag.
    """
    meters = _active_tags(flat, [ENERGY]).distinct()
    first = F.row_number().over(Window.partitionBy("tag_id").orderBy(*GAUGE_KEYS[1:])) == 1
    names = broadcast_if_small(meters.withColumn("first", first))
    named = flagged.repartitionByRange("month", "half_hour_bucket").join(names, "tag_id")
    return named.withColumn("monthly_reset", F.col("monthly_reset") & F.col("first")).select(*COUNTER_COLUMNS, "month")


def month_edges(counter: DataFrame) -> DataFrame:
    """The first and last closing value of each meter and month of a counter rollup.

    ``flagged`` is the reset flag of a first one and null for a last one. Resets at the borders of
    months follow from these values alone.
    """
    value = ["half_hour_bucket", "last_value"]
    ends = counter.groupBy("month", "tag_id").agg(
        F.min(F.struct("half_hour_bucket", (~F.col("monthly_reset")).alias("steady"), "last_value")).alias("first"),
        F.max(F.struct(*value)).alias("last"),
    )
    firsts = ends.select("month", "tag_id", *(f"first.{c}" for c in value), (~F.col("first.steady")).alias("flagged"))
    lasts = ends.where("last.half_hour_bucket > first.half_hour_bucket").select(
        "month", "tag_id", *(f"last.{c}" for c in value), F.lit(None).cast("boolean").alias("flagged"))
    return firsts.unionByName(lasts)
