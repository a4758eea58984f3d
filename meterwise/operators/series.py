"""Operations on series of readings that depend on the readings before and after.

All of them work on time slices (:mod:`meterwise.operators.slices`), so that a sensor with
very many readings is spread over tasks. Readings without a time or a value are no
readings. Of readings of one sensor at the same instant, the greater value comes later.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.buckets import time_bucket
from meterwise.operators.slices import SECOND, in_slices
from meterwise.session import broadcast_if_small

HOUR = 3600
DAY = 86_400
# The spread of normally distributed values is this many times their median distance.
NORMAL_SPREAD = 1.4826


def readings_of(readings: DataFrame, catalog: DataFrame, *columns: str) -> DataFrame:
    """Readings of the tags in ``catalog``, with ``columns`` of the catalog."""
    tags = broadcast_if_small(catalog.select("tag_id", *columns))
    return readings.select("timestamp", "tag_id", "value").where("timestamp IS NOT NULL AND value IS NOT NULL").join(tags, "tag_id")


def latest_before(left: DataFrame, right: DataFrame, key: str, max_age: int, tie: str) -> DataFrame:
    """Each row of ``left`` with ``match``: the latest row of ``right`` with the same ``key``.

    A match is not later than the row and at most ``max_age`` seconds older. Of several
    rows at that instant, the one with the smallest ``tie`` is taken. Without a match, or with a
    null key, ``match`` is null. Both sides have a ``timestamp``.

    Both series are merged in time order, and the last row of ``right`` is carried along. A
    slice starts with the rows of the slice before that are young enough to matter.
    """
    width = max(6 * max_age, HOUR)
    rows = in_slices(left.select(F.col(key).alias("key"), "timestamp", F.struct(*left.columns).alias("row")), width)
    others = right.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), "timestamp", F.struct(*right.columns).alias("other"))
    merged = rows.unionByName(in_slices(others, width, carry_on=max_age), allowMissingColumns=True)
    order = Window.partitionBy("key", "slice").orderBy("timestamp", F.col("row").isNotNull(), F.col(f"other.{tie}").desc(), "other")
    last = F.last("other", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    age = F.unix_micros("timestamp") - F.unix_micros("last.timestamp")
    found = merged.withColumn("last", last).where("row IS NOT NULL")
    return found.select("row.*", F.when((age <= max_age * SECOND) & F.col("key").isNotNull(), F.col("last")).alias("match"))


def hourly_means(readings: DataFrame, hold: int = HOUR) -> DataFrame:
    """The mean value of each tag in each hour, weighted by how long each value held.

    A value holds until the next reading of its tag, at most ``hold`` seconds. An infinite
    or missing number (NaN) holds no value, but ends the one before it.
    """
    sliced = in_slices(readings, DAY, carry_back=hold)
    following = F.lead("timestamp").over(Window.partitionBy("tag_id", "slice").orderBy("timestamp", "value"))
    start = F.unix_micros("timestamp")
    held = (
        sliced.withColumn("until", F.least(start + hold * SECOND, F.unix_micros(following)))
        .where(F.col("own") & ~F.isnan("value") & (F.abs("value") < float("inf")) & (F.col("until") > start))
        .select("tag_id", "value", start.alias("start"), "until")
    )
    hours = F.sequence(F.col("start") - F.pmod("start", F.lit(HOUR * SECOND)), F.col("until") - 1, F.lit(HOUR * SECOND))
    seconds = (F.least("until", F.col("hour") + HOUR * SECOND) - F.greatest("start", "hour")) / SECOND
    parts = held.withColumn("hour", F.explode(hours)).withColumn("seconds", seconds)
    return parts.groupBy(F.timestamp_micros("hour").alias("hour"), "tag_id").agg(
        (F.sum(F.col("value") * F.col("seconds")) / F.sum("seconds")).alias("mean_value"), F.sum("seconds").alias("held_seconds")
    )


def running_periods(readings: DataFrame, on_above: float, max_gap: int = HOUR) -> DataFrame:
    """The spans in which a tag's readings stay above ``on_above``, with no gap over ``max_gap`` seconds.

    Returns ``tag_id, started_at, ended_at, readings, energy``; the energy sums each reading but
    the last times the hours until the next one. Periods are found within days first. Only
    those that touch the first or last reading of their day can go on in another, so only
    these are put in order for a whole tag.
    """
    sliced = in_slices(readings, max(DAY, max_gap))
    in_day = Window.partitionBy("tag_id", "slice").orderBy("timestamp", "value")
    us, on = F.unix_micros("timestamp"), F.col("value") > on_above
    gap = us - F.lag(us).over(in_day)
    marked = sliced.select(
        "tag_id", "slice", "timestamp", "value", on.alias("on"), (F.lead(us).over(in_day) - us).alias("to_next"), gap.isNull().alias("first"),
        F.coalesce(~F.lag(on).over(in_day) | (gap > max_gap * SECOND), F.lit(True)).alias("new"),
    ).where("on")
    last = F.max(F.struct("timestamp", "value", F.col("to_next").isNull().alias("at_end"), "to_next"))
    periods = (
        marked.withColumn("period", F.count_if("new").over(in_day))
        .groupBy("tag_id", "slice", "period")
        .agg(
            F.min("timestamp").alias("started_at"), last.alias("last"), F.count("*").alias("readings"), F.max("first").alias("at_start"),
            F.sum(F.col("value") * F.coalesce("to_next", F.lit(0))).alias("energy"),
        )
        # What follows the last reading is another period or a gap.
        .select(
            "tag_id", "started_at", F.col("last.timestamp").alias("ended_at"), "readings", "at_start", "last.at_end",
            F.col("last.value").alias("last_value"), (F.col("energy") - F.col("last.value") * F.coalesce("last.to_next", F.lit(0))).alias("energy"),
        )
    )
    columns = ["tag_id", "started_at", "ended_at", "readings", (F.col("energy") / (HOUR * SECOND)).alias("energy")]
    inside = periods.where("NOT (at_start OR at_end)").select(*columns)
    by_time = Window.partitionBy("tag_id").orderBy("started_at")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(by_time))
    goes_on = F.col("at_start") & F.lag("at_end").over(by_time) & (pause <= max_gap * SECOND)
    joined = (
        periods.where("at_start OR at_end")
        .withColumn("goes_on", F.coalesce(goes_on, F.lit(False)))
        .withColumn("bridge", F.when(F.col("goes_on"), pause * F.lag("last_value").over(by_time)).otherwise(0.0))
        .withColumn("period", F.count_if(~F.col("goes_on")).over(by_time))
        .groupBy("tag_id", "period")
        .agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("readings").alias("readings"),
            F.sum(F.col("energy") + F.col("bridge")).alias("energy"),
        )
    )
    return inside.unionByName(joined.select(*columns))


def middle(ordered: list[float]) -> float:
    half = len(ordered) // 2
    return ordered[half] if len(ordered) % 2 else (ordered[half - 1] + ordered[half]) / 2


def median_distance(ordered: list[float], centre: float) -> float:
    """The median of the distances of ordered values from ``centre``.

    The nearest values stand side by side, so a bisection finds the half of them that is nearest.
    """
    count = len(ordered) // 2 + 1
    low, high = 0, len(ordered) - count
    while low < high:
        mid = (low + high) // 2
        if centre - ordered[mid] > ordered[mid + count] - centre:
            low = mid + 1
        else:
            high = mid
    first, last = abs(centre - ordered[low]), abs(ordered[low + count - 1] - centre)
    if len(ordered) % 2:
        return max(first, last)
    # The two greatest distances of this half are the middle ones of all.
    inner = abs(centre - ordered[low + 1]) if first > last else abs(ordered[low + count - 2] - centre)
    return (max(first, last) + max(min(first, last), inner)) / 2


def _find_outliers(radius: int, limit: float):
    """A function for ``mapInArrow`` over slices of series in time order."""

    def judge(time: int, value: float, ordered: list[float]) -> tuple | None:
        if not ordered:
            return time, value, None, None, 0
        median = middle(ordered)
        spread = median_distance(ordered, median)
        if math.isfinite(value) and abs(value - median) <= limit * spread:
            return None
        return time, value, median, spread, len(ordered)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        series, ordered, held, waiting = None, [], deque(), deque()
        found: list[tuple] = []

        def settle(before: float) -> None:
            """Judge the readings whose neighbours all came before this time."""
            while waiting and waiting[0][0] + radius < before:
                time, value = waiting.popleft()
                while held and held[0][0] < time - radius:
                    del ordered[bisect_left(ordered, held.popleft()[1])]
                outlier = judge(time, value, ordered)
                if outlier:
                    found.append((series[0], *outlier))

        def take() -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.int64()]
            columns = zip(*found) if found else [[]] * len(kinds)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k, from_pandas=False) for c, k in zip(columns, kinds)], ["tag_id", "us", "value", "median", "spread", "neighbours"]
            )

        for batch in batches:
            for tag, part, own, time, value in zip(*(batch[c].to_pylist() for c in ("tag_id", "slice", "own", "us", "value"))):
                if (tag, part) != series:
                    settle(math.inf)
                    series = tag, part
                    ordered.clear()
                    held.clear()
                settle(time)
                if math.isfinite(value):
                    insort(ordered, value)
                    held.append((time, value))
                if own:
                    waiting.append((time, value))
            yield take()
            found.clear()
        settle(math.inf)
        yield take()

    return find


def outliers(readings: DataFrame, radius: int = HOUR, times_spread: float = 3.0) -> DataFrame:
    """Readings far from the median of their tag's finite values within ``radius`` seconds.

    Far is more than ``times_spread`` times the spread, estimated by the median distance from
    the median. Infinite and missing numbers (NaN) are always reported. The values around a
    reading are kept in order while the window moves, so a task holds one window at a time.
    """
    sliced = in_slices(readings.select("tag_id", "timestamp", "value"), 6 * radius, radius, radius)
    ordered = (
        sliced.select("tag_id", "slice", "own", F.unix_micros("timestamp").alias("us"), "value")
        .repartition("tag_id", "slice")
        .sortWithinPartitions("tag_id", "slice", "us")
    )
    found = ordered.mapInArrow(
        _find_outliers(radius * SECOND, times_spread * NORMAL_SPREAD),
        "tag_id bigint, us bigint, value double, median double, spread double, neighbours bigint",
    )
    return found.select(F.timestamp_micros("us").alias("timestamp"), "tag_id", "value", "median", "spread", "neighbours")


def peak_power(readings: DataFrame, group: list[str], time_zone: str, window: int = 1800, step: int = 300) -> DataFrame:
    """The highest power of each group in a local month, over windows that start every ``step`` seconds.

    The power in a window is the sum of its meters' mean readings. Readings are summed by
    meter and step first, so each enters the overlapping windows as one of few sums.
    """
    steps = readings.groupBy(*group, "tag_id", time_bucket(F.col("timestamp"), step).alias("step")).agg(
        F.sum("value").alias("total"), F.count("*").alias("n"))
    starts = F.explode(F.array(*(F.timestamp_micros(F.unix_micros("step") - i * step * SECOND) for i in range(window // step))))
    meters = steps.withColumn("start", starts).groupBy(*group, "start", "tag_id").agg((F.sum("total") / F.sum("n")).alias("mean"))
    month = F.date_format(F.from_utc_timestamp("start", time_zone), "yyyy_MM")
    windows = meters.groupBy(*group, "start").agg(F.sum("mean").alias("power"))
    return windows.groupBy(month.alias("month"), *group).agg(
        F.max("power").alias("peak"), F.max_by("start", "power").alias("peak_start")
    )
