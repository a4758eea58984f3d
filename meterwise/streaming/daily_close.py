"""Daily figures of each sensor from arriving logger files, final once a day is closed.

A day is a date on the loggers' clocks. It closes some days after its end, and readings from
files that arrived before that moment count. Then its figures are published and never change;
readings that come later go to a table of their own.

The store keeps the readings of open days only, one folder for each day, so a batch rewrites just
the days that it brings readings for. What is late depends on the file's arrival alone, so results
do not depend on how the stream is cut into batches. The stream must deliver files in the order of
their arrival. A batch that is redone after a crash changes nothing: readings of open days and late
readings are known by their cells, and published days are left alone.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterwise import schemas
from meterwise.operators.sheet import CELL_KEY, FILE_KEY
from meterwise.operators.upsert import latest_deliveries
from meterwise.operators.validation import within_period
from meterwise.plans.arrivals import decode_arrivals
from meterwise.plans.ingest import Period, validate_cells
from meterwise.plans.store import FIGURE_STORE, MEASUREMENT_STORE, Store
from meterwise.session import cut_lineage
from meterwise.sources.files import routed_arrivals

OPEN, CLOSED, LATE = "open_readings", "daily_figures", "late_readings"
DAY_KEY = ["day", "tag_id"]


@dataclass(frozen=True)
class Closing:
    """When days end and close: the time zone of the loggers' clocks, and the days until figures are final."""

    source_tz: str = "UTC"
    after_days: int = 7

    def day(self, timestamp: Column) -> Column:
        return F.to_date(F.from_utc_timestamp(timestamp, self.source_tz))

    def closes_at(self, day: Column) -> Column:
        return F.to_utc_timestamp(F.date_add(day, 1 + self.after_days).cast("timestamp"), self.source_tz)

    def is_closed(self, day: str, now: dt.datetime) -> bool:
        midnight = dt.datetime.combine(dt.date.fromisoformat(day) + dt.timedelta(days=1 + self.after_days), dt.time())
        return midnight.replace(tzinfo=ZoneInfo(self.source_tz)) <= now


def figures_of(readings: DataFrame) -> DataFrame:
    """Number, least, greatest and mean value for each ``day`` and tag."""
    value = F.col("value")
    return readings.groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).alias("readings"), F.min(value).alias("min_value"), F.max(value).alias("max_value"), F.avg(value).alias("avg_value"))


def take_in(store: Store, readings: DataFrame, arrived_to: dt.datetime, closing: Closing) -> None:
    """Add accepted readings with their ``arrived_at``, and publish the days closed at ``arrived_to``."""
    dated = readings.withColumn("day", closing.day(F.col("timestamp")))
    dated = cut_lineage(dated.withColumn("late", F.col("arrived_at") >= closing.closes_at(F.col("day"))))
    store.append_new(LATE, dated.where("late"), CELL_KEY)

    counting = dated.where("NOT late").withColumn("month", F.col("day").cast("string"))
    published = store.months_of(CLOSED)
    touched = {r["month"] for r in counting.select("month").distinct().collect()} - published
    with store.transaction():
        if touched:
            # The store's folders are days here.
            stored = store.read_months(OPEN, MEASUREMENT_STORE, touched)
            merged = latest_deliveries(stored.drop("month").unionByName(counting.where(F.col("month").isin(*touched)).select(*stored.drop("month").columns)))
            renewed = merged.withColumn("month", closing.day(F.col("timestamp")).cast("string"))
            store.write_months(OPEN, renewed.select(*schemas.columns(MEASUREMENT_STORE)), ["tag_id", "timestamp"], touched)
        closed = {day for day in store.months_of(OPEN) if closing.is_closed(day, arrived_to)}
        if closed:
            final = figures_of(_open_readings(store, closed)).withColumn("month", F.col("day").cast("string"))
            store.write_months(CLOSED, final, ["tag_id"], closed)
            store.drop_months(OPEN, closed)


def _open_readings(store: Store, days: set[str] | None = None) -> DataFrame:
    return store.read_months(OPEN, MEASUREMENT_STORE, days).withColumn("day", F.col("month").cast("date"))


def daily_figures(store: Store, closing: Closing) -> DataFrame:
    """Figures of all days so far, final or open, with the number of readings that came too late.

    A tag whose readings of a day all came too late has 0 readings and no values.
    """
    late = store.read(LATE, schemas.LATE_READINGS).withColumn("day", closing.day(F.col("timestamp")))
    figures = store.read_months(CLOSED, FIGURE_STORE).drop("month").unionByName(figures_of(_open_readings(store)))
    both = figures.join(late.groupBy(*DAY_KEY).agg(F.count(F.lit(1)).alias("late_readings")), DAY_KEY, "full")
    return both.select(*DAY_KEY, F.coalesce("readings", F.lit(0)).alias("readings"), "min_value", "max_value", "avg_value",
                       F.coalesce("late_readings", F.lit(0)).alias("late_readings"))


def start_daily_close(arrivals: DataFrame, store: Store, checkpoint: str, closing: Closing, period: Period | None = None,
                      available_now: bool = False, processing_time: str = "1 minute") -> StreamingQuery:
    """Keep daily figures of a stream of logger files that carry ``arrived_at``.

    Readings outside ``period`` are left out. ``available_now`` takes in what is waiting and stops.
    """
    start, end = period or (None, None)

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived_to = batch.agg(F.max(F.unix_micros("arrived_at"))).first()[0]
        if arrived_to is None:
            return
        cells, _ = decode_arrivals(routed_arrivals(batch))
        accepted = validate_cells(cells, store.read("tags")).accepted
        in_utc = accepted.withColumn("timestamp", F.to_utc_timestamp("timestamp", closing.source_tz))
        arrived = batch.select(F.col("path").alias("file"), F.col("modification_time").alias("file_time"), "arrived_at")
        now = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=arrived_to)
        take_in(store, within_period(in_utc, start, end).join(arrived, FILE_KEY), now, closing)

    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return arrivals.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(**trigger).start()
