"""Alarms while readings stream in: sensors that fall silent or leave their bounds.

Readings may come late and in any order, and a late one can split, shorten or undo an alarm of
long ago. The stream therefore keeps its state in the store: the readings by month, and
for each month the few facts that alarms follow from. These are the first and last reading
of each hour, and the readings at which a tag left its bounds or came back. A micro-batch
renews the facts of the months it touches, and derives the list of alarms from the facts of all months,
which are far fewer than the readings.

Readings, facts and alarms become current in one commit. A batch that is redone after a crash finds its
readings in place and changes nothing, so no alarm is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterwise import schemas
from meterwise.functions.buckets import month_key
from meterwise.operators.series import DAY
from meterwise.operators.slices import in_slices
from meterwise.operators.usage import SILENCE_SECONDS, hourly_spans, silences
from meterwise.operators.validation import range_verdict
from meterwise.plans.store import MONTH, Store
from meterwise.session import broadcast_if_small, cut_lineage

SPAN_STORE = T.StructType(schemas.READING_SPANS.fields + [MONTH])
CHANGE_STORE = T.StructType(schemas.BOUND_CHANGES.fields + [MONTH])


def bound_changes(readings: DataFrame, tags: DataFrame) -> DataFrame:
    """``tag_id, timestamp, outside`` of each day's first reading and of those where a tag left its bounds or came back.

    Bounds are inclusive, an unset one is open, and a missing number (NaN) is outside.
    """
    value = F.col("value")
    outside = F.isnan(value) | (range_verdict(value, F.col("min_value"), F.col("max_value")) != "ok")
    judged = readings.join(broadcast_if_small(tags.select("tag_id", "min_value", "max_value")), "tag_id").select(
        "tag_id", "timestamp", outside.alias("outside"))
    before = F.lag("outside").over(Window.partitionBy("tag_id", "slice").orderBy("timestamp", "outside"))
    changed = in_slices(judged, DAY).withColumn("before", before).where("before IS NULL OR before <> outside")
    return changed.select("tag_id", "timestamp", "outside")


def alarms_of(spans: DataFrame, changes: DataFrame, tags: DataFrame, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """The alarms of the given tags: ``tag_id, tag_code, kind, opened_at, closed_at`` (null while open).

    Silence counts until the newest reading of any tag.
    """
    names = broadcast_if_small(tags.select("tag_id", "tag_code"))
    now = F.lit(spans.agg(F.max("last")).first()[0]).cast("timestamp")
    silent = silences(spans.join(names, "tag_id", "left_semi"), now, silence_seconds).select(
        "tag_id", F.lit("silent").alias("kind"),
        F.timestamp_micros(F.unix_micros("silent_from") + silence_seconds * 1_000_000).alias("opened_at"), F.col("silent_until").alias("closed_at"))
    by_time = Window.partitionBy("tag_id").orderBy("timestamp", "outside")
    turns = (
        changes.join(names, "tag_id", "left_semi").withColumn("before", F.lag("outside").over(by_time))
        .where("before IS NULL OR before <> outside")
        .withColumn("closed_at", F.lead("timestamp").over(by_time))
    )
    outside = turns.where("outside").select("tag_id", F.lit("out_of_bounds").alias("kind"), F.col("timestamp").alias("opened_at"), "closed_at")
    return silent.unionByName(outside).join(names, "tag_id").select(*schemas.columns(schemas.ALARMS))


def renew_alarms(store: Store, months: Iterable[str] | None = None) -> None:
    """Bring the facts of ``months`` (or all) and the list of alarms up to date with the stored readings.

    After a change of the catalog, renew all months.
    """
    active = cut_lineage(store.read("tags").where("is_active"))
    readings = store.measurements(months).where("timestamp IS NOT NULL AND value IS NOT NULL")
    facts = [
        ("reading_spans", SPAN_STORE, hourly_spans(readings), "first"),
        ("bound_changes", CHANGE_STORE, bound_changes(readings, active), "timestamp"),
    ]
    with store.transaction():
        for name, _, rows, time in facts:
            store.write_months(name, rows.withColumn("month", month_key(F.col(time))), ["tag_id", time], months)
        spans, changes = (store.read_months(name, schema) for name, schema, *_ in facts)
        store.write("alarms", alarms_of(spans, changes, active))


def alarm_batch(store: Store):
    """The ``foreachBatch`` function of the alarm stream."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Of two readings of one tag and instant, that of the later batch counts, then the greater.
        delivery = {"file_time": F.timestamp_seconds(F.lit(batch_id)), "file": F.lit("stream"), "row": F.lit(0), "col": F.lit(0)}
        with store.transaction():
            months = store.upsert_measurements(batch.where("timestamp IS NOT NULL").withColumns(delivery))
            if months:
                renew_alarms(store, months)

    return handle


def start_alarms(readings: DataFrame, store: Store, checkpoint: str, available_now: bool = False,
                 processing_time: str = "1 minute") -> StreamingQuery:
    """Keep the store's ``alarms`` up to date with a stream of ``timestamp, tag_id, value``.

    ``available_now`` takes in what is waiting and stops. One job at a time may write to a store.
    """
    writer = readings.writeStream.foreachBatch(alarm_batch(store)).option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return writer.trigger(**trigger).start()
