"""Merging validated readings into stored measurements.

The key is ``(timestamp, tag_id)``. Among several updates of one key the latest
delivery wins, ordered by ``(file_time, file, row, col)``; an update replaces a
stored value, and stored keys without an update keep theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["timestamp", "tag_id"]
DELIVERY_ORDER = ["file_time", "file", "row", "col"]


def latest_updates(updates: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One update per key: the one greatest in delivery order.

    A partial aggregate, so repeated keys collapse map-side before the shuffle.
    """
    by = order or DELIVERY_ORDER
    return updates.groupBy(*KEY).agg(F.max_by("value", F.struct(*by)).alias("value"))


def latest_deliveries(updates: DataFrame) -> DataFrame:
    """:func:`latest_updates` with the delivery that each value came in."""
    last = updates.groupBy(*KEY).agg(F.max(F.struct(*DELIVERY_ORDER, "value")).alias("last"))
    return last.select(*KEY, "last.value", *(f"last.{c}" for c in DELIVERY_ORDER))


def merge_deliveries(rows: DataFrame) -> DataFrame:
    """Stored and arriving readings of the same months, merged as in :func:`latest_deliveries`.

    ``arriving`` tells them apart. A key with an arriving reading keeps the latest delivery of all,
    where stored readings without a delivery are older than any; other keys stay as they are stored.
    Rows that are already spread and sorted by month, tag and time are not moved again.
    """
    delivered = F.col("arriving") | F.col("file_time").isNotNull()
    by_key = Window.partitionBy("month", "tag_id", "timestamp").orderBy(
        delivered.desc(), *(F.col(c).desc() for c in [*DELIVERY_ORDER, "value"]))
    renewed = F.max("arriving").over(by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    placed = rows.withColumns({"renewed": renewed, "place": F.row_number().over(by_key)})
    return placed.where("place = 1 OR NOT renewed").drop("renewed", "place", "arriving")


def upsert(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Stored rows whose key has no update, plus every (deduplicated) update.

    ``updates`` must already hold one row per key (see :func:`latest_updates`).
    Applying the same updates twice gives the same rows as applying them once. Both sides
    are read once and brought together by key, so costly updates are not worked out again.
    """
    cols = ["timestamp", "tag_id", "value"]
    rows = current.select(*cols, F.lit(False).alias("arriving")).unionByName(updates.select(*cols, F.lit(True).alias("arriving")))
    renewed = F.max("arriving").over(Window.partitionBy(*KEY))
    return rows.withColumn("renewed", renewed).where("arriving OR NOT renewed").select(*cols)
