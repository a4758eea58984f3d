"""Rollup refresh: full recomputation, and restating only touched months.

Both paths aggregate the stored readings for each rollup apart, with
:func:`meterwise.operators.rollups.bucket_stats` and :func:`~meterwise.operators.rollups.closing_values`. Reading them
again costs little next to storing the aggregates of all rollups, which are many times larger than the
readings, and moving them once more in order to write them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.operators.rollups import (
    COUNTER,
    GAUGES,
    ROLLUPS,
    bucket_stats,
    closing_values,
    counter_part,
    flag_resets,
    gauge_part,
    month_edges,
)
from meterwise.plans.store import Store
from meterwise.session import cut_lineage, run_together, staging


def _as_date(as_of: dt.date | str) -> dt.date:
    return as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))


def refresh_rollups(store: Store, as_of: dt.date | str, now: dt.datetime | None = None) -> DataFrame:
    """Recompute all five rollups for ``as_of`` and replace each stored table whole.

    Nothing from an earlier refresh survives, even in months that are now empty.
    All five become current together; a failed refresh changes nothing.
    Returns ``rollup, row_count`` of the stored tables afterwards.
    """
    as_of = _as_date(as_of)
    readings, flat = store.measurements(), cut_lineage(store.flat_catalog())
    writes = _gauge_writes(store, readings, flat, as_of)
    writes.append(lambda: store.write_rollup(COUNTER, counter_part(_flagged(closing_values(readings, flat, as_of)), flat), spread=False))
    with store.transaction():
        run_together(writes)
        store.record_refresh(as_of, now or dt.datetime.now(dt.timezone.utc))
    return rollup_counts(store)


def _flagged(closing: DataFrame) -> DataFrame:
    return flag_resets(closing, "half_hour_bucket", "last_value", "monthly_reset")


def _gauge_writes(store: Store, readings: DataFrame, flat: DataFrame, as_of: dt.date, months: list[str] | None = None) -> list:
    def write(name: str) -> None:
        stats = bucket_stats(readings, flat, as_of, [name], in_order=True)
        store.write_rollup(name, gauge_part(stats, name), months, spread=False)

    return [(lambda g=g: write(g.name)) for g in GAUGES]


def restate_months(store: Store, as_of: dt.date | str, months: Iterable[str], now: dt.datetime | None = None) -> DataFrame:
    """Bring the rollups up to date after readings of ``months`` changed.

    Gauge buckets never cross a UTC month, so only the touched months of the
    gauge rollups are recomputed and rewritten. A changed closing value can flip
    the reset flag of the next bucket in any later month. That bucket is its meter's first
    of the month, so the flags of touched months are worked out together with
    the first and last closing values of the others. Of the untouched months, only
    those where a flag changed are rewritten.
    """
    as_of = _as_date(as_of)
    touched = sorted(set(months))
    if store.last_as_of() != as_of:
        return refresh_rollups(store, as_of, now)
    if not touched:
        return rollup_counts(store)
    readings, flat = store.measurements(touched), cut_lineage(store.flat_catalog())
    others = store.rollup(COUNTER, store.months_of(f"rollups/{COUNTER}") - set(touched))
    with staging(store.spark) as stage, store.transaction():
        values = closing_values(readings, flat, as_of).unionByName(month_edges(others), allowMissingColumns=True)
        values = stage(_flagged(values))
        flips = values.where("flagged <> monthly_reset").select("month", "half_hour_bucket", "tag_id", F.col("monthly_reset").alias("flipped"))
        later = [r["month"] for r in flips.select("month").distinct().collect()]
        counter = values.filter(F.col("month").isin(touched)).drop("flagged")
        if later:
            counter = counter.unionByName(_with_flips(store.rollup(COUNTER, later), flips))
        writes = _gauge_writes(store, readings, flat, as_of, touched)
        writes.append(lambda: store.write_rollup(COUNTER, counter_part(counter, flat), touched + later, spread=False))
        run_together(writes)
        store.record_refresh(as_of, now or dt.datetime.now(dt.timezone.utc))
    return rollup_counts(store)


def _with_flips(stored: DataFrame, flips: DataFrame) -> DataFrame:
    """Closing values of a stored counter rollup, with the reset flags that changed."""
    bucket = ["month", "half_hour_bucket", "tag_id"]
    closing = stored.groupBy(*bucket, "last_value", "last_timestamp").agg(F.max("monthly_reset").alias("monthly_reset"))
    flag = F.coalesce("flipped", "monthly_reset")
    return closing.join(flips, bucket, "left").withColumn("monthly_reset", flag).drop("flipped")


def rollup_counts(store: Store) -> DataFrame:
    parts = [store.rollup(name).select(F.lit(name).alias("rollup")) for name in ROLLUPS]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    counts = stacked.groupBy("rollup").agg(F.count(F.lit(1)).alias("row_count"))
    names = store.spark.createDataFrame([(n,) for n in ROLLUPS], "rollup string")
    return names.join(counts, "rollup", "left").select(
        "rollup", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")
    )


def stored_rollups(store: Store) -> dict[str, DataFrame]:
    return {name: store.rollup(name).drop("month") for name in ROLLUPS}
