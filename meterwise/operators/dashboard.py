"""The single feed the BI tool reads, and its capped, totally ordered page."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.operators.rollups import COUNTER, ENERGY, GAUGE_BY_NAME, GAUGES

DASHBOARD_COLUMNS = [
    "time_bucket", "building_name", "location_name", "floor", "data_type", "value",
    "min_value", "max_value", "sample_count",
]
BI_ROW_LIMIT = 5000


def gauge_branch(rollup: DataFrame, label: str) -> DataFrame:
    return rollup.select(
        "time_bucket", "building_name", "location_name", "floor",
        F.lit(label).alias("data_type"),
        F.col("avg_value").alias("value"),
        "min_value", "max_value", "sample_count",
    )


def counter_branch(rollup: DataFrame) -> DataFrame:
    return rollup.select(
        F.col("half_hour_bucket").alias("time_bucket"), "building_name", "location_name", "floor",
        F.lit(ENERGY).alias("data_type"),
        F.col("last_value").alias("value"),
        F.col("last_value").alias("min_value"),
        F.col("last_value").alias("max_value"),
        F.lit(1).cast("long").alias("sample_count"),
    )


def dashboard(rollups: dict[str, DataFrame]) -> DataFrame:
    """Stack the five rollups into one nine-column feed, keeping every row.

    A multiset union: identical rows from two meters at one location both stay.
    """
    parts = [gauge_branch(rollups[name], spec.label) for name, spec in GAUGE_BY_NAME.items()]
    parts.append(counter_branch(rollups[COUNTER]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_from_stats(stats: DataFrame) -> DataFrame:
    """The same feed straight from the shared bucket aggregates of all five rollups.

    The feed drops the reset flag, so no rollup needs to be finished first:
    each aggregate row is labelled by its rollup and projected once, which
    keeps the whole feed to one scan and one shuffle of the readings.
    """
    rollup = F.col("rollup")
    label = F.lit(ENERGY)
    for spec in reversed(GAUGES):
        label = F.when(rollup == F.lit(spec.name), F.lit(spec.label)).otherwise(label)
    counter = rollup == F.lit(COUNTER)
    last = F.col("last_value")
    return stats.select(
        "time_bucket", "building_name", "location_name", "floor",
        label.alias("data_type"),
        F.when(counter, last).otherwise(F.col("avg_value")).alias("value"),
        F.when(counter, last).otherwise(F.col("min_value")).alias("min_value"),
        F.when(counter, last).otherwise(F.col("max_value")).alias("max_value"),
        F.when(counter, F.lit(1).cast("long")).otherwise(F.col("sample_count")).alias("sample_count"),
    )


def dashboard_order() -> list:
    c = F.col
    return [
        c("time_bucket").desc_nulls_last(),
        c("building_name").asc_nulls_last(),
        c("location_name").asc_nulls_last(),
        c("floor").asc_nulls_last(),
        c("data_type").asc_nulls_last(),
        c("value").asc_nulls_last(),
        c("min_value").asc_nulls_last(),
        c("max_value").asc_nulls_last(),
        c("sample_count").asc_nulls_last(),
    ]


def dashboard_page(feed: DataFrame, limit: int = BI_ROW_LIMIT) -> DataFrame:
    """The first ``limit`` feed rows, newest first, in a total order, with a 1-based ``rank``.

    The limit is taken as a distributed top-k (each partition keeps its best
    ``limit`` rows), so only ``limit`` rows per partition ever move.
    """
    order = dashboard_order()
    top = feed.select(*DASHBOARD_COLUMNS).orderBy(*order).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *DASHBOARD_COLUMNS)
