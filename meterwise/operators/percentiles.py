"""Percentiles of any span of time from hourly summaries.

A summary is a KLL sketch: a small sample of an hour's values, chosen so that the rank of
any value can be told within a bound. Sketches can be merged without losing that bound, so
a month, or any other span of whole hours, is answered without reading its values again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.functions.buckets import month_key, time_bucket

# With this size a rank is off by less than 0.4 % of the values, in 99 of 100 cases. Up to this many values are kept as they are.
SKETCH_SIZE = 1000
HOUR = 3600
PLACE = ["building_id", "location_id", "measure_type_id"]


def hourly_summaries(readings: DataFrame) -> DataFrame:
    """``hour``, place, ``sample_count`` and ``sketch`` of the finite values; ``readings`` carry the place."""
    finite = readings.where(~F.isnan("value") & (F.abs("value") < float("inf")))
    return finite.groupBy(time_bucket(F.col("timestamp"), HOUR).alias("hour"), *PLACE).agg(
        F.count("*").alias("sample_count"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch")
    )


def percentiles(summaries: DataFrame, quantiles: dict[str, float], *groups: str) -> DataFrame:
    """The number of values and the quantiles of each group of summaries."""
    merged = summaries.groupBy(*groups).agg(
        F.sum("sample_count").alias("sample_count"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select(*groups, "sample_count", *(
        F.kll_sketch_get_quantile_double("sketch", F.lit(q).cast("double")).alias(name) for name, q in quantiles.items()
    ))


def monthly_percentiles(summaries: DataFrame) -> DataFrame:
    """Median and 95th percentile per UTC month and place."""
    by_month = summaries.withColumn("month", month_key(F.col("hour")))
    return percentiles(by_month, {"median": 0.5, "p95": 0.95}, "month", *PLACE)
