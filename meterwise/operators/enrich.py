"""Star enrichment of readings and the rolling two-year horizon."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.functions.buckets import horizon_month, horizon_start
from meterwise.session import broadcast_if_small

ENRICHED_COLUMNS = [
    "timestamp", "tag_id", "value", "building_id", "building_name", "location_id", "location_name",
    "floor", "measure_type_id", "measure_type_name", "is_active",
]


def enrich(measurements: DataFrame, flat: DataFrame) -> DataFrame:
    """Attach each reading's tag, building, location and measure type.

    Readings of ids missing from the catalog vanish (inner join). The catalog
    side is broadcast only after its size has been checked.
    """
    dims = broadcast_if_small(flat.select(*[c for c in ENRICHED_COLUMNS if c not in ("timestamp", "value")]))
    return measurements.select("timestamp", "tag_id", "value").join(dims, "tag_id", "inner").select(*ENRICHED_COLUMNS)


def within_horizon(readings: DataFrame, as_of: dt.date | str, years: int = 2) -> DataFrame:
    """Readings from midnight ``years`` calendar years before ``as_of`` onward.

    There is no upper bound, and nothing is deleted. When the frame carries the
    ``month`` partition column, the same bound is put on it so whole months are
    pruned at the scan.
    """
    out = readings.filter(F.col("timestamp") >= horizon_start(as_of, years))
    if "month" in readings.columns:
        out = out.filter(F.col("month") >= F.lit(horizon_month(as_of, years)))
    return out
