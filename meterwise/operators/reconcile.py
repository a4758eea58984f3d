"""Comparing stored readings with those of the archived files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.operators.upsert import KEY
from meterwise.session import broadcast_if_small


def disagreements(stored: DataFrame, archived: DataFrame) -> DataFrame:
    """Every ``(timestamp, tag_id)`` on which store and archive disagree, with a ``finding``.

    ``missing``: only the archive has it. ``different``: the values are unequal. ``extra``: only the
    store has it, though the archive covers that tag on that UTC day. Readings of tags and days that
    the archive does not cover are left out before anything is shuffled.
    """
    day = F.to_date("timestamp")
    covered = broadcast_if_small(archived.select("tag_id", day.alias("day")).distinct())
    known = stored.withColumn("day", day).join(covered, ["tag_id", "day"], "left_semi")
    sides = known.select(*KEY, F.col("value").alias("stored_value"), F.lit(True).alias("stored")).join(
        archived.select(*KEY, F.col("value").alias("archived_value"), F.lit(True).alias("archived")), KEY, "full")
    finding = (
        F.when(F.col("stored").isNull(), "missing").when(F.col("archived").isNull(), "extra")
        .when(~F.col("stored_value").eqNullSafe(F.col("archived_value")), "different")
    )
    return sides.select(*KEY, finding.alias("finding"), "stored_value", "archived_value").where("finding IS NOT NULL")
