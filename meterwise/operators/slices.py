"""Time slices: working on long series of readings piece by piece.

A busy sensor can hold a large share of all readings, too many for one task to put in
order. Operations that look at a reading's neighbours in time therefore work on slices
of a series. Readings near the border of a slice are copied into the next or the previous
one, so that each slice holds all neighbours of its own readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SECOND = 1_000_000


def in_slices(df: DataFrame, seconds: int, carry_on: int = 0, carry_back: int = 0) -> DataFrame:
    """Add ``slice``, the start of the slice in microseconds, and ``own``.

    Rows in the last ``carry_on`` seconds of a slice are repeated in the next one, and rows
    in the first ``carry_back`` seconds in the one before; ``own`` is false for these copies.
    """
    if max(carry_on, carry_back) > seconds:
        raise ValueError("a slice must be at least as long as the neighbours reach")
    width, us = seconds * SECOND, F.unix_micros("timestamp")
    offset = F.pmod(us, F.lit(width))
    start = us - offset
    copies = [F.struct(start.alias("slice"), F.lit(True).alias("own"))]
    if carry_on:
        copies.append(F.when(offset >= width - carry_on * SECOND, F.struct((start + width).alias("slice"), F.lit(False).alias("own"))))
    if carry_back:
        copies.append(F.when(offset < carry_back * SECOND, F.struct((start - width).alias("slice"), F.lit(False).alias("own"))))
    if len(copies) == 1:
        return df.withColumns({"slice": start, "own": F.lit(True)})
    place = F.explode(F.filter(F.array(*copies), lambda c: c.isNotNull()))
    return df.select("*", place.alias("_place")).select(*df.columns, "_place.slice", "_place.own")
