"""Validation of candidate readings, reject reports and per-file counts.

Every rejected header, row or cell gets exactly one reason, in this order:
``unknown_tag`` (a header), ``bad_timestamp`` (a data row), then per cell
``bad_value``, ``below_min`` and ``above_max``. Blank cells are skipped silently.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.timeparse import parse_date, parse_time_seconds, reading_timestamp
from meterwise.functions.values import cell_text, parse_value
from meterwise.operators.sheet import CELL_KEY, DEFAULT_LAYOUT, FILE_KEY, ROW_KEY, LoggerLayout, is_header, present
from meterwise.session import broadcast_if_small, tasks_for

REASONS = ("unknown_tag", "bad_timestamp", "bad_value", "below_min", "above_max")


def is_missing(kind: Column, num: Column, text: Column) -> Column:
    no_number = kind.isin("number", "bool") & (num.isNull() | F.isnan(num))
    no_text = (kind == "string") & text.isNull()
    return ~F.coalesce(present(kind, text) & ~no_number & ~no_text, F.lit(False))


def drop_missing(cands: DataFrame) -> DataFrame:
    """Keep candidates whose cell exists, is not empty text and is not a NaN number.

    A cell without the value of its kind counts as empty. Zero and false are values and are kept.
    """
    return cands.filter(~is_missing(F.col("kind"), F.col("num"), F.col("text")))


def with_value(cands: DataFrame) -> DataFrame:
    """Attach the parsed double ``value`` (null means a bad value)."""
    return cands.withColumn("value", parse_value(F.col("kind"), F.col("num"), F.col("text")))


def range_verdict(value, lo, hi):
    """'below_min', 'above_max' or 'ok'; bounds are inclusive, a null bound is open.

    Bounds are compared as doubles, so a value equal to its bound passes.
    """
    lo_d, hi_d = lo.cast("double"), hi.cast("double")
    return (
        F.when(lo_d.isNotNull() & (value < lo_d), F.lit("below_min"))
        .when(hi_d.isNotNull() & (value > hi_d), F.lit("above_max"))
        .otherwise(F.lit("ok"))
    )


def value_verdict(value: Column, lo: Column, hi: Column) -> Column:
    """'bad_value' for a value that did not parse, else as :func:`range_verdict`."""
    return F.when(value.isNull(), F.lit("bad_value")).otherwise(range_verdict(value, lo, hi))


HEADER, DATE, TIME, VALUE = "header", "date", "time", "value"
CELLS_PER_TASK = 200_000


def judge_cells(cells: DataFrame, tags: DataFrame, layout: LoggerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Every cell of the logger files with its ``role`` and ``verdict``, in one pass over the cells.

    A header's verdict is ``ok`` or ``unknown_tag``. An invalid data row is reported at its date cell
    if the date does not parse, else at its time cell, as ``bad_timestamp``. A value's verdict is that
    of :func:`value_verdict`; it is null for blanks, and for values without a registered header or a
    valid row. All other cells have none.

    Cells are brought together by file, which is small. Each cell then finds the header of
    its column and the instant of its row there, without a join of cells with cells. Cells are
    parsed before that, so that no later filter parses them again: one half before the shuffle and
    one after it, as the JVM does not compile the code of all parsers in one stage.
    """
    kind, num, text, stamp, row, col = (F.col(c) for c in ("kind", "num", "text", "dt", "row", "col"))
    data = row >= layout.first_data_row
    role = (
        F.when((row == layout.tag_row) & layout.is_tag_col(col) & is_header(kind, num, text), HEADER)
        .when(data & (col == layout.date_col) & present(kind, text), DATE)
        .when(data & (col == layout.time_col) & present(kind, text), TIME)
        .when(data & layout.is_tag_col(col), VALUE)
    )
    # The numbers come first, as they are quicker to sort by than file names.
    in_column, in_row = Window.partitionBy("col", *FILE_KEY), Window.partitionBy("row", *FILE_KEY)
    placed = (
        cells.withColumn("role", role)
        .withColumns({
            "date": F.when(F.col("role") == DATE, parse_date(kind, num, text, stamp)),
            "code": F.when(F.col("role") == HEADER, cell_text(kind, num, text, stamp)),
        })
        .repartition(tasks_for(cells, CELLS_PER_TASK), *FILE_KEY)
        .withColumns({
            "seconds": F.when(F.col("role") == TIME, parse_time_seconds(kind, num, text, stamp)),
            "blank": is_missing(kind, num, text),
            "value": F.when(F.col("role") == VALUE, parse_value(kind, num, text)),
        })
        .withColumn("tag_code", F.max("code").over(in_column))
        .withColumns({
            "date": F.max("date").over(in_row), "seconds": F.max("seconds").over(in_row),
            "parts": F.max(F.when(F.col("role") == DATE, 1)).over(in_row) + F.max(F.when(F.col("role") == TIME, 1)).over(in_row),
        })
        .withColumn("timestamp", F.when(F.col("parts") == 2, reading_timestamp(F.col("date"), F.col("seconds"))))
    )
    lookup = broadcast_if_small(tags.select("tag_code", "tag_id", "min_value", "max_value"))
    known = placed.join(lookup, "tag_code", "left")
    no_value = F.col("blank") | F.col("timestamp").isNull() | F.col("tag_id").isNull()
    valued = known.withColumn("value", F.when(~no_value, F.col("value")))
    bad_row = (F.col("parts") == 2) & F.col("timestamp").isNull()
    verdict = (
        F.when(F.col("role") == HEADER, F.when(F.col("tag_id").isNull(), "unknown_tag").otherwise("ok"))
        .when((F.col("role") == DATE) & bad_row & F.col("date").isNull(), "bad_timestamp")
        .when((F.col("role") == TIME) & bad_row & F.col("date").isNotNull(), "bad_timestamp")
        .when((F.col("role") == VALUE) & ~no_value, value_verdict(F.col("value"), F.col("min_value"), F.col("max_value")))
    )
    return valued.withColumn("verdict", verdict).select(
        *CELL_KEY, "role", "verdict", "tag_code", "tag_id", "timestamp", "value", "kind", "num", "text", "dt")


def accepted(judged: DataFrame) -> DataFrame:
    """Readings that passed every check: ``file, file_time, row, col, tag_id, timestamp, value``."""
    return judged.filter((F.col("role") == VALUE) & (F.col("verdict") == "ok")).select(*CELL_KEY, "tag_id", "timestamp", "value")


def rejects(judged: DataFrame) -> DataFrame:
    """Every rejected header, data row and cell, with its reason."""
    # A number in a value column is shown as it is, whatever its date format.
    shown = F.when(F.col("role") != VALUE, F.col("dt"))
    return judged.filter(F.col("verdict") != "ok").select(
        *CELL_KEY, F.when(F.col("role").isin(HEADER, VALUE), F.col("tag_code")).alias("tag_code"),
        cell_text(F.col("kind"), F.col("num"), F.col("text"), shown).alias("raw_value"), F.col("verdict").alias("reason"),
    )


def ingest_counts(judged: DataFrame) -> DataFrame:
    """Per file: registered tag columns, rows with a valid timestamp, accepted readings.

    Files without headers or data get zeros.
    """
    passed = lambda role: F.count_if((F.col("role") == role) & (F.col("verdict") == "ok"))
    return judged.groupBy(*FILE_KEY).agg(
        passed(HEADER).alias("valid_tags"),
        F.count_if((F.col("role") == DATE) & F.col("timestamp").isNotNull()).alias("rows_processed"),
        passed(VALUE).alias("readings"),
    )


def reject_summary(judged: DataFrame) -> DataFrame:
    """Rows per file and reason, with accepted readings counted as 'accepted'."""
    reason = F.when(F.col("verdict") != "ok", F.col("verdict")).when((F.col("role") == VALUE) & (F.col("verdict") == "ok"), "accepted")
    reasons = judged.select(*FILE_KEY, reason.alias("reason")).where("reason IS NOT NULL")
    return reasons.groupBy(*FILE_KEY, "reason").agg(F.count(F.lit(1)).alias("n"))


def out_of_period(readings: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Accepted readings outside ``[start, end)``, with reason 'out_of_period'."""
    ts = F.col("timestamp")
    outside = (ts < F.lit(start)) | (ts >= F.lit(end))
    return readings.filter(outside).select(*CELL_KEY, "tag_id", "timestamp", F.lit("out_of_period").alias("reason"))


def within_period(readings: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Accepted readings inside ``[start, end)``; no bound means no limit."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("timestamp") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("timestamp") < F.lit(end))
    return readings.filter(cond)


def rejected_by_versions(readings: DataFrame, versions: DataFrame, replaced_at: list[dt.datetime]) -> DataFrame:
    """Stored readings that the tags in force at their time reject, with a ``verdict``.

    ``versions`` lists what each catalog revision changed about a tag. A tag's versions are
    joined as one list, in which each reading finds the last one before it, so every reading is
    joined once, however many revisions there are. ``replaced_at`` are the times of the
    revisions; ``in_force_since`` is the last one not after the reading.
    """
    long_ago = F.lit(-(1 << 62))
    changes = F.struct(F.coalesce(F.unix_micros("since"), long_ago).alias("since"), "path", "registered", "min_value", "max_value")
    lists = versions.groupBy("tag_id").agg(F.array_sort(F.collect_list(changes)).alias("versions"))
    us = F.unix_micros("timestamp")
    tag, value = F.col("tag"), F.col("value")
    verdict = (
        F.when(~F.coalesce(tag["registered"], F.lit(False)), "unknown_tag").when(F.isnan(value), "bad_value")
        .otherwise(range_verdict(value, tag["min_value"], tag["max_value"]))
    )
    judged = (
        readings.where("timestamp IS NOT NULL AND value IS NOT NULL")
        .join(broadcast_if_small(lists), "tag_id", "left")
        .withColumn("tag", F.try_element_at(F.filter("versions", lambda v: v["since"] <= us), F.lit(-1)))
        .withColumn("verdict", verdict)
        .where("verdict <> 'ok'")
    )
    times = F.array(*(F.lit(t).cast("timestamp") for t in replaced_at)).cast("array<timestamp>")
    since = F.array_max(F.filter(times, lambda t: t <= F.col("timestamp")))
    return judged.select("timestamp", "tag_id", "value", "verdict", since.alias("in_force_since"))
