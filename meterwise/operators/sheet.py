"""Logger sheets, as long cell tables, to candidate readings.

A logger sheet is a wide grid: tag codes across one header row, one data row per
sampling instant with its date and time in the first two columns. All positions
are parameters of :class:`LoggerLayout`. Every function works on the long cell
table (one row per non-blank cell), so the reshaping is plain joins and
aggregates keyed by file, with no per-file Python.

A file is identified by ``(file, file_time)``: a corrected re-delivery under
the same name is a different file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.functions.timeparse import (
    parse_date,
    parse_time_seconds,
    reading_timestamp,
    strict_time_seconds,
)
from meterwise.functions.values import cell_text
from meterwise.session import broadcast_if_small

FILE_KEY = ["file", "file_time"]
ROW_KEY = FILE_KEY + ["row"]
CELL_KEY = ROW_KEY + ["col"]
CELL_FIELDS = ["kind", "num", "text", "dt"]


@dataclass(frozen=True)
class LoggerLayout:
    """Positions (1-based) of a data-logger export."""

    tag_row: int = 36
    first_tag_col: int = 4
    tag_col_step: int = 2
    first_data_row: int = 40
    date_col: int = 1
    time_col: int = 2

    def is_tag_col(self, col: Column) -> Column:
        return (col >= self.first_tag_col) & (F.pmod(col - self.first_tag_col, F.lit(self.tag_col_step)) == 0)


DEFAULT_LAYOUT = LoggerLayout()


def present(kind: Column, text: Column) -> Column:
    """A cell holds something: it exists and is not empty text."""
    return kind.isNotNull() & ~((kind == "string") & (text == ""))


def is_header(kind: Column, num: Column, text: Column) -> Column:
    """A cell names a tag: it is not 0, false or empty text."""
    return ~(((kind == "number") & (num == 0)) | ((kind == "bool") & (num == 0)) | ((kind == "string") & (text == "")))


def _cell_struct() -> Column:
    return F.struct(*[F.col(c) for c in CELL_FIELDS])


def logger_files(cells: DataFrame) -> DataFrame:
    """Distinct ``(file, file_time)`` of a cell table."""
    return cells.select(*FILE_KEY).distinct()


def tag_columns(cells: DataFrame, layout: LoggerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Header cells naming a tag: ``file, file_time, col, tag_code``.

    Only the header row at the stride positions counts. Number 0, boolean false
    and empty text are not headers; any other header is kept as stored (no
    trimming, case kept), numbers rendered as text.
    """
    kind, num, text = F.col("kind"), F.col("num"), F.col("text")
    return (
        cells.filter((F.col("row") == layout.tag_row) & layout.is_tag_col(F.col("col")))
        .filter(is_header(kind, num, text))
        .select(*FILE_KEY, "col", cell_text(kind, num, text, F.col("dt")).alias("tag_code"))
    )


def _tag_lookup(tags: DataFrame) -> DataFrame:
    return tags.select("tag_code", "tag_id", "min_value", "max_value")


def resolve_tags(headers: DataFrame, tags: DataFrame) -> DataFrame:
    """Headers matching a registered code exactly, with the tag's id and bounds.

    Inactive tags are registered too; only the rollups skip them.
    """
    lookup = broadcast_if_small(_tag_lookup(tags))
    return headers.join(lookup, "tag_code", "inner").select(
        *FILE_KEY, "col", "tag_code", "tag_id", "min_value", "max_value"
    )


def unknown_tags(headers: DataFrame, tags: DataFrame) -> DataFrame:
    """Headers whose code is not registered; their columns are ignored."""
    lookup = broadcast_if_small(tags.select("tag_code"))
    return headers.join(lookup, "tag_code", "left_anti").select(*FILE_KEY, "col", "tag_code")


def row_parts(cells: DataFrame, layout: LoggerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Data rows with their date and time cells as structs.

    A data row is at or below the first data row and has both a date and a time
    cell; a blank row in between does not end the data.
    """
    kind, text, col = F.col("kind"), F.col("text"), F.col("col")
    parts = (
        cells.filter(
            (F.col("row") >= layout.first_data_row)
            & col.isin(layout.date_col, layout.time_col)
            & present(kind, text)
        )
        .groupBy(*ROW_KEY)
        .agg(
            F.first(F.when(col == layout.date_col, _cell_struct()), ignorenulls=True).alias("date_cell"),
            F.first(F.when(col == layout.time_col, _cell_struct()), ignorenulls=True).alias("time_cell"),
        )
    )
    return parts.filter(F.col("date_cell").isNotNull() & F.col("time_cell").isNotNull())


def data_rows(cells: DataFrame, layout: LoggerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """``file, file_time, row, date_kind, time_kind`` of every data row."""
    return row_parts(cells, layout).select(
        *ROW_KEY,
        F.col("date_cell.kind").alias("date_kind"),
        F.col("time_cell.kind").alias("time_kind"),
    )


def _date_of(cell: str) -> Column:
    c = F.col(cell)
    return parse_date(c["kind"], c["num"], c["text"], c["dt"])


def _seconds_of(cell: str, strict: bool = False) -> Column:
    c = F.col(cell)
    fn = strict_time_seconds if strict else parse_time_seconds
    return fn(c["kind"], c["num"], c["text"], c["dt"])


def parse_dates(parts: DataFrame) -> DataFrame:
    return parts.select(*ROW_KEY, _date_of("date_cell").alias("reading_date"))


def parse_times(parts: DataFrame) -> DataFrame:
    return parts.select(*ROW_KEY, _seconds_of("time_cell").alias("seconds_of_day"))


def row_timestamps(parts: DataFrame, strict: bool = False) -> DataFrame:
    """Each data row's instant, or a null ``timestamp`` when the row is invalid.

    Keeps ``reading_date`` and ``seconds_of_day`` and both cells so that a bad
    row can be reported against the cell that broke it. With ``strict``, the
    original loader's behaviour is reproduced: a numeric time of exactly 0 drops
    the row, and numeric times are truncated stepwise.
    """
    if strict:
        t = F.col("time_cell")
        parts = parts.filter(~F.coalesce((t["kind"] == "number") & (t["num"] == 0), F.lit(False)))
    return (
        parts.withColumn("reading_date", _date_of("date_cell"))
        .withColumn("seconds_of_day", _seconds_of("time_cell", strict))
        .withColumn("timestamp", reading_timestamp(F.col("reading_date"), F.col("seconds_of_day")))
    )


def value_cells(cells: DataFrame, layout: LoggerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Cells in the data area at header positions; other columns never hold readings."""
    return cells.filter(
        (F.col("row") >= layout.first_data_row) & layout.is_tag_col(F.col("col"))
    ).select(*CELL_KEY, *CELL_FIELDS)


def candidates(
    cells: DataFrame,
    registered: DataFrame,
    timestamps: DataFrame,
    layout: LoggerLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Existing cells of registered columns in rows with a valid timestamp.

    Driven by the cells, so only cells that exist are paired with their header
    and row; blank positions are never materialized. The header side grows
    with the number of files, so no broadcast is forced: adaptive execution
    turns the join into a broadcast from the measured size of that side.
    """
    heads = registered.select(*FILE_KEY, "col", "tag_id", "tag_code", "min_value", "max_value")
    valid_rows = timestamps.filter(F.col("timestamp").isNotNull()).select(*ROW_KEY, "timestamp")
    return (
        value_cells(cells, layout)
        .join(heads, FILE_KEY + ["col"], "inner")
        .join(valid_rows, ROW_KEY, "inner")
    )


def unpivot_readings(
    cells: DataFrame,
    registered: DataFrame,
    timestamps: DataFrame,
    layout: LoggerLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """One candidate per valid data row and registered column, cell or not.

    A short row or a blank cell gives a candidate with null kind, num and text.
    The grid is exactly the output (rows times registered columns of a file),
    and existing cells are attached with an outer join on their position.
    """
    heads = registered.select(*FILE_KEY, "col", "tag_id")
    valid_rows = timestamps.filter(F.col("timestamp").isNotNull()).select(*ROW_KEY, "timestamp")
    grid = valid_rows.join(heads, FILE_KEY, "inner")
    return grid.join(value_cells(cells, layout), CELL_KEY, "left").select(
        *CELL_KEY, "tag_id", "timestamp", "kind", "num", "text"
    )
