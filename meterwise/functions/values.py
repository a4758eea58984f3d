"""Cell values to doubles, and cells to display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterwise.functions.timeparse import trim_ws

# Full-width digits and their ASCII counterparts, read as the same digits.
FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

# Optional sign, digits with an optional point and fraction, optional exponent.
NUMERIC_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def numeric_text(text: Column) -> Column:
    """Parse numeric text to a double; null for anything else (``1,000``, ``nan``, ``1d``)."""
    t = trim_ws(F.translate(text, FULL_WIDTH_DIGITS, ASCII_DIGITS))
    return F.when(t.rlike(NUMERIC_TEXT), t.try_cast("double"))


def parse_value(kind: Column, num: Column, text: Column) -> Column:
    """The double of a value cell: numbers as stored, booleans as 1.0/0.0, numeric text."""
    return (
        F.when(kind.isin("number", "bool"), num)
        .when(kind == "string", numeric_text(text))
    )


def number_text(num: Column) -> Column:
    """A number as text: whole numbers without a fraction (3 gives '3'), others in decimal."""
    whole = num.isNotNull() & (F.abs(num) < F.lit(1e15)) & (num == F.floor(num))
    return F.when(whole, F.floor(num).cast("string")).otherwise(num.cast("string"))


def cell_text(kind: Column, num: Column, text: Column, stamp: Column) -> Column:
    """Render any cell as text, for reports of what a cell held."""
    return (
        F.when(kind.isin("string", "error"), text)
        .when(kind == "number", number_text(num))
        .when(kind == "bool", F.when(num != 0, F.lit("TRUE")).otherwise(F.lit("FALSE")))
        .when(kind == "datetime", F.date_format(stamp, "yyyy-MM-dd HH:mm:ss"))
        .when(kind == "time", F.date_format(stamp, "HH:mm:ss"))
    )


def integer_of(kind: Column, num: Column, text: Column) -> Column:
    """An id cell as a 64-bit integer, truncated toward zero; text is parsed likewise.

    Null if absent, unparsable or out of range.
    """
    value = F.when(kind == "number", num).when(kind == "string", numeric_text(text))
    in_range = F.abs(value) < F.lit(9.2e18)
    return F.when(in_range, F.when(value < 0, F.ceil(value)).otherwise(F.floor(value))).cast("long")
