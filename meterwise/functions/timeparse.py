"""Date and time cells of logger sheets to calendar dates, clock seconds and instants.

Logger exports disagree on how they store a reading's date and time: spreadsheet
day serials, date-styled cells or text in several layouts. Every function here is
a pure Column expression, so parsing stays inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of spreadsheet serial dates (the 1900 system as spreadsheets count it).
SERIAL_EPOCH = dt.date(1899, 12, 30)
# Serials of 0001-01-01 and 9999-12-31; anything outside is not a date.
SERIAL_MIN, SERIAL_MAX = -693593, 2958465

_WS = r"^[\s\u3000]+|[\s\u3000]+$"


def _padded(pattern: str) -> str:
    """A whole-text pattern that also takes white space around it, so the text need not be trimmed first."""
    return rf"^[\s\u3000]*{pattern}[\s\u3000]*$"


# Text date layouts, tried in this order: y-M-d, y/M/d, yyyyMMdd, M/d/y
# (four-digit year, one- or two-digit month and day).
_YMD_DASH = _padded(r"(\d{4})-(\d{1,2})-(\d{1,2})")
_YMD_SLASH = _padded(r"(\d{4})/(\d{1,2})/(\d{1,2})")
_YMD_COMPACT = _padded(r"(\d{4})(\d{2})(\d{2})")
_MDY_SLASH = _padded(r"(\d{1,2})/(\d{1,2})/(\d{4})")

# Clock text H[:M[:S]] of unsigned integers; parts after the third are ignored.
_CLOCK = _padded(r"(\d+)(?::(\d+)(?::(\d+)(?::.*)?)?)?")


def trim_ws(text: Column) -> Column:
    """Strip leading and trailing white space, including the ideographic space."""
    return F.regexp_replace(text, _WS, "")


def _ymd(y: Column, m: Column, d: Column) -> Column:
    iso = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.try_to_date(iso, "yyyy-MM-dd")


def _text_date(text: Column) -> Column:
    def g(pattern: str, i: int) -> Column:
        return F.regexp_extract(text, pattern, i)

    return (
        F.when(text.rlike(_YMD_DASH), _ymd(g(_YMD_DASH, 1), g(_YMD_DASH, 2), g(_YMD_DASH, 3)))
        .when(text.rlike(_YMD_SLASH), _ymd(g(_YMD_SLASH, 1), g(_YMD_SLASH, 2), g(_YMD_SLASH, 3)))
        .when(text.rlike(_YMD_COMPACT), _ymd(g(_YMD_COMPACT, 1), g(_YMD_COMPACT, 2), g(_YMD_COMPACT, 3)))
        .when(text.rlike(_MDY_SLASH), _ymd(g(_MDY_SLASH, 3), g(_MDY_SLASH, 1), g(_MDY_SLASH, 2)))
    )


def parse_date(kind: Column, num: Column, text: Column, stamp: Column) -> Column:
    """Calendar date of a date cell, or null.

    number: the serial's whole days after 1899-12-30 (a fraction is dropped);
    datetime: its date; string: the first matching text layout; others: null.
    """
    serial = F.when(
        num.between(SERIAL_MIN, SERIAL_MAX),
        F.date_add(F.lit(SERIAL_EPOCH), F.floor(num).cast("int")),
    )
    return (
        F.when(kind == "number", serial)
        .when(kind == "datetime", F.to_date(stamp))
        .when(kind == "string", _text_date(text))
    )


def _clock_seconds(stamp: Column) -> Column:
    return F.hour(stamp) * 3600 + F.minute(stamp) * 60 + F.second(stamp)


def _text_seconds(text: Column) -> Column:
    def part(i: int) -> Column:
        raw = F.regexp_extract(text, _CLOCK, i)
        return F.when(raw == "", F.lit(0).cast("long")).otherwise(raw.try_cast("long"))

    h, m, s = part(1), part(2), part(3)
    ok = text.rlike(_CLOCK) & (h < 24) & (m < 60) & (s < 60)
    return F.when(ok, h * 3600 + m * 60 + s)


def parse_time_seconds(kind: Column, num: Column, text: Column, stamp: Column) -> Column:
    """Seconds after midnight of a time cell, or null.

    number: a day fraction in [0, 1), rounded to the millisecond and then cut to
    whole seconds, so 780/86400 gives 780 rather than 779, and the last instant of
    a day may give 86400; datetime and time: the
    clock, without sub-seconds; string: ``H[:M[:S]]`` with every part in range.
    """
    frac_seconds = F.floor(F.round(num * F.lit(86400.0), 3))
    from_number = F.when((num >= 0) & (num < 1), frac_seconds)
    return (
        F.when(kind == "number", from_number)
        .when(kind.isin("datetime", "time"), _clock_seconds(stamp))
        .when(kind == "string", _text_seconds(text))
    ).cast("int")


def strict_time_seconds(kind: Column, num: Column, text: Column, stamp: Column) -> Column:
    """Seconds after midnight as the original loader computed them.

    A numeric day fraction is split into hours, minutes and seconds in double
    arithmetic, each truncated in turn; this lands one second early for many
    whole minutes (780/86400 gives 00:12:59). Other kinds parse as usual.
    """
    hours = num * F.lit(24.0)
    h = F.floor(hours)
    minutes = (hours - h) * F.lit(60.0)
    m = F.floor(minutes)
    s = F.floor((minutes - m) * F.lit(60.0))
    from_number = F.when((num >= 0) & (num < 1), F.when(h < 24, h * 3600 + m * 60 + s))
    return (
        F.when(kind == "number", from_number)
        .when(kind.isin("datetime", "time"), _clock_seconds(stamp))
        .when(kind == "string", _text_seconds(text))
    ).cast("int")


def reading_timestamp(reading_date: Column, seconds_of_day: Column) -> Column:
    """The instant ``reading_date`` 00:00 UTC plus ``seconds_of_day``.

    Logger clocks are taken as UTC as they stand; nothing is converted. Null if
    either part is null.
    """
    epoch_seconds = F.unix_date(reading_date).cast("long") * 86400 + seconds_of_day
    return F.timestamp_seconds(epoch_seconds)
