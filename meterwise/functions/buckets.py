"""Time buckets and calendar-month keys.

Buckets are computed from epoch microseconds, so they do not depend on the
session time zone: a bucket of ``width`` seconds is half-open and labelled by
its start, aligned to 1970-01-01 00:00 UTC. Month keys are UTC months; jobs run
with the session zone set to UTC (see :func:`meterwise.session.configure`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
FIVE_MINUTES = 300
HALF_HOUR = 1800


def time_bucket(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned, half-open bucket of ``seconds`` holding ``ts``."""
    if seconds <= 0:
        raise ValueError("bucket width must be positive")
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(seconds * 1_000_000)))


def minute_bucket(ts: Column) -> Column:
    """``ts`` truncated to its UTC minute."""
    return time_bucket(ts, MINUTE)


def month_key(ts: Column) -> Column:
    """Zero-padded UTC ``yyyy_MM`` key of the month holding ``ts``."""
    return F.date_format(ts, "yyyy_MM")


def month_start(ts: Column) -> Column:
    """First instant of the UTC month holding ``ts``."""
    return F.to_timestamp(F.trunc(ts, "month"))


def month_end(ts: Column) -> Column:
    """First instant of the UTC month after the one holding ``ts``."""
    return F.to_timestamp(F.add_months(F.trunc(ts, "month"), 1))


def horizon_start(as_of: dt.date | str, years: int = 2) -> Column:
    """Midnight UTC of the date ``years`` calendar years before ``as_of``.

    Month arithmetic clamps to the month's last day, so 2024-02-29 gives 2022-02-28.
    """
    as_of_date = F.to_date(F.lit(str(as_of)))
    return F.to_timestamp(F.add_months(as_of_date, -12 * years))


def horizon_month(as_of: dt.date | str, years: int = 2) -> str:
    """The ``yyyy_MM`` key of the first month the horizon touches, for partition pruning."""
    day = dt.date.fromisoformat(str(as_of))
    month_index = day.year * 12 + (day.month - 1) - 12 * years
    return f"{month_index // 12:04d}_{month_index % 12 + 1:02d}"
