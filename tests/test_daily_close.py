"""Daily figures equal a plain count over all readings, however the stream is cut."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from meterwise.plans.store import Store
from meterwise.session import fresh_dir
from meterwise.streaming import daily_close

UTC = dt.timezone.utc
CLOSING = daily_close.Closing("Asia/Tokyo", 2)
SCHEMA = "file string, file_time timestamp, row int, col int, tag_id long, timestamp timestamp, value double, arrived_at timestamp"


def _deliveries():
    """Made-up files of a few readings each, in order of arrival; some come days late or exactly at the closing time."""
    choose, files = random.Random(8), []
    for number in range(40):
        first = dt.datetime(2025, 3, 1, tzinfo=UTC) + dt.timedelta(hours=choose.randrange(0, 120, 5))
        delay = choose.choice([dt.timedelta(hours=8), dt.timedelta(days=2), dt.timedelta(days=4)])
        arrived = dt.datetime(2025, 3, 4, 15, tzinfo=UTC) if number % 10 == 0 else first + delay
        rows = [(f"f{number % 30}", first + dt.timedelta(minutes=number), row, 4, choose.randrange(3), first + dt.timedelta(hours=row), float(choose.randrange(50)), arrived) for row in range(6)]
        files.append(rows)
    start = dt.datetime(2025, 3, 1, tzinfo=UTC)
    files[0] = [("only late", start, 1, 4, 7, start, 1.0, start + dt.timedelta(days=5))]
    files.sort(key=lambda rows: rows[0][-1])
    newest = files[-1][0][-1]
    # The day of the last file is still open at the end.
    return [*files, [("last", newest, 1, 4, 1, newest - dt.timedelta(hours=1), 3.0, newest)]]


def _expected(files):
    used, late = defaultdict(dict), defaultdict(int)
    for file, file_time, row, col, tag, time, value, arrived in (r for rows in files for r in rows):
        day = (time + dt.timedelta(hours=9)).date()
        closes = dt.datetime.combine(day, dt.time(), UTC) + dt.timedelta(days=3, hours=-9)
        if arrived >= closes:
            late[day, tag] += 1
        else:
            used[day, tag][time] = max(used[day, tag].get(time, ()), (file_time, file, row, col, value))
    found = set()
    for key in used.keys() | late.keys():
        values = [v[-1] for v in used[key].values()] if key in used else []
        some = (min(values), max(values), round(sum(values) / len(values), 6)) if values else (None, None, None)
        found.add((*key, len(values), *some, late.get(key, 0)))
    return found


@pytest.mark.parametrize("cuts", [[41], [7, 8, 25, 41]])
def test_figures_do_not_depend_on_the_batches(spark, cuts):
    files, store, start = _deliveries(), Store(spark, fresh_dir(spark, "daily-close")), 0
    for end in cuts:
        part = files[start:end]
        # Each batch is delivered twice, as after a crash.
        for _ in range(2):
            daily_close.take_in(store, spark.createDataFrame([r for rows in part for r in rows], SCHEMA), part[-1][0][-1], CLOSING)
        start = end
    rows = [tuple(r) for r in daily_close.daily_figures(store, CLOSING).collect()]
    got = {(*r[:5], None if r[5] is None else round(r[5], 6), r[6]) for r in rows}
    assert len(rows) == len(got) and got == _expected(files)
    assert store.months_of("daily_figures") and store.months_of("open_readings")
    assert any(late for *_, late in got) and any(n == 0 for _, _, n, *_ in got)
