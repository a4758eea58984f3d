"""Operations on series against plain versions that look at all pairs of readings."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

from pyspark.sql import functions as F

from meterwise.operators import percentiles, series, suggestions, usage
from meterwise.operators.rollups import ENERGY

START = dt.datetime(2025, 3, 31, 22, 0)
RANDOM = random.Random(1)
READING = "timestamp timestamp, tag_id long, value double"


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def test_latest_before_equals_a_nested_loop(spark):
    left = [(at(RANDOM.randrange(0, 20_000, 50)), i, RANDOM.choice([1, 1, 1, 2, 3, None])) for i in range(400)]
    right = [(at(RANDOM.randrange(0, 20_000, 50)), i, RANDOM.choice([1, 1, 2, None]), float(i)) for i in range(300)]
    found = series.latest_before(
        spark.createDataFrame(left, "timestamp timestamp, id long, place long"),
        spark.createDataFrame(right, "timestamp timestamp, other long, place long, value double"), "place", 600, tie="other",
    ).select("id", "match.other", "match.value").collect()
    for i, other, value in found:
        time, _, place = left[i]
        near = [(r[0], -r[1]) for r in right if r[2] == place is not None and time - dt.timedelta(seconds=600) <= r[0] <= time]
        assert other == (-max(near)[1] if near else None) and value == other
    assert len(found) == len(left)


def test_a_busy_key_is_spread_over_slices(spark):
    readings = spark.range(20_000).select(F.timestamp_seconds(F.col("id") * 60).alias("timestamp"), F.lit(3).alias("tag_id"), F.col("id").cast("double").alias("value"))
    plans = [series.latest_before(readings, readings, "tag_id", 600, "value"), series.hourly_means(readings), series.outliers(readings)]
    for plan in plans:
        text = plan._jdf.queryExecution().executedPlan().toString()
        spread = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
        # The deepest exchange moves the readings themselves; later ones move sums.
        assert "slice" in spread[-1], text


def test_outliers_equal_a_direct_computation(spark):
    values = [RANDOM.choice([1.0, 2.0, 2.5, 7.0, 40.0, math.nan, math.inf]) for _ in range(600)]
    times = sorted(RANDOM.sample(range(0, 90_000, 25), 600))
    alone = (at(900_000), math.nan)
    rows = [*((at(t), v) for t, v in zip(times, values)), alone]
    found = series.outliers(spark.createDataFrame([(t, 5, v) for t, v in rows], READING)).collect()
    want = {}
    for time, value in rows:
        near = [v for t, v in rows if abs(t - time) <= dt.timedelta(hours=1) and math.isfinite(v)]
        median = statistics.median(near) if near else None
        spread = statistics.median(abs(v - median) for v in near) if near else None
        if not math.isfinite(value) or abs(value - median) > 3 * 1.4826 * spread:
            want[time] = (median, spread, len(near))
    assert {r["timestamp"]: (r["median"], r["spread"], r["neighbours"]) for r in found} == want and want[alone[0]] == (None, None, 0)


def test_repeating_a_value_does_not_change_the_mean(spark):
    plain = [(at(0), 1, 10.0), (at(3000), 1, 20.0), (at(9000), 1, 30.0), (at(9900), 1, math.nan), (at(12000), 1, 1.0)]
    means = lambda rows: {(r["hour"], r["mean_value"], r["held_seconds"]) for r in series.hourly_means(spark.createDataFrame(rows, READING)).collect()}
    hour = lambda n: dt.datetime(2025, 3, 31, 22) + dt.timedelta(hours=n)
    assert means(plain) == means([*plain, (at(1234), 1, 10.0)]) == {
        (hour(0), (3000 * 10 + 600 * 20) / 3600, 3600.0), (hour(1), 20.0, 3000.0), (hour(2), 30.0, 900.0), (hour(3), 1.0, 2400.0), (hour(4), 1.0, 1200.0)}


def test_periods_cross_days_and_end_at_gaps(spark):
    on, off = 200.0, 100.0
    rows = [(0, on), (1800, on), (5400, on), (8000, on), (12_000, on), (13_000, off), (13_600, on), (200_000, on)]
    found = series.running_periods(spark.createDataFrame([(at(t), 1, v) for t, v in rows], READING), 150.0).collect()
    assert sorted((r["started_at"], r["ended_at"], r["readings"], round(r["energy"], 6)) for r in found) == [
        (at(0), at(8000), 4, round(on * 8000 / 3600, 6)), (at(12_000), at(12_000), 1, 0.0), (at(13_600), at(13_600), 1, 0.0), (at(200_000), at(200_000), 1, 0.0)]


def test_merged_summaries_stay_within_their_bound(spark):
    values = [RANDOM.gauss(20, 5) if i % 3 else float(i % 7) for i in range(60_000)]
    rows = [(at(i * 2), 1, v, 1, 2, 3) for i, v in enumerate(values)]
    readings = spark.createDataFrame(rows, f"{READING}, building_id long, location_id long, measure_type_id long")
    summaries = percentiles.hourly_summaries(readings)
    for first, last in [(0, 40), (3, 4), (5, 25)]:
        since, until = at(first * 3600), at(last * 3600)
        part = [v for t, _, v, *_ in rows if since <= t < until]
        wanted = {"low": 0.1, "median": 0.5, "p95": 0.95}
        found = percentiles.percentiles(summaries.where(F.col("hour").between(since, until - dt.timedelta(seconds=1))), wanted).first()
        assert found["sample_count"] == len(part)
        for name, q in wanted.items():
            below, upto = sum(v < found[name] for v in part), sum(v <= found[name] for v in part)
            assert below <= (q + 0.01) * len(part) and upto >= (q - 0.01) * len(part)


def test_suggestions_are_all_codes_within_one_edit(spark):
    def edits(a, b):
        if a == b:
            return 0
        shorter, longer = sorted((a, b), key=len)
        if len(longer) - len(shorter) > 1:
            return 2
        replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
        left_out = len(a) != len(b) and any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
        return 1 if replaced or left_out else 2

    codes = ["".join(RANDOM.choices("ab棟1", k=RANDOM.randint(1, 4))) for _ in range(60)]
    headers = [RANDOM.choice(["", " ", "　"]) + "".join(RANDOM.choices("AB棟1", k=RANDOM.randint(0, 4))) + RANDOM.choice(["", " "]) for _ in range(60)]
    tags = spark.createDataFrame(list(enumerate(codes)), "tag_id long, tag_code string")
    found = suggestions.suggest_tags(spark.createDataFrame([(h,) for h in headers], "tag_code string"), tags).collect()
    want = set()
    for header in set(headers):
        near = [(edits(header.strip().lower(), code), i) for i, code in enumerate(codes)]
        best = min(near)[0]
        want |= {(header, i, codes[i], n, headers.count(header)) for n, i in near if n == best < 2} or {(header, None, None, None, headers.count(header))}
    assert set(map(tuple, found)) == want and len(found) == len(want)


def test_levels_of_the_energy_report_add_up(spark):
    places = [(1, 7, "1F", 70, "kWh"), (2, 7, "1F", 71, "kWh"), (3, 7, None, 72, "MWh"), (4, 8, None, 80, "kWh")]
    catalog = spark.createDataFrame(
        [(*p, ENERGY, True) for p in places], "tag_id long, building_id long, floor string, location_id long, unit string, measure_type_name string, is_active boolean")
    meters = [(at(1800 * i), tag, float(tag * i)) for i in range(3) for tag in (1, 2, 3, 4)]
    rows = {tuple(r)[1:] for r in usage.energy_report(spark.createDataFrame(meters, READING), catalog).collect()}
    assert rows == {
        ("total", None, None, None, 4, 6014.0), ("building", 7, None, None, 3, 6006.0), ("building", 8, None, None, 1, 8.0),
        ("floor", 7, "1F", None, 2, 6.0), ("floor", 7, None, None, 1, 6000.0), ("floor", 8, None, None, 1, 8.0),
        ("location", 7, "1F", 70, 1, 2.0), ("location", 7, "1F", 71, 1, 4.0), ("location", 7, None, 72, 1, 6000.0), ("location", 8, None, 80, 1, 8.0)}
