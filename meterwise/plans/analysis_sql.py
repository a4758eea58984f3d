"""Reference SQL for :mod:`meterwise.plans.analyses`, in the manner of :mod:`meterwise.plans.reference_sql`.

The statements look at whole series, without time slices, and compare readings pair by pair
where that says it most plainly. ``monthly_percentiles`` has none, as its sketches are
approximate, nor has ``tag_suggestions``, as DuckDB counts edits in bytes.
"""

from __future__ import annotations

from meterwise.plans.reference_sql import CELLS

_FLAT = """WITH flat AS (
  SELECT t.tag_id, t.building_id, b.building_name, t.location_id, l.floor, measure_type_name, unit, coalesce(is_active, false) AS active
  FROM tags t JOIN buildings b USING (building_id) JOIN locations l ON l.location_id = t.location_id JOIN measure_types USING (measure_type_id)
),
r AS (
  SELECT CAST(timestamp AS TIMESTAMP) AS ts, tag_id, value, flat.* EXCLUDE (tag_id)
  FROM measurements JOIN flat USING (tag_id) WHERE timestamp IS NOT NULL AND value IS NOT NULL
),
kw AS (SELECT * FROM r WHERE active AND measure_type_name = '電力' AND unit = 'kW' AND isfinite(value))
"""

POWER_WITH_TEMPERATURE = _FLAT + """,
temperatures AS (SELECT * FROM r WHERE active AND measure_type_name = '温度'),
powers AS (SELECT *, row_number() OVER () AS n FROM r WHERE active AND measure_type_name = '電力'),
matched AS (
  SELECT n, max({'at': t.ts, 'order': -t.tag_id, 'value': t.value}) AS m
  FROM powers p JOIN temperatures t ON t.location_id = p.location_id AND t.ts BETWEEN p.ts - INTERVAL 10 MINUTE AND p.ts
  GROUP BY n
)
SELECT ts AS timestamp, tag_id, location_id, value AS power, m.value AS temperature, -m."order" AS temperature_tag_id, m."at" AS temperature_at
FROM powers LEFT JOIN matched USING (n)
"""

PEAK_DEMAND = _FLAT + """,
windowed AS (
  SELECT *, time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMP '2000-01-01') - unnest(range(6)) * INTERVAL 5 MINUTE AS start FROM kw
),
meters AS (SELECT building_id, building_name, start, tag_id, avg(value) AS mean FROM windowed GROUP BY ALL),
buildings_power AS (SELECT building_id, building_name, start, sum(mean) AS power FROM meters GROUP BY ALL)
SELECT strftime(start + INTERVAL 9 HOUR, '%Y_%m') AS month, building_id, building_name, max(power) AS peak_kw
FROM buildings_power GROUP BY ALL
"""

RUNNING_PERIODS = _FLAT + """,
stepped AS (
  SELECT *, value > 150 AS running, lag(value > 150) OVER w AS was_running, ts - lag(ts) OVER w AS pause, lag(value) OVER w AS before
  FROM kw WINDOW w AS (PARTITION BY tag_id ORDER BY ts, value)
),
marked AS (SELECT *, running AND coalesce(was_running AND pause <= INTERVAL 1 HOUR, false) AS goes_on FROM stepped),
numbered AS (
  SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY tag_id ORDER BY ts, value ROWS UNBOUNDED PRECEDING) AS period FROM marked
)
SELECT tag_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS readings,
       coalesce(sum(before * epoch_us(pause) / 3.6e9) FILTER (goes_on), 0) AS energy_kwh
FROM numbered WHERE running GROUP BY tag_id, period
"""

OUTLIER_READINGS = _FLAT + """,
around AS (
  SELECT ts, tag_id, value, list(value) FILTER (isfinite(value)) OVER (
    PARTITION BY tag_id ORDER BY ts RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 HOUR FOLLOWING) AS near
  FROM r WHERE measure_type_name <> '積算電力'
),
centred AS (SELECT *, list_median(near) AS median FROM around),
spread AS (SELECT *, list_median(list_transform(near, lambda x: abs(x - median))) AS spread FROM centred)
SELECT ts AS timestamp, tag_id, value, median, spread, coalesce(len(near), 0) AS neighbours
FROM spread WHERE NOT isfinite(value) OR abs(value - median) > 3 * 1.4826 * spread
"""

HOURLY_MEANS = _FLAT + """,
held AS (
  SELECT *, least(ts + INTERVAL 1 HOUR, lead(ts) OVER (PARTITION BY tag_id ORDER BY ts, value)) AS until
  FROM r WHERE active AND measure_type_name <> '積算電力'
),
parts AS (
  SELECT *, unnest([date_trunc('hour', ts), date_trunc('hour', ts) + INTERVAL 1 HOUR]) AS hour FROM held WHERE isfinite(value)
),
timed AS (SELECT *, epoch_us(least(until, hour + INTERVAL 1 HOUR) - greatest(ts, hour)) / 1e6 AS seconds FROM parts)
SELECT hour, tag_id, sum(value * seconds) / sum(seconds) AS mean_value, sum(seconds) AS held_seconds
FROM timed WHERE seconds > 0 GROUP BY hour, tag_id
"""

ENERGY_REPORT = _FLAT + """,
closing AS (
  SELECT tag_id, time_bucket(INTERVAL 30 MINUTE, ts, TIMESTAMP '2000-01-01') AS bucket, arg_max(value, ts) AS value
  FROM r WHERE active AND measure_type_name = '積算電力' AND unit IN ('kWh', 'MWh') GROUP BY ALL
),
whole AS (
  SELECT *, lag(value) OVER w AS before, lead(value) OVER w AS after
  FROM closing WHERE value >= 0 AND isfinite(value) WINDOW w AS (PARTITION BY tag_id ORDER BY bucket)
),
steady AS (
  SELECT *, lag(value) OVER (PARTITION BY tag_id ORDER BY bucket) AS last
  FROM whole WHERE NOT coalesce(value > after AND after >= before, false)
),
used AS (
  SELECT strftime(bucket + INTERVAL 9 HOUR, '%Y_%m') AS month, building_id, floor, location_id, tag_id,
         CASE WHEN value < last THEN value ELSE value - last END * CASE unit WHEN 'MWh' THEN 1000 ELSE 1 END AS kwh
  FROM steady JOIN flat USING (tag_id) WHERE last IS NOT NULL
)
SELECT month, 'total' AS level, NULL AS building_id, NULL AS floor, NULL AS location_id, count(DISTINCT tag_id) AS meters, sum(kwh) AS consumption_kwh
FROM used GROUP BY month
UNION ALL SELECT month, 'building', building_id, NULL, NULL, count(DISTINCT tag_id), sum(kwh) FROM used GROUP BY ALL
UNION ALL SELECT month, 'floor', building_id, floor, NULL, count(DISTINCT tag_id), sum(kwh) FROM used GROUP BY ALL
UNION ALL SELECT month, 'location', building_id, floor, location_id, count(DISTINCT tag_id), sum(kwh) FROM used GROUP BY ALL
"""

RECONCILE_STORE = f"""WITH {CELLS},
archived AS (SELECT CAST(timestamp AS TIMESTAMP) AS ts, tag_id, value FROM latest_updates),
in_store AS (SELECT CAST(timestamp AS TIMESTAMP) AS ts, tag_id, value FROM measurements),
sides AS (SELECT ts, tag_id, s.value AS stored_value, a.value AS archived_value, s.ts IS NOT NULL AS known, a.ts IS NOT NULL AS in_archive
          FROM in_store s FULL JOIN archived a USING (ts, tag_id))
SELECT ts AS timestamp, tag_id, CASE WHEN NOT known THEN 'missing' WHEN NOT in_archive THEN 'extra' ELSE 'different' END AS finding,
       stored_value, archived_value
FROM sides
WHERE (in_archive AND stored_value IS DISTINCT FROM archived_value) OR NOT known
   OR (NOT in_archive AND (tag_id, CAST(ts AS DATE)) IN (SELECT (tag_id, CAST(ts AS DATE)) FROM archived))
"""

BY_ANALYSIS = {
    "power_with_temperature": POWER_WITH_TEMPERATURE,
    "peak_demand": PEAK_DEMAND,
    "running_periods": RUNNING_PERIODS,
    "outlier_readings": OUTLIER_READINGS,
    "hourly_means": HOURLY_MEANS,
    "energy_report": ENERGY_REPORT,
    "reconcile_store": RECONCILE_STORE,
}
