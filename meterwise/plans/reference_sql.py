"""Reference SQL for the reports in :mod:`meterwise.plans.reports`.

Each constant states, in plain SQL over the tables registered as views under
their own names (DuckDB dialect), what one report returns with the same
standard parameters. They are written from the rules, independently of the
Spark plans, and serve as test oracles: a report must return the same rows.
Timestamps are returned as plain UTC timestamps.
"""

from __future__ import annotations

# Standard parameters, matching meterwise.plans.reports.
AS_OF = "DATE '2026-01-01'"
NOW = "TIMESTAMP '2027-01-01 00:00:00'"

_WS = r"'^[\s\x{3000}]+|[\s\x{3000}]+$'"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, {_WS}, '', 'g')"


def _num_text(num: str) -> str:
    return (f"CASE WHEN abs({num}) < 1e15 AND {num} = floor({num}) "
            f"THEN CAST(CAST(floor({num}) AS BIGINT) AS VARCHAR) ELSE CAST({num} AS VARCHAR) END")


def _cell_text(kind: str, num: str, text: str, stamp: str) -> str:
    return (f"CASE WHEN {kind} IN ('string', 'error') THEN {text} "
            f"WHEN {kind} = 'number' THEN {_num_text(num)} "
            f"WHEN {kind} = 'bool' THEN CASE WHEN {num} <> 0 THEN 'TRUE' ELSE 'FALSE' END "
            f"WHEN {kind} = 'datetime' THEN strftime({stamp}, '%Y-%m-%d %H:%M:%S') "
            f"WHEN {kind} = 'time' THEN strftime({stamp}, '%H:%M:%S') END")


def _ymd(t: str, pattern: str, y: int, m: int, d: int) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({t}, '{pattern}', {i})"

    iso = f"concat({g(y)}, '-', lpad({g(m)}, 2, '0'), '-', lpad({g(d)}, 2, '0'))"
    return f"CAST(try_strptime({iso}, '%Y-%m-%d') AS DATE)"


def _text_date(text: str) -> str:
    t = _trim(text)
    dash, slash, compact, mdy = (r"^(\d{4})-(\d{1,2})-(\d{1,2})$", r"^(\d{4})/(\d{1,2})/(\d{1,2})$",
                                 r"^(\d{4})(\d{2})(\d{2})$", r"^(\d{1,2})/(\d{1,2})/(\d{4})$")
    return (f"CASE WHEN regexp_matches({t}, '{dash}') THEN {_ymd(t, dash, 1, 2, 3)} "
            f"WHEN regexp_matches({t}, '{slash}') THEN {_ymd(t, slash, 1, 2, 3)} "
            f"WHEN regexp_matches({t}, '{compact}') THEN {_ymd(t, compact, 1, 2, 3)} "
            f"WHEN regexp_matches({t}, '{mdy}') THEN {_ymd(t, mdy, 3, 1, 2)} END")


def _date(p: str) -> str:
    return (f"CASE WHEN {p}_kind = 'number' THEN CASE WHEN {p}_num BETWEEN -693593 AND 2958465 "
            f"THEN DATE '1899-12-30' + CAST(floor({p}_num) AS INTEGER) END "
            f"WHEN {p}_kind = 'datetime' THEN CAST({p}_dt AS DATE) "
            f"WHEN {p}_kind = 'string' THEN {_text_date(p + '_text')} END")


_CLOCK = r"^(\d+)(?::(\d+)(?::(\d+)(?::.*)?)?)?$"


def _clock_text(text: str) -> str:
    t = _trim(text)

    def part(i: int) -> str:
        raw = f"regexp_extract({t}, '{_CLOCK}', {i})"
        return f"(CASE WHEN {raw} = '' THEN 0 ELSE TRY_CAST({raw} AS BIGINT) END)"

    h, m, s = part(1), part(2), part(3)
    return (f"CASE WHEN regexp_matches({t}, '{_CLOCK}') AND {h} < 24 AND {m} < 60 AND {s} < 60 "
            f"THEN {h} * 3600 + {m} * 60 + {s} END")


def _seconds(p: str, strict: bool = False) -> str:
    if strict:
        h = f"floor({p}_num * 24.0)"
        m = f"floor(({p}_num * 24.0 - {h}) * 60.0)"
        s = f"floor((({p}_num * 24.0 - {h}) * 60.0 - {m}) * 60.0)"
        number = f"CASE WHEN {p}_num >= 0 AND {p}_num < 1 AND {h} < 24 THEN {h} * 3600 + {m} * 60 + {s} END"
    else:
        sec = f"floor(round({p}_num * 86400.0, 3))"
        number = f"CASE WHEN {p}_num >= 0 AND {p}_num < 1 THEN {sec} END"
    clock = f"hour({p}_dt) * 3600 + minute({p}_dt) * 60 + second({p}_dt)"
    return (f"CAST(CASE WHEN {p}_kind = 'number' THEN {number} "
            f"WHEN {p}_kind IN ('datetime', 'time') THEN {clock} "
            f"WHEN {p}_kind = 'string' THEN {_clock_text(p + '_text')} END AS INTEGER)")


def _value(kind: str, num: str, text: str) -> str:
    t = _trim(f"translate({text}, '０１２３４５６７８９', '0123456789')")
    pattern = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
    return (f"CASE WHEN {kind} IN ('number', 'bool') THEN {num} "
            f"WHEN {kind} = 'string' THEN CASE WHEN regexp_matches({t}, '{pattern}') "
            f"THEN TRY_CAST({t} AS DOUBLE) END END")


def _present(kind: str, text: str) -> str:
    return f"({kind} IS NOT NULL AND NOT ({kind} = 'string' AND coalesce({text}, '') = ''))"


def _cells_ctes(strict: bool = False) -> str:
    parts = []
    for p, c in (("date", 1), ("time", 2)):
        for f in ("kind", "num", "text", "dt"):
            parts.append(f"max(CASE WHEN col = {c} THEN {f} END) AS {p}_{f}")
    row_filter = "AND NOT coalesce(time_kind = 'number' AND time_num = 0, false)" if strict else ""
    return f"""
cells AS (
  SELECT file, CAST(file_time AS TIMESTAMP) AS file_time, row, col, kind, num, text, dt
  FROM sheet_cells WHERE starts_with(file, 'archive/')
),
headers AS (
  SELECT file, file_time, col, {_cell_text('kind', 'num', 'text', 'dt')} AS tag_code
  FROM cells
  WHERE row = 36 AND col >= 4 AND (col - 4) % 2 = 0
    AND NOT (kind = 'number' AND num = 0) AND NOT (kind = 'bool' AND num = 0)
    AND NOT (kind = 'string' AND text = '')
),
registered AS (
  SELECT h.file, h.file_time, h.col, h.tag_code, t.tag_id, t.min_value, t.max_value
  FROM headers h JOIN tags t ON t.tag_code = h.tag_code
),
unknown AS (
  SELECT h.* FROM headers h WHERE NOT EXISTS (SELECT 1 FROM tags t WHERE t.tag_code = h.tag_code)
),
row_cells AS (
  SELECT file, file_time, row, {', '.join(parts)}
  FROM cells
  WHERE row >= 40 AND col IN (1, 2) AND {_present('kind', 'text')}
  GROUP BY file, file_time, row
),
data_rows AS (
  SELECT * FROM row_cells WHERE date_kind IS NOT NULL AND time_kind IS NOT NULL {row_filter}
),
parsed_rows AS (
  SELECT *, {_date('date')} AS reading_date, {_seconds('time', strict)} AS seconds_of_day FROM data_rows
),
stamped AS (
  SELECT *, CAST(reading_date AS TIMESTAMP) + to_seconds(seconds_of_day) AS ts FROM parsed_rows
),
candidates AS (
  SELECT c.file, c.file_time, c.row, c.col, r.tag_id, r.tag_code, r.min_value, r.max_value, s.ts,
         c.kind, c.num, c.text
  FROM cells c
  JOIN registered r ON r.file = c.file AND r.file_time = c.file_time AND r.col = c.col
  JOIN stamped s ON s.file = c.file AND s.file_time = c.file_time AND s.row = c.row
  WHERE c.row >= 40 AND s.ts IS NOT NULL
),
kept AS (
  SELECT * FROM candidates WHERE {_present('kind', 'text')} AND NOT (kind IN ('number', 'bool') AND (num IS NULL OR isnan(num)))
    AND NOT (kind = 'string' AND text IS NULL)
),
valued AS (
  SELECT *, {_value('kind', 'num', 'text')} AS value FROM kept
),
judged AS (
  SELECT *, CASE WHEN value IS NULL THEN 'bad_value'
                 WHEN min_value IS NOT NULL AND value < CAST(min_value AS DOUBLE) THEN 'below_min'
                 WHEN max_value IS NOT NULL AND value > CAST(max_value AS DOUBLE) THEN 'above_max'
                 ELSE 'ok' END AS verdict
  FROM valued
),
accepted AS (
  SELECT file, file_time, row, col, tag_id, ts AS timestamp, value FROM judged WHERE verdict = 'ok'
),
latest_updates AS (
  SELECT timestamp, tag_id, arg_max(value, (file_time, file, row, col)) AS value
  FROM accepted GROUP BY timestamp, tag_id
),
stored AS (
  SELECT CAST(timestamp AS TIMESTAMP) AS timestamp, tag_id, value FROM measurements
),
upserted AS (
  SELECT s.* FROM stored s
  WHERE NOT EXISTS (SELECT 1 FROM latest_updates u WHERE u.timestamp = s.timestamp AND u.tag_id = s.tag_id)
  UNION ALL
  SELECT timestamp, tag_id, value FROM latest_updates
)"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes.strip()}\n{body.strip()}\n"


CELLS = _cells_ctes()
STRICT_CELLS = _cells_ctes(strict=True)

TAG_COLUMNS = _with(CELLS, "SELECT file, file_time, col, tag_code FROM headers")
RESOLVE_TAGS = _with(CELLS, "SELECT * FROM registered")
UNKNOWN_TAGS = _with(CELLS, "SELECT file, file_time, col, tag_code FROM unknown")
DATA_ROWS = _with(CELLS, "SELECT file, file_time, row, date_kind, time_kind FROM data_rows")
PARSE_DATES = _with(CELLS, "SELECT file, file_time, row, reading_date FROM parsed_rows")
PARSE_TIMES = _with(CELLS, "SELECT file, file_time, row, seconds_of_day FROM parsed_rows")
READING_TIMESTAMPS = _with(CELLS, "SELECT file, file_time, row, ts AS timestamp FROM stamped")
STRICT_TIMESTAMPS = _with(STRICT_CELLS, "SELECT file, file_time, row, ts AS timestamp FROM stamped")
UNPIVOT_READINGS = _with(CELLS, """
SELECT s.file, s.file_time, s.row, r.col, r.tag_id, s.ts AS timestamp, c.kind, c.num, c.text
FROM stamped s
JOIN registered r ON r.file = s.file AND r.file_time = s.file_time
LEFT JOIN cells c ON c.file = s.file AND c.file_time = s.file_time AND c.row = s.row AND c.col = r.col
WHERE s.ts IS NOT NULL
""")
DROP_MISSING = _with(CELLS, "SELECT file, file_time, row, col, tag_id, ts AS timestamp, kind, num, text FROM kept")
PARSE_VALUES = _with(CELLS, "SELECT file, file_time, row, col, value FROM valued")
RANGE_CHECK = _with(CELLS, """
SELECT file, file_time, row, col, tag_id, value, verdict FROM judged WHERE verdict <> 'bad_value'
""")
VALID_READINGS = _with(CELLS, "SELECT * FROM accepted")
REJECTS = _with(CELLS, f"""
SELECT file, file_time, 36 AS row, col, tag_code, tag_code AS raw_value, 'unknown_tag' AS reason FROM unknown
UNION ALL
SELECT file, file_time, row, CASE WHEN reading_date IS NULL THEN 1 ELSE 2 END AS col, NULL AS tag_code,
       CASE WHEN reading_date IS NULL THEN {_cell_text('date_kind', 'date_num', 'date_text', 'date_dt')}
            ELSE {_cell_text('time_kind', 'time_num', 'time_text', 'time_dt')} END AS raw_value,
       'bad_timestamp' AS reason
FROM stamped WHERE ts IS NULL
UNION ALL
SELECT file, file_time, row, col, tag_code, {_cell_text('kind', 'num', 'text', 'NULL')} AS raw_value,
       verdict AS reason
FROM judged WHERE verdict <> 'ok'
""")
INGEST_COUNTS = _with(CELLS, """
SELECT f.file, f.file_time,
  (SELECT count(*) FROM registered r WHERE r.file = f.file AND r.file_time = f.file_time) AS valid_tags,
  (SELECT count(*) FROM stamped s WHERE s.file = f.file AND s.file_time = f.file_time AND s.ts IS NOT NULL)
    AS rows_processed,
  (SELECT count(*) FROM accepted a WHERE a.file = f.file AND a.file_time = f.file_time) AS readings
FROM (SELECT DISTINCT file, file_time FROM cells) f
""")
REJECT_SUMMARY = _with(CELLS + """,
rejected AS (
  SELECT file, file_time, 'unknown_tag' AS reason FROM unknown
  UNION ALL SELECT file, file_time, 'bad_timestamp' FROM stamped WHERE ts IS NULL
  UNION ALL SELECT file, file_time, verdict FROM judged WHERE verdict <> 'ok'
  UNION ALL SELECT file, file_time, 'accepted' FROM accepted
)""", "SELECT file, file_time, reason, count(*) AS n FROM rejected GROUP BY file, file_time, reason")
PERIOD_CHECK = _with(CELLS, """
SELECT file, file_time, row, col, tag_id, timestamp, 'out_of_period' AS reason FROM accepted
WHERE timestamp < TIMESTAMP '2024-01-01' OR timestamp >= TIMESTAMP '2031-01-01'
""")
UPSERT_MEASUREMENTS = _with(CELLS, "SELECT timestamp, tag_id, value FROM upserted")
WORKBOOK_INGEST = UPSERT_MEASUREMENTS
REPLAY_DELIVERY = UPSERT_MEASUREMENTS
REBUILD_HISTORY = _with(CELLS, "SELECT timestamp, tag_id, value FROM latest_updates")

# -- stored readings and rollups ---------------------------------------------

_ROLLUP_CTES = f"""
m AS (SELECT CAST(timestamp AS TIMESTAMP) AS ts, tag_id, value FROM measurements),
flat AS (
  SELECT t.tag_id, t.tag_code, t.min_value, t.max_value, t.is_active, t.building_id, b.building_name,
         t.location_id, l.location_name, l.floor, t.measure_type_id, mt.measure_type_name, mt.unit
  FROM tags t
  JOIN buildings b ON b.building_id = t.building_id
  JOIN locations l ON l.location_id = t.location_id
  JOIN measure_types mt ON mt.measure_type_id = t.measure_type_id
),
enriched AS (
  SELECT m.ts, m.tag_id, m.value, f.building_id, f.building_name, f.location_id, f.location_name, f.floor,
         f.measure_type_id, f.measure_type_name, f.is_active
  FROM m JOIN flat f ON f.tag_id = m.tag_id
),
horizon AS (
  SELECT * FROM enriched
  WHERE is_active AND ts >= CAST({AS_OF} - INTERVAL 24 MONTH AS TIMESTAMP)
)"""


def _bucket(ts: str, width: int) -> str:
    return f"make_timestamp(epoch_us({ts}) - (epoch_us({ts}) % {width * 1_000_000}))"


def _gauge(measure: str, width: int) -> str:
    return f"""
  SELECT {_bucket('ts', width)} AS time_bucket, building_id, building_name, location_id, location_name, floor,
         measure_type_id, measure_type_name, avg(value) AS avg_value, min(value) AS min_value,
         max(value) AS max_value, count(*) AS sample_count, stddev_samp(value) AS stddev_value
  FROM horizon WHERE measure_type_name = '{measure}'
  GROUP BY ALL"""


_COUNTER = f"""
  SELECT half_hour_bucket, building_id, building_name, location_id, location_name, floor, tag_id,
         last_value, last_timestamp,
         coalesce(lag(last_value) OVER (PARTITION BY tag_id ORDER BY half_hour_bucket) > last_value, false)
           AS monthly_reset
  FROM (
    SELECT {_bucket('ts', 1800)} AS half_hour_bucket, building_id, building_name, location_id, location_name,
           floor, tag_id, arg_max(value, ts) AS last_value, max(ts) AS last_timestamp
    FROM horizon WHERE measure_type_name = '積算電力'
    GROUP BY ALL
  )"""

_ALL_ROLLUPS = _ROLLUP_CTES + f""",
temp_1min AS ({_gauge('温度', 60)}),
temp_5min AS ({_gauge('温度', 300)}),
humid_5min AS ({_gauge('湿度', 300)}),
power_1min AS ({_gauge('電力', 60)}),
integrated_power_30min AS ({_COUNTER}),
dashboard AS (
  SELECT time_bucket, building_name, location_name, floor, '温度_1分' AS data_type, avg_value AS value,
         min_value, max_value, sample_count FROM temp_1min
  UNION ALL
  SELECT time_bucket, building_name, location_name, floor, '温度_5分', avg_value, min_value, max_value,
         sample_count FROM temp_5min
  UNION ALL
  SELECT time_bucket, building_name, location_name, floor, '湿度', avg_value, min_value, max_value,
         sample_count FROM humid_5min
  UNION ALL
  SELECT time_bucket, building_name, location_name, floor, '電力', avg_value, min_value, max_value,
         sample_count FROM power_1min
  UNION ALL
  SELECT half_hour_bucket, building_name, location_name, floor, '積算電力', last_value, last_value, last_value,
         1 FROM integrated_power_30min
)"""

READ_CATALOG_FLAT = _with(_ROLLUP_CTES, "SELECT * FROM flat")
ENRICHED_READINGS = _with(_ROLLUP_CTES, "SELECT ts AS timestamp, * EXCLUDE (ts) FROM enriched")
HORIZON_FILTER = f"""
SELECT CAST(timestamp AS TIMESTAMP) AS timestamp, tag_id, value FROM measurements
WHERE CAST(timestamp AS TIMESTAMP) >= CAST({AS_OF} - INTERVAL 24 MONTH AS TIMESTAMP)
"""
ACTIVE_TAGS = "SELECT tag_id, tag_code, building_id, location_id, measure_type_id FROM tags WHERE is_active"
MEASURE_TYPE_FILTER = """
SELECT t.tag_id, t.measure_type_id, mt.measure_type_name, mt.unit
FROM tags t JOIN measure_types mt ON mt.measure_type_id = t.measure_type_id
WHERE mt.measure_type_name IN ('温度', '湿度', '電力', '積算電力')
"""
FIND_TAGS = _with(_ROLLUP_CTES, """
SELECT tag_id, tag_code, building_id, building_name, location_id, location_name, floor, measure_type_id,
       measure_type_name, is_active FROM flat
""")
MINUTE_BUCKETS = f"""
SELECT CAST(timestamp AS TIMESTAMP) AS timestamp, tag_id, {_bucket('CAST(timestamp AS TIMESTAMP)', 60)} AS time_bucket
FROM measurements
"""
TIME_BUCKETS = f"""
SELECT CAST(timestamp AS TIMESTAMP) AS timestamp, tag_id, {_bucket('CAST(timestamp AS TIMESTAMP)', 300)} AS time_bucket
FROM measurements
"""
MONTH_KEYS = """
SELECT ts AS timestamp, tag_id, strftime(ts, '%Y_%m') AS month, date_trunc('month', ts) AS month_start,
       date_trunc('month', ts) + INTERVAL 1 MONTH AS month_end
FROM (SELECT CAST(timestamp AS TIMESTAMP) AS ts, tag_id FROM measurements)
"""
MONTHLY_PARTITIONS = """
SELECT strftime(CAST(timestamp AS TIMESTAMP), '%Y_%m') AS month, CAST(timestamp AS TIMESTAMP) AS timestamp,
       tag_id, value
FROM measurements
"""
TEMP_1MIN = _with(_ALL_ROLLUPS, "SELECT * FROM temp_1min")
TEMP_5MIN = _with(_ALL_ROLLUPS, "SELECT * FROM temp_5min")
HUMID_5MIN = _with(_ALL_ROLLUPS, "SELECT * FROM humid_5min")
POWER_1MIN = _with(_ALL_ROLLUPS, "SELECT * FROM power_1min")
GAUGE_ROLLUP = _with(_ROLLUP_CTES + f",\nco2 AS ({_gauge('CO2', 900)})", "SELECT * FROM co2")
INTEGRATED_POWER_30MIN = _with(_ALL_ROLLUPS, "SELECT * FROM integrated_power_30min")
DASHBOARD = _with(_ALL_ROLLUPS, "SELECT * FROM dashboard")
DASHBOARD_PAGE = _with(_ALL_ROLLUPS, """
SELECT CAST(row_number() OVER (ORDER BY time_bucket DESC, building_name ASC NULLS LAST,
         location_name ASC NULLS LAST, floor ASC NULLS LAST, data_type ASC NULLS LAST, value ASC NULLS LAST,
         min_value ASC NULLS LAST, max_value ASC NULLS LAST, sample_count ASC NULLS LAST) AS INTEGER) AS rank,
       *
FROM dashboard
ORDER BY rank
LIMIT 5000
""")
REFRESH_ROLLUPS = _with(_ALL_ROLLUPS, """
SELECT 'temp_1min' AS rollup, count(*) AS row_count FROM temp_1min
UNION ALL SELECT 'temp_5min', count(*) FROM temp_5min
UNION ALL SELECT 'humid_5min', count(*) FROM humid_5min
UNION ALL SELECT 'power_1min', count(*) FROM power_1min
UNION ALL SELECT 'integrated_power_30min', count(*) FROM integrated_power_30min
""")
ROLLUP_SLICE = _with(_ALL_ROLLUPS, """
SELECT * FROM temp_5min
WHERE building_id = (SELECT min(building_id) FROM buildings)
  AND time_bucket >= TIMESTAMP '2024-01-01' AND time_bucket < TIMESTAMP '2027-01-01'
""")
LAST_PER_BUCKET = f"""
SELECT {_bucket('ts', 1800)} AS bucket, tag_id, arg_max(value, ts) AS last_value, max(ts) AS last_timestamp
FROM (SELECT CAST(timestamp AS TIMESTAMP) AS ts, tag_id, value FROM measurements)
GROUP BY ALL
"""
COUNTER_RESETS = f"""
SELECT bucket, tag_id, last_value,
       coalesce(lag(last_value) OVER (PARTITION BY tag_id ORDER BY bucket) > last_value, false) AS reset
FROM (
  SELECT {_bucket('ts', 1800)} AS bucket, tag_id, arg_max(value, ts) AS last_value
  FROM (SELECT CAST(timestamp AS TIMESTAMP) AS ts, tag_id, value FROM measurements)
  WHERE ts >= CAST({AS_OF} - INTERVAL 24 MONTH AS TIMESTAMP)
  GROUP BY ALL
)
"""
TAG_HISTORY = """
SELECT tag_id, CAST(row_number() OVER (PARTITION BY tag_id ORDER BY ts DESC) AS INTEGER) AS pos,
       ts AS timestamp, value
FROM (SELECT CAST(timestamp AS TIMESTAMP) AS ts, tag_id, value FROM measurements)
WHERE ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2027-01-01'
"""
LATEST_READINGS = """
SELECT l.tag_id, t.tag_code, l.timestamp, l.value
FROM (
  SELECT tag_id, max(CAST(timestamp AS TIMESTAMP)) AS timestamp, arg_max(value, timestamp) AS value
  FROM measurements GROUP BY tag_id
) l LEFT JOIN tags t ON t.tag_id = l.tag_id
"""
ROUTE_FILES = """
SELECT path, CAST(modification_time AS TIMESTAMP) AS modification_time, length,
       CASE WHEN suffix(path, '.xlsx') THEN 'xlsx' WHEN suffix(path, '.csv') THEN 'csv' ELSE 'ignored' END
         AS route
FROM logger_files
"""

# Late correction: the dashboard over stored readings with the archived
# deliveries upserted, computed from scratch.
LATE_CORRECTION = _with(
    CELLS + "," + _ALL_ROLLUPS.replace(
        "m AS (SELECT CAST(timestamp AS TIMESTAMP) AS ts, tag_id, value FROM measurements)",
        "m AS (SELECT timestamp AS ts, tag_id, value FROM upserted)",
    ),
    "SELECT * FROM dashboard",
)

# -- catalog workbook --------------------------------------------------------

_NAMED_CTES = f"""
latest AS (
  SELECT c.* FROM sheet_cells c
  WHERE c.file_time = (SELECT max(c2.file_time) FROM sheet_cells c2 WHERE c2.file = c.file)
),
placed AS (
  SELECT r.table_name, r.first_row, c.row, c.col, c.kind, c.num, c.text, c.dt
  FROM latest c JOIN sheet_ranges r
    ON r.file = c.file AND r.sheet = c.sheet
   AND c.col BETWEEN r.first_col AND r.last_col AND c.row BETWEEN r.first_row AND r.last_row
),
heads AS (
  SELECT table_name, col, {_trim(_cell_text('kind', 'num', 'text', 'dt'))} AS header
  FROM placed WHERE row = first_row
),
named AS (
  SELECT p.table_name, p.row, p.col, h.header, p.kind, p.num, p.text, p.dt
  FROM placed p LEFT JOIN heads h ON h.table_name = p.table_name AND h.col = p.col
  WHERE p.row > p.first_row
),
mapping AS (
  SELECT DISTINCT table_name, header,
    CASE
      WHEN table_name = 'tbl_locations' AND contains(header, 'building_id') THEN 'building_id'
      WHEN table_name = 'tbl_locations' AND contains(header, 'location_id') THEN 'location_id'
      WHEN table_name = 'tbl_measure_types' AND contains(header, 'measure_type_id') THEN 'measure_type_id'
      WHEN table_name = 'tbl_tags' AND contains(header, 'tag_id') THEN 'tag_id'
      WHEN table_name = 'tbl_tags' AND contains(header, 'building_id') THEN 'building_id'
      WHEN table_name = 'tbl_tags' AND contains(header, 'location_id') THEN 'location_id'
      WHEN table_name = 'tbl_tags' AND contains(header, 'measure_type_id') THEN 'measure_type_id'
      ELSE header END AS column_name
  FROM named
),
mapped AS (
  SELECT n.*, m.column_name FROM named n JOIN mapping m ON m.table_name = n.table_name AND m.header = n.header
)"""


def _field(table: str, column: str, field: str) -> str:
    return f"max(CASE WHEN column_name = '{column}' THEN {field} END)"


def _pivot(table: str, columns: list[str]) -> str:
    fields = []
    for c in columns:
        for f in ("kind", "num", "text"):
            fields.append(f"{_field(table, c, f)} AS {c}_{f}")
    return (f"SELECT row, {', '.join(fields)} FROM mapped WHERE table_name = '{table}' GROUP BY row")


def _id(c: str) -> str:
    raw = f"CASE WHEN {c}_kind = 'number' THEN {c}_num WHEN {c}_kind = 'string' THEN {_value(c + '_kind', c + '_num', c + '_text')} END"
    return f"CASE WHEN abs({raw}) < 9.2e18 THEN CAST(trunc({raw}) AS BIGINT) END"


def _txt(c: str) -> str:
    present = _present(f"{c}_kind", f"{c}_text")
    return f"CASE WHEN {present} THEN {_cell_text(c + '_kind', c + '_num', c + '_text', 'NULL')} END"


def _bound(c: str) -> str:
    raw = f"CASE WHEN {c}_kind = 'number' THEN {c}_num WHEN {c}_kind = 'string' THEN {_value(c + '_kind', c + '_num', c + '_text')} END"
    return (f"CASE WHEN {raw} IS NOT NULL AND NOT isnan({raw}) AND abs({raw}) < 1e7 "
            f"THEN CAST(round(CAST({raw} AS DECIMAL(18, 6)), 3) AS DECIMAL(10, 3)) END")


_CLEAN_CTES = _NAMED_CTES + f""",
b_raw AS ({_pivot('tbl_buildings', ['building_id', 'building_name'])}),
l_raw AS ({_pivot('tbl_locations', ['location_id', 'building_id', 'location_name', 'floor'])}),
mt_raw AS ({_pivot('tbl_measure_types', ['measure_type_id', 'measure_type_name', 'unit'])}),
t_raw AS ({_pivot('tbl_tags', ['tag_id', 'building_id', 'location_id', 'measure_type_id', 'tag_code', 'min_value', 'max_value'])}),
rev_buildings AS (
  SELECT row, {_id('building_id')} AS building_id, {_txt('building_name')} AS building_name
  FROM b_raw WHERE {_present('building_name_kind', 'building_name_text')}
),
rev_locations AS (
  SELECT row, {_id('location_id')} AS location_id, {_id('building_id')} AS building_id,
         {_txt('location_name')} AS location_name, {_txt('floor')} AS floor
  FROM l_raw WHERE {_present('location_name_kind', 'location_name_text')}
),
rev_measure_types AS (
  SELECT row, {_id('measure_type_id')} AS measure_type_id, {_txt('measure_type_name')} AS measure_type_name,
         {_txt('unit')} AS unit
  FROM mt_raw WHERE {_present('measure_type_name_kind', 'measure_type_name_text')}
),
rev_tags AS (
  SELECT row, {_id('tag_id')} AS tag_id, {_id('building_id')} AS building_id, {_id('location_id')} AS location_id,
         {_id('measure_type_id')} AS measure_type_id, {_txt('tag_code')} AS tag_code,
         {_bound('min_value')} AS min_value, {_bound('max_value')} AS max_value, true AS is_active,
         {NOW} AS created_at, {NOW} AS updated_at
  FROM t_raw WHERE {_present('tag_code_kind', 'tag_code_text')}
)"""


def _not_null(table: str, rev: str, cols: list[str]) -> list[str]:
    return [f"SELECT '{table}', 'not_null:{c}', CAST(row AS VARCHAR), 1 FROM {rev} WHERE {c} IS NULL" for c in cols]


_VIOLATION_PARTS = (
    _not_null("buildings", "rev_buildings", ["building_id", "building_name"])
    + _not_null("locations", "rev_locations", ["location_id", "building_id", "location_name", "floor"])
    + _not_null("measure_types", "rev_measure_types", ["measure_type_id", "measure_type_name", "unit"])
    + _not_null("tags", "rev_tags", ["tag_id", "building_id", "location_id", "measure_type_id", "tag_code"])
    + [
        "SELECT 'measure_types', 'max_length:unit', unit, count(*) FROM rev_measure_types WHERE length(unit) > 5 GROUP BY unit",
        "SELECT 'tags', 'max_length:tag_code', tag_code, count(*) FROM rev_tags WHERE length(tag_code) > 10 GROUP BY tag_code",
        "SELECT 'buildings', 'primary_key', CAST(building_id AS VARCHAR), count(*) FROM rev_buildings WHERE building_id IS NOT NULL GROUP BY building_id HAVING count(*) > 1",
        "SELECT 'locations', 'primary_key', CAST(location_id AS VARCHAR), count(*) FROM rev_locations WHERE location_id IS NOT NULL GROUP BY location_id HAVING count(*) > 1",
        "SELECT 'measure_types', 'primary_key', CAST(measure_type_id AS VARCHAR), count(*) FROM rev_measure_types WHERE measure_type_id IS NOT NULL GROUP BY measure_type_id HAVING count(*) > 1",
        "SELECT 'tags', 'primary_key', CAST(tag_id AS VARCHAR), count(*) FROM rev_tags WHERE tag_id IS NOT NULL GROUP BY tag_id HAVING count(*) > 1",
        "SELECT 'buildings', 'unique:building_name', building_name, count(*) FROM rev_buildings WHERE building_name IS NOT NULL GROUP BY building_name HAVING count(*) > 1",
        "SELECT 'locations', 'unique:building_id,location_name,floor', concat_ws(',', building_id, location_name, floor), count(*) FROM rev_locations WHERE building_id IS NOT NULL AND location_name IS NOT NULL AND floor IS NOT NULL GROUP BY building_id, location_name, floor HAVING count(*) > 1",
        "SELECT 'tags', 'unique:tag_code', tag_code, count(*) FROM rev_tags WHERE tag_code IS NOT NULL GROUP BY tag_code HAVING count(*) > 1",
        "SELECT 'locations', 'foreign_key:building_id', CAST(building_id AS VARCHAR), count(*) FROM rev_locations WHERE building_id IS NOT NULL AND building_id NOT IN (SELECT building_id FROM rev_buildings WHERE building_id IS NOT NULL) GROUP BY building_id",
        "SELECT 'tags', 'foreign_key:building_id', CAST(building_id AS VARCHAR), count(*) FROM rev_tags WHERE building_id IS NOT NULL AND building_id NOT IN (SELECT building_id FROM rev_buildings WHERE building_id IS NOT NULL) GROUP BY building_id",
        "SELECT 'tags', 'foreign_key:location_id', CAST(location_id AS VARCHAR), count(*) FROM rev_tags WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM rev_locations WHERE location_id IS NOT NULL) GROUP BY location_id",
        "SELECT 'tags', 'foreign_key:measure_type_id', CAST(measure_type_id AS VARCHAR), count(*) FROM rev_tags WHERE measure_type_id IS NOT NULL AND measure_type_id NOT IN (SELECT measure_type_id FROM rev_measure_types WHERE measure_type_id IS NOT NULL) GROUP BY measure_type_id",
    ]
)

_VIOLATION_CTES = _CLEAN_CTES + """,
violations (table_name, rule, key_value, n) AS (
  """ + "\n  UNION ALL ".join(_VIOLATION_PARTS) + """
)"""

NAMED_TABLE = _with(_NAMED_CTES, "SELECT table_name, row, col, header, kind, num, text FROM named")
NORMALIZE_ID_HEADERS = _with(_NAMED_CTES, "SELECT table_name, header, column_name FROM mapping")
CATALOG_CLEAN_BUILDINGS = _with(_CLEAN_CTES, "SELECT * FROM rev_buildings")
CATALOG_CLEAN_LOCATIONS = _with(_CLEAN_CTES, "SELECT * FROM rev_locations")
CATALOG_CLEAN_MEASURE_TYPES = _with(_CLEAN_CTES, "SELECT * FROM rev_measure_types")
CATALOG_CLEAN_TAGS = _with(_CLEAN_CTES, "SELECT * FROM rev_tags")
CONSTRAINT_VIOLATIONS = _with(_VIOLATION_CTES, "SELECT table_name, rule, key_value, CAST(n AS BIGINT) AS n FROM violations")
CATALOG_REPLACE = _with(_VIOLATION_CTES, """
SELECT tag_id, building_id, location_id, measure_type_id, tag_code, min_value, max_value, is_active,
       CAST(created_at AS TIMESTAMP) AS created_at, CAST(updated_at AS TIMESTAMP) AS updated_at
FROM tags WHERE (SELECT count(*) FROM violations) > 0
UNION ALL
SELECT tag_id, building_id, location_id, measure_type_id, tag_code, min_value, max_value, is_active,
       created_at, updated_at
FROM rev_tags WHERE (SELECT count(*) FROM violations) = 0
""")
CATALOG_LOAD = _with(_VIOLATION_CTES, """
SELECT t.table_name, CAST(coalesce(v.n, 0) AS BIGINT) AS violations,
       (SELECT count(*) FROM violations) = 0 AS replaced
FROM (VALUES ('buildings'), ('locations'), ('measure_types'), ('tags')) t(table_name)
LEFT JOIN (SELECT table_name, count(*) AS n FROM violations GROUP BY table_name) v USING (table_name)
""")

# Report name -> reference SQL. Reports whose result depends on decoding raw
# workbook bytes (decode_workbooks, file_outcomes, backlog_catch_up) have none.
BY_REPORT = {
    "named_table": NAMED_TABLE,
    "normalize_id_headers": NORMALIZE_ID_HEADERS,
    "catalog_clean_buildings": CATALOG_CLEAN_BUILDINGS,
    "catalog_clean_locations": CATALOG_CLEAN_LOCATIONS,
    "catalog_clean_measure_types": CATALOG_CLEAN_MEASURE_TYPES,
    "catalog_clean_tags": CATALOG_CLEAN_TAGS,
    "constraint_violations": CONSTRAINT_VIOLATIONS,
    "catalog_replace": CATALOG_REPLACE,
    "catalog_load": CATALOG_LOAD,
    "read_catalog_flat": READ_CATALOG_FLAT,
    "active_tags": ACTIVE_TAGS,
    "measure_type_filter": MEASURE_TYPE_FILTER,
    "find_tags": FIND_TAGS,
    "tag_columns": TAG_COLUMNS,
    "resolve_tags": RESOLVE_TAGS,
    "unknown_tags": UNKNOWN_TAGS,
    "data_rows": DATA_ROWS,
    "parse_dates": PARSE_DATES,
    "parse_times": PARSE_TIMES,
    "reading_timestamps": READING_TIMESTAMPS,
    "strict_timestamps": STRICT_TIMESTAMPS,
    "unpivot_readings": UNPIVOT_READINGS,
    "drop_missing": DROP_MISSING,
    "parse_values": PARSE_VALUES,
    "range_check": RANGE_CHECK,
    "valid_readings": VALID_READINGS,
    "rejects": REJECTS,
    "ingest_counts": INGEST_COUNTS,
    "reject_summary": REJECT_SUMMARY,
    "period_check": PERIOD_CHECK,
    "minute_buckets": MINUTE_BUCKETS,
    "time_buckets": TIME_BUCKETS,
    "month_keys": MONTH_KEYS,
    "enriched_readings": ENRICHED_READINGS,
    "horizon_filter": HORIZON_FILTER,
    "temp_1min": TEMP_1MIN,
    "temp_5min": TEMP_5MIN,
    "humid_5min": HUMID_5MIN,
    "power_1min": POWER_1MIN,
    "gauge_rollup": GAUGE_ROLLUP,
    "last_per_bucket": LAST_PER_BUCKET,
    "counter_resets": COUNTER_RESETS,
    "integrated_power_30min": INTEGRATED_POWER_30MIN,
    "dashboard": DASHBOARD,
    "dashboard_page": DASHBOARD_PAGE,
    "tag_history": TAG_HISTORY,
    "latest_readings": LATEST_READINGS,
    "rollup_slice": ROLLUP_SLICE,
    "route_files": ROUTE_FILES,
    "upsert_measurements": UPSERT_MEASUREMENTS,
    "monthly_partitions": MONTHLY_PARTITIONS,
    "workbook_ingest": WORKBOOK_INGEST,
    "replay_delivery": REPLAY_DELIVERY,
    "rebuild_history": REBUILD_HISTORY,
    "refresh_rollups": REFRESH_ROLLUPS,
    "late_correction": LATE_CORRECTION,
}
