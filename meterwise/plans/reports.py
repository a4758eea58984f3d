"""Ready-to-run reports and jobs over a folder of tables.

Each function takes ``(spark, root)``, where ``root`` holds the tables as
``<root>/<name>.parquet`` (see :mod:`meterwise.sources.tables`), reads what it
needs with explicit schemas and returns a DataFrame. Jobs that write tables do
so into a fresh store folder under the session's warehouse directory and
return what they wrote, read back.

Standard parameters used by these reports:

* ``AS_OF``: rollups keep readings from midnight two calendar years before it;
  2026-01-01 keeps everything from 2024-01-01 on.
* ``NOW``: the instant stamped on catalog rows and outcome rows, fixed so that
  reruns give identical rows.
* ``PERIOD``: the span readings may fall in (the original monthly partitions
  covered 2024-01 to 2030-12).
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.buckets import FIVE_MINUTES, HALF_HOUR, minute_bucket, month_end, month_key, month_start, time_bucket
from meterwise.operators import catalog as cat
from meterwise.operators import dashboard as dash
from meterwise.operators import rollups, serving, sheet, usage, validation
from meterwise.operators.enrich import enrich, within_horizon
from meterwise.operators.upsert import latest_updates, upsert
from meterwise.plans import ingest
from meterwise.plans.catalog_load import load_catalog, load_workbooks, replace_catalog
from meterwise.plans.refresh import refresh_rollups, stored_rollups
from meterwise.plans.store import Store
from meterwise.session import configure, fresh_dir
from meterwise.sources import named_tables, tables, workbook
from meterwise.sources.files import route_files

UTC = dt.timezone.utc
AS_OF = dt.date(2026, 1, 1)
NOW = dt.datetime(2027, 1, 1, tzinfo=UTC)
PERIOD = (dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2031, 1, 1, tzinfo=UTC))
HISTORY = (dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2027, 1, 1, tzinfo=UTC))
LOGGER_TZ = "Asia/Tokyo"
YEAR_END = dt.date(2026, 12, 31)
CO2 = "CO2"
QUARTER_HOUR = 900


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return tables.read_table(configure(spark), root, name)


def _measurements(spark, root) -> DataFrame:
    return _read(spark, root, "measurements")


def _flat(spark, root) -> DataFrame:
    return tables.read_flat_catalog(configure(spark), root)


def _cells(spark, root) -> DataFrame:
    return tables.logger_cells(configure(spark), root)


def _validated(spark, root) -> ingest.Validated:
    return ingest.validate_cells(_cells(spark, root), _read(spark, root, "tags"))


def store_from_tables(spark, root, label: str, with_measurements: bool = True) -> Store:
    """A fresh store holding the catalog (and readings) of ``root``."""
    store = Store(configure(spark), fresh_dir(spark, label))
    source = tables.read_catalog(spark, root)
    if with_measurements:
        source["measurements"] = _measurements(spark, root)
    store.import_tables(source)
    return store


# -- catalog workbook --------------------------------------------------------

def _named(spark, root) -> DataFrame:
    ranges = _read(spark, root, "sheet_ranges")
    named_tables.require_declared(ranges, list(cat.NAMED_TABLES.values()))
    return named_tables.named_table_cells(_read(spark, root, "sheet_cells"), ranges)


def named_table(spark: SparkSession, root: str) -> DataFrame:
    return _named(spark, root).select("table_name", "row", "col", "header", "kind", "num", "text")


def normalize_id_headers(spark: SparkSession, root: str) -> DataFrame:
    names = cat.column_names(_named(spark, root)).select("table_name", "header", "column_name")
    cat.refuse_collisions(names)
    return names


def catalog_clean_buildings(spark: SparkSession, root: str) -> DataFrame:
    return cat.clean_buildings(_named(spark, root))


def catalog_clean_locations(spark: SparkSession, root: str) -> DataFrame:
    return cat.clean_locations(_named(spark, root))


def catalog_clean_measure_types(spark: SparkSession, root: str) -> DataFrame:
    return cat.clean_measure_types(_named(spark, root))


def catalog_clean_tags(spark: SparkSession, root: str) -> DataFrame:
    return cat.clean_tags(_named(spark, root), NOW)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return cat.constraint_violations(cat.clean_catalog(_named(spark, root), NOW))


def catalog_replace(spark: SparkSession, root: str) -> DataFrame:
    store = store_from_tables(spark, root, "catalog-replace")
    replace_catalog(store, cat.clean_catalog(_named(spark, root), NOW), NOW)
    return store.read("tags")


def catalog_load(spark: SparkSession, root: str) -> DataFrame:
    store = store_from_tables(spark, root, "catalog-load")
    return load_catalog(store, _read(spark, root, "sheet_cells"), _read(spark, root, "sheet_ranges"), NOW, AS_OF)


def catalog_workbook_load(spark: SparkSession, root: str) -> DataFrame:
    """The catalog in force after loading every raw catalog workbook in turn."""
    store = store_from_tables(spark, root, "catalog-workbooks", with_measurements=False)
    load_workbooks(store, _read(spark, root, "catalog_files"), NOW)
    return store.flat_catalog()


def catalog_revisions(spark: SparkSession, root: str) -> DataFrame:
    """What became of every catalog workbook, and how many tags each added, removed or changed."""
    store = store_from_tables(spark, root, "catalog-revisions", with_measurements=False)
    load_workbooks(store, _read(spark, root, "catalog_files"), NOW)
    return store.read("catalog_revisions").drop("reason")


def audit_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored readings that the catalog in force at their time would have rejected."""
    store = store_from_tables(spark, root, "audit-history", with_measurements=False)
    load_workbooks(store, _read(spark, root, "catalog_files"), NOW)
    replaced = store.read("catalog_revisions").where("status = 'replaced'").select("modification_time")
    times = [row[0] for row in replaced.distinct().collect()]
    return validation.rejected_by_versions(_measurements(spark, root), store.read("tag_versions"), times)


def read_catalog_flat(spark: SparkSession, root: str) -> DataFrame:
    return _flat(spark, root)


def active_tags(spark: SparkSession, root: str) -> DataFrame:
    return cat.active_tags(_read(spark, root, "tags"))


def measure_type_filter(spark: SparkSession, root: str) -> DataFrame:
    names = [rollups.TEMPERATURE, rollups.HUMIDITY, rollups.POWER, rollups.ENERGY]
    return cat.of_type(_read(spark, root, "tags"), _read(spark, root, "measure_types"), names)


def find_tags(spark: SparkSession, root: str) -> DataFrame:
    """Every sensor (no hierarchy node given), active or not."""
    return cat.find_tags(_flat(spark, root))


# -- logger sheets -----------------------------------------------------------

def tag_columns(spark: SparkSession, root: str) -> DataFrame:
    return sheet.tag_columns(_cells(spark, root))


def resolve_tags(spark: SparkSession, root: str) -> DataFrame:
    return sheet.resolve_tags(sheet.tag_columns(_cells(spark, root)), _read(spark, root, "tags"))


def unknown_tags(spark: SparkSession, root: str) -> DataFrame:
    return sheet.unknown_tags(sheet.tag_columns(_cells(spark, root)), _read(spark, root, "tags"))


def data_rows(spark: SparkSession, root: str) -> DataFrame:
    return sheet.data_rows(_cells(spark, root))


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    return sheet.parse_dates(sheet.row_parts(_cells(spark, root)))


def parse_times(spark: SparkSession, root: str) -> DataFrame:
    return sheet.parse_times(sheet.row_parts(_cells(spark, root)))


def reading_timestamps(spark: SparkSession, root: str) -> DataFrame:
    stamps = sheet.row_timestamps(sheet.row_parts(_cells(spark, root)))
    return stamps.select(*sheet.ROW_KEY, "timestamp")


def strict_timestamps(spark: SparkSession, root: str) -> DataFrame:
    stamps = sheet.row_timestamps(sheet.row_parts(_cells(spark, root)), strict=True)
    return stamps.select(*sheet.ROW_KEY, "timestamp")


def _sheet_parts(spark, root) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The logger cells, their registered headers and the instants of their rows."""
    cells = _cells(spark, root)
    headers = sheet.resolve_tags(sheet.tag_columns(cells), _read(spark, root, "tags"))
    return cells, headers, sheet.row_timestamps(sheet.row_parts(cells))


def unpivot_readings(spark: SparkSession, root: str) -> DataFrame:
    return sheet.unpivot_readings(*_sheet_parts(spark, root))


def _candidates(spark, root) -> DataFrame:
    return sheet.candidates(*_sheet_parts(spark, root))


def drop_missing(spark: SparkSession, root: str) -> DataFrame:
    kept = validation.drop_missing(_candidates(spark, root))
    return kept.select(*sheet.CELL_KEY, "tag_id", "timestamp", "kind", "num", "text")


def parse_values(spark: SparkSession, root: str) -> DataFrame:
    valued = validation.with_value(validation.drop_missing(_candidates(spark, root)))
    return valued.select(*sheet.CELL_KEY, "value")


def range_check(spark: SparkSession, root: str) -> DataFrame:
    valued = validation.with_value(validation.drop_missing(_candidates(spark, root)))
    parsed = valued.filter(F.col("value").isNotNull())
    return parsed.select(
        *sheet.CELL_KEY, "tag_id", "value",
        validation.range_verdict(F.col("value"), F.col("min_value"), F.col("max_value")).alias("verdict"),
    )


def valid_readings(spark: SparkSession, root: str) -> DataFrame:
    return _validated(spark, root).accepted


def rejects(spark: SparkSession, root: str) -> DataFrame:
    return _validated(spark, root).rejects


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    return _validated(spark, root).counts


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    return validation.reject_summary(_validated(spark, root).judged)


def period_check(spark: SparkSession, root: str) -> DataFrame:
    return validation.out_of_period(_validated(spark, root).accepted, *PERIOD)


# -- stored readings ---------------------------------------------------------

def minute_buckets(spark: SparkSession, root: str) -> DataFrame:
    m = _measurements(spark, root)
    return m.select("timestamp", "tag_id", minute_bucket(F.col("timestamp")).alias("time_bucket"))


def time_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute buckets (width 300 s)."""
    m = _measurements(spark, root)
    return m.select("timestamp", "tag_id", time_bucket(F.col("timestamp"), FIVE_MINUTES).alias("time_bucket"))


def month_keys(spark: SparkSession, root: str) -> DataFrame:
    m = _measurements(spark, root)
    ts = F.col("timestamp")
    return m.select("timestamp", "tag_id", month_key(ts).alias("month"),
                    month_start(ts).alias("month_start"), month_end(ts).alias("month_end"))


def enriched_readings(spark: SparkSession, root: str) -> DataFrame:
    return enrich(_measurements(spark, root), _flat(spark, root))


def horizon_filter(spark: SparkSession, root: str) -> DataFrame:
    return within_horizon(_measurements(spark, root), AS_OF)


def temp_1min(spark: SparkSession, root: str) -> DataFrame:
    return rollups.temp_1min(_measurements(spark, root), _flat(spark, root), AS_OF)


def temp_5min(spark: SparkSession, root: str) -> DataFrame:
    return rollups.temp_5min(_measurements(spark, root), _flat(spark, root), AS_OF)


def humid_5min(spark: SparkSession, root: str) -> DataFrame:
    return rollups.humid_5min(_measurements(spark, root), _flat(spark, root), AS_OF)


def power_1min(spark: SparkSession, root: str) -> DataFrame:
    return rollups.power_1min(_measurements(spark, root), _flat(spark, root), AS_OF)


def gauge_rollup(spark: SparkSession, root: str) -> DataFrame:
    """CO2 per quarter hour, a rollup no preset covers."""
    return rollups.gauge_rollup(_measurements(spark, root), _flat(spark, root), CO2, QUARTER_HOUR, AS_OF)


def last_per_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Closing reading of every tag per half hour."""
    return rollups.last_per_bucket(_measurements(spark, root), HALF_HOUR)


def counter_resets(spark: SparkSession, root: str) -> DataFrame:
    """Reset flags over every tag's half-hour closing values within the horizon."""
    closing = rollups.last_per_bucket(within_horizon(_measurements(spark, root), AS_OF), HALF_HOUR)
    return rollups.flag_resets(closing).select("bucket", "tag_id", "last_value", "reset")


def integrated_power_30min(spark: SparkSession, root: str) -> DataFrame:
    return rollups.integrated_power_30min(_measurements(spark, root), _flat(spark, root), AS_OF)


def energy_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Energy used per building and day, across meter resets and glitches."""
    return usage.energy_per_day(_measurements(spark, root), _flat(spark, root))


def sensor_outages(spark: SparkSession, root: str) -> DataFrame:
    """When each active sensor fell silent and came back."""
    return usage.outages(_measurements(spark, root), _flat(spark, root))


def _feed(spark, root) -> DataFrame:
    """The dashboard feed from one scan, join and shuffle of the readings."""
    return dash.dashboard_from_stats(rollups.bucket_stats(_measurements(spark, root), _flat(spark, root), AS_OF))


def dashboard(spark: SparkSession, root: str) -> DataFrame:
    return _feed(spark, root)


def dashboard_page(spark: SparkSession, root: str) -> DataFrame:
    return dash.dashboard_page(_feed(spark, root), dash.BI_ROW_LIMIT)


def tag_history(spark: SparkSession, root: str) -> DataFrame:
    """Every tag's readings over the whole stored history, newest first."""
    m = _measurements(spark, root)
    return serving.tag_history(m, None, *HISTORY)


def latest_readings(spark: SparkSession, root: str) -> DataFrame:
    return serving.latest_readings(_measurements(spark, root), _read(spark, root, "tags"))


def rollup_slice(spark: SparkSession, root: str) -> DataFrame:
    """The five-minute temperature rollup of the lowest-numbered building, whole history."""
    first = _read(spark, root, "buildings").agg(F.min("building_id").alias("b")).collect()[0]["b"]
    rollup = rollups.temp_5min(_measurements(spark, root), _flat(spark, root), AS_OF)
    return serving.rollup_slice(rollup, *HISTORY, building_id=first)


# -- files -------------------------------------------------------------------

def decode_workbooks(spark: SparkSession, root: str) -> DataFrame:
    return workbook.decode_workbooks(_read(spark, root, "logger_files"))


def route_files_report(spark: SparkSession, root: str) -> DataFrame:
    return route_files(_read(spark, root, "logger_files"))


def file_outcomes(spark: SparkSession, root: str) -> DataFrame:
    from meterwise.plans.arrivals import process_arrivals

    store = store_from_tables(spark, root, "file-outcomes", with_measurements=False)
    process_arrivals(store, _read(spark, root, "logger_files"), NOW, None)
    return store.outcomes()


def backlog_catch_up(spark: SparkSession, root: str) -> DataFrame:
    from meterwise.streaming.ingest_stream import catch_up

    store = store_from_tables(spark, root, "backlog")
    return catch_up(store, _read(spark, root, "logger_files"), AS_OF, NOW)


def local_clock_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Readings after ingesting the arrivals of loggers whose clocks run on Tokyo time."""
    from meterwise.streaming.ingest_stream import catch_up

    store = store_from_tables(spark, root, "local-clock")
    catch_up(store, _read(spark, root, "arrivals"), AS_OF, NOW, PERIOD, LOGGER_TZ)
    return store.measurements().drop("month")


# -- store jobs --------------------------------------------------------------

def upsert_measurements(spark: SparkSession, root: str) -> DataFrame:
    updates = latest_updates(_validated(spark, root).accepted)
    return upsert(_measurements(spark, root), updates)


def monthly_partitions(spark: SparkSession, root: str) -> DataFrame:
    store = store_from_tables(spark, root, "monthly")
    return store.measurements().select("month", "timestamp", "tag_id", "value")


def workbook_ingest(spark: SparkSession, root: str) -> DataFrame:
    store = store_from_tables(spark, root, "workbook-ingest")
    ingest.workbook_ingest(store, _cells(spark, root), NOW, AS_OF)
    return store.measurements().drop("month")


def replay_delivery(spark: SparkSession, root: str) -> DataFrame:
    store = store_from_tables(spark, root, "replay")
    ingest.workbook_ingest(store, _cells(spark, root), NOW, AS_OF)
    ingest.workbook_ingest(store, _cells(spark, root), NOW, AS_OF)
    return store.measurements().drop("month")


def rebuild_history(spark: SparkSession, root: str) -> DataFrame:
    store = store_from_tables(spark, root, "rebuild", with_measurements=False)
    return ingest.rebuild_history(store, _cells(spark, root), NOW, AS_OF)


def refresh_rollups_report(spark: SparkSession, root: str) -> DataFrame:
    store = store_from_tables(spark, root, "refresh")
    return refresh_rollups(store, AS_OF, NOW)


def late_correction(spark: SparkSession, root: str) -> DataFrame:
    store = store_from_tables(spark, root, "late-correction")
    refresh_rollups(store, AS_OF, NOW)
    ingest.workbook_ingest(store, _cells(spark, root), NOW, AS_OF)
    return dash.dashboard(stored_rollups(store))


def restated_months(spark: SparkSession, root: str) -> DataFrame:
    """The rollup months that one delivery of late readings rewrites, with their rows."""
    store = store_from_tables(spark, root, "restated-months")
    refresh_rollups(store, YEAR_END, NOW)
    before = store.state()
    ingest.workbook_ingest(store, _cells(spark, root), NOW, YEAR_END)
    after, parts = store.state(), []
    for name in rollups.ROLLUPS:
        old, new = before.get(f"rollups/{name}", {}), after.get(f"rollups/{name}", {})
        written = [month for month, version in new.items() if old.get(month) != version]
        parts.append(store.rollup(name, written).select(F.lit(name).alias("rollup"), "month"))
    return functools.reduce(DataFrame.unionByName, parts).groupBy("rollup", "month").agg(F.count("*").alias("rows_written"))
