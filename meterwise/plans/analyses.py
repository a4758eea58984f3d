"""Analyses of the stored readings, each a function of ``(spark, root)`` like those of :mod:`meterwise.plans.reports`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators import percentiles, series, sheet, suggestions, usage
from meterwise.operators.reconcile import disagreements
from meterwise.operators.rollups import ENERGY, POWER, TEMPERATURE
from meterwise.operators.upsert import latest_updates
from meterwise.plans import ingest
from meterwise.plans.store import Store
from meterwise.session import configure, fresh_dir
from meterwise.sources import tables

LOCAL_TIME = "Asia/Tokyo"
MAX_TEMPERATURE_AGE = 600
RUNNING_ABOVE_KW = 150.0


def _readings(spark: SparkSession, root: str, condition: str, *columns: str) -> DataFrame:
    """Stored readings of the tags that meet a condition on the flat catalog."""
    catalog = tables.read_flat_catalog(configure(spark), root).where(condition)
    return series.readings_of(tables.read_table(spark, root, "measurements"), catalog, *columns)


def power_with_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Each power reading with the latest temperature at its location, at most ten minutes old."""
    power = _readings(spark, root, f"is_active AND measure_type_name = '{POWER}'", "location_id")
    temperature = _readings(spark, root, f"is_active AND measure_type_name = '{TEMPERATURE}'", "location_id")
    found = series.latest_before(power, temperature, "location_id", MAX_TEMPERATURE_AGE, tie="tag_id")
    return found.select(
        "timestamp", "tag_id", "location_id", F.col("value").alias("power"), F.col("match.value").alias("temperature"),
        F.col("match.tag_id").alias("temperature_tag_id"), F.col("match.timestamp").alias("temperature_at"),
    )


FINITE_KW = f"is_active AND measure_type_name = '{POWER}' AND unit = 'kW'"


def _power(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return _readings(spark, root, FINITE_KW, *columns).where(~F.isnan("value") & (F.abs("value") < float("inf")))


def peak_demand(spark: SparkSession, root: str) -> DataFrame:
    """The highest mean power over any 30 minutes, per building and month."""
    peaks = series.peak_power(_power(spark, root, "building_id", "building_name"), ["building_id", "building_name"], LOCAL_TIME)
    return peaks.select("month", "building_id", "building_name", F.col("peak").alias("peak_kw"), "peak_start")


def running_periods(spark: SparkSession, root: str) -> DataFrame:
    """When each machine ran, for how long and with how much energy."""
    return series.running_periods(_power(spark, root), RUNNING_ABOVE_KW).withColumnRenamed("energy", "energy_kwh")


def outlier_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings that stand out from their sensor's readings in the surrounding two hours."""
    return series.outliers(_readings(spark, root, f"measure_type_name <> '{ENERGY}'"))


def hourly_means(spark: SparkSession, root: str) -> DataFrame:
    """The time-weighted mean of each sensor in each hour."""
    return series.hourly_means(_readings(spark, root, f"is_active AND measure_type_name <> '{ENERGY}'"))


def energy_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly consumption by building, floor and location, with all subtotals."""
    catalog = tables.read_flat_catalog(configure(spark), root)
    return usage.energy_report(tables.read_table(spark, root, "measurements"), catalog)


def monthly_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 95th percentile per month and place, from stored hourly summaries."""
    store = Store(configure(spark), fresh_dir(spark, "summaries"))
    readings = _readings(spark, root, f"is_active AND measure_type_name <> '{ENERGY}'", *percentiles.PLACE)
    store.write_summaries(percentiles.hourly_summaries(readings))
    return percentiles.monthly_percentiles(store.summaries())


def tag_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """The registered codes that each unknown header was probably meant to be."""
    tags = tables.read_table(configure(spark), root, "tags")
    headers = sheet.tag_columns(tables.logger_cells(spark, root))
    return suggestions.suggest_tags(sheet.unknown_tags(headers, tags), tags)


def reconcile_store(spark: SparkSession, root: str) -> DataFrame:
    """Every reading that is missing from the store, different there, or not explained by the archived files."""
    tags = tables.read_table(configure(spark), root, "tags")
    archived = latest_updates(ingest.validate_cells(tables.logger_cells(spark, root), tags).accepted)
    return disagreements(tables.read_table(spark, root, "measurements"), archived)
