"""Batch ingest: logger cells to validated readings, rejects and per-file outcomes.

The flow is the same whether cells come from archived workbooks or from files
just decoded by the stream: find headers, resolve them against the catalog,
parse each data row's instant, pair existing cells with their header and row,
validate, then upsert the accepted readings and record what happened to every
file. A failed file contributes no readings; it only gets an outcome row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.functions.values import cell_text
from meterwise.operators import sheet, validation
from meterwise.operators.sheet import DEFAULT_LAYOUT, FILE_KEY, LoggerLayout
from meterwise.plans.refresh import refresh_rollups, restate_months
from meterwise.plans.store import Store
from meterwise.session import broadcast_if_small, staging
from meterwise.sources.files import file_name

REJECT_KEY = ["file", "file_time", "row", "col", "reason"]
OUTCOME_KEY = ["path", "modification_time"]
# A file is the same arrival only with the same path, time and length.
ARRIVAL_KEY = [*OUTCOME_KEY, "length"]
# The first instant that readings may have, and the first after them.
Period = tuple[dt.datetime, dt.datetime]


@dataclass
class Validated:
    """The lazily defined results of validating a set of logger files."""

    judged: DataFrame
    accepted: DataFrame
    rejects: DataFrame
    counts: DataFrame


def validate_cells(cells: DataFrame, tags: DataFrame, layout: LoggerLayout = DEFAULT_LAYOUT,
                   stage: Callable[[DataFrame], DataFrame] | None = None) -> Validated:
    """Validate logger cells against the tag catalog.

    All results come from one pass over the cells (:func:`validation.judge_cells`). With
    ``stage`` (see :func:`meterwise.session.staging`), it is stored once, so the readings, rejects
    and counts derived from it do not repeat it.
    """
    judged = validation.judge_cells(cells, tags, layout)
    if stage:
        judged = stage(judged)
    return Validated(judged, validation.accepted(judged), validation.rejects(judged), validation.ingest_counts(judged))


def archive_name(path, now: dt.datetime, failed):
    """``yyyyMMdd_HHmmss_<file name>``, prefixed ``ERROR_`` for a failed file."""
    stamp = F.date_format(F.lit(now).cast("timestamp"), "yyyyMMdd_HHmmss")
    base = F.concat(stamp, F.lit("_"), file_name(path))
    return F.when(failed, F.concat(F.lit("ERROR_"), base)).otherwise(base)


def outcome_rows(files: DataFrame, counts: DataFrame, now: dt.datetime) -> DataFrame:
    """One ledger row per file.

    ``files`` has ``path, modification_time, length`` and ``error`` (null when the
    file decoded); ``counts`` is keyed by ``file, file_time``.
    """
    keyed = counts.withColumnRenamed("file", "path").withColumnRenamed("file_time", "modification_time")
    failed = F.col("error").isNotNull()
    joined = files.join(keyed, OUTCOME_KEY, "left")

    def count(c: str):
        return F.when(failed, F.lit(None).cast("long")).otherwise(F.coalesce(F.col(c), F.lit(0)).cast("long"))

    return joined.select(
        "path",
        "modification_time",
        F.col("length").cast("long").alias("length"),
        F.when(failed, F.lit("error")).otherwise(F.lit("processed")).alias("status"),
        "error",
        count("valid_tags").alias("valid_tags"),
        count("rows_processed").alias("rows_processed"),
        count("readings").alias("readings"),
        archive_name(F.col("path"), now, failed).alias("archive_name"),
        F.lit(now).cast("timestamp").alias("processed_at"),
    )


def apply_validated(
    store: Store,
    result: Validated,
    files: DataFrame,
    now: dt.datetime,
    as_of: dt.date | str | None,
    period: Period | None = None,
    source_tz: str = "UTC",
    key: list[str] = OUTCOME_KEY,
) -> tuple[DataFrame, list[str]]:
    """Store accepted readings and refreshed rollups together, then write rejects and outcomes.

    The ledger comes last: until it holds a file, an interrupted run is repeated
    whole.

    ``source_tz`` is the time zone of the loggers' clocks. With ``period``,
    accepted readings outside it are reported as ``out_of_period`` rejects instead
    of being stored. With ``as_of``, the rollups are brought up to date. Returns
    the outcome rows added and the months touched.
    """
    accepted = result.accepted.withColumn("timestamp", F.to_utc_timestamp("timestamp", source_tz))
    reject_rows = result.rejects
    if period is not None:
        start, end = period
        late = validation.out_of_period(accepted, start, end).join(
            result.judged.select(*sheet.CELL_KEY, "tag_code", "kind", "num", "text"), sheet.CELL_KEY, "left"
        )
        reject_rows = reject_rows.unionByName(late.select(
            *sheet.CELL_KEY, "tag_code",
            cell_text(F.col("kind"), F.col("num"), F.col("text"), F.lit(None).cast("timestamp_ntz")).alias("raw_value"),
            "reason",
        ))
        accepted = validation.within_period(accepted, start, end)
    with store.transaction():
        months = store.upsert_measurements(accepted)
        if as_of is not None:
            restate_months(store, as_of, months, now)
    store.append_new("rejects", reject_rows, REJECT_KEY)
    added = store.append_new("file_outcomes", outcome_rows(files, result.counts, now), key)
    return added, months


def workbook_ingest(
    store: Store,
    cells: DataFrame,
    now: dt.datetime,
    as_of: dt.date | str | None,
    layout: LoggerLayout = DEFAULT_LAYOUT,
    period: Period | None = None,
) -> list[str]:
    """Ingest archived logger cells into the store.

    Files already in the outcome ledger (same name and time) are skipped, so
    delivering the same files again changes nothing; a corrected re-delivery
    has a later time and is ingested. Returns the months touched.
    """
    done = store.outcomes().select(F.col("path").alias("file"), F.col("modification_time").alias("file_time"))
    fresh = cells.join(broadcast_if_small(done), FILE_KEY, "left_anti")
    tags = store.read("tags")
    files = sheet.logger_files(fresh).select(
        F.col("file").alias("path"), F.col("file_time").alias("modification_time"),
        F.lit(None).cast("long").alias("length"), F.lit(None).cast("string").alias("error"),
    )
    with staging(store.spark) as stage:
        return apply_validated(store, validate_cells(fresh, tags, layout, stage), files, now, as_of, period)[1]


def rebuild_history(
    store: Store,
    cells: DataFrame,
    now: dt.datetime,
    as_of: dt.date | str,
    layout: LoggerLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Rebuild the measurement store from archived cells alone, then refresh every rollup.

    The store's measurements, rejects and ledger are replaced; the catalog is
    kept. Per key the reading of the latest delivery wins, so the result does
    not depend on the order or grouping in which files are processed.
    """
    tags = store.read("tags")
    files = sheet.logger_files(cells).select(
        F.col("file").alias("path"), F.col("file_time").alias("modification_time"),
        F.lit(None).cast("long").alias("length"), F.lit(None).cast("string").alias("error"),
    )
    with staging(store.spark) as stage, store.transaction():
        result = validate_cells(cells, tags, layout, stage)
        store.replace_measurements(result.accepted)
        store.write("rejects", result.rejects.select(*schemas.columns(schemas.REJECTS)))
        store.write("file_outcomes", outcome_rows(files, result.counts, now))
        refresh_rollups(store, as_of, now)
    return store.measurements().drop("month")
