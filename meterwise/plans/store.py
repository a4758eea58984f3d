"""The Parquet store: measurements by UTC month, the catalog, rollups and ledgers.

Layout under one root folder (any Hadoop-compatible path)::

    commits/                                which folders are current, see plans.commits
    measurements/version=*/month=yyyy_MM/   readings, sorted by tag and time inside files
    buildings/ locations/ measure_types/ tags/
    catalog_revisions/ revision_violations/ tag_versions/   what each catalog workbook did
    hourly_summaries/version=*/month=yyyy_MM/               sketches of each hour's values
    alarms/ reading_spans/ bound_changes/                   alarms, and what they follow from
    open_readings/ daily_figures/version=*/month=yyyy-MM-dd/ readings of open days, figures of closed ones
    late_readings/                          readings that came after their day was closed
    rollups/<name>/version=*/month=yyyy_MM/ the five rollups
    rejects/                                every rejected header, row and cell
    file_outcomes/                          one row per handled file arrival

Tables are never changed in place. A write goes to new folders, and all writes of
one :meth:`Store.transaction` become current together, so a job that dies leaves
the store as it was. Replaced folders stay for readers that still use them;
:meth:`Store.replaced_folders` lists them for a clean-up job.

The ledgers are appended to. Their rows have keys, and a file's outcome is
written after its readings are current, so a rerun completes what is missing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise import schemas
from meterwise.functions.buckets import month_key
from meterwise.operators.catalog import flat_catalog
from meterwise.operators.rollups import COUNTER, ROLLUPS
from meterwise.operators.upsert import DELIVERY_ORDER, merge_deliveries
from meterwise.plans import commits
from meterwise.session import broadcast_rows_limit, configure, cut_lineage, run_together, tasks_for

MONTH = T.StructField("month", T.StringType(), True)
# Each reading keeps the delivery it came in, so that an older one never replaces it.
DELIVERY = [f for f in schemas.CELLS.fields if f.name in DELIVERY_ORDER]
MEASUREMENT_STORE = T.StructType(schemas.MEASUREMENTS.fields + DELIVERY + [MONTH])
GAUGE_STORE = T.StructType(schemas.GAUGE_ROLLUP.fields + [MONTH])
COUNTER_STORE = T.StructType(schemas.COUNTER_ROLLUP.fields + [MONTH])
SUMMARY_STORE = T.StructType(schemas.HOURLY_SUMMARIES.fields + [MONTH])
FIGURE_STORE = T.StructType(schemas.DAILY_FIGURES.fields + [MONTH])
READING_ORDER = ["tag_id", "timestamp"]
LEDGERS = {"rejects": schemas.REJECTS, "file_outcomes": schemas.OUTCOMES, "late_readings": schemas.LATE_READINGS}

# A task sorts at most so many readings where it reads them, and files of fewer are small.
READINGS_PER_TASK = 2_000_000
READINGS_PER_FILE = 100_000
SMALL_FILES_PER_MONTH = 8


def _in_good_pieces(readings: DataFrame, month: Column) -> bool:
    """Whether the tasks that read the rows can sort them and write them by month, without many small files."""
    pieces = readings.groupBy(F.spark_partition_id().alias("task"), month.alias("month")).agg(F.count(F.lit(1)).alias("n"))
    tasks = pieces.groupBy("task").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("files"), F.collect_set("month").alias("months"))
    largest, rows, files, months = tasks.agg(
        F.max("n"), F.sum("n"), F.sum("files"), F.size(F.array_distinct(F.flatten(F.collect_set("months"))))).first()
    return not rows or (largest <= READINGS_PER_TASK and files <= rows / READINGS_PER_FILE + SMALL_FILES_PER_MONTH * months)


def _merged(rows: DataFrame) -> DataFrame:
    return merge_deliveries(rows.repartitionByRange("month", *READING_ORDER))


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self._staged: dict | None = None

    # -- commits ---------------------------------------------------------------

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def state(self) -> dict:
        """The current version of each table, by month where it has months."""
        return self._staged if self._staged is not None else commits.latest(self.spark, self.path("commits"))[1]

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Make all writes inside current together at the end, or none if one fails.

        Reads inside see the writes before them. A transaction within another
        belongs to it.
        """
        if self._staged is not None:
            yield
            return
        number, before = commits.latest(self.spark, self.path("commits"))
        self._staged = dict(before)
        try:
            yield
            if self._staged != before:
                commits.publish(self.spark, self.path("commits"), number + 1, self._staged)
        finally:
            self._staged = None

    def replaced_folders(self) -> list[str]:
        """Version folders of which the last commit uses nothing."""
        state, unused = self.state(), []
        for name in [*schemas.CATALOG_TABLES, *schemas.REVISION_TABLES, *LEDGERS, "measurements", "hourly_summaries",
                     "alarms", "reading_spans", "bound_changes", "open_readings", "daily_figures", *(f"rollups/{r}" for r in ROLLUPS)]:
            used = {f"version={v}" for v in state.get(name, {}).values()}
            found = commits.names_in(self.spark, self.path(name))
            unused += [self.path(f"{name}/{n}") for n in found if n.startswith("version=") and n not in used]
        return unused

    # -- whole tables and tables by month ----------------------------------------

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        schema = schema or schemas.TABLE_SCHEMAS[name]
        version = self.state().get(name, {}).get("")
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(f"{name}/version={version}"))

    def write(self, name: str, df: DataFrame) -> None:
        """Replace a whole table."""
        version = uuid.uuid4().hex
        with self.transaction():
            df.write.option("compression", "zstd").parquet(self.path(f"{name}/version={version}"))
            self._staged[name] = {"": version}

    def read_months(self, name: str, schema: T.StructType, months: Iterable[str] | None = None) -> DataFrame:
        """A table with its ``month`` key; ``months`` leaves the others unread."""
        chosen = None if months is None else set(months)
        folders = [
            self.path(f"{name}/version={version}/month={month}")
            for month, version in sorted(self.state().get(name, {}).items()) if chosen is None or month in chosen
        ]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*folders).drop("version")

    def write_months(self, name: str, df: DataFrame, order: list[str], months: Iterable[str] | None = None,
                     spread: bool = True) -> None:
        """Replace a table that carries ``month``: all of it, or only ``months``.

        Rows are range-partitioned by month and ``order``, so each task writes one
        contiguous slice, files stay sorted, and Parquet statistics let filters
        on these columns skip row groups. Adaptive execution sizes the slices. Pass
        ``spread=False`` for rows that are already in such slices.
        """
        version = uuid.uuid4().hex
        with self.transaction():
            slices = df.repartitionByRange("month", *order) if spread else df
            slices.sortWithinPartitions("month", *order).write.partitionBy("month").option("compression", "zstd").parquet(
                self.path(f"{name}/version={version}"))
            folders = commits.names_in(self.spark, self.path(f"{name}/version={version}"))
            written = {n.removeprefix("month="): version for n in folders if n.startswith("month=")}
            replaced = None if months is None else set(months)
            kept = {} if replaced is None else {m: v for m, v in self.state().get(name, {}).items() if m not in replaced}
            self._staged[name] = kept | written

    def months_of(self, name: str) -> set[str]:
        """The ``month`` keys that a table holds."""
        return set(self.state().get(name, {}))

    def drop_months(self, name: str, months: Iterable[str]) -> None:
        """Leave ``months`` out of a table from now on."""
        gone = set(months)
        with self.transaction():
            self._staged[name] = {m: v for m, v in self.state().get(name, {}).items() if m not in gone}

    def import_tables(self, source: dict[str, DataFrame]) -> None:
        """Load existing catalog and measurement tables into a new store."""
        actions = [
            (lambda n=name: self.replace_table(n, source[n]))
            for name in schemas.CATALOG_TABLES if name in source
        ]
        if "measurements" in source:
            actions.append(lambda: self.write_measurements(source["measurements"]))
        with self.transaction():
            run_together(actions)

    # -- catalog ---------------------------------------------------------------

    def catalog(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in schemas.CATALOG_TABLES}

    def flat_catalog(self) -> DataFrame:
        c = self.catalog()
        return flat_catalog(c["buildings"], c["locations"], c["measure_types"], c["tags"])

    def replace_table(self, name: str, df: DataFrame) -> None:
        schema = schemas.TABLE_SCHEMAS[name]
        self.write(name, df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))

    # -- measurements ----------------------------------------------------------

    def measurements(self, months: Iterable[str] | None = None) -> DataFrame:
        """Stored readings with their ``month`` key; ``months`` leaves the others unread."""
        return self.read_months("measurements", MEASUREMENT_STORE, months).select("timestamp", "tag_id", "value", "month")

    def write_measurements(self, df: DataFrame, months: Iterable[str] | None = None) -> None:
        """Replace all readings, or those of ``months``. Readings without a delivery are older than any.

        Readings that come roughly in the order of time, as logs do, are sorted where they are read. Others
        are spread by month first, as each task would write a small file for every month.
        """
        month = month_key(F.col("timestamp"))
        added = {f.name: F.lit(None).cast(f.dataType) for f in DELIVERY if f.name not in df.columns} | {"month": month}
        rows = df if _in_good_pieces(df, month) else df.repartitionByRange(tasks_for(df, READINGS_PER_TASK), month, *READING_ORDER)
        self.write_months("measurements", rows.withColumns(added).select(*schemas.columns(MEASUREMENT_STORE)), READING_ORDER, months,
                          spread=False)

    def upsert_measurements(self, updates: DataFrame) -> list[str]:
        """Merge readings with their deliveries into their months; return those months.

        For each key the latest delivery wins, whether it arrives now or came before. The
        updates may hold a key many times, and are read more than once. Of the stored readings, only those of
        a tag and day with updates are moved to be merged; the others are written again where they are read.
        """
        arriving = updates.withColumns({"month": month_key(F.col("timestamp")), "arriving": F.lit(True)})
        day = F.to_date("timestamp")
        days = cut_lineage(arriving.select("month", F.col("tag_id").alias("tag"), day.alias("day")).distinct())
        months = [r["month"] for r in days.select("month").distinct().collect()]
        if not months:
            return []
        stored = self.read_months("measurements", MEASUREMENT_STORE, months).withColumn("arriving", F.lit(False))
        arriving = arriving.select(*stored.columns)
        if days.count() > broadcast_rows_limit(self.spark) or not _in_good_pieces(stored, F.col("month")):
            self._write_merged(stored.unionByName(arriving), months)
            return sorted(months)
        renewed = F.col("tag_id").eqNullSafe(F.col("tag")) & day.eqNullSafe(F.col("day"))
        days = F.broadcast(days.drop("month"))
        merged = _merged(stored.join(days, renewed, "left_semi").unionByName(arriving))
        others = stored.join(days, renewed, "left_anti").drop("arriving")
        self.write_months("measurements", others.unionByName(merged), READING_ORDER, months, spread=False)
        return sorted(months)

    def replace_measurements(self, deliveries: DataFrame) -> None:
        """Replace all readings by ``deliveries``, of which the latest wins for each key."""
        columns = schemas.columns(MEASUREMENT_STORE)
        keyed = deliveries.withColumn("month", month_key(F.col("timestamp")))
        self._write_merged(keyed.select(*columns, F.lit(True).alias("arriving")))

    def _write_merged(self, rows: DataFrame, months: Iterable[str] | None = None) -> None:
        self.write_months("measurements", _merged(rows), READING_ORDER, months, spread=False)

    # -- ledgers ---------------------------------------------------------------

    def append_new(self, name: str, rows: DataFrame, key: list[str]) -> DataFrame:
        """Append rows whose key the table does not hold yet; return what was added.

        Makes a rerun of the same delivery add nothing. The key holds the file
        time, so only stored rows within the batch's file-time range can match;
        that range is pushed to the scan, and Parquet statistics skip the rest
        of a ledger that grows with every delivery.
        """
        schema = LEDGERS[name]
        time_col = "file_time" if "file_time" in schemas.columns(schema) else "modification_time"
        rows = cut_lineage(rows.select(*schemas.columns(schema)))
        lo, hi = rows.agg(F.min(time_col), F.max(time_col)).collect()[0]
        if lo is None:
            return rows
        existing = self.read(name, schema).filter(F.col(time_col).between(lo, hi)).select(*key)
        fresh = cut_lineage(rows.join(existing, key, "left_anti"))
        with self.transaction():
            version = self.state().get(name, {}).get("") or uuid.uuid4().hex
            fresh.write.mode("append").parquet(self.path(f"{name}/version={version}"))
            self._staged[name] = {"": version}
        return fresh

    def outcomes(self) -> DataFrame:
        return self.read("file_outcomes", schemas.OUTCOMES)

    def rejects(self) -> DataFrame:
        return self.read("rejects", schemas.REJECTS)

    # -- rollups ---------------------------------------------------------------

    def rollup(self, name: str, months: Iterable[str] | None = None) -> DataFrame:
        return self.read_months(f"rollups/{name}", COUNTER_STORE if name == COUNTER else GAUGE_STORE, months)

    def write_rollup(self, name: str, df: DataFrame, months: Iterable[str] | None = None, spread: bool = True) -> None:
        """Replace a rollup whole, or only ``months`` of it; for ``spread`` see :meth:`write_months`."""
        self.write_months(f"rollups/{name}", df, ["half_hour_bucket" if name == COUNTER else "time_bucket"], months, spread)

    def summaries(self, months: Iterable[str] | None = None) -> DataFrame:
        return self.read_months("hourly_summaries", SUMMARY_STORE, months)

    def write_summaries(self, df: DataFrame, months: Iterable[str] | None = None) -> None:
        """Replace the hourly summaries of values, or only those of ``months``."""
        keyed = df.withColumn("month", month_key(F.col("hour"))).select(*schemas.columns(SUMMARY_STORE))
        self.write_months("hourly_summaries", keyed, ["location_id", "hour"], months)

    def last_as_of(self) -> dt.date | None:
        """The date for which the current rollups were computed."""
        as_of = self.state().get("refresh", {}).get("as_of")
        return dt.date.fromisoformat(as_of) if as_of else None

    def record_refresh(self, as_of: dt.date, now: dt.datetime) -> None:
        with self.transaction():
            self._staged["refresh"] = {"as_of": as_of.isoformat(), "refreshed_at": now.isoformat()}

    def forget_refresh(self) -> None:
        """Mark the rollups as out of date, so that the next restatement computes them anew."""
        with self.transaction():
            self._staged.pop("refresh", None)

    # -- catalog revisions -----------------------------------------------------

    def last_revision(self) -> int:
        """The time of the last catalog workbook tried, in microseconds since 1970."""
        return self.state().get("catalog", {}).get("tried_to", 0)

    def record_revision(self, tried_to: int) -> None:
        with self.transaction():
            self._staged["catalog"] = {"tried_to": tried_to}
