"""Physical plans have the shape the library relies on at scale."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from meterwise.functions.buckets import month_key
from meterwise.operators import serving
from meterwise.operators.enrich import within_horizon
from meterwise.plans import reports
from meterwise.plans.store import GAUGE_STORE, Store
from meterwise.session import fresh_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_broadcasts_the_checked_catalog(spark, tiny_dir):
    plan = _plan(reports.enriched_readings(spark, tiny_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_horizon_prunes_month_partitions(spark, tiny_dir):
    store = reports.store_from_tables(spark, tiny_dir, "plan-horizon")
    plan = _plan(within_horizon(store.measurements(), dt.date(2026, 1, 1)))
    assert re.search(r"PartitionFilters: \[[^\]]*month#\d+ >= 2024_01", plan), plan


def test_tag_history_pushes_tag_and_time_filters(spark, tiny_dir):
    store = reports.store_from_tables(spark, tiny_dir, "plan-history")
    start, end = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    plan = _plan(serving.tag_history(store.measurements(), [1, 2], start, end, n=10))
    assert re.search(r"PushedFilters: \[[^\]]*In\(tag_id", plan), plan
    assert "PartitionFilters" in plan and "2025_01" in plan


def test_rollup_slice_reads_only_its_months(spark):
    store = Store(spark, fresh_dir(spark, "plan-slice"))
    rows = spark.sql("SELECT timestamp'2025-01-31 23:55:00' AS time_bucket, 1L AS building_id UNION ALL SELECT timestamp'2025-03-01', 1L")
    missing = {f.name: F.lit(None).cast(f.dataType) for f in GAUGE_STORE.fields if f.name not in rows.columns}
    stored = rows.withColumns(missing).withColumn("month", month_key(F.col("time_bucket")))
    store.write_rollup("temp_5min", stored.select(GAUGE_STORE.names))
    found = serving.rollup_slice(store.rollup("temp_5min"), dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1), 1)
    assert [r["month"] for r in found.collect()] == ["2025_01"]
    assert re.search(r"PartitionFilters: \[[^\]]*month#\d+ <= 2025_02", _plan(found))


def test_no_python_after_decoding(spark, tiny_dir):
    python_nodes = r"(ArrowEvalPython|BatchEvalPython|MapInArrow|MapInPandas|FlatMapGroupsInPandas)"
    for report in (reports.valid_readings, reports.rejects, reports.temp_5min, reports.dashboard):
        assert not re.search(python_nodes, _plan(report(spark, tiny_dir))), report.__name__
    assert len(re.findall(r"MapInArrow", _plan(reports.decode_workbooks(spark, tiny_dir)))) == 1


def test_dashboard_scans_the_readings_once(spark, tiny_dir):
    plan = _plan(reports.dashboard(spark, tiny_dir))
    assert len(re.findall(r"measurements\.parquet", plan)) == 1, plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_logger_cells_are_scanned_once(spark, tiny_dir):
    for report in (reports.valid_readings, reports.rejects, reports.ingest_counts, reports.reject_summary):
        plan = _plan(report(spark, tiny_dir))
        assert len(re.findall(r"sheet_cells\.parquet", plan)) == 1, f"{report.__name__}: {plan}"
