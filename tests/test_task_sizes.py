"""Tasks stay small and intermediate tables narrow, however many readings and cells there are."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.operators import rollups, validation
from meterwise.operators.upsert import merge_deliveries, upsert
from meterwise.plans import reports
from meterwise.plans import store as plans_store
from meterwise.plans.refresh import refresh_rollups
from meterwise.plans.store import Store
from meterwise.session import checkpoint_dir, fresh_dir, staging
from meterwise.sources import tables


def test_cells_are_spread_by_their_number(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(validation, "CELLS_PER_TASK", 100)
    cells = tables.logger_cells(spark, tiny_dir)
    judged = validation.judge_cells(cells, tables.read_table(spark, tiny_dir, "tags"))
    assert judged.rdd.getNumPartitions() == cells.count() // 100 + 1


def test_readings_are_moved_before_they_get_names(spark, tiny_dir):
    plan = reports.dashboard(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("Exchange hashpartitioning"):].split("measurements.parquet")[0]
    assert "HashAggregate" not in below.split("BroadcastExchange")[0], plan


def test_named_rollups_equal_those_of_the_shared_pass(spark, tiny_dir):
    readings, flat = tables.read_table(spark, tiny_dir, "measurements"), tables.read_flat_catalog(spark, tiny_dir)
    together = rollups.bucket_stats(readings, flat, reports.AS_OF)
    for name in rollups.ROLLUPS:
        columns = ["time_bucket", "location_id", "tag_id", "sample_count", "last_value", "month"]
        alone = rollups.bucket_stats(readings, flat, reports.AS_OF, [name], in_order=True).select(*columns)
        shared = together.where(F.col("rollup") == name).select(*columns)
        assert alone.exceptAll(shared).isEmpty() and shared.exceptAll(alone).isEmpty(), name


def test_only_instant_tag_and_value_are_moved_for_rollups(spark, tiny_dir):
    readings, flat = tables.read_table(spark, tiny_dir, "measurements"), tables.read_flat_catalog(spark, tiny_dir)
    for in_order in (True, False):
        plan = rollups.bucket_stats(readings, flat, reports.AS_OF, in_order=in_order)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("REPARTITION_BY_NUM") == 1 and "ENSURE_REQUIREMENTS" not in plan, plan
        assert "half_hour" not in plan.split("REPARTITION_BY_NUM")[1].split("measurements.parquet")[0], plan


def test_closing_values_are_moved_before_they_get_names(spark, tiny_dir, monkeypatch):
    written, store = {}, Store(spark, fresh_dir(spark, "closing"))
    store.import_tables({name: tables.read_table(spark, tiny_dir, name) for name in [*schemas.CATALOG_TABLES, "measurements"]})
    monkeypatch.setattr(Store, "write_months", lambda self, name, df, *_, **__: written.update({name: df}))
    refresh_rollups(store, reports.AS_OF, reports.NOW)
    plan = written[f"rollups/{rollups.COUNTER}"]._jdf.queryExecution().executedPlan().toString()
    moved = plan.split("Exchange rangepartitioning")[1].split("BroadcastExchange")[0]
    assert "Exchange hashpartitioning" in moved and "building_name" not in moved, plan


def test_a_job_leaves_no_shuffle_files(spark):
    def shuffles():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {f for f in files.split("\n") if "/shuffle_" in f}

    before, path = shuffles(), fresh_dir(spark, "spread")
    spark.range(1000).repartitionByRange(4, F.xxhash64("id")).write.parquet(path)
    assert spark.read.parquet(path).count() == 1000
    assert not shuffles() - before


def test_upsert_works_out_the_updates_once(spark, tmp_path):
    for name in ("stored", "updates"):
        spark.range(3).selectExpr("timestamp_seconds(id) AS timestamp", "id AS tag_id", "0D AS value").write.parquet(f"{tmp_path}/{name}")
    merged = upsert(*(spark.read.parquet(f"{tmp_path}/{name}") for name in ("stored", "updates")))
    assert merged._jdf.queryExecution().executedPlan().toString().count("FileScan") == 2


def test_replacing_all_readings_keeps_the_latest_delivery_of_each_key(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    rows = [(day(1), 1, 1.0, day(2), "a", 1, 1), (day(1), 1, 2.0, day(3), "a", 1, 1), (day(1), 2, 3.0, day(2), "a", 1, 2)]
    made = spark.createDataFrame(rows, "timestamp timestamp, tag_id long, value double, file_time timestamp, file string, row int, col int")
    store = Store(spark, fresh_dir(spark, "replace"))
    store.replace_measurements(made.withColumn("timestamp", F.lit(dt.datetime(2024, 5, 1))))
    store.replace_measurements(made)
    assert sorted(map(tuple, store.measurements().select("tag_id", "value", "month").collect())) == [(1, 2.0, "2025_01"), (2, 3.0, "2025_01")]


READINGS = "timestamp timestamp, tag_id long, value double"


def test_upsert_moves_only_readings_of_renewed_tags_and_days(spark, monkeypatch):
    day = lambda n, hour=0: dt.datetime(2025, 1, n, hour)
    store, moved = Store(spark, fresh_dir(spark, "moved")), []
    store.write_measurements(spark.createDataFrame([(day(n, h), tag, 1.0) for n in (1, 2) for h in (0, 9) for tag in (1, 2)], READINGS))
    monkeypatch.setattr(plans_store, "merge_deliveries", lambda rows: moved.append(rows) or merge_deliveries(rows))
    late = spark.createDataFrame([(day(1, 9), 1, 2.0)], READINGS).withColumns(
        {"file_time": F.lit(day(3)), "file": F.lit("a"), "row": F.lit(1), "col": F.lit(1)})
    before = store.read_months("measurements", plans_store.MEASUREMENT_STORE)
    assert store.upsert_measurements(late) == ["2025_01"]
    assert moved[0].count() == 3
    expected = before.where("tag_id <> 1 OR timestamp <> '2025-01-01 09:00:00'").select("timestamp", "tag_id", "value").unionByName(
        late.select("timestamp", "tag_id", "value"))
    assert sorted(store.measurements().drop("month").collect()) == sorted(expected.collect())


def test_readings_in_order_of_time_are_stored_where_they_are_read(spark, monkeypatch):
    written = []
    monkeypatch.setattr(Store, "write_months", lambda self, name, df, *_, **__: written.append(df))
    monkeypatch.setattr(plans_store, "SMALL_FILES_PER_MONTH", 2)
    store = Store(spark, fresh_dir(spark, "order"))
    for number in ("id", "id * 37 % 360"):
        store.write_measurements(spark.range(0, 360, 1, 8).selectExpr(
            f"timestamp_seconds(1735689600 + ({number}) * 86400) AS timestamp", "id AS tag_id", "0D AS value"))
    in_order, mixed = (df._jdf.queryExecution().executedPlan().toString() for df in written)
    assert "Exchange" not in in_order and "Exchange rangepartitioning" in mixed


def test_staged_rows_are_compressed_columns_and_leave_with_the_job(spark):
    folder = checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    with staging(spark) as stage:
        kept = stage(spark.range(100_000).withColumn("file", F.lit("archive/line.xlsx")))
        new = [os.path.join(path, f) for n in set(os.listdir(folder)) - before for path, _, files in os.walk(os.path.join(folder, n)) for f in files]
        assert kept.count() == 100_000
        assert sum(os.path.getsize(f) for f in new) < 1_000_000
    assert set(os.listdir(folder)) == before


def test_merge_keeps_the_latest_delivery_and_untouched_rows(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    rows = [
        # tag 1: an imported value and a newer delivery; tag 2: a late old delivery; tag 3: copies without an update.
        (1, 1.0, None, False), (1, 2.0, day(2), True), (1, 3.0, day(3), True),
        (2, 4.0, day(5), False), (2, 5.0, day(4), True),
        (3, 6.0, None, False), (3, 6.0, None, False),
    ]
    made = spark.createDataFrame(rows, "tag_id long, value double, file_time timestamp, arriving boolean").withColumns({
        "timestamp": F.lit(day(1)), "month": F.lit("2025_01"), "file": F.lit("a"), "row": F.lit(1), "col": F.lit(1)})
    merged = merge_deliveries(made).select("tag_id", "value").collect()
    assert sorted(map(tuple, merged)) == [(1, 3.0), (2, 4.0), (3, 6.0), (3, 6.0)]
