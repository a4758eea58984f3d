"""Whole-table properties of validation, on the small scale and on the dirty copy."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from meterwise.operators import sheet
from meterwise.plans import ingest, reports
from meterwise.sources import tables
from tests.compare import rows
from tests.conftest import data_dir

SCALES = os.environ.get("METERWISE_TEST_SCALES", "sf0.001,odd").split(",")
VALUE_REASONS = ["bad_value", "below_min", "above_max"]


@pytest.mark.parametrize("scale", SCALES)
def test_every_kept_cell_is_accepted_or_rejected_once(spark, scale):
    folder = data_dir(scale)
    kept = reports.drop_missing(spark, folder).select(*sheet.CELL_KEY)
    accepted = reports.valid_readings(spark, folder).select(*sheet.CELL_KEY)
    value_rejects = reports.rejects(spark, folder).filter(F.col("reason").isin(VALUE_REASONS)).select(*sheet.CELL_KEY)
    assert rows(kept.collect()) == rows(accepted.unionByName(value_rejects).collect())


@pytest.mark.parametrize("scale", SCALES)
def test_partitioning_changes_nothing(spark, scale):
    folder = data_dir(scale)
    cells = tables.logger_cells(spark, folder)
    tags = tables.read_table(spark, folder, "tags")
    plain = ingest.validate_cells(cells, tags)
    shuffled = ingest.validate_cells(cells.repartition(7, "row").sortWithinPartitions(F.rand(3)), tags)
    assert rows(plain.accepted.collect()) == rows(shuffled.accepted.collect())
    assert rows(plain.rejects.collect()) == rows(shuffled.rejects.collect())
    assert rows(plain.counts.collect()) == rows(shuffled.counts.collect())
