"""Every report with reference SQL returns exactly the rows the SQL states.

Run on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from meterwise.plans import reference_sql, reports
from tests.compare import assert_same
from tests.conftest import data_dir, duck

# Report functions by name, where the module name differs from the report name.
REPORTS = {
    "route_files": reports.route_files_report,
    "refresh_rollups": reports.refresh_rollups_report,
}
SCALES = os.environ.get("METERWISE_TEST_SCALES", "sf0.001,odd").split(",")


def _report(name: str):
    return REPORTS.get(name) or getattr(reports, name)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(reference_sql.BY_REPORT))
def test_report_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = _report(name)(spark, folder)
    rel = duck(folder).sql(reference_sql.BY_REPORT[name])
    assert df.columns == rel.columns, f"{name}: {df.columns} != {rel.columns}"
    assert_same(df, rel, name)
