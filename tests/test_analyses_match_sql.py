"""Every analysis with reference SQL returns exactly the rows the SQL states, on clean and on odd tables."""

from __future__ import annotations

import os

import pytest

from meterwise.plans import analyses, analysis_sql
from tests.compare import assert_same
from tests.conftest import data_dir, duck

SCALES = os.environ.get("METERWISE_TEST_SCALES", "sf0.001,odd").split(",")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(analysis_sql.BY_ANALYSIS))
def test_analysis_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    rel = duck(folder).sql(analysis_sql.BY_ANALYSIS[name])
    # Where several windows have the peak, any of them may be named, so their start is not compared.
    assert_same(getattr(analyses, name)(spark, folder).select(*rel.columns), rel, name)
