"""Monthly energy and reading gaps against DuckDB reference SQL."""

from __future__ import annotations

import os

import pytest

from meterlytics.plans import outages
from tests.conftest import assert_same_rows, data_root, duck_for


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (outages.meter_monthly_energy, outages.METER_MONTHLY_ENERGY_SQL),
    (outages.meter_reading_gaps, outages.METER_READING_GAPS_SQL),
], ids=["energy", "gaps"])
def test_matches_reference_sql(spark, folder_name, job, sql):
    folder = os.path.join(data_root(), folder_name)
    assert_same_rows(job(spark, folder), duck_for(folder), sql)
