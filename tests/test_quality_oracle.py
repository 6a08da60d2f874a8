"""Quality reports and previews against DuckDB reference SQL, plus sample properties."""

from __future__ import annotations

import os

import pytest

from meterlytics.plans import quality as Q
from meterlytics.plans import readings as R
from tests.conftest import assert_same_rows, data_root, duck_for

CASES = [
    ("validate", Q.validate_raw_readings, Q.VALIDATE_RAW_READINGS_SQL, False),
    ("table_shape", Q.table_shape, Q.TABLE_SHAPE_SQL, False),
    ("null_counts", Q.null_counts, Q.NULL_COUNTS_SQL, False),
    ("feed_null_counts", Q.feed_null_counts, Q.FEED_NULL_COUNTS_SQL, False),
    ("audit", Q.cleaning_audit, Q.CLEANING_AUDIT_SQL, False),
    ("audit_by_file", Q.cleaning_audit_by_file, Q.CLEANING_AUDIT_BY_FILE_SQL, False),
    ("dup_conflicts", Q.duplicate_key_conflicts, Q.DUPLICATE_KEY_CONFLICTS_SQL, False),
    ("late_rows", Q.late_rows_report, Q.LATE_ROWS_REPORT_SQL, False),
    ("orphans", Q.orphan_meter_readings, Q.ORPHAN_METER_READINGS_SQL, False),
    ("model_frame_check", Q.model_frame_check, Q.MODEL_FRAME_CHECK_SQL, False),
    ("preview", Q.preview_rows, Q.PREVIEW_ROWS_SQL, True),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder_name, name, job, sql, ordered):
    folder = os.path.join(data_root(), folder_name)
    assert_same_rows(job(spark, folder), duck_for(folder), sql, ordered=ordered)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_audit_accounts_for_every_row(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    audit = {r["outcome"]: r["rows"] for r in Q.cleaning_audit(spark, folder).collect()}
    raw = R.raw_readings(spark, folder).count()
    assert sum(audit.values()) == raw
    assert audit["kept"] == R.featured(spark, folder).count()


def test_value_sample_is_repeatable_subset(spark, sf001):
    a = Q.value_sample(spark, sf001)
    rows = a.collect()
    n = R.featured(spark, sf001).count()
    assert len(rows) == min(5000, n)
    assert len({(r.meter_id, r.date_str, r.time_str) for r in rows}) == len(rows)
    assert sorted(rows) == sorted(Q.value_sample(spark, sf001).collect())
    feat = R.featured(spark, sf001).select("meter_id", "date_str", "time_str", "active_power")
    assert a.exceptAll(feat).count() == 0


def test_value_sample_takes_all_rows_of_a_small_table(spark, sf0001):
    n = R.featured(spark, sf0001).count()
    assert Q.value_sample(spark, sf0001).count() == min(5000, n)
