"""The whole batch job: counts, outputs and a failing validation."""

from __future__ import annotations

import math
import os

import pytest

from meterlytics.plans import end_to_end as E
from meterlytics.plans import quality as Q
from meterlytics.plans import readings as R


def test_run_reports_counts_and_writes_outputs(spark, sf001, tmp_path):
    out = str(tmp_path / "run")
    row = E.run_pipeline(spark, R.raw_readings(spark, sf001), out).first()
    assert row.raw_rows == R.raw_readings(spark, sf001).count()
    assert row.featured_rows == R.featured(spark, sf001).count()
    assert 0.78 <= row.train_rows / (row.train_rows + row.test_rows) <= 0.82
    assert row.rmse > 0 and row.mae > 0 and not math.isnan(row.r2)
    for part in ("featured", "model", "metrics", "test_predictions"):
        assert os.path.isdir(os.path.join(out, part))
    assert spark.read.option("header", True).csv(os.path.join(out, "test_predictions")).count() == row.test_rows
    # A rerun replaces its outputs instead of appending to them.
    E.run_pipeline(spark, R.raw_readings(spark, sf001), out)
    assert spark.read.parquet(os.path.join(out, "featured")).count() == row.featured_rows


def test_failed_validation_writes_nothing(spark, sf001, tmp_path):
    out = str(tmp_path / "bad")
    raw = R.raw_readings(spark, sf001).drop("time_str")
    with pytest.raises(ValueError, match="time_str"):
        E.run_pipeline(spark, raw, out)
    assert not os.path.exists(out)
    with pytest.raises(ValueError, match="empty"):
        E.run_pipeline(spark, R.raw_readings(spark, sf001).limit(0), out)
    assert not os.path.exists(out)


def test_validation_report(spark, sf001):
    row = Q.validate_raw_readings(spark, sf001).first()
    assert row.valid and row.missing_columns == [] and row.column_count == 14
