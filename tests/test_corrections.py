"""Corrections and daily batch merges against DuckDB reference SQL, plus idempotence."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from meterlytics.operators import corrections as C
from meterlytics.plans import corrections as P
from meterlytics.plans import readings as R
from tests.conftest import assert_same_rows, data_root, duck_for


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_corrections_match_sql(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    con = duck_for(folder)
    assert_same_rows(P.apply_reading_corrections(spark, folder), con, P.APPLY_READING_CORRECTIONS_SQL)
    assert_same_rows(P.corrected_profile_hourly(spark, folder), con, P.CORRECTED_PROFILE_HOURLY_SQL, ordered=True)


def test_corrections_are_idempotent(spark, sf001):
    corrections = spark.read.parquet(os.path.join(sf001, "reading_corrections.parquet"))
    once = C.apply_corrections(R.featured(spark, sf001), corrections)
    twice = C.apply_corrections(once, corrections)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_ignored_corrections_have_reasons(spark, sf001):
    corrections = spark.read.parquet(os.path.join(sf001, "reading_corrections.parquet"))
    ignored = C.ignored_corrections(corrections)
    assert ignored.where(F.col("reason").isNull()).count() == 0
    valid = C.correction_verdicts(corrections).where("reason IS NULL").count()
    assert ignored.count() + valid == corrections.count()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_upsert_matches_sql(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    assert_same_rows(P.upsert_featured_readings(spark, folder), duck_for(folder), P.UPSERT_FEATURED_READINGS_SQL)


def test_upsert_resumes_and_remerges(spark, sf0001, tmp_path):
    raw = R.raw_readings(spark, sf0001)
    out = str(tmp_path / "upserts")
    days = sorted(r[0] for r in raw.select(C.utc_day("ingested_at")).distinct().collect())
    # A first run that stops after the early days, then a resumed run over all days.
    P.merge_batches(spark, raw.where(C.utc_day("ingested_at") <= days[len(days) // 2]), out, days_per_job=400)
    P.merge_batches(spark, raw, out, days_per_job=400)
    resumed = P.current_table(spark, out)
    full = str(tmp_path / "full")
    P.merge_batches(spark, raw, full)
    expected = P.current_table(spark, full)
    assert resumed.exceptAll(expected).count() == 0 and expected.exceptAll(resumed).count() == 0
    # Merging an already merged batch again changes nothing.
    P.merge_batches(spark, raw, out)
    assert P.current_table(spark, out).exceptAll(expected).count() == 0


def test_utc_day_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(C.utc_day("t")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_upsert_resumes_after_a_stop(spark, sf0001, tmp_path, monkeypatch):
    raw = R.raw_readings(spark, sf0001)
    full = str(tmp_path / "full")
    P.merge_batches(spark, raw, full)
    out = str(tmp_path / "stopped")
    real = C.featured_by_batch
    calls = {"n": 0}

    def stopping(df, *args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped")
        return real(df, *args, **kwargs)

    monkeypatch.setattr(P.C, "featured_by_batch", stopping)
    with pytest.raises(RuntimeError):
        P.merge_batches(spark, raw, out, days_per_job=400)
    monkeypatch.undo()
    assert len(P.merged_batches(spark, out)) == 400
    P.merge_batches(spark, raw, out, days_per_job=400)
    resumed, expected = P.current_table(spark, out), P.current_table(spark, full)
    assert resumed.exceptAll(expected).count() == 0 and expected.exceptAll(resumed).count() == 0


def _same(left, right):
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_late_rows_of_a_merged_day_count(spark, sf0001, tmp_path):
    raw = R.raw_readings(spark, sf0001)
    fullest = raw.groupBy(C.utc_day("ingested_at").alias("d")).count().orderBy(F.desc("count"), "d").first()["d"]
    late = (C.utc_day("ingested_at") == F.lit(fullest)) & (F.xxhash64("meter_id", "date_str", "time_str") % 2 == 0)
    assert not raw.where(late).isEmpty()
    P.merge_batches(spark, raw.where(~late), str(tmp_path / "late"))
    P.merge_batches(spark, raw, str(tmp_path / "late"))
    P.merge_batches(spark, raw, str(tmp_path / "full"))
    assert _same(P.current_table(spark, str(tmp_path / "late")), P.current_table(spark, str(tmp_path / "full")))


def test_days_without_valid_rows_are_recorded(spark, sf0001, tmp_path):
    raw = R.raw_readings(spark, sf0001)
    first = raw.agg(F.min(C.utc_day("ingested_at"))).first()[0]
    # Made up for the test: a day on which every meter failed to read.
    failed = raw.where(C.utc_day("ingested_at") == F.lit(first)).withColumn("active_power", F.lit("?"))
    out = str(tmp_path / "failed")
    P.merge_batches(spark, failed, out)
    assert list(P.merged_batches(spark, out)) == [first]
    assert P.current_table(spark, out).isEmpty()


def test_a_stop_before_the_record_changes_nothing(spark, sf0001, tmp_path, monkeypatch):
    raw = R.raw_readings(spark, sf0001)
    out = str(tmp_path / "switch")
    middle = sorted(r[0] for r in raw.select(C.utc_day("ingested_at")).distinct().collect())[200]
    P.merge_batches(spark, raw.where(C.utc_day("ingested_at") <= F.lit(middle)), out)
    before = P.current_table(spark, out)
    real = P._merge_days

    def stopping(*args):
        real(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(P, "_merge_days", stopping)
    with pytest.raises(RuntimeError):
        P.merge_batches(spark, raw, out)
    monkeypatch.undo()
    assert _same(P.current_table(spark, out), before)
    P.merge_batches(spark, raw, out)
    P.merge_batches(spark, raw, str(tmp_path / "full"))
    assert _same(P.current_table(spark, out), P.current_table(spark, str(tmp_path / "full")))
