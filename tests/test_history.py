"""Histories kept by file and from two sources, against a full build and reference SQL."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from meterlytics.operators.cleaning import featured_readings
from meterlytics.plans import history as H
from meterlytics.plans import readings as R
from tests.conftest import assert_same_rows, data_root, duck_for


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_refresh_matches_a_full_build(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    assert_same_rows(H.refresh_featured_readings(spark, folder), duck_for(folder), R.FEATURED_READINGS_SQL)


def test_files_in_any_order_and_grouping(spark, odd, tmp_path, monkeypatch):
    raw = R.raw_readings(spark, odd)
    files = [r[0] for r in raw.select("source_file").distinct().orderBy("source_file").collect()]
    random.Random(4).shuffle(files)
    out, added = str(tmp_path / "table"), []
    for group in (files[:1], files[1:3], files[:4], files[4:]):
        H.add_files(spark, raw.where(F.col("source_file").isin(group)), out)
        added += group
        assert same(H.current_table(spark, out), featured_readings(raw.where(F.col("source_file").isin(added))))


def test_only_new_files_are_read_and_only_their_months_written(spark, sf0001, tmp_path, monkeypatch):
    raw = R.raw_readings(spark, sf0001)
    last = raw.agg(F.max("source_file")).first()[0]
    out = str(tmp_path / "table")
    H.add_files(spark, raw.where(F.col("source_file") != last), out)
    before, seen = H._months(H._state(spark, out)), []
    real = H.cleaning.featured_readings
    monkeypatch.setattr(H.cleaning, "featured_readings", lambda rows: seen.append(rows) or real(rows))
    H.add_files(spark, raw, out)
    H.add_files(spark, raw, out)
    assert [r[0] for r in seen[0].select("source_file").distinct().collect()] == [last] and len(seen) == 1
    after = H._months(H._state(spark, out))
    touched = {f"{r[0]:04d}-{r[1]:02d}" for r in real(seen[0]).select("year", "month").distinct().collect()}
    assert {m for m in after if after[m] != before.get(m)} == touched and len(touched) < len(after)


def test_a_stopped_addition_is_taken_again(spark, sf0001, tmp_path, monkeypatch):
    raw = R.raw_readings(spark, sf0001)
    half = raw.agg(F.percentile_approx(F.xxhash64("source_file"), 0.5)).first()[0]
    first, out = raw.where(F.xxhash64("source_file") < half), str(tmp_path / "table")
    H.add_files(spark, first, out)
    with monkeypatch.context() as patch:
        def stop(*_):
            raise RuntimeError("stopped before the new state was written")
        patch.setattr(H, "replace_table", stop)
        with pytest.raises(RuntimeError):
            H.add_files(spark, raw, out)
    assert same(H.current_table(spark, out), featured_readings(first))
    H.add_files(spark, raw, out)
    assert same(H.current_table(spark, out), featured_readings(raw))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_unified_history_matches_sql(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    assert_same_rows(H.unified_reading_history(spark, folder), duck_for(folder), H.UNIFIED_READING_HISTORY_SQL)
