"""Table readers and the storage layout of job outputs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from meterlytics import __version__
from meterlytics.sources import storage
from meterlytics.sources.tables import METER_TABLES, read_feed, read_table


def test_readers(spark, sf0001):
    for name in METER_TABLES:
        assert read_table(spark, sf0001, name).count() > 0
    feed = read_feed(spark, sf0001)
    assert [f.name for f in feed.schema.fields][:4] == ["msg_id", "meter_id", "event_time", "arrival_time"]
    assert feed.count() == read_table(spark, sf0001, "reading_feed").count()


def test_job_folders_are_versioned_and_per_input(spark):
    root = storage.storage_root(spark)
    a = storage.job_folder(spark, "job", "/data/sf1")
    b = storage.job_folder(spark, "job", "/data/sf2/")
    assert a.startswith(os.path.join(root, "meterlytics", __version__, "job"))
    assert a != b and storage.job_folder(spark, "job", "/data/sf1/") == a


def test_changed_readings_rebuild_the_featured_table(spark, sf0001, tmp_path):
    from meterlytics.plans import readings

    table = str(tmp_path / "meter_readings.parquet")
    rows = spark.read.parquet(os.path.join(sf0001, "meter_readings.parquet"))
    rows.where("line_no % 2 = 0").write.parquet(table)
    first = readings.featured(spark, str(tmp_path))
    assert "Exchange" not in first._jdf.queryExecution().executedPlan().toString()
    assert readings.readings_version(spark, str(tmp_path)) == readings.readings_version(spark, str(tmp_path))
    before = first.count()
    rows.where("line_no % 2 = 1").write.mode("append").parquet(table)
    assert readings.featured(spark, str(tmp_path)).count() > before


def test_typed_measures_are_cast(spark):
    from meterlytics.operators.cleaning import cast_measures

    typed = spark.createDataFrame([(0.0005,), (12345678.5,)], "active_power double")
    assert [r[0] for r in cast_measures(typed).collect()] == [0.0005, 12345678.5]


def test_replaced_table_stays_readable_until_the_new_copy_is_complete(spark, tmp_path):
    path = str(tmp_path / "table")
    assert storage.stored_copy(spark, path) is None
    first = storage.replace_table(spark, path, spark.range(3), "one")

    @F.udf("bigint")
    def stop(_):
        raise RuntimeError("stopped halfway")

    with pytest.raises(Exception, match="stopped halfway"):
        storage.replace_table(spark, path, spark.range(5).select(stop("id").alias("id")))
    assert storage.stored_copy(spark, path).version == "one" and first.count() == 3
    for size in (5, 6, 7):
        assert storage.replace_table(spark, path, spark.range(size), str(size)).count() == size
    assert storage.stored_copy(spark, path).version == "7" and storage.stored_copy(spark, path).number == 4
