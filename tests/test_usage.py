"""Consumption over time against reference SQL, and the learned demand against hourly averages."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from meterlytics.operators import modeling
from meterlytics.operators import usage as O
from meterlytics.plans import demand_model, forecasts
from meterlytics.plans import usage as U
from meterlytics.sources.storage import job_folder, stored_copy
from tests.conftest import assert_same_rows, data_root, duck_for


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (U.hourly_load_series, U.HOURLY_LOAD_SERIES_SQL), (U.household_monthly_report, U.HOUSEHOLD_MONTHLY_REPORT_SQL),
    (U.usage_change_points, U.USAGE_CHANGE_POINTS_SQL)])
def test_job_matches_sql(spark, folder_name, job, sql):
    folder = os.path.join(data_root(), folder_name)
    assert_same_rows(job(spark, folder), duck_for(folder), sql, rel=1e-7)


def _messages(spark, rows):
    return spark.createDataFrame(rows, "meter_id bigint, time string, active_power double").select(
        "meter_id", F.col("time").cast("timestamp_ntz").alias("event_time"), "active_power")


def test_gaps_up_to_a_day_are_closed(spark):
    rows = [(1, "2024-03-30 23:59:59", 1.0), (1, "2024-03-31 02:10:00", 4.0), (1, "2024-04-01 03:00:00", 9.0),
            (2, "2024-03-31 01:00:00", 5.0), (2, "2024-04-01 01:00:00", 5.0)]
    got = {(r.meter_id, str(r.ts)): (r.avg_power, r.readings, r.filled) for r in O.hourly_series(_messages(spark, rows)).collect()}
    assert got[1, "2024-03-31 00:00:00"] == (2.0, 0, True) and got[1, "2024-03-31 01:00:00"] == (3.0, 0, True)
    # 25 hours stay open, 24 are closed.
    assert sum(m == 1 for m, _ in got) == 5 and sum(m == 2 for m, _ in got) == 25


def test_change_day_of_a_clear_step(spark):
    rows = [(m, f"2024-{1 + d // 28:02}-{1 + d % 28:02} 12:00:00", 1e6 + d % 3 + (5.0 if m == 1 and d >= 40 else 0.0))
            for m in range(8) for d in range(84 if m < 7 else 27)]
    got = {r.meter_id: r for r in O.change_points(_messages(spark, rows)).collect()}
    assert set(got) == set(range(7)) and str(got[1].change_day) == "2024-02-13"
    assert got[1].power_after - got[1].power_before == pytest.approx(5, abs=0.1)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_learned_demand_beats_hourly_averages(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    demand_model.train_demand_model(spark, folder)
    before = modeling.raw_weights(demand_model.stored_model(spark, folder))
    found = forecasts.learn_household_demand(spark, folder)
    con = duck_for(folder)
    con.register("found", found.toPandas())
    rows, missing, error, naive = con.execute(f"""
        WITH {U._MESSAGES_SQL}, newest AS (SELECT max(year(event_time)) AS y FROM messages),
        past AS (SELECT * FROM messages, newest WHERE year(event_time) < y),
        hours AS (SELECT meter_id, hour(event_time) AS h, avg(active_power) AS p FROM past GROUP BY ALL),
        meter AS (SELECT meter_id, avg(active_power) AS p FROM past GROUP BY ALL)
        SELECT count(*), count(*) FILTER (prediction IS NULL OR isnan(prediction)), avg(abs(m.active_power - prediction)),
               avg(abs(m.active_power - coalesce(hours.p, meter.p, (SELECT avg(active_power) FROM past))))
        FROM (SELECT * FROM messages, newest WHERE year(event_time) = y) m LEFT JOIN found USING (msg_id)
        LEFT JOIN hours ON hours.meter_id = m.meter_id AND h = hour(m.event_time) LEFT JOIN meter ON meter.meter_id = m.meter_id
        """).fetchone()
    assert rows == found.count() and missing == 0 and error <= 0.92 * naive
    stored = spark.read.parquet(stored_copy(spark, f"{job_folder(spark, 'household_demand', folder)}/errors").path).first()
    assert tuple(stored) == pytest.approx((error, naive))
    assert modeling.raw_weights(demand_model.stored_model(spark, folder)) == before


def test_nothing_to_learn_from_fails(spark, tmp_path):
    source = spark.read.parquet(os.path.join(data_root(), "sf0.001", "reading_feed.parquet"))
    source.where(F.year("event_time") == 2024).write.parquet(f"{tmp_path}/reading_feed.parquet")
    with pytest.raises(ValueError, match="nothing to learn"):
        forecasts.learn_household_demand(spark, str(tmp_path))
