"""Household jobs against reference SQL and brute-force checks."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlytics.operators import households as O
from meterlytics.plans import households as H
from tests.conftest import assert_same_rows, data_root, duck_for


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (H.unusual_readings, H.UNUSUAL_READINGS_SQL), (H.meter_local_time_profile, H.METER_LOCAL_TIME_PROFILE_SQL),
    (H.sub_meter_shares, H.SUB_METER_SHARES_SQL)])
def test_job_matches_sql(spark, folder_name, job, sql):
    folder = os.path.join(data_root(), folder_name)
    con = duck_for(folder)
    con.execute(f"CREATE VIEW gateway_feed AS SELECT * FROM '{folder}/gateway_feed.parquet'")
    assert_same_rows(job(spark, folder), con, sql, rel=1e-7)


def test_shapes_and_clusters_of_the_feed(spark, odd):
    import duckdb

    found = H.cluster_load_shapes(spark, odd).toPandas()
    hours = duckdb.sql(f"""
        SELECT meter_id, hour(event_time) AS hour, avg(active_power) AS power
        FROM (SELECT DISTINCT ON (msg_id) * FROM '{odd}/reading_feed.parquet')
        WHERE active_power IS NOT NULL AND NOT isnan(active_power) GROUP BY ALL""").df().pivot(
        index="meter_id", columns="hour", values="power").dropna()
    hours = hours[hours.sum(axis=1) > 0]
    want = hours.div(hours.mean(axis=1), axis=0)
    shapes = np.vstack(found["shape"])
    assert set(found["meter_id"]) == set(want.index) and shapes == pytest.approx(want.loc[found["meter_id"]].to_numpy())
    centres = np.array([shapes[found["cluster"] == k].mean(axis=0) for k in range(4)])
    nearest = ((shapes[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest != found["cluster"]).sum() <= max(1, len(found) // 100)


def _shapes(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(rows)], "meter_id bigint, shape array<double>")


def test_clear_groups_are_found(spark):
    rng = np.random.default_rng(1)
    rows = np.repeat([[0, 0], [9, 0], [0, 9], [9, 9]], [200, 20, 5, 1], axis=0) + rng.normal(0, 0.3, (226, 2))
    found = O.cluster_shapes(_shapes(spark, rows)).orderBy("meter_id").toPandas()["cluster"]
    parts = [set(found[a:b]) for a, b in ((0, 200), (200, 220), (220, 225), (225, 226))]
    assert all(len(p) == 1 for p in parts) and len(set.union(*parts)) == 4


@pytest.mark.parametrize("rows, clusters", [([[1, 2]] * 5, 1), ([[1, 2], [2, 1], [1, 2]], 2), ([], 0)])
def test_few_different_shapes(spark, rows, clusters):
    assert O.cluster_shapes(_shapes(spark, rows)).select("cluster").distinct().count() == clusters


def test_local_hours_ignore_the_session_zone(spark):
    rows = spark.sql("SELECT timestamp'2024-10-27 00:30:00Z' AS t UNION ALL SELECT timestamp'2024-10-27 01:30:00Z' "
                     "UNION ALL SELECT timestamp'1969-12-31 23:30:00Z'")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            # Clocks in Paris show two o'clock twice that night.
            assert [r[0] for r in rows.select(O.local_hour("t", F.lit("Europe/Paris"))).collect()] == [2, 2, 0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_invalid_zones_and_equal_readings_are_left_out(spark):
    meters = spark.createDataFrame([(1, "Europe/Rome"), (2, "Rome time"), (3, None), (4, "localtime")], "meter_id bigint, timezone string")
    messages = spark.sql("SELECT explode(array(1L, 2L, 3L, 4L, 5L)) AS meter_id, timestamp'2024-01-01 10:00:00Z' AS event_time, 1.5D AS active_power")
    assert [tuple(r) for r in O.local_time_profile(messages, meters).collect()] == [(1, 11, 1.5, 1)]
    alike = spark.sql("SELECT 1L AS meter_id, 'd' AS date_str, 't' AS time_str, NULL AS ts, 5 AS hour, 0.1D AS active_power FROM range(30)")
    assert O.unusual_readings(alike).isEmpty()
