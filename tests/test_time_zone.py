"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from meterlytics.operators import corrections as C
from meterlytics.plans import feed as P
from meterlytics.plans import quality as Q
from meterlytics.plans import readings as R

JOBS = [
    ("featured", lambda s, f: R.featured(s, f)),
    ("late_rows", Q.late_rows_report),
    ("daily", R.meter_daily_summary),
    ("feed_featured", P.featured_feed),
    ("batch_days", lambda s, f: R.raw_readings(s, f).select("line_no", "source_file",
                                                             C.utc_day("ingested_at").alias("day"))),
]


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_same_rows_in_every_session_zone(spark, sf001, name, job):
    old = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "Europe/Paris", "Pacific/Auckland"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(map(tuple, job(spark, sf001).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results[0] == results[1] == results[2]
