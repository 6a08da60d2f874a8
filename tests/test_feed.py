"""Streaming and batch jobs over the smart-meter feed against DuckDB reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from meterlytics.plans import feed as P
from tests.conftest import assert_same_rows, data_root, duck_for

CASES = [
    ("dedup", P.stream_dedup_feed, P.STREAM_DEDUP_FEED_SQL, False),
    ("featured", P.stream_feed_featured, P.STREAM_FEED_FEATURED_SQL, False),
    ("meter_hourly", P.stream_meter_hourly_usage, P.STREAM_METER_HOURLY_USAGE_SQL, False),
    ("hourly", P.stream_hourly_profile, P.STREAM_HOURLY_PROFILE_SQL, True),
    ("peak", P.stream_peak_profile, P.STREAM_PEAK_PROFILE_SQL, True),
    ("headline", P.stream_headline_stats, P.STREAM_HEADLINE_STATS_SQL, False),
    ("late", P.stream_late_arrivals, P.STREAM_LATE_ARRIVALS_SQL, False),
    ("status", P.stream_meter_status, P.STREAM_METER_STATUS_SQL, False),
    ("dashboard", P.feed_dashboard_bundle, P.FEED_DASHBOARD_BUNDLE_SQL, False),
    ("stream_dashboard", P.stream_dashboard_bundle, P.STREAM_DASHBOARD_BUNDLE_SQL, False),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder_name, name, job, sql, ordered):
    folder = os.path.join(data_root(), folder_name)
    assert_same_rows(job(spark, folder), duck_for(folder), sql, ordered=ordered)


def test_restart_repeats_nothing(spark, sf001):
    first = P.stream_feed_featured(spark, sf001).count()
    again = P.stream_feed_featured(spark, sf001)
    assert again.count() == first
    assert again.select("msg_id").distinct().count() == first


def test_watermarked_usage_is_bounded_subset(spark, sf001):
    wm = P.stream_watermarked_usage(spark, sf001)
    full = P.stream_meter_hourly_usage(spark, sf001)
    assert wm.count() > 0
    joined = wm.alias("w").join(full.alias("f"), ["meter_id", "window_start"], "left")
    assert joined.where(F.col("f.readings").isNull()).count() == 0
    assert joined.where(F.col("w.readings") > F.col("f.readings")).count() == 0


def test_stream_scoring_scores_each_message_once(spark, sf001):
    scored = P.stream_scoring(spark, sf001)
    featured = P.featured_feed(spark, sf001)
    assert scored.count() == featured.count()
    assert scored.select("msg_id").distinct().count() == scored.count()
    assert scored.where(F.col("prediction").isNull()).count() == 0


def test_streams_resume_when_new_files_arrive(spark, sf001, tmp_path):
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    from meterlytics.streaming import feed as S

    table = pq.read_table(os.path.join(sf001, "reading_feed.parquet"))
    cut = pc.quantile(table["arrival_time"].cast("int64"), q=0.5)[0].as_py()
    early = pc.less(table["arrival_time"].cast("int64"), cut)
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    pq.write_table(table.filter(early), str(feed_dir / "part-1.parquet"))

    changes, cp = str(tmp_path / "changes"), str(tmp_path / "cp")
    rows_table, rows_cp = str(tmp_path / "rows"), str(tmp_path / "rows_cp")

    def run():
        stream = S.read_feed_stream(spark, str(feed_dir))
        profile = S.running_profile(S.dedup_messages(stream), ["hour"])
        S.run_to_change_log(profile, changes, cp)
        S.run_to_table(S.featured_messages(S.dedup_messages(S.read_feed_stream(spark, str(feed_dir)))),
                       rows_table, rows_cp)
        return S.current_from_change_log(spark, changes, ["hour"], profile.schema).orderBy("hour")

    first = run().collect()
    assert first
    # The second half of the feed lands later; both queries resume from their checkpoints.
    pq.write_table(table.filter(pc.invert(early)), str(feed_dir / "part-2.parquet"))
    resumed = run()
    assert_same_rows(resumed, duck_for(sf001), P.STREAM_HOURLY_PROFILE_SQL, ordered=True)
    rows = spark.read.parquet(rows_table)
    assert rows.count() == rows.select("msg_id").distinct().count() == P.featured_feed(spark, sf001).count()


def test_watermark_drops_messages_later_than_it(spark, sf001, tmp_path):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    from meterlytics.streaming import feed as S

    schema = pq.read_schema(os.path.join(sf001, "reading_feed.parquet"))
    utc = dt.timezone.utc

    def message(msg_id, event, arrival, power):
        # Made-up feed messages for the test.
        return {"msg_id": msg_id, "meter_id": 1, "event_time": event, "arrival_time": arrival.replace(tzinfo=utc),
                "active_power": power, "reactive_power": 0.1, "voltage": 230.0, "intensity": 4.0,
                "sub_metering": [0.0, 0.0, 0.0], "quality": "ok", "device": {"firmware": "1", "signal_dbm": -70}}

    day = dt.datetime(2024, 3, 1)
    first = [message(1, day.replace(hour=10, minute=5), day.replace(hour=10, minute=6), 1.0),
             message(2, day.replace(hour=20, minute=0), day.replace(hour=20, minute=1), 2.0)]
    # Event time 10:30 arrives after the watermark (20:00 minus two hours) has passed it.
    late = [message(3, day.replace(hour=10, minute=30), day.replace(hour=21), 9.0),
            message(4, day.replace(hour=19, minute=30), day.replace(hour=21), 3.0)]
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    pq.write_table(pa.Table.from_pylist(first, schema=schema), str(feed_dir / "part-1.parquet"))
    changes, cp = str(tmp_path / "changes"), str(tmp_path / "cp")

    def run():
        stream = S.watermarked_usage(S.read_feed_stream(spark, str(feed_dir)))
        S.run_to_change_log(stream, changes, cp)
        return {r.window_start.hour: (r.readings, r.avg_power)
                for r in S.current_from_change_log(spark, changes, ["meter_id", "window_start"],
                                                   stream.schema).collect()}

    assert run() == {10: (1, 1.0), 20: (1, 2.0)}
    pq.write_table(pa.Table.from_pylist(late, schema=schema), str(feed_dir / "part-2.parquet"))
    assert run() == {10: (1, 1.0), 19: (1, 3.0), 20: (1, 2.0)}


def test_late_files_in_any_order_lose_no_message(spark, sf001, tmp_path):
    from meterlytics.streaming import feed as S

    rows = spark.read.parquet(os.path.join(sf001, "reading_feed.parquet")).orderBy("arrival_time").limit(900)
    wanted = rows.select("msg_id").distinct().count()
    parts = rows.toPandas()
    folder = tmp_path / "data" / "reading_feed.parquet"
    # Newest messages come in the first file; each file is a micro-batch of its own.
    for i, start in enumerate(range(675, -1, -225)):
        ids = parts["msg_id"].iloc[start:start + 225].tolist()
        rows.where(F.col("msg_id").isin(ids)).coalesce(1).write.mode("append").parquet(str(folder))
        S.run_to_table(S.dedup_messages(S.read_feed_stream(spark, str(folder), max_files_per_trigger=1)),
                       str(tmp_path / "table"), str(tmp_path / "checkpoint"))
        assert i or spark.read.parquet(str(tmp_path / "table")).count()
    assert spark.read.parquet(str(tmp_path / "table")).count() == wanted
