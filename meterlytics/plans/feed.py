"""Jobs over the smart-meter feed: streaming views kept current as messages
arrive, and batch views of the same feed.

Each streaming job keeps its checkpoint and output under the job folder of the
input, so running it again resumes from its saved state: new files are read,
nothing already processed is repeated. The functions below process what is
available, wait for it, and return the job's current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.functions.labels import period_label
from meterlytics.operators import modeling, profiles
from meterlytics.plans.demand_model import stored_model
from meterlytics.sources.storage import job_folder
from meterlytics.sources.tables import read_feed, table_path
from meterlytics.streaming import feed as S

# Files per micro-batch: a large backlog is worked off in bounded batches.
FILES_PER_TRIGGER = 1000


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    return S.read_feed_stream(spark, table_path(folder, "reading_feed"), max_files_per_trigger=FILES_PER_TRIGGER)


def _appended(spark: SparkSession, name: str, folder: str, stream: DataFrame) -> DataFrame:
    base = job_folder(spark, name, folder)
    S.run_to_table(stream, f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table")


def _aggregated(spark: SparkSession, name: str, folder: str, stream: DataFrame, key) -> DataFrame:
    base = job_folder(spark, name, folder)
    S.run_to_change_log(stream, f"{base}/changes", f"{base}/checkpoint")
    return S.current_from_change_log(spark, f"{base}/changes", key, stream.schema)


def stream_dedup_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _appended(spark, "stream_dedup_feed", folder, S.dedup_messages(_stream(spark, folder)))


def stream_feed_featured(spark: SparkSession, folder: str) -> DataFrame:
    stream = S.featured_messages(S.dedup_messages(_stream(spark, folder)))
    return _appended(spark, "stream_feed_featured", folder, stream)


def stream_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score each new message with the demand model stored from the folder's meter readings."""
    model = stored_model(spark, folder)
    messages = S.featured_messages(S.dedup_messages(_stream(spark, folder)))
    stream = modeling.score(model, messages, ["msg_id", "meter_id", "ts", "active_power"])
    return _appended(spark, "stream_scoring", folder, stream)


def stream_meter_hourly_usage(spark: SparkSession, folder: str) -> DataFrame:
    stream = S.meter_hourly_usage(S.dedup_messages(_stream(spark, folder)))
    return _aggregated(spark, "stream_meter_hourly_usage", folder, stream, ["meter_id", "window_start"])


def stream_watermarked_usage(spark: SparkSession, folder: str) -> DataFrame:
    stream = S.watermarked_usage(_stream(spark, folder))
    return _aggregated(spark, "stream_watermarked_usage", folder, stream, ["meter_id", "window_start"])


def stream_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    stream = S.running_profile(S.dedup_messages(_stream(spark, folder)), ["hour"])
    return _aggregated(spark, "stream_hourly_profile", folder, stream, ["hour"]).orderBy("hour")


def stream_peak_profile(spark: SparkSession, folder: str) -> DataFrame:
    stream = S.running_profile(S.dedup_messages(_stream(spark, folder)), ["is_peak"])
    result = _aggregated(spark, "stream_peak_profile", folder, stream, ["is_peak"])
    return result.select("is_peak", period_label("is_peak").alias("period"), "avg_power", "readings").orderBy(
        "is_peak")


def stream_headline_stats(spark: SparkSession, folder: str) -> DataFrame:
    stream = S.running_headline(S.dedup_messages(_stream(spark, folder)))
    result = _aggregated(spark, "stream_headline_stats", folder, stream, [])
    current = result.withColumn("total_power", F.coalesce("total_power", F.lit(0.0)))
    if current.isEmpty():
        # A feed without usable messages reports one row with zero count and sum.
        return spark.createDataFrame([(0, 0.0, None, None, None, None)], current.schema)
    return current


def stream_dashboard_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """All five consumption profiles and the overall mean, kept current in one streaming aggregation."""
    stream = profiles.dashboard_bundle(S.featured_messages(S.dedup_messages(_stream(spark, folder))))
    return _aggregated(spark, "stream_dashboard_bundle", folder, stream, ["profile", "group_key"])


def stream_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    stream = S.late_arrivals(S.dedup_messages(_stream(spark, folder)))
    return _aggregated(spark, "stream_late_arrivals", folder, stream, ["meter_id"])


def stream_meter_status(spark: SparkSession, folder: str) -> DataFrame:
    """Latest state of every meter, and how long it has been silent when the feed's last message arrived."""
    stream = S.meter_status(S.dedup_messages(_stream(spark, folder)))
    current = _aggregated(spark, "stream_meter_status", folder, stream, ["meter_id"])
    last = current.agg(F.max(F.unix_micros("last_arrival"))).scalar()
    silent = F.floor((last - F.unix_micros("last_arrival")) / F.lit(1_000_000)).alias("silent_seconds")
    return current.select("*", silent).drop("last_arrival")


def featured_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Batch view of the featured feed: each msg_id once, usable power only."""
    messages = read_feed(spark, folder).dropDuplicates(["msg_id"])
    return S.featured_messages(messages)


def feed_dashboard_bundle(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.dashboard_bundle(featured_feed(spark, folder))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

_DEDUP_SQL = "SELECT * FROM reading_feed QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY arrival_time) = 1"

_FEATURED_FEED_SQL = f"""
SELECT msg_id, meter_id, event_time AS ts, active_power, reactive_power, voltage, intensity,
       CAST(hour(event_time) AS INTEGER) AS hour, CAST(dayofweek(event_time) + 1 AS INTEGER) AS day_of_week,
       CAST(month(event_time) AS INTEGER) AS month, CAST(year(event_time) AS INTEGER) AS year,
       CAST(day(event_time) AS INTEGER) AS day_of_month,
       CAST(CASE WHEN hour(event_time) BETWEEN 7 AND 10 OR hour(event_time) BETWEEN 18 AND 22 THEN 1 ELSE 0 END AS INTEGER) AS is_peak,
       CASE WHEN month(event_time) IN (12, 1, 2) THEN 'Winter' WHEN month(event_time) IN (3, 4, 5) THEN 'Spring'
            WHEN month(event_time) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
FROM ({_DEDUP_SQL})
WHERE active_power IS NOT NULL AND NOT isnan(active_power)
"""

STREAM_DEDUP_FEED_SQL = _DEDUP_SQL
STREAM_FEED_FEATURED_SQL = _FEATURED_FEED_SQL

STREAM_METER_HOURLY_USAGE_SQL = f"""
SELECT meter_id, date_trunc('hour', ts) AS window_start, count(*) AS readings,
       avg(active_power) AS avg_power, max(active_power) AS max_power
FROM ({_FEATURED_FEED_SQL}) GROUP BY meter_id, date_trunc('hour', ts)
"""

STREAM_HOURLY_PROFILE_SQL = f"""
SELECT hour, avg(active_power) AS avg_power, count(*) AS readings FROM ({_FEATURED_FEED_SQL})
GROUP BY hour ORDER BY hour
"""

STREAM_PEAK_PROFILE_SQL = f"""
SELECT is_peak, CASE WHEN is_peak = 1 THEN 'Peak' ELSE 'Off-Peak' END AS period,
       avg(active_power) AS avg_power, count(*) AS readings
FROM ({_FEATURED_FEED_SQL}) GROUP BY is_peak ORDER BY is_peak
"""

STREAM_HEADLINE_STATS_SQL = f"""
SELECT count(*) AS total_records, coalesce(sum(active_power), 0) AS total_power, avg(active_power) AS mean,
       min(active_power) AS min, max(active_power) AS max, stddev_samp(active_power) AS stddev
FROM ({_FEATURED_FEED_SQL})
"""

STREAM_LATE_ARRIVALS_SQL = f"""
SELECT meter_id, count(*) AS messages,
       count(*) FILTER (WHERE floor((epoch_us(arrival_time) - epoch_us(event_time)) / 1000000.0) > 3600) AS late_messages,
       CAST(max(floor((epoch_us(arrival_time) - epoch_us(event_time)) / 1000000.0)) AS BIGINT) AS max_delay_seconds
FROM ({_DEDUP_SQL}) GROUP BY meter_id
"""

STREAM_METER_STATUS_SQL = f"""
WITH messages AS ({_DEDUP_SQL}), newest AS (
  SELECT * FROM messages QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY event_time DESC, arrival_time DESC, msg_id DESC) = 1
)
SELECT meter_id, n AS messages, event_time AS last_event, active_power, voltage, quality, device.firmware AS firmware,
       CAST(floor((epoch_us((SELECT max(arrival_time) FROM messages)) - epoch_us(last)) / 1000000.0) AS BIGINT) AS silent_seconds
FROM newest JOIN (SELECT meter_id, count(*) AS n, max(arrival_time) AS last FROM messages GROUP BY meter_id) USING (meter_id)
"""

FEED_DASHBOARD_BUNDLE_SQL = STREAM_DASHBOARD_BUNDLE_SQL = f"""
WITH featured AS ({_FEATURED_FEED_SQL})
SELECT 'hour' AS profile, CAST(hour AS VARCHAR) AS group_key, avg(active_power) AS avg_power, count(*) AS readings FROM featured GROUP BY hour
UNION ALL SELECT 'day_of_week', CAST(day_of_week AS VARCHAR), avg(active_power), count(*) FROM featured GROUP BY day_of_week
UNION ALL SELECT 'month', CAST(month AS VARCHAR), avg(active_power), count(*) FROM featured GROUP BY month
UNION ALL SELECT 'is_peak', CAST(is_peak AS VARCHAR), avg(active_power), count(*) FROM featured GROUP BY is_peak
UNION ALL SELECT 'season', season, avg(active_power), count(*) FROM featured GROUP BY season
UNION ALL SELECT 'all', NULL, avg(active_power), count(*) FROM featured
"""
