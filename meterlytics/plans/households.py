"""Jobs that look at each household by itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlytics.operators import households
from meterlytics.plans.readings import FEATURED_READINGS_SQL, featured
from meterlytics.sources.storage import job_folder, replace_table
from meterlytics.sources.tables import read_feed, read_table
from meterlytics.streaming.feed import dedup_messages, usable_power


def cluster_load_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Four customer segments by the shape of their daily load curve; the shapes are stored for the clustering rounds."""
    messages = read_feed(spark, folder).select("msg_id", "meter_id", "event_time", "active_power")
    shapes = households.load_shapes(usable_power(dedup_messages(messages)))
    return households.cluster_shapes(replace_table(spark, job_folder(spark, "load_shapes", folder), shapes))


def unusual_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings far from what the same meter normally draws at that hour."""
    return households.unusual_readings(featured(spark, folder))


def meter_local_time_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Hour-of-day profile of each meter on its own clock, from messages that gateways stamp in UTC."""
    messages = read_table(spark, folder, "gateway_feed").select("msg_id", "meter_id", "event_time", "active_power")
    return households.local_time_profile(dedup_messages(usable_power(messages)), read_table(spark, folder, "meters"))


def sub_meter_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Which part of each household's sub-metered energy each sub-meter accounts for."""
    return households.sub_meter_shares(dedup_messages(read_feed(spark, folder).select("msg_id", "meter_id", "sub_metering")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

UNUSUAL_READINGS_SQL = f"""
WITH featured AS ({FEATURED_READINGS_SQL}), usual AS (
  SELECT meter_id, hour, avg(active_power) AS mean, stddev_samp(active_power) AS stddev FROM featured
  GROUP BY ALL HAVING min(active_power) < max(active_power)
)
SELECT meter_id, date_str, time_str, ts, active_power, mean, stddev, (active_power - mean) / stddev AS deviation
FROM featured JOIN usual USING (meter_id, hour) WHERE abs((active_power - mean) / stddev) > 3
"""

METER_LOCAL_TIME_PROFILE_SQL = """
WITH messages AS (SELECT DISTINCT ON (msg_id) * FROM gateway_feed)
SELECT meter_id, CAST(hour(timezone(timezone, event_time)) AS INTEGER) AS hour, avg(active_power) AS avg_power,
       count(*) AS readings
FROM messages JOIN (SELECT * FROM meters WHERE timezone IN (SELECT name FROM pg_timezone_names())) USING (meter_id)
WHERE active_power IS NOT NULL AND NOT isnan(active_power) GROUP BY ALL
"""

SUB_METER_SHARES_SQL = """
WITH messages AS (SELECT DISTINCT ON (msg_id) * FROM reading_feed), energy AS (
  SELECT meter_id, i AS sub_meter, count(*) AS readings, sum(sub_metering[i]) AS energy_wh
  FROM messages, (VALUES (1), (2), (3)) AS places(i) WHERE sub_metering[i] IS NOT NULL AND NOT isnan(sub_metering[i])
  GROUP BY ALL
)
SELECT meter_id, sub_meter, readings, energy_wh,
       100 * energy_wh / nullif(sum(energy_wh) OVER (PARTITION BY meter_id), 0) AS share
FROM energy
"""
