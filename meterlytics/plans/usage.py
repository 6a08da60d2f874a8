"""Jobs on how each household's consumption runs over time, from the smart-meter feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlytics.operators import usage
from meterlytics.sources.tables import read_feed, read_table
from meterlytics.streaming.feed import dedup_messages, usable_power


def usable_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each message with a usable power once."""
    return dedup_messages(usable_power(read_feed(spark, folder).select("msg_id", "meter_id", "event_time", "active_power")))


def hourly_load_series(spark: SparkSession, folder: str) -> DataFrame:
    """Regular hourly series of every meter, for models that cannot read irregular times."""
    return usage.hourly_series(usable_messages(spark, folder))


def household_monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each household drew in a month, next to the year before and to similar households."""
    return usage.monthly_report(usable_messages(spark, folder), read_table(spark, folder, "meters"))


def usage_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """The day on which each household's consumption changed most for good: moves, new appliances, faulty meters."""
    return usage.change_points(usable_messages(spark, folder))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

_MESSAGES_SQL = """
messages AS (SELECT DISTINCT ON (msg_id) msg_id, meter_id, event_time, active_power FROM reading_feed
             WHERE active_power IS NOT NULL AND NOT isnan(active_power))
"""

HOURLY_LOAD_SERIES_SQL = f"""
WITH {_MESSAGES_SQL}, hours AS (
  SELECT meter_id, date_trunc('hour', event_time) AS start, avg(active_power) AS power, count(*) AS n FROM messages GROUP BY ALL
), gaps AS (
  SELECT *, lead(power) OVER w AS next_power, date_diff('hour', start, lead(start) OVER w) AS apart
  FROM hours WINDOW w AS (PARTITION BY meter_id ORDER BY start)
), steps AS (SELECT *, unnest(range(CASE WHEN apart <= 24 THEN apart ELSE 1 END)) AS step FROM gaps)
SELECT meter_id, start + to_hours(step) AS ts,
       CASE WHEN step = 0 THEN power ELSE power * (apart - step) / apart + next_power * step / apart END AS avg_power,
       CASE WHEN step = 0 THEN n ELSE 0 END AS readings, step > 0 AS filled
FROM steps
"""

HOUSEHOLD_MONTHLY_REPORT_SQL = f"""
WITH {_MESSAGES_SQL}, months AS (
  SELECT meter_id, year(event_time) AS year, month(event_time) AS month, count(*) AS readings, avg(active_power) AS avg_power,
  FROM messages GROUP BY ALL
), placed AS (SELECT months.*, region, phase FROM months LEFT JOIN meters USING (meter_id))
SELECT p.meter_id, CAST(p.year AS INTEGER) AS year, CAST(p.month AS INTEGER) AS month, p.readings, p.avg_power,
       any_value(b.avg_power) AS last_year_power, count(o.meter_id) AS similar_meters, avg(o.avg_power) AS similar_power
FROM placed p LEFT JOIN months b ON b.meter_id = p.meter_id AND b.month = p.month AND b.year = p.year - 1
LEFT JOIN placed o ON o.meter_id <> p.meter_id AND o.year = p.year AND o.month = p.month AND o.region = p.region AND o.phase = p.phase
GROUP BY ALL
"""

USAGE_CHANGE_POINTS_SQL = f"""
WITH {_MESSAGES_SQL}, days AS (
  SELECT meter_id, CAST(event_time AS DATE) AS day, avg(active_power) AS power FROM messages GROUP BY ALL
), valued AS (SELECT *, power - avg(power) OVER (PARTITION BY date_trunc('month', day)) AS value FROM days), splits AS (
  SELECT meter_id, day, count(*) OVER a AS n_before, count(*) OVER b AS n_after, avg(power) OVER a AS power_before,
         avg(power) OVER b AS power_after, avg(value) OVER b - avg(value) OVER a AS power_change,
         var_pop(value) OVER a * count(*) OVER a + var_pop(value) OVER b * count(*) OVER b AS cost
  FROM valued WINDOW a AS (PARTITION BY meter_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                     b AS (PARTITION BY meter_id ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT meter_id, day AS change_day, power_before, power_after, power_change FROM splits
WHERE n_before >= 14 AND n_after >= 14 QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY cost, day) = 1
"""
