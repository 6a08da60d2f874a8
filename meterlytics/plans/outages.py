"""Energy per month and reading gaps of every meter, from the time between its readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlytics.operators import intervals
from meterlytics.plans.readings import FEATURED_READINGS_SQL, featured


def meter_monthly_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Billing view: each meter's energy in kWh per month, with its peak-hour part."""
    return intervals.monthly_energy(featured(spark, folder))


def meter_reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Outage view: every stretch of more than a minute without a usable reading of a meter."""
    return intervals.reading_gaps(featured(spark, folder))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

_TIMED_SQL = f"""
WITH timed AS (
  SELECT meter_id, ts, min(active_power) AS power, any_value(is_peak) AS is_peak,
         date_diff('second', ts, lead(ts) OVER (PARTITION BY meter_id ORDER BY ts)) AS seconds
  FROM ({FEATURED_READINGS_SQL}) GROUP BY meter_id, ts
)
"""

METER_MONTHLY_ENERGY_SQL = _TIMED_SQL + """
SELECT meter_id, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       sum(power * least(coalesce(seconds, 60), 60) / 3600) AS energy_kwh,
       sum(CASE WHEN is_peak = 1 THEN power * least(coalesce(seconds, 60), 60) / 3600 ELSE 0 END) AS peak_kwh,
       CAST(sum(least(coalesce(seconds, 60), 60)) AS BIGINT) AS covered_seconds
FROM timed GROUP BY ALL
"""

METER_READING_GAPS_SQL = _TIMED_SQL + """
SELECT meter_id, ts AS gap_start, ts + to_seconds(seconds) AS gap_end, seconds AS gap_seconds
FROM timed WHERE seconds > 60
"""
