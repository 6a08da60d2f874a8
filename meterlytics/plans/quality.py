"""Data-quality jobs over the meter tables: validation, shapes, null counts,
cleaning audits, duplicate keys, load delays, unregistered meters, and
previews and samples of the featured table."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from meterlytics.operators import cleaning, quality, sampling
from meterlytics.plans.readings import FEATURED_READINGS_SQL, number_sql, READING_TIME_SQL, featured, raw_readings
from meterlytics.sources.tables import METER_TABLES, read_feed, read_table

log = logging.getLogger(__name__)


def validate_raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Fail on an empty table or missing required columns; else report the table's shape."""
    return cleaning.validate_readings(raw_readings(spark, folder))


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of each meter table (row counts come from Parquet metadata)."""
    parts = [quality.table_shape(name, read_table(spark, folder, name)) for name in METER_TABLES]
    return reduce(DataFrame.unionByName, parts)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_counts(raw_readings(spark, folder))


def feed_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_and_nan_counts(read_feed(spark, folder))


def _logged(spark: SparkSession, report: DataFrame, label: str) -> DataFrame:
    """Run a small report once, log each count, and return it without recomputing."""
    rows = report.collect()
    quality.log_counts(rows, label)
    return spark.createDataFrame(rows, report.schema)


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome counts of the cleaning rules (at most five rows), each also logged."""
    return _logged(spark, quality.cleaning_audit(raw_readings(spark, folder)), "cleaning audit")


def cleaning_audit_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return quality.cleaning_audit_by_file(raw_readings(spark, folder))


def duplicate_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_key_conflicts(raw_readings(spark, folder))


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_rows_report(raw_readings(spark, folder))


def orphan_meter_readings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_meter_readings(raw_readings(spark, folder), read_table(spark, folder, "meters"))


def model_frame_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.model_frame_check(featured(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.preview_rows(featured(spark, folder), 10)


def value_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 5,000 featured readings for a distribution chart, the same rows on every run."""
    return sampling.deterministic_sample(
        featured(spark, folder).select("meter_id", "date_str", "time_str", "active_power"), 5000)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

RAW_COLUMNS = ("meter_id", "source_file", "line_no", "date_str", "time_str", "active_power",
               "reactive_power", "voltage", "intensity", "sub_metering_1", "sub_metering_2",
               "sub_metering_3", "remark", "ingested_at")

FEED_COLUMNS = ("msg_id", "meter_id", "event_time", "arrival_time", "active_power", "reactive_power",
                "voltage", "intensity", "sub_metering", "quality", "device")
FEED_DOUBLES = ("active_power", "reactive_power", "voltage", "intensity")

VALIDATE_RAW_READINGS_SQL = """
SELECT count(*) AS rows, CAST((SELECT count(*) FROM (DESCRIBE meter_readings)) AS INTEGER) AS column_count,
       CAST([] AS VARCHAR[]) AS missing_columns, count(*) > 0 AS valid
FROM meter_readings
"""

TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS column_count"
    for t in METER_TABLES)

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM meter_readings"
    for c in RAW_COLUMNS)

FEED_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE isnan({c}))" if c in FEED_DOUBLES else "CAST(NULL AS BIGINT)")
    + " AS nans FROM reading_feed"
    for c in FEED_COLUMNS)

_AUDITED = f"""
WITH typed AS (
  SELECT source_file, line_no, meter_id, date_str, time_str,
         (active_power IS NULL OR active_power = '?') AS sentinel,
         {number_sql('active_power')} AS ap, {number_sql('reactive_power')} AS rp,
         {number_sql('voltage')} AS v, {number_sql('intensity')} AS i
  FROM meter_readings
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id, date_str, time_str, sentinel
           ORDER BY ap NULLS LAST, rp NULLS LAST, v NULLS LAST, i NULLS LAST, source_file, line_no) AS rn
  FROM typed
), audited AS (
  SELECT source_file,
         CASE WHEN sentinel THEN 'sentinel' WHEN rn > 1 THEN 'duplicate'
              WHEN ap IS NULL OR isnan(ap) THEN 'missing_target'
              WHEN ({READING_TIME_SQL}) IS NULL THEN 'bad_timestamp' ELSE 'kept' END AS outcome
  FROM ranked
)
"""

CLEANING_AUDIT_SQL = _AUDITED + "SELECT outcome, count(*) AS rows FROM audited GROUP BY outcome"

CLEANING_AUDIT_BY_FILE_SQL = _AUDITED + (
    "SELECT source_file, outcome, count(*) AS rows FROM audited GROUP BY source_file, outcome")

DUPLICATE_KEY_CONFLICTS_SQL = """
SELECT meter_id, date_str, time_str, count(*) AS rows, count(DISTINCT source_file) AS files,
       count(DISTINCT concat_ws('|', coalesce('v' || active_power, 'n'), coalesce('v' || reactive_power, 'n'),
                                     coalesce('v' || voltage, 'n'), coalesce('v' || intensity, 'n'))) > 1 AS conflicting
FROM meter_readings GROUP BY meter_id, date_str, time_str HAVING count(*) >= 2
"""

LATE_ROWS_REPORT_SQL = f"""
WITH timed AS (SELECT meter_id, ingested_at, CAST({READING_TIME_SQL} AS TIMESTAMP) AS ts FROM meter_readings)
SELECT meter_id, count(*) AS readings,
       count(*) FILTER (WHERE floor((epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0) > 172800) AS late_readings,
       CAST(max(floor((epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0)) AS BIGINT) AS max_delay_seconds
FROM timed WHERE ts IS NOT NULL GROUP BY meter_id
"""

ORPHAN_METER_READINGS_SQL = """
SELECT meter_id, count(*) AS rows, min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM meter_readings WHERE meter_id NOT IN (SELECT meter_id FROM meters WHERE meter_id IS NOT NULL)
GROUP BY meter_id
"""

MODEL_FRAME_CHECK_SQL = f"""
WITH featured AS ({FEATURED_READINGS_SQL})
SELECT count(*) AS rows, CAST(15 AS INTEGER) AS column_count,
       count(*) FILTER (WHERE hour IS NULL) AS null_hour,
       count(*) FILTER (WHERE day_of_week IS NULL) AS null_day_of_week,
       count(*) FILTER (WHERE month IS NULL) AS null_month,
       count(*) FILTER (WHERE year IS NULL) AS null_year,
       count(*) FILTER (WHERE is_peak IS NULL) AS null_is_peak,
       count(*) FILTER (WHERE active_power IS NULL) AS null_active_power
FROM featured
"""

PREVIEW_ROWS_SQL = f"""
WITH featured AS ({FEATURED_READINGS_SQL})
SELECT CAST(row_number() OVER (ORDER BY meter_id, ts, date_str, time_str) AS INTEGER) AS rank, *
FROM featured ORDER BY meter_id, ts, date_str, time_str LIMIT 10
"""
