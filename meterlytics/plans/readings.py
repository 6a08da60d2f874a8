"""Featured readings and the consumption profiles and statistics built on them.

The featured table is built from ``meter_readings`` once: one pruned scan, the
sentinel filter pushed into it, one shuffle for the deduplication and one
projection for the features. It is stored as Parquet under the version of its
input files, and all other jobs read that table until the input changes.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from meterlytics.operators import cleaning, profiles, statistics
from meterlytics.sources.storage import input_version, job_folder, replace_table, stored_copy
from meterlytics.sources.tables import read_table, table_path

log = logging.getLogger(__name__)


def raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "meter_readings")


def readings_version(spark: SparkSession, folder: str) -> str:
    return input_version(spark, table_path(folder, "meter_readings"))


def featured(spark: SparkSession, folder: str) -> DataFrame:
    """The stored featured table of ``folder``'s present meter_readings, built first if there is none."""
    stored = stored_copy(spark, job_folder(spark, "featured_readings", folder))
    if stored and stored.version == readings_version(spark, folder):
        return spark.read.parquet(stored.path)
    return build_featured_readings(spark, folder)


def build_featured_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the raw readings, build the featured table, store it in place of the earlier copy and read it back."""
    raw, version = raw_readings(spark, folder), readings_version(spark, folder)
    cleaning.validate_readings(raw)
    path = job_folder(spark, "featured_readings", folder)
    log.info("building the featured table at %s", path)
    return replace_table(spark, path, cleaning.featured_readings(raw), version)


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, deduplicated readings with a usable target."""
    return cleaning.clean_readings(raw_readings(spark, folder))


def timestamp_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings whose date and time do not parse, stored as their own table."""
    clean = cleaning.clean_readings(raw_readings(spark, folder))
    failures = cleaning.timestamp_failures(clean).select("meter_id", "date_str", "time_str", "active_power")
    path = f"{job_folder(spark, 'timestamp_parse_failures', folder)}/quarantine"
    failures.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def flagship_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """From raw readings to the mean active power per hour of day."""
    return profiles.profile_hourly(cleaning.featured_readings(raw_readings(spark, folder)))


def profile_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.profile_hourly(featured(spark, folder))


def profile_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.profile_weekday(featured(spark, folder))


def profile_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.profile_monthly(featured(spark, folder))


def profile_peak(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.profile_peak(featured(spark, folder))


def profile_season(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.profile_season(featured(spark, folder))


def season_share(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.season_share(profiles.profile_season(featured(spark, folder)))


def dashboard_bundle(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.dashboard_bundle(featured(spark, folder))


def weekday_hour_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.weekday_hour_matrix(featured(spark, folder))


def season_by_year_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.season_by_year_profile(featured(spark, folder))


def year_month_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.year_month_profile(featured(spark, folder))


def meter_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.meter_hourly_profile(featured(spark, folder))


def meter_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.meter_daily_summary(featured(spark, folder))


def meter_peak_share(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.meter_peak_share(featured(spark, folder))


def meter_season_share(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.meter_season_share(featured(spark, folder))


def region_tariff_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.region_tariff_profile(featured(spark, folder), read_table(spark, folder, "meters"))


def top_meters_by_mean_power(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.top_meters_by_mean(featured(spark, folder), k=20)


def headline_stats(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.headline_stats(featured(spark, folder))


def meter_headline_stats(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.headline_stats(featured(spark, folder), by=["meter_id"])


def summary_table(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.summary_table(featured(spark, folder))


def value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.value_histogram(featured(spark, folder))


def season_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.season_histograms(featured(spark, folder))


def approx_hourly_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.approx_quantiles(featured(spark, folder), ["hour"], {"p50": 0.5, "p90": 0.9})


def approx_meter_medians(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.approx_quantiles(featured(spark, folder), ["meter_id"], {"median": 0.5})


def meter_quartiles_exact(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.exact_quartiles(featured(spark, folder), ["meter_id"]).select(
        "meter_id", "readings", "min", "q25", "q50", "q75", "max")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, over views named like the tables.
# ---------------------------------------------------------------------------

# Measure text as a number: a plain signed decimal with surrounding white
# space, or NaN; anything else is null.
_NUMBER = r"'^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$'"


def number_sql(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, {_NUMBER}) THEN CAST(regexp_extract({c}, {_NUMBER}, 1) AS DOUBLE) "
            f"WHEN trim({c}) = 'NaN' THEN CAST('NaN' AS DOUBLE) END")


def clean_sql(source: str = "meter_readings", extra: tuple[str, ...] = ()) -> str:
    """Clean readings of ``source``, a relation with the raw reading columns.

    ``extra`` columns are carried and join the deduplication key.
    """
    carried = "".join(f"{c}, " for c in extra)
    return f"""
WITH typed AS (
  SELECT {carried}meter_id, date_str, time_str,
         {number_sql('active_power')} AS active_power,
         {number_sql('reactive_power')} AS reactive_power,
         {number_sql('voltage')} AS voltage,
         {number_sql('intensity')} AS intensity
  FROM {source}
  WHERE active_power IS NOT NULL AND active_power <> '?'
), survivors AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY {carried}meter_id, date_str, time_str
    ORDER BY active_power ASC NULLS LAST, reactive_power ASC NULLS LAST,
             voltage ASC NULLS LAST, intensity ASC NULLS LAST) = 1
)
SELECT * FROM survivors WHERE active_power IS NOT NULL AND NOT isnan(active_power)
"""


CLEAN_READINGS_SQL = clean_sql()

# Strict d/M/yyyy HH:mm:ss reading of the date and time text.
READING_TIME_SQL = ("CASE WHEN regexp_matches(date_str || ' ' || time_str, "
       "'^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$') AND NOT ends_with(date_str, '/0000') "
       "THEN try_strptime(date_str || ' ' || time_str, '%d/%m/%Y %H:%M:%S') END")

def featured_sql(source: str = "meter_readings", extra: tuple[str, ...] = ()) -> str:
    """Featured readings of ``source``, a relation with the raw reading columns."""
    carried = "".join(f"{c}, " for c in extra)
    return f"""
WITH clean AS ({clean_sql(source, extra)}), timed AS (
  SELECT *, CAST({READING_TIME_SQL} AS TIMESTAMP) AS ts FROM clean
)
SELECT {carried}meter_id, date_str, time_str, active_power, reactive_power, voltage, intensity, ts,
       CAST(hour(ts) AS INTEGER) AS hour,
       CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week,
       CAST(month(ts) AS INTEGER) AS month,
       CAST(year(ts) AS INTEGER) AS year,
       CAST(day(ts) AS INTEGER) AS day_of_month,
       CAST(CASE WHEN hour(ts) BETWEEN 7 AND 10 OR hour(ts) BETWEEN 18 AND 22 THEN 1 ELSE 0 END AS INTEGER) AS is_peak,
       CASE WHEN month(ts) IN (12, 1, 2) THEN 'Winter' WHEN month(ts) IN (3, 4, 5) THEN 'Spring'
            WHEN month(ts) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
FROM timed WHERE ts IS NOT NULL
"""


FEATURED_READINGS_SQL = featured_sql()


def _over_featured(select: str) -> str:
    return f"WITH featured AS ({FEATURED_READINGS_SQL})\n{select}"


TIMESTAMP_PARSE_FAILURES_SQL = f"""
WITH clean AS ({CLEAN_READINGS_SQL})
SELECT meter_id, date_str, time_str, active_power FROM clean WHERE ({READING_TIME_SQL}) IS NULL
"""

HOURLY_PROFILE_SQL = _over_featured(
    "SELECT hour, avg(active_power) AS avg_power FROM featured GROUP BY hour ORDER BY hour")

WEEKDAY_PROFILE_SQL = _over_featured(
    "SELECT day_of_week, ['Sun','Mon','Tue','Wed','Thu','Fri','Sat'][day_of_week] AS day_name, "
    "avg(active_power) AS avg_power FROM featured GROUP BY day_of_week ORDER BY day_of_week")

MONTHLY_PROFILE_SQL = _over_featured(
    "SELECT month, ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] AS month_name, "
    "avg(active_power) AS avg_power FROM featured GROUP BY month ORDER BY month")

PEAK_PROFILE_SQL = _over_featured(
    "SELECT is_peak, CASE WHEN is_peak = 1 THEN 'Peak' ELSE 'Off-Peak' END AS period, "
    "avg(active_power) AS avg_power, count(active_power) AS readings FROM featured GROUP BY is_peak ORDER BY is_peak")

SEASON_PROFILE_SQL = _over_featured(
    "SELECT season, avg(active_power) AS avg_power FROM featured GROUP BY season")

SEASON_SHARE_SQL = _over_featured(
    "SELECT season, avg_power, 100.0 * avg_power / nullif(sum(avg_power) OVER (), 0) AS share_of_means "
    "FROM (SELECT season, avg(active_power) AS avg_power FROM featured GROUP BY season)")

DASHBOARD_BUNDLE_SQL = _over_featured("""
SELECT 'hour' AS profile, CAST(hour AS VARCHAR) AS group_key, avg(active_power) AS avg_power, count(*) AS readings FROM featured GROUP BY hour
UNION ALL SELECT 'day_of_week', CAST(day_of_week AS VARCHAR), avg(active_power), count(*) FROM featured GROUP BY day_of_week
UNION ALL SELECT 'month', CAST(month AS VARCHAR), avg(active_power), count(*) FROM featured GROUP BY month
UNION ALL SELECT 'is_peak', CAST(is_peak AS VARCHAR), avg(active_power), count(*) FROM featured GROUP BY is_peak
UNION ALL SELECT 'season', season, avg(active_power), count(*) FROM featured GROUP BY season
UNION ALL SELECT 'all', NULL, avg(active_power), count(*) FROM featured
""")

WEEKDAY_HOUR_MATRIX_SQL = _over_featured(
    "SELECT day_of_week, hour, avg(active_power) AS avg_power, count(*) AS readings "
    "FROM featured GROUP BY day_of_week, hour")

SEASON_BY_YEAR_SQL = _over_featured(
    "SELECT year, season, avg(active_power) AS avg_power, count(*) AS readings FROM featured GROUP BY year, season")

YEAR_MONTH_SQL = _over_featured(
    "SELECT year, month, ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] AS month_name, "
    "avg(active_power) AS avg_power, count(*) AS readings FROM featured GROUP BY year, month")

METER_HOURLY_SQL = _over_featured(
    "SELECT meter_id, hour, avg(active_power) AS avg_power, count(*) AS readings FROM featured GROUP BY meter_id, hour")

METER_DAILY_SQL = _over_featured(
    "SELECT meter_id, CAST(ts AS DATE) AS day, count(*) AS readings, avg(active_power) AS avg_power, "
    "avg(CASE WHEN is_peak = 1 THEN active_power END) AS peak_avg_power, max(active_power) AS max_power "
    "FROM featured GROUP BY meter_id, CAST(ts AS DATE)")

METER_PEAK_SHARE_SQL = _over_featured("""
SELECT meter_id, peak_avg, offpeak_avg, peak_readings, offpeak_readings,
       peak_avg / nullif(offpeak_avg, 0) AS ratio
FROM (SELECT meter_id,
             avg(CASE WHEN is_peak = 1 THEN active_power END) AS peak_avg,
             avg(CASE WHEN is_peak = 0 THEN active_power END) AS offpeak_avg,
             count(*) FILTER (WHERE is_peak = 1) AS peak_readings,
             count(*) FILTER (WHERE is_peak = 0) AS offpeak_readings
      FROM featured GROUP BY meter_id)
""")

METER_SEASON_SHARE_SQL = _over_featured("""
SELECT meter_id, season, avg_power,
       100.0 * avg_power / nullif(sum(avg_power) OVER (PARTITION BY meter_id), 0) AS share_of_means
FROM (SELECT meter_id, season, avg(active_power) AS avg_power FROM featured GROUP BY meter_id, season)
""")

REGION_TARIFF_SQL = _over_featured("""
SELECT m.region, lower(trim(m.tariff)) AS tariff, f.is_peak, avg(f.active_power) AS avg_power,
       count(*) AS readings, count(DISTINCT f.meter_id) AS meters
FROM featured f JOIN meters m ON f.meter_id = m.meter_id
GROUP BY m.region, lower(trim(m.tariff)), f.is_peak
""")

TOP_METERS_SQL = _over_featured("""
SELECT CAST(row_number() OVER (ORDER BY avg_power DESC, meter_id) AS INTEGER) AS rank, meter_id, avg_power, readings
FROM (SELECT meter_id, avg(active_power) AS avg_power, count(*) AS readings FROM featured GROUP BY meter_id)
ORDER BY rank LIMIT 20
""")

HEADLINE_STATS_SQL = _over_featured(
    "SELECT count(*) AS total_records, coalesce(sum(active_power), 0) AS total_power, avg(active_power) AS mean, "
    "min(active_power) AS min, max(active_power) AS max, stddev_samp(active_power) AS stddev FROM featured")

METER_HEADLINE_STATS_SQL = _over_featured(
    "SELECT meter_id, count(*) AS total_records, coalesce(sum(active_power), 0) AS total_power, "
    "avg(active_power) AS mean, min(active_power) AS min, max(active_power) AS max, "
    "stddev_samp(active_power) AS stddev FROM featured GROUP BY meter_id")

VALUE_HISTOGRAM_SQL = _over_featured("""
SELECT bin, any_value(lo) + (bin - 1) * any_value(w) AS lower, any_value(lo) + bin * any_value(w) AS upper,
       count(*) AS readings
FROM (
  SELECT CAST(CASE WHEN hi = lo THEN 1 ELSE least(floor((active_power - lo) / w) + 1, 50) END AS INTEGER) AS bin, lo, w
  FROM featured, (SELECT min(active_power) AS lo, max(active_power) AS hi,
                         (max(active_power) - min(active_power)) / 50.0 AS w FROM featured))
GROUP BY bin ORDER BY bin
""")

SEASON_HISTOGRAMS_SQL = _over_featured("""
SELECT season, bin, count(*) AS readings FROM (
  SELECT season, CAST(CASE WHEN hi = lo THEN 1 ELSE least(floor((active_power - lo) / w) + 1, 50) END AS INTEGER) AS bin
  FROM featured, (SELECT min(active_power) AS lo, max(active_power) AS hi,
                         (max(active_power) - min(active_power)) / 50.0 AS w FROM featured))
GROUP BY season, bin
""")

METER_QUARTILES_EXACT_SQL = _over_featured("""
SELECT meter_id, max(n) AS readings, min(active_power) AS min,
       min(active_power) FILTER (WHERE rn = greatest(ceil(0.25 * n), 1)) AS q25,
       min(active_power) FILTER (WHERE rn = greatest(ceil(0.5 * n), 1)) AS q50,
       min(active_power) FILTER (WHERE rn = greatest(ceil(0.75 * n), 1)) AS q75,
       max(active_power) AS max
FROM (SELECT meter_id, active_power,
             row_number() OVER (PARTITION BY meter_id ORDER BY active_power) AS rn,
             count(*) OVER (PARTITION BY meter_id) AS n
      FROM featured)
GROUP BY meter_id
""")
