"""Corrections to single readings, and daily batches merged into the featured table.

Corrections: the featured readings plus the latest valid correction per
meter and instant give the corrected table, which is stored next to a
quarantine of the ignored corrections (with their reason).

Daily batches: newly loaded readings are grouped by the UTC day they were
ingested. A merge run features each new or grown batch on its own rows, and
writes anew only those reading months of the stored table that the batches
touch. A small record, written last, names the folder of every month and the
merged batches: it switches readers to the new table. A stopped run leaves no
record, so the next one takes its batches again, and merging a batch twice
changes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.operators import corrections as C
from meterlytics.plans.readings import READING_TIME_SQL, featured, featured_sql, raw_readings, readings_version
from meterlytics.sources.storage import input_version, job_folder, replace_table, stored_copy
from meterlytics.sources.tables import read_table, table_path

log = logging.getLogger(__name__)


def apply_reading_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the latest correction per reading to the featured readings and store the corrected table.

    Ignored corrections are stored with their reason. Earlier copies stay in use until the new ones are complete.
    """
    corrections, version = read_table(spark, folder, "reading_corrections"), _corrected_version(spark, folder)
    out = job_folder(spark, "reading_corrections", folder)
    replace_table(spark, f"{out}/ignored", C.ignored_corrections(corrections), version)
    return replace_table(spark, f"{out}/featured", C.apply_corrections(featured(spark, folder), corrections), version)


def _corrected_version(spark: SparkSession, folder: str) -> str:
    return f"{readings_version(spark, folder)}-{input_version(spark, table_path(folder, 'reading_corrections'))}"


def corrected_profile_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hour-of-day profile after corrections, with the number of corrected rows per hour."""
    stored = stored_copy(spark, f"{job_folder(spark, 'reading_corrections', folder)}/featured")
    current = stored and stored.version == _corrected_version(spark, folder)
    corrected = spark.read.parquet(stored.path) if current else apply_reading_corrections(spark, folder)
    return (corrected.groupBy("hour")
            .agg(F.avg("active_power").alias("avg_power"), F.count(F.lit(1)).alias("readings"),
                 F.count_if("applied").alias("corrected"))
            .orderBy("hour"))


RECORD_SCHEMA = ("run int, months array<struct<month: string, path: string>>, "
                 "batches array<struct<batch_day: date, readings: bigint>>")
FEATURED_SCHEMA = ("meter_id bigint, date_str string, time_str string, active_power double, reactive_power double, "
                   "voltage double, intensity double, ts timestamp_ntz, hour int, day_of_week int, month int, year int, "
                   "day_of_month int, is_peak int, season string")


def _last_record(spark: SparkSession, out: str) -> tuple[int, dict[str, str], dict[dt.date | None, int]]:
    """Number of the last finished run, the folder of each stored month, and the readings of each merged batch."""
    try:
        last = spark.read.schema(RECORD_SCHEMA).json(f"{out}/runs").orderBy(F.desc("run")).first()
    except AnalysisException:
        last = None
    if last is None:
        return 0, {}, {}
    return last["run"], dict(map(tuple, last["months"])), dict(map(tuple, last["batches"]))


def merged_batches(spark: SparkSession, out: str) -> dict[dt.date | None, int]:
    """Merged ingestion days with their number of raw readings; None stands for readings without a load time."""
    return _last_record(spark, out)[2]


def _of_days(raw: DataFrame, days: list[dt.date | None]) -> DataFrame:
    """Readings ingested on the given UTC days, with ``batch_day``; the range of days reaches the scan."""
    known = [d for d in days if d is not None]
    batch_day, wanted = C.utc_day("ingested_at"), F.lit(False)
    if known:
        start, stop = (F.timestamp_seconds(F.lit((d - dt.date(1970, 1, 1)).days * 86_400))
                       for d in (min(known), max(known) + dt.timedelta(days=1)))
        wanted = (F.col("ingested_at") >= start) & (F.col("ingested_at") < stop) & batch_day.isin(*known)
    if None in days:
        wanted = wanted | F.col("ingested_at").isNull()
    return raw.where(wanted).withColumn("batch_day", batch_day)


def _merge_days(spark: SparkSession, batches: DataFrame, out: str, run: int, months: dict[str, str]) -> dict[str, str]:
    """Write the months that ``batches`` touch, merged with their stored rows; return the folder of every month."""
    path = f"{out}/table/{uuid.uuid4().hex}"
    month = F.format_string("%04d-%02d", "year", "month")
    rows = C.featured_by_batch(batches).withColumn("run", F.lit(run))
    if months:
        rows.write.parquet(f"{path}/batches")
        rows = spark.read.parquet(f"{path}/batches")
        touched = {r[0] for r in rows.select(month).distinct().collect()} & months.keys()
        if touched:
            rows = rows.unionByName(spark.read.parquet(*(months[m] for m in sorted(touched))))
    (C.latest_batch_rows(rows).withColumn("reading_month", month).hint("rebalance", "reading_month")
     .write.partitionBy("reading_month").parquet(f"{path}/months"))
    try:
        written = spark.read.parquet(f"{path}/months").select(F.col("reading_month").cast("string")).distinct().collect()
    except AnalysisException:
        # Without a valid reading there is no month, and no file to take a schema from.
        written = []
    return months | {r[0]: f"{path}/months/reading_month={r[0]}" for r in written}


def merge_batches(spark: SparkSession, raw: DataFrame, out: str, days_per_job: int | None = None) -> None:
    """Merge every ingestion day of ``raw`` that is new, or has grown since its merge, into the table under ``out``.

    Only the load times are read of all rows; other columns are read for the days to merge.
    By default these go through one run. With ``days_per_job`` they are merged in day
    order, that many per run, and a stopped job resumes at the first unmerged one.
    The lists that reach the driver have a row per calendar day or month.
    """
    run, months, merged = _last_record(spark, out)
    loaded = {r["batch_day"]: r["count"]
              for r in raw.groupBy(C.utc_day("ingested_at").alias("batch_day")).count().collect()}
    days = sorted((d for d, n in loaded.items() if n > merged.get(d, 0)), key=lambda d: d or dt.date.min)
    size = days_per_job or len(days) or 1
    for i in range(0, len(days), size):
        chunk, run = days[i:i + size], run + 1
        months = _merge_days(spark, _of_days(raw, chunk), out, run, months)
        merged |= {d: loaded[d] for d in chunk}
        spark.createDataFrame([(run, list(months.items()), list(merged.items()))], RECORD_SCHEMA) \
            .coalesce(1).write.mode("append").json(f"{out}/runs")
        log.info("merged %s ingestion days up to %s", len(chunk), chunk[-1])


def current_table(spark: SparkSession, out: str) -> DataFrame:
    """The stored featured table after the last finished run."""
    months = _last_record(spark, out)[1]
    if not months:
        return spark.createDataFrame([], FEATURED_SCHEMA)
    return spark.read.parquet(*months.values()).drop("batch_day", "run")


def upsert_featured_readings(spark: SparkSession, folder: str, days_per_job: int | None = None) -> DataFrame:
    """Merge the newly loaded readings into the stored featured table, newest batch first, and return it."""
    out = job_folder(spark, "featured_upserts", folder)
    merge_batches(spark, raw_readings(spark, folder), out, days_per_job)
    return current_table(spark, out)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

_FEATURE_SQL = """
       CAST(hour(ts) AS INTEGER) AS hour, CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week,
       CAST(month(ts) AS INTEGER) AS month, CAST(year(ts) AS INTEGER) AS year, CAST(day(ts) AS INTEGER) AS day_of_month,
       CAST(CASE WHEN hour(ts) BETWEEN 7 AND 10 OR hour(ts) BETWEEN 18 AND 22 THEN 1 ELSE 0 END AS INTEGER) AS is_peak,
       CASE WHEN month(ts) IN (12, 1, 2) THEN 'Winter' WHEN month(ts) IN (3, 4, 5) THEN 'Spring'
            WHEN month(ts) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season"""

APPLY_READING_CORRECTIONS_SQL = f"""
WITH featured AS ({featured_sql()}),
corr AS (SELECT *, CAST({READING_TIME_SQL} AS TIMESTAMP) AS ts FROM reading_corrections),
latest AS (
  SELECT * FROM corr
  WHERE ts IS NOT NULL AND action IN ('upsert', 'delete') AND NOT (action = 'upsert' AND new_active_power IS NULL)
  QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY issued_at DESC, corr_id DESC) = 1
)
SELECT f.meter_id, f.date_str, f.time_str,
       CASE WHEN c.action = 'upsert' THEN c.new_active_power ELSE f.active_power END AS active_power,
       f.reactive_power, f.voltage, f.intensity, f.ts, f.hour, f.day_of_week, f.month, f.year, f.day_of_month,
       f.is_peak, f.season, coalesce(c.action = 'upsert', false) AS applied
FROM featured f LEFT JOIN latest c ON f.meter_id = c.meter_id AND f.ts = c.ts
WHERE c.action IS DISTINCT FROM 'delete'
UNION ALL
SELECT c.meter_id, c.date_str, c.time_str, c.new_active_power, NULL, NULL, NULL, c.ts, {_FEATURE_SQL}, true
FROM latest c
WHERE c.action = 'upsert' AND NOT EXISTS (SELECT 1 FROM featured f WHERE f.meter_id = c.meter_id AND f.ts = c.ts)
"""

CORRECTED_PROFILE_HOURLY_SQL = f"""
SELECT hour, avg(active_power) AS avg_power, count(*) AS readings, count(*) FILTER (WHERE applied) AS corrected
FROM ({APPLY_READING_CORRECTIONS_SQL}) GROUP BY hour ORDER BY hour
"""

UPSERT_FEATURED_READINGS_SQL = f"""
WITH batched AS (SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) AS batch_day FROM meter_readings),
per_batch AS ({featured_sql('batched', extra=('batch_day',))})
SELECT meter_id, date_str, time_str, active_power, reactive_power, voltage, intensity, ts,
       hour, day_of_week, month, year, day_of_month, is_peak, season
FROM per_batch
QUALIFY row_number() OVER (PARTITION BY meter_id, date_str, time_str ORDER BY batch_day DESC) = 1
"""
