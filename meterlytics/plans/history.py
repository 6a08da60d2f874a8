"""Reading histories that are kept current: by export file, and from exports and feed together.

The featured table is kept by reading month. New files are featured on their own and merged into
the months they touch, and only those are written anew. Every month has two copies that take
turns, and a small state table, replaced last, says which files are in the table and which copy of
each month counts. A stopped run changes no state, so the next one takes its files again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics import settings
from meterlytics.operators import cleaning
from meterlytics.operators.history import unified_history
from meterlytics.plans.corrections import FEATURED_SCHEMA
from meterlytics.plans.readings import FEATURED_READINGS_SQL, featured, raw_readings
from meterlytics.sources.storage import COPIES, job_folder, replace_table, stored_copy
from meterlytics.sources.tables import read_feed
from meterlytics.streaming.feed import featured_messages

log = logging.getLogger(__name__)

#: Up to so many new files are named to the scan, which then skips the parts of the input that hold none of them.
NAMED_FILES = 1000


def _state(spark: SparkSession, out: str) -> DataFrame:
    """One row per file in the table (``kind`` file) and per stored month, with the ``copy`` that counts."""
    stored = stored_copy(spark, f"{out}/state")
    return spark.read.parquet(stored.path) if stored else spark.createDataFrame([], "kind string, name string, copy string")


def _months(state: DataFrame) -> dict[str, str]:
    return {r["name"]: r["copy"] for r in state.where("kind = 'month'").collect()}


def _read_months(spark: SparkSession, out: str, months: dict[str, str]) -> DataFrame:
    if not months:
        return spark.createDataFrame([], FEATURED_SCHEMA)
    paths = [f"{out}/table/reading_month={month}/copy={copy}" for month, copy in sorted(months.items())]
    return spark.read.schema(FEATURED_SCHEMA).parquet(*paths)


def current_table(spark: SparkSession, out: str) -> DataFrame:
    """The featured table of all files added so far."""
    return _read_months(spark, out, _months(_state(spark, out)))


def add_files(spark: SparkSession, raw: DataFrame, out: str) -> None:
    """Merge the files of ``raw`` (by ``source_file``) that are not in the table under ``out`` yet.

    Of files that are in it, only the names are read. The list of months reaches the driver, the
    list of files does not.
    """
    state = _state(spark, out)
    files = raw.select("source_file").distinct().join(
        state.where("kind = 'file'").select(F.col("name").alias("source_file")), "source_file", "left_anti")
    names = [r[0] for r in files.limit(NAMED_FILES + 1).collect()]
    if not names:
        return
    new = (raw.where(F.col("source_file").isin(names)) if len(names) <= NAMED_FILES
           else raw.join(files, "source_file", "left_semi"))
    month = F.format_string("%04d-%02d", "year", "month").alias("reading_month")
    incoming = f"{out}/incoming"
    (cleaning.featured_readings(new).select("*", month).hint("rebalance", "reading_month")
     .write.mode("overwrite").partitionBy("reading_month").parquet(incoming))
    written = spark.read.schema(f"{FEATURED_SCHEMA}, reading_month string").parquet(incoming)
    touched = sorted({path.split("reading_month=")[1].split("/")[0] for path in written.inputFiles()})
    months = _months(state)
    following = {m: COPIES[months.get(m) == COPIES[0]] for m in touched}
    if touched:
        earlier = _read_months(spark, out, {m: months[m] for m in touched if m in months})
        # A key's survivor among all files is the survivor of its files' survivors.
        merged = cleaning.dedup_readings(written.drop("reading_month").unionByName(earlier), tie_breakers=[],
                                         carry=["ts", *settings.CALENDAR_COLUMNS])
        copy = F.element_at(F.create_map(*[F.lit(x) for pair in following.items() for x in pair]), F.col("reading_month"))
        (merged.select("*", month).withColumn("copy", copy).hint("rebalance", "reading_month")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("reading_month", "copy").parquet(f"{out}/table"))
    known = spark.createDataFrame([("month", m, c) for m, c in (months | following).items()], "kind string, name string, copy string")
    replace_table(spark, f"{out}/state", state.where("kind = 'file'").unionByName(known).unionByName(
        files.select(F.lit("file").alias("kind"), F.col("source_file").alias("name"), F.lit(None).cast("string").alias("copy"))))
    log.info("added %s files to %s months", len(names) if len(names) <= NAMED_FILES else "many", len(touched))


def refresh_featured_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the export files that are new in ``folder`` into the stored featured table and return it."""
    out = job_folder(spark, "featured_by_file", folder)
    add_files(spark, raw_readings(spark, folder), out)
    return current_table(spark, out)


def unified_reading_history(spark: SparkSession, folder: str) -> DataFrame:
    """Exported readings and feed messages as one stored history, one reading per meter and instant."""
    feed = read_feed(spark, folder)
    messages = featured_messages(feed, keep=["arrival_time"])
    return replace_table(spark, job_folder(spark, "unified_history", folder), unified_history(featured(spark, folder), messages))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

UNIFIED_READING_HISTORY_SQL = f"""
WITH both_sources AS (
  SELECT meter_id, ts, active_power, reactive_power, voltage, intensity, 'export' AS source,
         row_number() OVER (PARTITION BY meter_id, ts ORDER BY active_power, reactive_power NULLS LAST,
                            voltage NULLS LAST, intensity NULLS LAST) AS place
  FROM ({FEATURED_READINGS_SQL})
  UNION ALL
  SELECT meter_id, event_time, active_power, reactive_power, voltage, intensity, 'feed',
         row_number() OVER (PARTITION BY meter_id, event_time ORDER BY arrival_time DESC, msg_id DESC)
  FROM reading_feed WHERE active_power IS NOT NULL AND NOT isnan(active_power)
)
SELECT meter_id, ts, active_power, reactive_power, voltage, intensity,
       CAST(hour(ts) AS INTEGER) AS hour, CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week,
       CAST(month(ts) AS INTEGER) AS month, CAST(year(ts) AS INTEGER) AS year, CAST(day(ts) AS INTEGER) AS day_of_month,
       CAST(CASE WHEN hour(ts) BETWEEN 7 AND 10 OR hour(ts) BETWEEN 18 AND 22 THEN 1 ELSE 0 END AS INTEGER) AS is_peak,
       CASE WHEN month(ts) IN (12, 1, 2) THEN 'Winter' WHEN month(ts) IN (3, 4, 5) THEN 'Spring'
            WHEN month(ts) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season, source
FROM both_sources WHERE place = 1
QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY source) = 1
"""
