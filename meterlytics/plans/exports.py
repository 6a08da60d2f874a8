"""Ingestion of raw export files, their schema report, and featured readings from them.

Ingestion splits the files into hash batches of the file name and records each
finished batch in a manifest. A job writes the parsed and quarantined lines of
its batches partitioned by batch and kind, replacing only those partitions, so
the output of an interrupted attempt is simply rewritten; a rerun skips
batches already in the manifest. A stop therefore loses no file and a restart
repeats none. By default all pending batches go through one job (one scan of
the line table); ``batches_per_job`` trades scans for finer restart points.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.operators import cleaning
from meterlytics.sources import exports
from meterlytics.sources.storage import job_folder
from meterlytics.plans.readings import featured_sql
from meterlytics.sources.tables import read_table

BOM = exports.BOM

log = logging.getLogger(__name__)

STORED_LINES_SCHEMA = ("file_name string, line_no bigint, date_str string, time_str string, active_power string, "
                       "reactive_power string, voltage string, intensity string, sub_metering_1 string, "
                       "sub_metering_2 string, sub_metering_3 string, line string, reason string, kind string")


def _finished_runs(spark: SparkSession, out: str) -> list[str]:
    """Folders of the runs that ended, one per run."""
    try:
        return [r["path"] for r in spark.read.schema("path string").json(f"{out}/runs").collect()]
    except AnalysisException:
        return []


def ingest_lines(spark: SparkSession, lines: DataFrame, out: str) -> None:
    """Parse the files of ``lines`` that earlier runs have not ingested, into a folder of this run.

    The run is recorded last, if it wrote any line. A stopped run leaves no record, so its files are
    taken again and what it wrote is never read.
    """
    if _finished_runs(spark, out):
        new = lines.select("file_name").distinct().join(
            _stored_lines(spark, out).select("file_name").distinct(), "file_name", "left_anti")
        if new.isEmpty():
            return
        lines = lines.join(new, "file_name", "left_semi")
    data = exports.classify_lines(lines).where(F.col("role") == "data")
    ok = F.col("reason").isNull()
    fields = [F.when(ok, c).alias(n) for n, c in exports.field_columns().items()]
    rows = data.select("file_name", "line_no", *fields, F.when(~ok, F.col("line")).alias("line"), "reason",
                       F.when(ok, F.lit("parsed")).otherwise(F.lit("quarantine")).alias("kind"))
    path = f"{out}/lines/run={uuid.uuid4().hex}"
    rows.write.partitionBy("kind").parquet(path)
    if spark.read.schema(STORED_LINES_SCHEMA).parquet(path).isEmpty():
        return
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").json(f"{out}/runs")
    log.info("export lines ingested into %s", path)


def _stored_lines(spark: SparkSession, out: str) -> DataFrame:
    runs = _finished_runs(spark, out)
    if not runs:
        return spark.createDataFrame([], STORED_LINES_SCHEMA)
    return spark.read.schema(STORED_LINES_SCHEMA).option("basePath", f"{out}/lines").parquet(*runs).drop("run")


def ingested_rows(spark: SparkSession, out: str) -> DataFrame:
    """The stored parsed rows: file_name, line_no and the nine string fields."""
    return (_stored_lines(spark, out).where(F.col("kind") == "parsed")
            .select(*exports.PARSED_COLUMNS))


def quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The stored quarantined lines: file_name, line_no, line, reason."""
    return (_stored_lines(spark, out).where(F.col("kind") == "quarantine")
            .select("file_name", "line_no", "line", "reason"))


def ingest_meter_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every new export file of ``folder`` by its own header; fail when no line was ever readable."""
    out = job_folder(spark, "export_ingest", folder)
    ingest_lines(spark, read_table(spark, folder, "export_lines"), out)
    parsed = ingested_rows(spark, out)
    if parsed.isEmpty():
        raise ValueError("no export line could be read")
    return parsed


def export_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    classified = exports.classify_lines(read_table(spark, folder, "export_lines"))
    return exports.schema_report(classified)


def featured_from_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the export files, take the meter from the file name, and build and store featured readings."""
    parsed = ingest_meter_exports(spark, folder)
    raw = parsed.withColumn("meter_id", exports.meter_from_file_name("file_name"))
    featured = cleaning.featured_readings(raw, tie_breakers=["file_name", "line_no"])
    path = f"{job_folder(spark, 'export_featured', folder)}/featured"
    featured.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

_CLASSIFIED_SQL = f"""
WITH lines AS (
  SELECT file_name, line_no, any_value(line) AS line FROM export_lines GROUP BY file_name, line_no
), firsts AS (
  SELECT file_name, line AS first_line,
         regexp_replace(regexp_replace(line, '^{BOM}', ''), '\\r$', '') AS cleaned
  FROM lines WHERE line_no = 1
), headers AS (
  SELECT file_name, regexp_matches(cleaned, '^(Date|Time)') AS has_header,
         CASE WHEN regexp_matches(cleaned, '^(Date|Time)') THEN cleaned END AS header,
         string_split(CASE WHEN regexp_matches(cleaned, '^(Date|Time)') THEN cleaned
                      ELSE 'Date;Time;Global_active_power;Global_reactive_power;Voltage;Global_intensity;Sub_metering_1;Sub_metering_2;Sub_metering_3' END, ';') AS fields,
         starts_with(first_line, '{BOM}') AS has_bom
  FROM firsts
), classified AS (
  SELECT l.file_name, l.line_no, regexp_replace(l.line, '\\r$', '') AS text, ends_with(l.line, '\r') AS crlf,
         h.has_header, h.header, h.fields, h.has_bom,
         (l.line_no = 1 AND h.has_header) AS is_header_line
  FROM lines l LEFT JOIN headers h USING (file_name)
), verdict AS (
  SELECT *, CASE WHEN is_header_line THEN NULL
                 WHEN trim(text) = '' THEN 'blank'
                 WHEN starts_with(text, '#') THEN 'comment'
                 WHEN len(string_split(text, ';')) <> len(fields) THEN 'field_count' END AS reason
  FROM classified
)
"""

INGEST_METER_EXPORTS_SQL = _CLASSIFIED_SQL + """
SELECT file_name, line_no,
       string_split(text, ';')[list_position(fields, 'Date')] AS date_str,
       string_split(text, ';')[list_position(fields, 'Time')] AS time_str,
       string_split(text, ';')[list_position(fields, 'Global_active_power')] AS active_power,
       string_split(text, ';')[list_position(fields, 'Global_reactive_power')] AS reactive_power,
       string_split(text, ';')[list_position(fields, 'Voltage')] AS voltage,
       string_split(text, ';')[list_position(fields, 'Global_intensity')] AS intensity,
       string_split(text, ';')[list_position(fields, 'Sub_metering_1')] AS sub_metering_1,
       string_split(text, ';')[list_position(fields, 'Sub_metering_2')] AS sub_metering_2,
       string_split(text, ';')[list_position(fields, 'Sub_metering_3')] AS sub_metering_3
FROM verdict WHERE NOT is_header_line AND reason IS NULL
"""

EXPORT_SCHEMA_REPORT_SQL = _CLASSIFIED_SQL + """
SELECT file_name, bool_or(has_header) AS has_header, max(header) AS header,
       CAST(max(len(fields)) AS INTEGER) AS column_count, bool_or(has_bom) AS has_bom, bool_or(crlf) AS crlf,
       count(*) FILTER (WHERE NOT is_header_line AND reason IS NULL) AS data_lines,
       count(*) FILTER (WHERE NOT is_header_line AND reason IS NOT NULL) AS quarantined_lines
FROM verdict GROUP BY file_name
"""

FEATURED_FROM_EXPORTS_SQL = (
    "WITH parsed AS (" + INGEST_METER_EXPORTS_SQL + "), export_readings AS (\n"
    "SELECT *, TRY_CAST(regexp_extract(string_split(file_name, '/')[-1], '^m([0-9]+)_', 1) AS BIGINT) AS meter_id "
    "FROM parsed)\nSELECT * FROM (" + featured_sql("export_readings") + ")")
