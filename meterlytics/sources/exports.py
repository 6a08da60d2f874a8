"""Parsing of raw export lines by each file's own header.

Input is a table of lines (file_name, line_no, line). A file's header is its
line 1 when that line, without one leading byte-order mark and a trailing
carriage return, starts with a known column name; a file without one uses the
standard column order. Data lines are split on ';' and mapped to columns by
header name, so files with swapped or extra columns read correctly. Blank
lines, '#' comments and lines with the wrong number of fields are quarantined
with a reason instead of being returned.

Plan: exact copies of a line are collapsed first (an aggregation on file and
line, combined map-side), then each line is joined to its file's header row.
The header side has one row per file, so adaptive execution broadcasts it when
it is small and otherwise splits skewed files in a sort-merge join.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.sources.tables import EXPORT_HEADER_NAMES

# Column order of an export file without a header.
STANDARD_HEADER = ("Date;Time;Global_active_power;Global_reactive_power;Voltage;Global_intensity;"
                   "Sub_metering_1;Sub_metering_2;Sub_metering_3")

# Names that mark line 1 as a header.
HEADER_START_NAMES = ("Date", "Time")

BOM = "\ufeff"

PARSED_COLUMNS = ("file_name", "line_no", *EXPORT_HEADER_NAMES.values())


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def _strip_bom(line: Column) -> Column:
    return F.regexp_replace(line, f"^{BOM}", "")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); copies of a line are identical, any one is kept."""
    return lines.groupBy("file_name", "line_no").agg(F.first("line").alias("line"))


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: has_header, header text, header fields and has_bom, from line 1.

    Only line-1 rows are read (the filter reaches the scan); copies of a line
    are identical, so any one is taken.
    """
    first = (lines.where(F.col("line_no") == 1).groupBy("file_name")
             .agg(F.first("line").alias("_first")))
    cleaned = _strip_cr(_strip_bom(F.col("_first")))
    starts = "^(" + "|".join(HEADER_START_NAMES) + ")"
    has_header = cleaned.rlike(starts)
    return first.select(
        "file_name",
        has_header.alias("has_header"),
        F.when(has_header, cleaned).alias("header"),
        F.split(F.when(has_header, cleaned).otherwise(F.lit(STANDARD_HEADER)), ";", -1).alias("header_fields"),
        F.col("_first").startswith(BOM).alias("has_bom"),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its file's header and a verdict.

    Columns: file_name, line_no, line (without trailing CR), crlf, has_header,
    header, header_fields, has_bom, role ('header' or 'data') and reason
    (null for a readable data line, else 'blank', 'comment' or 'field_count').
    """
    unique = distinct_lines(lines)
    headers = file_headers(lines)
    joined = unique.join(headers, "file_name", "left")
    text = _strip_cr(F.col("line"))
    fields = F.split(text, ";", -1)
    is_header_line = (F.col("line_no") == 1) & F.coalesce(F.col("has_header"), F.lit(False))
    reason = (F.when(F.trim(text) == "", F.lit("blank"))
              .when(text.startswith("#"), F.lit("comment"))
              .when(F.size(fields) != F.size(F.coalesce(F.col("header_fields"), F.split(F.lit(STANDARD_HEADER), ";"))),
                    F.lit("field_count")))
    return joined.select(
        "file_name", "line_no", text.alias("line"), F.col("line").endswith("\r").alias("crlf"),
        F.coalesce(F.col("has_header"), F.lit(False)).alias("has_header"), "header",
        F.coalesce(F.col("header_fields"), F.split(F.lit(STANDARD_HEADER), ";")).alias("header_fields"),
        F.coalesce(F.col("has_bom"), F.lit(False)).alias("has_bom"),
        F.when(is_header_line, F.lit("header")).otherwise(F.lit("data")).alias("role"),
        F.when(is_header_line, F.lit(None).cast("string")).otherwise(reason).alias("reason"),
    )


def field_columns() -> dict[str, Column]:
    """The nine standard fields of a classified line, found by header name (null when absent).

    Fields are kept exactly as written; an empty field is empty text.
    """
    fields = F.split(F.col("line"), ";", -1)
    cols = {}
    for header_name, name in EXPORT_HEADER_NAMES.items():
        pos = F.array_position(F.col("header_fields"), F.lit(header_name)).cast("int")
        cols[name] = F.when(pos > 0, F.element_at(fields, F.greatest(pos, F.lit(1))))
    return cols


def parsed_rows(classified: DataFrame) -> DataFrame:
    """Readable data lines as string columns named by the package (extra columns dropped)."""
    data = classified.where((F.col("role") == "data") & F.col("reason").isNull())
    return data.select("file_name", "line_no", *[c.alias(n) for n, c in field_columns().items()])


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """file_name, line_no, line and reason of every data line that cannot be read."""
    return classified.where((F.col("role") == "data") & F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")


def schema_report(classified: DataFrame) -> DataFrame:
    """Per file: header facts, CR line endings and counts of parsed and quarantined lines."""
    is_data = F.col("role") == "data"
    return classified.groupBy("file_name").agg(
        F.max("has_header").alias("has_header"),
        F.max("header").alias("header"),
        F.max(F.size("header_fields")).cast("int").alias("column_count"),
        F.max("has_bom").alias("has_bom"),
        F.max("crlf").alias("crlf"),
        F.count_if(is_data & F.col("reason").isNull()).alias("data_lines"),
        F.count_if(is_data & F.col("reason").isNotNull()).alias("quarantined_lines"),
    )


def meter_from_file_name(file_name: Column | str = "file_name") -> Column:
    """The digits after 'm' at the start of the file name's last path part, up to the next '_'."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    last = F.element_at(F.split(c, "/", -1), -1)
    return F.regexp_extract(last, r"^m([0-9]+)_", 1).try_cast("bigint")


SCANNED_COLUMNS = EXPORT_HEADER_NAMES | {"Remark": "remark"}


def _decoded(path: Column) -> Column:
    """A path without its %-escapes; a plus sign stands for itself."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def scan_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the ';'-delimited export files under ``path``, as strings named by each file's own header.

    ``file_name`` is the file's path below ``path``, or the value of a ``file_name=`` folder that holds it. Fields
    are assigned from the left: missing and empty ones are null, surplus ones are dropped. Lines without any
    text are left out; all others, comments too, are rows. A missing path is an error.

    Two scans: the first finds each file's first line, which only a task that reads the start of the
    file can know. Large files are split between tasks in both.
    """
    root = spark.read.option("recursiveFileLookup", True).text(path, lineSep="\n")
    above = F.lit(re.sub("^[a-z0-9]+:/*", "/", path).rstrip("/") + "/")
    place = _decoded(F.col("_metadata.file_path"))
    below = F.substr(place, F.instr(place, above) + F.length(above))
    folder = F.regexp_extract(below, "(?:^|/)file_name=([^/]+)/", 1)
    named = F.when(folder == "", below).otherwise(_decoded(folder))
    lines = root.select(F.col("_metadata.file_path").alias("place"), named.alias("file_name"), "value",
                        (F.col("_metadata.file_block_start") == 0).alias("starts"), F.monotonically_increasing_id().alias("turn"))
    text = _strip_cr(_strip_bom(F.col("value")))
    maybe = F.when(text.rlike("^(" + "|".join(HEADER_START_NAMES) + ")"), F.col("value"))
    # A file's first line is the first one that the task at its start reads.
    headers = (lines.groupBy("place", "file_name", maybe.alias("header"))
               .agg(F.min(F.when(F.col("starts"), F.col("turn"))).alias("turn"), F.count(F.lit(1)).alias("copies"))
               .groupBy("place", "file_name").agg(F.min_by(F.struct("header", "copies"), "turn").alias("first"))
               .select("place", "file_name", "first.*"))
    data = (lines.join(headers.select("place", "header"), "place").where("value IS DISTINCT FROM header")
            .select("file_name", "header", "value"))
    # A header line that comes again further down is a row.
    again = (headers.where("header IS NOT NULL AND copies > 1")
             .select("file_name", "header", F.explode(F.array_repeat("header", (F.col("copies") - 1).cast("int"))).alias("value")))
    fields = F.split(_strip_cr(F.col("value")), ";", -1)
    names = F.split(F.coalesce(_strip_cr(_strip_bom(F.col("header"))), F.lit(STANDARD_HEADER)), ";", -1)
    rows = data.union(again).where(F.regexp_replace("value", r"\s", "") != "").select(
        "file_name", fields.alias("fields"), names.alias("names"))
    return rows.select("file_name", *[
        F.nullif(F.get("fields", F.array_position("names", F.lit(header)).cast("int") - 1), F.lit("")).alias(name)
        for header, name in SCANNED_COLUMNS.items()])
