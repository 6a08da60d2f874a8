"""Data-quality reports over raw and featured readings.

The cleaning audit is built from aggregations only. Per reading key one
aggregation yields the number of rows, the number of sentinel rows and the
surviving row (``min`` over the ordering struct, combined map-side), so every
raw row is accounted for without joining the survivors back to the rows: the
rows of a key that are neither sentinels nor the survivor are duplicates.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlytics import settings
from meterlytics.functions.parsing import (
    instant_epoch_seconds,
    parse_measure,
    parse_reading_time,
    reading_epoch_seconds,
)
from meterlytics.operators.cleaning import survivor_order

log = logging.getLogger(__name__)

OUTCOMES = ("sentinel", "duplicate", "missing_target", "bad_timestamp", "kept")


def _is_sentinel(target: str, sentinel: str) -> Column:
    t = F.col(target).cast("string")
    return t.isNull() | (t == F.lit(sentinel))


def _survivor_outcome(ap: Column) -> Column:
    """Outcome of a key's surviving row; the date and time are the key's own columns."""
    ts = parse_reading_time("date_str", "time_str")
    return (F.when(ap.isNull() | F.isnan(ap), F.lit("missing_target"))
            .when(ts.isNull(), F.lit("bad_timestamp"))
            .otherwise(F.lit("kept")))


def _typed_with_flags(raw: DataFrame, target: str, measures: Sequence[str], sentinel: str) -> DataFrame:
    measures = [m for m in measures if m in raw.columns]
    return raw.withColumns({"_sentinel": _is_sentinel(target, sentinel),
                            **{m: parse_measure(m) for m in measures}})


def cleaning_audit(
    raw: DataFrame,
    key: Sequence[str] = settings.READING_KEY,
    target: str = settings.TARGET,
    measures: Sequence[str] = settings.MEASURES,
    sentinel: str = settings.SENTINEL,
) -> DataFrame:
    """outcome, rows: the first cleaning rule that removed each raw row, or 'kept'.

    Counts sum to the raw row count and 'kept' equals the featured row count.
    One scan and one shuffle by reading key, then a shuffle of at most five rows
    per task.
    """
    measures = [m for m in measures if m in raw.columns]
    typed = _typed_with_flags(raw, target, measures, sentinel)
    order = survivor_order(measures)
    per_key = typed.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("_sentinel")).alias("_n_sentinel"),
        F.min(F.when(~F.col("_sentinel"), order)).alias("_s"),
    )
    has_survivor = F.col("_s").isNotNull()
    counted = per_key.select(
        F.col("_n_sentinel").alias("sentinel"),
        (F.col("_n") - F.col("_n_sentinel") - F.when(has_survivor, 1).otherwise(0)).alias("duplicate"),
        F.when(has_survivor, _survivor_outcome(F.col("_s")[target])).alias("_outcome"),
    )
    long = counted.select(F.expr(
        "stack(3, 'sentinel', sentinel, 'duplicate', duplicate, _outcome, CAST(IF(_outcome IS NULL, 0, 1) AS BIGINT))"
        " AS (outcome, rows)"))
    return (long.where(F.col("outcome").isNotNull())
            .groupBy("outcome").agg(F.sum("rows").alias("rows"))
            .where(F.col("rows") > 0))


def cleaning_audit_by_file(
    raw: DataFrame,
    key: Sequence[str] = settings.READING_KEY,
    target: str = settings.TARGET,
    measures: Sequence[str] = settings.MEASURES,
    sentinel: str = settings.SENTINEL,
    file_col: str = "source_file",
    line_col: str = "line_no",
) -> DataFrame:
    """source_file, outcome, rows: the cleaning audit per export file.

    Survivors tied on all four measures are broken by the smallest (file,
    line). Per file: sentinel rows and total rows come from one aggregation by
    file; survivor outcomes from the per-key survivors grouped by their file;
    duplicates are the rest. The two per-file tables are joined (one row per
    file each), never the raw rows.
    """
    measures = [m for m in measures if m in raw.columns]
    typed = _typed_with_flags(raw, target, measures, sentinel)
    per_file = typed.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("_sentinel")).alias("_sentinel_rows"))
    order = survivor_order(measures, [file_col, line_col])
    survivors = (typed.where(~F.col("_sentinel")).groupBy(*key).agg(F.min(order).alias("_s"))
                 .select(F.col("_s")[file_col].alias(file_col),
                         _survivor_outcome(F.col("_s")[target]).alias("outcome")))
    survivor_counts = survivors.groupBy(file_col, "outcome").agg(F.count(F.lit(1)).alias("rows"))
    survivor_totals = survivor_counts.groupBy(file_col).agg(F.sum("rows").alias("_survived"))
    rest = (per_file.join(survivor_totals, file_col, "left")
            .select(file_col,
                    F.col("_sentinel_rows").alias("sentinel"),
                    (F.col("_rows") - F.col("_sentinel_rows") - F.coalesce(F.col("_survived"), F.lit(0)))
                    .alias("duplicate"))
            .select(file_col, F.expr("stack(2, 'sentinel', sentinel, 'duplicate', duplicate) AS (outcome, rows)")))
    return survivor_counts.unionByName(rest).where(F.col("rows") > 0)


def log_counts(report_rows, label: str) -> None:
    for r in report_rows:
        log.info("%s: %s = %s", label, r[0], r[1])


def null_counts(df: DataFrame) -> DataFrame:
    """column_name, nulls for every column, in one pass. Text such as '' or '?' is a value."""
    cols = df.columns
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', c{i}" for i, c in enumerate(cols))
    return wide.select(F.expr(f"stack({len(cols)}, {pairs}) AS (column_name, nulls)"))


def null_and_nan_counts(df: DataFrame) -> DataFrame:
    """column_name, nulls, nans per top-level column; nans is null for non-double columns.

    A struct whose fields are null is not itself null.
    """
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(F.col(f.name))).alias(f"x{i}"))
        else:
            aggs.append(F.lit(None).cast("long").alias(f"x{i}"))
    wide = df.agg(*aggs)
    triples = ", ".join(f"'{f.name}', n{i}, x{i}" for i, f in enumerate(fields))
    return wide.select(F.expr(f"stack({len(fields)}, {triples}) AS (column_name, nulls, nans)"))


def table_shape(name: str, df: DataFrame) -> DataFrame:
    """table_name, rows, column_count of one table (a struct or array column counts once)."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("int").alias("column_count"))


def duplicate_key_conflicts(
    raw: DataFrame,
    key: Sequence[str] = settings.READING_KEY,
    measures: Sequence[str] = settings.MEASURES,
    file_col: str = "source_file",
) -> DataFrame:
    """Reading keys delivered more than once: rows, distinct files and whether values differ.

    Values are compared as text; null equals null and differs from any text.
    Two aggregations (by key and file, then by key) replace a distinct count,
    and the copies of a key differ exactly when the smallest and largest value
    structs differ.
    """
    values = F.struct(*[F.col(m).cast("string").alias(m) for m in measures])
    per_file = raw.groupBy(*key, file_col).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(values).alias("_lo"), F.max(values).alias("_hi"))
    per_key = per_file.groupBy(*key).agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("files"),
        F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    return (per_key.where(F.col("rows") >= 2)
            .select(*key, "rows", "files", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting")))


def late_rows_report(raw: DataFrame, late_after_seconds: int = 172_800) -> DataFrame:
    """Per meter: readings whose time parses, how many were loaded late, and the largest delay.

    delay = ingested_at minus the reading time read as UTC, in whole seconds
    rounded down.
    """
    ts = parse_reading_time("date_str", "time_str")
    timed = raw.select("meter_id", ts.alias("_ts"), "ingested_at").where(F.col("_ts").isNotNull())
    delay = instant_epoch_seconds("ingested_at") - reading_epoch_seconds("_ts")
    return (timed.withColumn("_delay", delay).groupBy("meter_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(F.col("_delay") > late_after_seconds).alias("late_readings"),
                 F.max("_delay").alias("max_delay_seconds")))


def orphan_meter_readings(raw: DataFrame, meters: DataFrame) -> DataFrame:
    """Meters that deliver readings but are absent from the register.

    Readings are reduced to one row per meter before the anti join, so the
    join moves one row per meter whatever the volume of readings.
    """
    per_meter = raw.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"))
    return per_meter.join(meters.select("meter_id"), "meter_id", "left_anti")


def model_frame_check(featured: DataFrame, features: Sequence[str] = settings.FEATURES,
                      target: str = settings.TARGET) -> DataFrame:
    """rows, column_count and the null count of each model feature and the target (NaN is not null)."""
    cols = [*features, target]
    return featured.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols],
    ).select("rows", F.lit(len(featured.columns)).cast("int").alias("column_count"),
             *[f"null_{c}" for c in cols])
