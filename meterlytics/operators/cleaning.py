"""Cleaning of raw readings: sentinel filter, typing, deduplication, timestamps.

Every function here is a lazy ``DataFrame -> DataFrame`` transformation except
``validate_readings``, which runs one small aggregation to guard a job.

Deduplication is an aggregation, not a window: rows sharing a reading key are
reduced with ``min`` over an ordering struct, so Spark combines them on the map
side before the shuffle. A key repeated millions of times (exact copies of a
line, say) therefore reaches the reducer as one row per map task instead of as
one giant window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlytics import settings
from meterlytics.functions.calendar import calendar_columns
from meterlytics.functions.parsing import parse_measure, parse_reading_time

DEFAULT_TIE_BREAKERS = ("source_file", "line_no")


def drop_sentinel(df: DataFrame, target: str = settings.TARGET, sentinel: str = settings.SENTINEL) -> DataFrame:
    """Drop rows whose target is null or exactly the sentinel text.

    The comparison runs on the text form so it also works on a typed column;
    on a string column it reaches the Parquet scan as a pushed filter.
    """
    t = F.col(target).cast("string")
    return df.where(t.isNotNull() & (t != F.lit(sentinel)))


def cast_measures(df: DataFrame, measures: Sequence[str] = settings.MEASURES) -> DataFrame:
    """Type whichever of the measure columns exist as doubles: numbers are cast, text is parsed (junk becomes null)."""
    kinds = dict(df.dtypes)
    return df.withColumns({m: parse_measure(m) if kinds[m] == "string" else F.col(m).cast("double")
                           for m in measures if m in kinds})


def survivor_order(order: Sequence[str], tie_breakers: Sequence[str] = ()) -> Column:
    """Struct whose ``min`` picks the survivor among rows of one key.

    Each ordering column contributes (is-null flag, value): nulls sort after
    every value, and Spark orders NaN above every number. Tie-breakers follow.
    Field names are the column names, so ``min(...)[name]`` gives them back.
    """
    fields = []
    for c in order:
        fields.append(F.isnull(F.col(c)).alias(f"{c}__is_null"))
        fields.append(F.col(c).alias(c))
    fields.extend(F.col(c).alias(c) for c in tie_breakers)
    return F.struct(*fields)


def dedup_readings(
    df: DataFrame,
    key: Sequence[str] = settings.READING_KEY,
    order: Sequence[str] = settings.MEASURES,
    tie_breakers: Sequence[str] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Keep one row per reading key: the smallest by ``order``, nulls last.

    Key texts are compared exactly as written, so '07/01/2024' and '7/1/2024'
    stay apart. Rows tied on every ordering column give the same output, and
    ``tie_breakers`` (by default the export file and line when present) make
    the choice of the physical row deterministic too. ``carry`` names extra
    columns to return from the surviving row.
    """
    order = [c for c in order if c in df.columns]
    if tie_breakers is None:
        tie_breakers = [c for c in DEFAULT_TIE_BREAKERS if c in df.columns]
    extra = [c for c in carry if c not in order and c not in tie_breakers]
    s = survivor_order(order, list(tie_breakers) + extra)
    out = [F.col("_survivor")[c].alias(c) for c in [*order, *extra]]
    return df.groupBy(*key).agg(F.min(s).alias("_survivor")).select(*key, *out)


def drop_missing_target(df: DataFrame, target: str = settings.TARGET) -> DataFrame:
    """Drop rows whose target is null or NaN."""
    return df.dropna(subset=[target])


def clean_readings(
    raw: DataFrame,
    key: Sequence[str] = settings.READING_KEY,
    target: str = settings.TARGET,
    measures: Sequence[str] = settings.MEASURES,
    sentinel: str = settings.SENTINEL,
    tie_breakers: Sequence[str] | None = None,
) -> DataFrame:
    """Sentinel filter, measure typing, one row per key, then drop missing targets.

    Returns the key and the typed measures. Negative and very large values are
    kept; nothing else is filtered. The steps run in this order on purpose: the
    survivor of a key is chosen before its target is checked.
    """
    measures = [m for m in measures if m in raw.columns]
    typed = cast_measures(drop_sentinel(raw, target, sentinel), measures)
    deduped = dedup_readings(typed, key, measures, tie_breakers)
    return drop_missing_target(deduped, target)


def with_reading_time(df: DataFrame, date_col: str = "date_str", time_col: str = "time_str",
                      out: str = "ts") -> DataFrame:
    """Add the strictly parsed wall-clock reading time (null when it fails)."""
    return df.withColumn(out, parse_reading_time(date_col, time_col))


def drop_bad_timestamps(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Drop rows whose reading time did not parse."""
    return df.where(F.col(ts).isNotNull())


def add_features(df: DataFrame, ts: str = "ts", peak_hours=settings.PEAK_HOURS,
                 seasons=settings.SEASONS, other_season=settings.OTHER_SEASON) -> DataFrame:
    """Add hour, day_of_week, month, year, day_of_month, is_peak and season in one projection."""
    return df.withColumns(calendar_columns(ts, peak_hours, seasons, other_season))


def featured_readings(
    raw: DataFrame,
    key: Sequence[str] = settings.READING_KEY,
    target: str = settings.TARGET,
    measures: Sequence[str] = settings.MEASURES,
    tie_breakers: Sequence[str] | None = None,
) -> DataFrame:
    """The featured table: clean readings with a parsed time and calendar features.

    One row per clean row whose date and time text parses; two spellings of
    one instant both stay. Plans as one scan, one shuffle (the deduplication)
    and one projection.
    """
    measures = [m for m in measures if m in raw.columns]
    clean = clean_readings(raw, key, target, measures, tie_breakers=tie_breakers)
    featured = add_features(drop_bad_timestamps(with_reading_time(clean)))
    return featured.select(*key, *measures, "ts", *settings.CALENDAR_COLUMNS)


def timestamp_failures(clean: DataFrame) -> DataFrame:
    """Clean rows whose date and time text does not parse (the complement of the featured rows)."""
    return with_reading_time(clean).where(F.col("ts").isNull()).drop("ts")


def validation_report(df: DataFrame, required: Sequence[str] = settings.REQUIRED_COLUMNS) -> DataFrame:
    """One-row shape report: rows, column_count, missing_columns and valid.

    Only the presence of the required columns by name is checked.
    """
    missing = [c for c in required if c not in df.columns]
    missing_col = F.array(*[F.lit(c) for c in missing]).cast("array<string>")
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        missing_col.alias("missing_columns"),
        ((F.col("rows") > 0) & F.lit(not missing)).alias("valid"),
    )


def validate_readings(df: DataFrame, required: Sequence[str] = settings.REQUIRED_COLUMNS) -> DataFrame:
    """Raise ``ValueError`` when columns are missing or the table is empty; else return the report.

    The missing-column check needs no job; the emptiness check reads at most
    one row.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"raw readings lack required columns: {', '.join(missing)}")
    if df.isEmpty():
        raise ValueError("raw readings are empty")
    return validation_report(df, required)
