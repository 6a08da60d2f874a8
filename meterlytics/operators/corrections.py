"""Corrections and incremental batches applied to the featured table.

Both are keyed merges expressed as joins and aggregations:

- corrections are reduced to the latest one per (meter, instant) with a
  ``max`` over an ordering struct (combined map-side); the readings are joined to
  them on (meter_id, ts), and corrections of missing readings are added;
- batches of newly loaded readings are featured per batch by putting the batch
  into the deduplication key, and the latest batch's row wins per reading key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlytics import settings
from meterlytics.functions.calendar import calendar_columns
from meterlytics.functions.parsing import parse_reading_time
from meterlytics.operators.cleaning import featured_readings


def correction_verdicts(corrections: DataFrame) -> DataFrame:
    """Corrections with their parsed instant ``ts`` and a ``reason`` when they must be ignored."""
    ts = parse_reading_time("date_str", "time_str")
    action = F.col("action")
    reason = (F.when(ts.isNull(), F.lit("bad_timestamp"))
              .when(~action.isin("upsert", "delete"), F.lit("unknown_action"))
              .when((action == "upsert") & F.col("new_active_power").isNull(), F.lit("missing_value")))
    return corrections.withColumns({"ts": ts, "reason": reason})


def ignored_corrections(corrections: DataFrame) -> DataFrame:
    """Corrections that are not applied, with the reason."""
    return correction_verdicts(corrections).where(F.col("reason").isNotNull()).drop("ts")


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """One valid correction per (meter_id, ts): greatest issued_at, ties to the greater corr_id."""
    valid = correction_verdicts(corrections).where(F.col("reason").isNull())
    latest = F.max(F.struct("issued_at", "corr_id", "action", "new_active_power", "date_str", "time_str"))
    return (valid.groupBy("meter_id", "ts").agg(latest.alias("_c"))
            .select("meter_id", "ts", *[F.col("_c")[c].alias(c) for c in
                                        ("corr_id", "action", "new_active_power", "date_str", "time_str")]))


def apply_corrections(featured: DataFrame, corrections: DataFrame, target: str = settings.TARGET) -> DataFrame:
    """The featured table after its latest corrections, with ``applied``.

    'delete' removes every row of that meter and instant; 'upsert' replaces the
    target of every such row, or adds a row built from the correction when
    there is none. Applying the result to the same corrections again gives the
    same table. The readings are joined to the corrections, never the other way round, so
    Spark can send a small table of corrections to the readings instead of shuffling them.
    """
    latest = latest_corrections(corrections)
    key = ["meter_id", "ts"]
    before = F.col("applied") if "applied" in featured.columns else F.lit(False)
    upsert = F.coalesce(F.col("action") == "upsert", F.lit(False))
    kept = (featured.join(latest.select(*key, "action", "new_active_power"), key, "left")
            .where("action IS DISTINCT FROM 'delete'")
            .withColumns({target: F.when(upsert, F.col("new_active_power")).otherwise(F.col(target)), "applied": upsert | before}))
    met = featured.select(*key).join(latest.select(*key), key, "left_semi").distinct()
    missing = latest.where("action = 'upsert'").join(met, key, "left_anti").withColumns(
        {m: F.lit(None).cast("double") for m in settings.MEASURES if m != target}
        | {target: F.col("new_active_power"), "applied": F.lit(True)} | calendar_columns("ts"))
    columns = [*settings.READING_KEY, *settings.MEASURES, "ts", *settings.CALENDAR_COLUMNS, "applied"]
    return kept.select(*columns).unionByName(missing.select(*columns))


def utc_day(ts: str | Column) -> Column:
    """Calendar day in UTC of a zoned timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def featured_by_batch(raw: DataFrame, batch: str = "batch_day",
                      key: Sequence[str] = settings.READING_KEY) -> DataFrame:
    """Featured rows of every batch at once, each batch cleaned on its own rows only."""
    return featured_readings(raw, key=[batch, *key])


def latest_batch_rows(rows: DataFrame, order: Sequence[str] = ("batch_day", "run"),
                      key: Sequence[str] = settings.READING_KEY) -> DataFrame:
    """Per reading key, the featured row of the latest batch that yields one, as its latest merge run left it."""
    rest = [c for c in rows.columns if c not in (*order, *key)]
    latest = F.max(F.struct(*order, *rest)).alias("_latest")
    return rows.groupBy(*key).agg(latest).select(*key, *[F.col("_latest")[c].alias(c) for c in (*rest, *order)])
