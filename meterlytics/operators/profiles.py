"""Consumption profiles: mean active power by calendar key, meter or region.

All profiles are unweighted means over rows (each reading weighs the same),
pooled across meters, days and years unless a meter column is part of the key.
Groups without rows are absent rather than zero. Each one is a single hash
aggregation, so Spark combines rows on the map side before the shuffle and a
meter holding a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlytics import settings
from meterlytics.functions.labels import month_label, period_label, weekday_label

TARGET = settings.TARGET


def profile(df: DataFrame, by: Sequence[str], value: str = TARGET, counts: bool = True) -> DataFrame:
    """Mean of ``value`` per group of ``by``; with ``counts`` also the row count as ``readings``."""
    aggs = [F.avg(value).alias("avg_power")]
    if counts:
        aggs.append(F.count(F.lit(1)).alias("readings"))
    return df.groupBy(*by).agg(*aggs)


def profile_hourly(featured: DataFrame, value: str = TARGET) -> DataFrame:
    """hour, avg_power; ordered by hour."""
    return profile(featured, ["hour"], value, counts=False).orderBy("hour")


def profile_weekday(featured: DataFrame, value: str = TARGET) -> DataFrame:
    """day_of_week (1 Sunday .. 7 Saturday), day_name, avg_power; ordered by day_of_week."""
    return (profile(featured, ["day_of_week"], value, counts=False)
            .select("day_of_week", weekday_label("day_of_week").alias("day_name"), "avg_power")
            .orderBy("day_of_week"))


def profile_monthly(featured: DataFrame, value: str = TARGET) -> DataFrame:
    """month, month_name, avg_power pooled across years; ordered by month."""
    return (profile(featured, ["month"], value, counts=False)
            .select("month", month_label("month").alias("month_name"), "avg_power")
            .orderBy("month"))


def profile_peak(featured: DataFrame, value: str = TARGET) -> DataFrame:
    """is_peak, period, avg_power and readings (non-null values); ordered by is_peak.

    The label comes from the key, so a table with peak rows only has one 'Peak' row.
    """
    return (featured.groupBy("is_peak")
            .agg(F.avg(value).alias("avg_power"), F.count(value).alias("readings"))
            .select("is_peak", period_label("is_peak").alias("period"), "avg_power", "readings")
            .orderBy("is_peak"))


def profile_season(featured: DataFrame, value: str = TARGET) -> DataFrame:
    """season, avg_power."""
    return profile(featured, ["season"], value, counts=False)


def season_share(season_profile: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add share_of_means: 100 x a season's mean over the sum of the seasonal means.

    A share of means, not of totals; null when the sum is 0. ``by`` computes
    the shares within each group (for example per meter), whose window holds at
    most four rows; without ``by`` the sum is a scalar subquery.
    """
    if by:
        total = F.sum("avg_power").over(Window.partitionBy(*by))
    else:
        total = season_profile.agg(F.sum("avg_power")).scalar()
    return season_profile.withColumn(
        "share_of_means", F.try_divide(F.col("avg_power") * F.lit(100.0), F.nullif(total, F.lit(0.0))))


DASHBOARD_KEYS = ("hour", "day_of_week", "month", "is_peak", "season")


def dashboard_bundle(featured: DataFrame, value: str = TARGET, keys: Sequence[str] = DASHBOARD_KEYS) -> DataFrame:
    """All single-key profiles plus the overall mean and count in one scan.

    One grouping-sets aggregation: profile names the key ('all' for the
    overall row), group_key is the key's value as text.
    """
    keys = list(keys)
    sets = [[k] for k in keys] + [[]]
    agg = featured.groupingSets(sets, *keys).agg(
        F.avg(value).alias("avg_power"), F.count(F.lit(1)).alias("readings"),
        *[F.grouping(k).alias(f"_g_{k}") for k in keys])
    name = None
    text = None
    for k in keys:
        grouped = F.col(f"_g_{k}") == 0
        name = F.when(grouped, F.lit(k)) if name is None else name.when(grouped, F.lit(k))
        text = F.when(grouped, F.col(k).cast("string")) if text is None else text.when(grouped, F.col(k).cast("string"))
    return agg.select(name.otherwise(F.lit("all")).alias("profile"), text.alias("group_key"), "avg_power", "readings")


def weekday_hour_matrix(featured: DataFrame, value: str = TARGET) -> DataFrame:
    """day_of_week, hour, avg_power, readings: at most 168 cells for a heat map."""
    return profile(featured, ["day_of_week", "hour"], value).orderBy("day_of_week", "hour")


def season_by_year_profile(featured: DataFrame, value: str = TARGET) -> DataFrame:
    """year, season, avg_power, readings (December counts with its own calendar year)."""
    return profile(featured, ["year", "season"], value).orderBy("year", "season")


def year_month_profile(featured: DataFrame, value: str = TARGET) -> DataFrame:
    """year, month, month_name, avg_power, readings."""
    return (profile(featured, ["year", "month"], value)
            .select("year", "month", month_label("month").alias("month_name"), "avg_power", "readings")
            .orderBy("year", "month"))


def meter_hourly_profile(featured: DataFrame, value: str = TARGET) -> DataFrame:
    """meter_id, hour, avg_power, readings: one load profile per meter."""
    return profile(featured, ["meter_id", "hour"], value)


def meter_daily_summary(featured: DataFrame, value: str = TARGET) -> DataFrame:
    """meter_id, day (wall-clock date), readings, avg_power, peak_avg_power, max_power."""
    v = F.col(value)
    return (featured.groupBy("meter_id", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg(v).alias("avg_power"),
                 F.avg(F.when(F.col("is_peak") == 1, v)).alias("peak_avg_power"),
                 F.max(v).alias("max_power")))


def meter_peak_share(featured: DataFrame, value: str = TARGET) -> DataFrame:
    """Per meter: peak and off-peak means and counts, and their ratio (null if undefined)."""
    v = F.col(value)
    peak = F.col("is_peak") == 1
    off = F.col("is_peak") == 0
    out = featured.groupBy("meter_id").agg(
        F.avg(F.when(peak, v)).alias("peak_avg"),
        F.avg(F.when(off, v)).alias("offpeak_avg"),
        F.count_if(peak).alias("peak_readings"),
        F.count_if(off).alias("offpeak_readings"))
    return out.withColumn("ratio", F.try_divide(F.col("peak_avg"), F.nullif(F.col("offpeak_avg"), F.lit(0.0))))


def meter_season_share(featured: DataFrame, value: str = TARGET) -> DataFrame:
    """Per meter and season: mean and its share of the meter's seasonal means."""
    return season_share(profile(featured, ["meter_id", "season"], value, counts=False), by=["meter_id"])


def region_tariff_profile(featured: DataFrame, meters: DataFrame, value: str = TARGET) -> DataFrame:
    """Peak and off-peak means by service region and normalised tariff.

    Readings are first reduced to one row per meter and period, so the join to
    the register moves a few rows per meter instead of every reading; the
    register side is one row per meter. Unregistered meters drop out in the
    inner join. Tariffs are trimmed and lower-cased; nulls form their own group.
    """
    per_meter = featured.groupBy("meter_id", "is_peak").agg(
        F.sum(value).alias("_sum"), F.count(value).alias("_n"), F.count(F.lit(1)).alias("_rows"))
    register = meters.select("meter_id", "region", F.lower(F.trim("tariff")).alias("tariff"))
    joined = per_meter.join(register, "meter_id", "inner")
    return (joined.groupBy("region", "tariff", "is_peak")
            .agg((F.sum("_sum") / F.sum("_n")).alias("avg_power"),
                 F.sum("_rows").alias("readings"),
                 F.count(F.lit(1)).alias("meters")))


def top_meters_by_mean(featured: DataFrame, k: int = 20, value: str = TARGET) -> DataFrame:
    """The k meters with the highest mean, ties by meter_id; rank is 1-based.

    The limit plans as a distributed top-k (each task keeps k rows), so only
    k rows per task reach the final ranking.
    """
    top = (profile(featured, ["meter_id"], value)
           .orderBy(F.col("avg_power").desc(), F.col("meter_id").asc())
           .limit(k))
    w = Window.orderBy(F.col("avg_power").desc(), F.col("meter_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "meter_id", "avg_power", "readings")
