"""Time between consecutive readings of a meter: held energy and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Meters report once a minute; a reading holds no longer than this.
REPORT_SECONDS = 60


def timed_readings(featured: DataFrame) -> DataFrame:
    """One row per meter and time, with the meter's next reading time and the seconds until then.

    Of several readings at one time the smallest power counts. Readings are ordered
    within each meter's months, and only the months' first times are ordered across them, so a
    meter with very many readings is spread over tasks.
    """
    rows = (featured.groupBy("meter_id", "year", "month", "ts")
            .agg(F.min("active_power").alias("active_power"), F.max("is_peak").alias("is_peak")))
    firsts = (rows.groupBy(F.col("meter_id").alias("first_meter"), F.col("year").alias("first_year"),
                           F.col("month").alias("first_month")).agg(F.min("ts").alias("first_ts"))
              .withColumn("next_first", F.lead("first_ts").over(
                  Window.partitionBy("first_meter").orderBy("first_year", "first_month"))))
    within = Window.partitionBy("meter_id", "year", "month").orderBy("ts")
    same_month = (F.col("meter_id").eqNullSafe(F.col("first_meter")) & (F.col("year") == F.col("first_year"))
                  & (F.col("month") == F.col("first_month")))
    return (rows.withColumn("next_in_month", F.lead("ts").over(within)).join(firsts, same_month)
            .withColumn("next_ts", F.coalesce("next_in_month", "next_first"))
            .withColumn("seconds", F.expr("CAST(CAST(next_ts - ts AS INTERVAL SECOND) AS BIGINT)"))
            .select("meter_id", "year", "month", "ts", "active_power", "is_peak", "next_ts", "seconds"))


def monthly_energy(featured: DataFrame) -> DataFrame:
    """Energy per meter and month: power times the seconds it holds, a minute at most."""
    held = F.least(F.coalesce("seconds", F.lit(REPORT_SECONDS)), F.lit(REPORT_SECONDS)).cast("long")
    rows = timed_readings(featured).withColumn("held", held)
    energy = F.col("active_power") * F.col("held") / 3600
    return rows.groupBy("meter_id", "year", "month").agg(
        F.sum(energy).alias("energy_kwh"),
        F.sum(F.when(F.col("is_peak") == 1, energy).otherwise(0.0)).alias("peak_kwh"),
        F.sum("held").alias("covered_seconds"))


def reading_gaps(featured: DataFrame) -> DataFrame:
    """Stretches between two consecutive readings of a meter that are over a minute apart."""
    return (timed_readings(featured).where(F.col("seconds") > REPORT_SECONDS)
            .select("meter_id", F.col("ts").alias("gap_start"), F.col("next_ts").alias("gap_end"),
                    F.col("seconds").alias("gap_seconds")))
