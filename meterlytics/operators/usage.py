"""How households' consumption runs over time: hourly series, monthly comparisons and lasting changes.

All functions read usable feed messages, each once: ``meter_id``, ``event_time`` and the power.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlytics import settings
from meterlytics.streaming.feed import hour_start

#: Gaps of an hourly series are closed if the next hour with readings starts at most this many hours later.
LONGEST_GAP = 24
#: Days that a household must have on either side of a change.
LEAST_DAYS = 14


def hourly_series(messages: DataFrame, longest_gap: int = LONGEST_GAP, target: str = settings.TARGET) -> DataFrame:
    """Mean power per meter and wall-clock hour, with short gaps closed by a straight line.

    Readings become hours before anything is ordered, so a meter's window holds its hours only.
    """
    hours = (messages.groupBy("meter_id", hour_start("event_time").alias("ts"))
             .agg(F.avg(target).alias("avg_power"), F.count(F.lit(1)).alias("readings")))
    following = F.lead(F.struct("ts", "avg_power")).over(Window.partitionBy("meter_id").orderBy("ts"))
    hours = hours.withColumn("following", following).withColumn(
        "apart", F.expr("CAST(CAST(following.ts - ts AS INTERVAL SECOND) AS BIGINT) DIV 3600"))
    steps = F.when(F.col("apart") <= longest_gap, F.col("apart")).otherwise(1)
    line = F.col("avg_power") + (F.col("following.avg_power") - F.col("avg_power")) * F.col("step") / F.col("apart")
    filled = F.col("step") > 0
    return (hours.withColumn("step", F.explode(F.sequence(F.lit(0), (steps - 1).cast("int"))))
            .select("meter_id", (F.col("ts") + F.make_dt_interval(hours=F.col("step"))).alias("ts"),
                    F.when(filled, line).otherwise(F.col("avg_power")).alias("avg_power"),
                    F.when(filled, 0).otherwise(F.col("readings")).alias("readings"), filled.alias("filled")))


def monthly_report(messages: DataFrame, meters: DataFrame, target: str = settings.TARGET) -> DataFrame:
    """Mean power per meter and month, next to the same month a year before and to similar meters.

    Similar meters have the same ``region`` and ``phase`` and readings in that month. Their mean comes from
    the group's sum without the meter's own part, so no meter is paired with another. A meter
    without a region is similar to none.
    """
    months = (messages.groupBy("meter_id", F.year("event_time").alias("year"), F.month("event_time").alias("month"))
              .agg(F.count(F.lit(1)).alias("readings"), F.avg(target).alias("avg_power")))
    earlier = F.lag(F.struct("year", "avg_power")).over(Window.partitionBy("meter_id", "month").orderBy("year"))
    group = ["region", "phase", "year", "month"]
    rows = months.withColumn("earlier", earlier).join(meters.select("meter_id", "region", "phase"), "meter_id", "left")
    groups = (rows.where("region IS NOT NULL AND phase IS NOT NULL").groupBy(*group)
              .agg(F.count(F.lit(1)).alias("members"), F.sum("avg_power").alias("total")))
    others = F.coalesce(F.col("members") - 1, F.lit(0))
    return rows.join(groups, group, "left").select(
        "meter_id", "year", "month", "readings", "avg_power",
        F.when(F.col("earlier.year") == F.col("year") - 1, F.col("earlier.avg_power")).alias("last_year_power"),
        others.alias("similar_meters"),
        F.when(others > 0, (F.col("total") - F.col("avg_power")) / others).alias("similar_power"))


def change_points(messages: DataFrame, least_days: int = LEAST_DAYS, target: str = settings.TARGET) -> DataFrame:
    """The day that best splits each meter's days into two levels of consumption, and the levels.

    Days are compared by how far they lie from the mean of all meters in their month, which takes out season
    and weather. The best split leaves the smallest squared differences from the means of its
    two parts; of equal ones, the first counts. Meters with fewer than twice ``least_days`` days have no row.
    """
    days = messages.groupBy("meter_id", F.to_date("event_time").alias("day")).agg(F.avg(target).alias("power"))
    months = [F.year("day").alias("year"), F.month("day").alias("month")]
    usual = days.groupBy(*months).agg(F.avg("power").alias("usual"))
    meter = Window.partitionBy("meter_id")
    before = meter.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # Values centred on their meter's mean: the parts' sums are then opposite, and small enough not to lose digits.
    value = F.col("power") - F.col("usual")
    rows = (days.select("*", *months).join(F.broadcast(usual), ["year", "month"])
            .select("meter_id", "day", "power", (value - F.avg(value).over(meter)).alias("value"),
                    F.count(F.lit(1)).over(meter).alias("days"), F.sum("power").over(meter).alias("total"))
            .withColumns({"first_days": F.count(F.lit(1)).over(before), "first_total": F.sum("power").over(before),
                          "first_value": F.sum("value").over(before)}))
    last_days = F.col("days") - F.col("first_days")
    change = -F.col("first_value") * F.col("days") / (F.col("first_days") * last_days)
    split = F.struct(F.col("day").alias("change_day"), (F.col("first_total") / F.col("first_days")).alias("power_before"),
                     ((F.col("total") - F.col("first_total")) / last_days).alias("power_after"), change.alias("power_change"))
    # What a split takes off the squared differences.
    gain = change * change * F.col("first_days") * last_days
    return (rows.where((F.col("first_days") >= least_days) & (last_days >= least_days))
            .groupBy("meter_id").agg(F.max_by(split, F.struct(gain, -F.unix_date("day"))).alias("split"))
            .select("meter_id", "split.*"))
