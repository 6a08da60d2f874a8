"""What single households draw: load shapes and segments, local-time profiles, sub-meters, unusual readings."""

from __future__ import annotations

from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlytics import settings

#: Zone names that Spark cannot look up, because they depend on the machine.
LOCAL_ZONES = {"localtime", "Factory"}


def load_shapes(messages: DataFrame, target: str = settings.TARGET) -> DataFrame:
    """Per meter, the mean power of each hour of the day divided by the mean of the 24 means.

    Meters without all 24 hours, or whose means sum to 0 or less, have no shape.
    """
    hours = (messages.groupBy("meter_id", F.hour("event_time").alias("hour")).agg(F.avg(target).alias("power"))
             .groupBy("meter_id").agg(F.array_sort(F.collect_list(F.struct("hour", "power")))["power"].alias("means")))
    total = F.aggregate("means", F.lit(0.0), lambda a, b: a + b)
    return (hours.where(F.size("means") == 24).withColumn("total", total).where("total > 0")
            .select("meter_id", F.transform("means", lambda m: m * 24 / F.col("total")).alias("shape")))


def _distances(centres: list[list[float]]) -> Column:
    """Squared distance of ``shape`` to each centre."""
    def distance(centre: list[float]) -> Column:
        parts = F.zip_with("shape", F.lit(centre), lambda x, c: (x - c) * (x - c))
        return F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)
    return F.array(*map(distance, centres))


def _nearest(centres: list[list[float]]) -> Column:
    distances = _distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _far_shape(shapes: DataFrame, centres: list[list[float]], turn: int) -> list[float] | None:
    """A random shape away from all centres, the likelier the further; None if every shape is a centre."""
    chance = (F.pmod(F.xxhash64("meter_id", F.lit(turn)), F.lit(1 << 52)) + 1) / F.lit(float(1 << 52))
    apart = F.array_min(_distances(centres))
    return shapes.where(apart > 0).agg(F.max_by("shape", F.log(chance) / apart)).first()[0]


def cluster_shapes(shapes: DataFrame, clusters: int = 4, most_rounds: int = 200) -> DataFrame:
    """Assign each meter's ``shape`` to one of ``clusters`` by distance, with every centre the mean of its members.

    Reads ``shapes`` once a round, so it should be a stored table. Only the centres reach the driver. A cluster
    that loses all members starts anew at a far shape. The rounds end when no meter is nearer
    to another cluster's mean, or after ``most_rounds`` when no more than 1% of them are. With fewer
    different shapes than clusters there are fewer clusters.
    """
    first = shapes.agg(F.min_by("shape", F.xxhash64("meter_id"))).first()[0]
    if first is None:
        return shapes.select("meter_id", F.lit(None).cast("int").alias("cluster"), "shape")
    centres, turn = [list(first)], 0
    while len(centres) < clusters and (shape := _far_shape(shapes, centres, len(centres))):
        centres.append(list(shape))
    count = len(centres)
    mean = F.array(*[F.avg(F.get("shape", F.lit(i))) for i in range(len(first))]).alias("mean")

    def means(assigned: Column) -> dict[int, list[float]]:
        rows = shapes.groupBy(assigned.alias("cluster")).agg(mean).collect()
        return {r["cluster"]: list(r["mean"]) for r in rows}

    while True:
        turn += 1
        found = means(_nearest(centres))
        if len(found) < count:
            for empty in set(range(count)) - found.keys():
                found[empty] = list(_far_shape(shapes, list(found.values()), count * turn + empty))
            centres = [found[i] for i in range(count)]
            continue
        following = [found[i] for i in range(count)]
        moved, meters = shapes.agg(F.count_if(_nearest(following) != _nearest(centres)), F.count(F.lit(1))).first()
        if not moved or (turn >= most_rounds and moved <= max(1, meters // 100)):
            return shapes.select("meter_id", _nearest(centres).alias("cluster"), "shape")
        centres = following


def unusual_readings(featured: DataFrame, most: float = 3.0, target: str = settings.TARGET) -> DataFrame:
    """Readings over ``most`` standard deviations from the mean of their meter and hour of day.

    The groups' statistics, one small row each, are joined back to the readings, so a meter
    with very many readings stays spread over tasks.
    """
    by = ["meter_id", "hour"]
    # Sums of equal values round: such a group is told by its extremes.
    usual = (featured.groupBy(*by).agg(F.avg(target).alias("mean"), F.stddev_samp(target).alias("stddev"),
                                       F.min(target).alias("low"), F.max(target).alias("high"))
             .where("low < high").drop("low", "high"))
    deviation = (F.col(target) - F.col("mean")) / F.col("stddev")
    return (featured.join(usual, by).withColumn("deviation", deviation).where(F.abs("deviation") > most)
            .select(*settings.READING_KEY, "ts", target, "mean", "stddev", "deviation"))


def local_hour(instant: str | Column, zone: str | Column) -> Column:
    """Hour of day that clocks in ``zone`` show at an instant, whatever the session's time zone."""
    shown = F.unix_micros(F.from_utc_timestamp(instant, zone))
    return F.pmod(F.floor(shown / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def local_time_profile(messages: DataFrame, meters: DataFrame, target: str = settings.TARGET) -> DataFrame:
    """Mean power and number of messages per meter and hour of day on the meter's own clock.

    ``event_time`` is an instant. Messages of meters without a valid zone name are left out.
    """
    zones = meters.where(F.col("timezone").isin(sorted(available_timezones() - LOCAL_ZONES))).select("meter_id", "timezone")
    return (messages.join(zones, "meter_id")
            .groupBy("meter_id", local_hour("event_time", F.col("timezone")).alias("hour"))
            .agg(F.avg(target).alias("avg_power"), F.count(F.lit(1)).alias("readings")))


def sub_meter_shares(messages: DataFrame) -> DataFrame:
    """Energy per meter and sub-meter, and its percentage of the meter's sub-metered energy.

    ``sub_metering`` lists the sub-meters' values in order. Missing and NaN values are left out.
    """
    values = messages.select("meter_id", F.posexplode("sub_metering").alias("place", "wh")).where("wh IS NOT NULL AND NOT isnan(wh)")
    energy = (values.groupBy("meter_id", (F.col("place") + 1).alias("sub_meter"))
              .agg(F.count(F.lit(1)).alias("readings"), F.sum("wh").alias("energy_wh")))
    totals = energy.groupBy("meter_id").agg(F.sum("energy_wh").alias("total"))
    share = F.try_divide(100 * F.col("energy_wh"), F.nullif("total", F.lit(0.0)))
    return energy.join(totals, "meter_id").select("meter_id", "sub_meter", "readings", "energy_wh", share.alias("share"))
