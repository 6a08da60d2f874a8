"""A demand model of levels: what a household draws at any time, learned from its own and everybody's history.

The expected power is the meter's level plus two effects that all meters share: one of the month, and one of the
hour on working days or weekends. Recent months count more for the level, as households change. The
model is a table with a row per meter and at most 61 further rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlytics import settings

#: Years after which a reading counts half for its meter's level.
HALF_LIFE = 1.0
HOURS = 24


def _slot(time: str) -> Column:
    """Hour of the day, counted on from 24 at weekends."""
    return F.hour(time) + F.when(F.weekday(time) >= 5, HOURS).otherwise(0)


def demand_cells(messages: DataFrame, target: str = settings.TARGET) -> DataFrame:
    """Sum and number of readings per meter, year, month and hour slot: all that the model learns from."""
    return (messages.groupBy("meter_id", F.year("event_time").alias("year"), F.month("event_time").alias("month"),
                             _slot("event_time").alias("slot"))
            .agg(F.sum(target).alias("power"), F.count(F.lit(1)).alias("n")))


def _looked_up(values: dict[int, float], size: int, place: Column) -> Column:
    """A shared effect; 0 where the training readings have none."""
    return F.get(F.lit([float(values.get(i, 0.0)) for i in range(size)]), place)


def fit_levels(cells: DataFrame) -> DataFrame:
    """Learn the model from stored ``demand_cells``: ``effect`` ('meter', 'month', 'slot' or 'all'), ``key`` and ``value``."""
    means = cells.groupBy("meter_id").agg((F.sum("power") / F.sum("n")).alias("mean"))
    rest = cells.join(means, "meter_id").withColumn("rest", F.col("power") - F.col("mean") * F.col("n"))

    def effect(by: str, left: Column) -> dict[int, float]:
        return {r[by]: r["value"] for r in rest.groupBy(by).agg((F.sum(left) / F.sum("n")).alias("value")).collect()}

    months = effect("month", F.col("rest"))
    of_month = _looked_up(months, 13, F.col("month"))
    slots = effect("slot", F.col("rest") - of_month * F.col("n"))
    shared = of_month + _looked_up(slots, 2 * HOURS, F.col("slot"))
    latest = cells.agg(F.max(F.col("year") * 12 + F.col("month"))).first()[0]
    weight = F.pow(F.lit(0.5), (latest - F.col("year") * 12 - F.col("month")) / (12 * HALF_LIFE))
    level = F.sum(weight * (F.col("power") - shared * F.col("n"))) / F.sum(weight * F.col("n"))
    effects = [("month", k, v) for k, v in months.items()] + [("slot", k, v) for k, v in slots.items()]
    return (cells.groupBy("meter_id").agg(level.alias("value")).select(F.lit("meter").alias("effect"), F.col("meter_id").alias("key"), "value")
            .union(cells.agg(level.alias("value")).select(F.lit("all"), F.lit(None).cast("bigint"), "value"))
            .union(cells.sparkSession.createDataFrame(effects, "effect string, key bigint, value double")))


def expected_power(messages: DataFrame, model: DataFrame) -> DataFrame:
    """``messages`` with the ``prediction`` of a model from ``fit_levels``; unknown meters get the level of all."""
    shared: dict[str, dict] = {"month": {}, "slot": {}, "all": {}}
    for r in model.where("effect != 'meter'").collect():
        shared[r["effect"]][r["key"]] = r["value"]
    levels = model.where("effect = 'meter'").select(F.col("key").alias("meter_id"), F.col("value").alias("level"))
    prediction = (F.coalesce("level", F.lit(shared["all"][None])) + _looked_up(shared["month"], 13, F.month("event_time"))
                  + _looked_up(shared["slot"], 2 * HOURS, _slot("event_time")))
    return messages.join(levels, "meter_id", "left").select(*messages.columns, prediction.alias("prediction"))


def forecast_errors(predicted: DataFrame, cells: DataFrame, target: str = settings.TARGET) -> DataFrame:
    """Mean absolute error of ``prediction`` and of hourly averages, in one row: ``mae`` and ``naive_mae``.

    The hourly average is that of the same meter and hour of day, else of the meter, else of all ``cells``.
    """
    mean = F.sum("power") / F.sum("n")
    hours = cells.groupBy("meter_id", (F.col("slot") % HOURS).alias("hour")).agg(mean.alias("hourly"))
    meters = cells.groupBy("meter_id").agg(mean.alias("overall"))
    naive = F.coalesce("hourly", "overall", F.lit(cells.agg(mean).first()[0]))
    return (predicted.withColumn("hour", F.hour("event_time")).join(hours, ["meter_id", "hour"], "left")
            .join(meters, "meter_id", "left")
            .agg(F.avg(F.abs(F.col(target) - F.col("prediction"))).alias("mae"),
                 F.avg(F.abs(F.col(target) - naive)).alias("naive_mae")))
