"""One reading per meter and instant from two sources with different columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlytics import settings
from meterlytics.functions.calendar import calendar_columns
from meterlytics.operators.cleaning import survivor_order


def unified_history(exported: DataFrame, messages: DataFrame) -> DataFrame:
    """Merge featured readings with feed messages; readings win over messages.

    Among readings of one meter and instant the smallest wins, as in deduplication; among messages the
    one that arrived last, then the greatest ``msg_id``. Both sources get one ranking struct, so the
    merge is a single ``min`` that Spark combines before the shuffle. ``source`` is ``export`` or ``feed``.
    """
    measures = F.struct(*settings.MEASURES).alias("measures")
    order = survivor_order(settings.MEASURES)
    nothing = F.lit(None)
    reading = F.struct(F.lit(0).alias("source"), order.alias("order"), nothing.cast("bigint").alias("age"),
                       nothing.cast("bigint").alias("turn"), measures)
    message = F.struct(F.lit(1).alias("source"), F.when(F.lit(False), order).alias("order"),
                       (-F.unix_micros("arrival_time")).alias("age"), (-F.col("msg_id")).alias("turn"), measures)
    both = exported.select("meter_id", "ts", reading.alias("row")).union(messages.select("meter_id", "ts", message.alias("row")))
    first = both.groupBy("meter_id", "ts").agg(F.min("row").alias("row"))
    return (first.select("meter_id", "ts", "row.measures.*", F.when(F.col("row.source") == 0, "export").otherwise("feed").alias("source"))
            .withColumns(calendar_columns("ts"))
            .select("meter_id", "ts", *settings.MEASURES, *settings.CALENDAR_COLUMNS, "source"))
