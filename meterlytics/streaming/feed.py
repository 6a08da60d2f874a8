"""Streaming operators and sinks for the smart-meter feed.

The feed is read as a file stream with its declared schema. Redelivered
messages are dropped by ``msg_id``. Files may come in any order and any time
later, so every id stays in the deduplication state: keep that state in the
RocksDB provider. Aggregates that must count late messages keep their groups
without a watermark, and the watermarked variant bounds its state by dropping
messages later than the watermark.

Sinks:

- row outputs append to a Parquet table through the exactly-once file sink;
- running aggregates run in update mode and write each micro-batch's changed
  groups to a change log folder named by the batch id (a replayed batch
  rewrites its own folder); the current result is the latest change per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics import settings
from meterlytics.functions.calendar import calendar_columns
from meterlytics.sources.tables import FEED_SCHEMA


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed at ``path``, one file or a folder of part files, as a stream with the declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Streams take a plain path for a folder. A pattern that matches this path alone allows a file as well.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def dedup_messages(feed: DataFrame) -> DataFrame:
    """Each msg_id once, however late and in whatever order its copies arrive."""
    return feed.dropDuplicates(["msg_id"])


def usable_power(df: DataFrame, target: str = settings.TARGET) -> DataFrame:
    """Messages whose active power is present and not NaN (negative values stay)."""
    return df.where(F.col(target).isNotNull() & ~F.isnan(F.col(target)))


FEATURED_FEED_COLUMNS = ("msg_id", "meter_id", "ts", "active_power", "reactive_power", "voltage", "intensity",
                         *settings.CALENDAR_COLUMNS)


def featured_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Kept messages with ts = event_time, the calendar, peak and season features, and ``keep`` columns."""
    timed = usable_power(messages).withColumn("ts", F.col("event_time"))
    return timed.withColumns(calendar_columns("ts")).select(*FEATURED_FEED_COLUMNS, *keep)


def event_instant(event_time: str | Column = "event_time") -> Column:
    """The wall-clock event time read as UTC, as a zoned timestamp usable for watermarks."""
    c = F.col(event_time) if isinstance(event_time, str) else event_time
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                            F.date_part(F.lit("SECOND"), c), F.lit("UTC"))


def hour_start(ts: str | Column) -> Column:
    """The wall-clock hour a TIMESTAMP_NTZ falls in, built from its parts (no time zone involved)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def delay_seconds(arrival: str = "arrival_time", event_time: str = "event_time") -> Column:
    """arrival minus event time (event wall clock read as UTC), whole seconds rounded down."""
    event_micros = F.unix_micros(event_instant(event_time))
    return F.floor((F.unix_micros(F.col(arrival)) - event_micros) / F.lit(1_000_000)).cast("long")


def hourly_usage(messages: DataFrame, window_col: Column, target: str = settings.TARGET) -> DataFrame:
    """Per meter and one-hour window: readings, avg_power, max_power."""
    return (usable_power(messages).groupBy("meter_id", window_col.alias("_w"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg(target).alias("avg_power"),
                 F.max(target).alias("max_power")))


def meter_hourly_usage(messages: DataFrame) -> DataFrame:
    """Hourly usage per meter on aligned event-time hours, late messages included."""
    return hourly_usage(messages, F.window("event_time", "1 hour")).select(
        "meter_id", F.col("_w.start").alias("window_start"), "readings", "avg_power", "max_power")


def watermarked_usage(feed: DataFrame, delay: str = "2 hours", target: str = settings.TARGET) -> DataFrame:
    """Hourly usage per meter with bounded state: messages older than the watermark are dropped.

    Deduplication and windows share one event-time watermark, so both states
    are evicted as event time advances.
    """
    timed = feed.withColumn("_instant", event_instant("event_time")).withWatermark("_instant", delay)
    kept = usable_power(timed.dropDuplicatesWithinWatermark(["msg_id"]))
    return (kept.groupBy("meter_id", F.window("_instant", "1 hour").alias("_w"))
            .agg(F.min(hour_start("event_time")).alias("window_start"),
                 F.count(F.lit(1)).alias("readings"), F.avg(target).alias("avg_power"),
                 F.max(target).alias("max_power"))
            .select("meter_id", "window_start", "readings", "avg_power", "max_power"))


def late_arrivals(messages: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per meter: messages, late_messages and max_delay_seconds."""
    return (messages.withColumn("_delay", delay_seconds()).groupBy("meter_id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("_delay") > late_after_seconds).alias("late_messages"),
                 F.max("_delay").alias("max_delay_seconds")))


def meter_status(messages: DataFrame) -> DataFrame:
    """Per meter: the number of messages, the values of the newest one by event time, and the last arrival.

    A late message with an older event time leaves the state as it is. Nulls of the newest message stay.
    """
    newest = F.max(F.struct("event_time", "arrival_time", "msg_id", "active_power", "voltage", "quality",
                            F.col("device.firmware").alias("firmware"))).alias("newest")
    return (messages.groupBy("meter_id")
            .agg(F.count(F.lit(1)).alias("messages"), newest, F.max("arrival_time").alias("last_arrival"))
            .select("meter_id", "messages", F.col("newest.event_time").alias("last_event"), "newest.active_power",
                    "newest.voltage", "newest.quality", "newest.firmware", "last_arrival"))


def running_profile(messages: DataFrame, by: Sequence[str], target: str = settings.TARGET) -> DataFrame:
    """Mean and count of usable power per group of the featured messages."""
    return (featured_messages(messages).groupBy(*by)
            .agg(F.avg(target).alias("avg_power"), F.count(F.lit(1)).alias("readings")))


def running_headline(messages: DataFrame, target: str = settings.TARGET) -> DataFrame:
    """Running count, sum, mean, min, max and sample stddev of usable power."""
    v = F.col(target)
    return usable_power(messages).agg(
        F.count(F.lit(1)).alias("total_records"), F.sum(v).alias("total_power"), F.avg(v).alias("mean"),
        F.min(v).alias("min"), F.max(v).alias("max"), F.stddev_samp(v).alias("stddev"))


# ---------------------------------------------------------------------------
# Sinks.
# ---------------------------------------------------------------------------

def run_to_table(stream: DataFrame, table: str, checkpoint: str, once: bool = True):
    """Append ``stream`` to the Parquet table ``table`` through the exactly-once file sink.

    With ``once`` it processes what is available and waits for the end;
    otherwise the running query is returned.
    """
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()


def run_to_change_log(stream: DataFrame, changes: str, checkpoint: str, once: bool = True):
    """Run an update-mode aggregate, writing each batch's changed groups to ``changes``/epoch=N."""

    def write_batch(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/epoch={epoch}")

    writer = (stream.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()


def current_from_change_log(spark: SparkSession, changes: str, key: Sequence[str], schema) -> DataFrame:
    """The latest change per key (the whole result when ``key`` is empty)."""
    fields = [f for f in schema.fieldNames() if f not in key]
    ddl = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in schema.fields] + ["epoch bigint"])
    log = spark.read.schema(ddl).parquet(changes)
    latest = F.max(F.struct(F.col("epoch"), *[F.col(f) for f in fields])).alias("_r")
    grouped = log.groupBy(*key).agg(latest) if key else log.agg(latest)
    return grouped.where(F.col("_r").isNotNull()).select(*key, *[F.col("_r")[f].alias(f) for f in fields])
