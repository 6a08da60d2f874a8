"""Access to the meter tables stored as Parquet in one folder.

Each table is ``<folder>/<name>.parquet``. Readers are lazy: filters and
column selections made later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

METER_TABLES = ("meter_readings", "meters", "reading_feed", "export_lines", "reading_corrections")

# Declared schema of the smart-meter feed; streams read it with this schema.
FEED_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("meter_id", T.LongType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("active_power", T.DoubleType()),
    T.StructField("reactive_power", T.DoubleType()),
    T.StructField("voltage", T.DoubleType()),
    T.StructField("intensity", T.DoubleType()),
    T.StructField("sub_metering", T.ArrayType(T.DoubleType())),
    T.StructField("quality", T.StringType()),
    T.StructField("device", T.StructType([
        T.StructField("firmware", T.StringType()),
        T.StructField("signal_dbm", T.IntegerType()),
    ])),
])

# Export headers and the column names used throughout the package.
EXPORT_HEADER_NAMES = {
    "Date": "date_str",
    "Time": "time_str",
    "Global_active_power": "active_power",
    "Global_reactive_power": "reactive_power",
    "Voltage": "voltage",
    "Global_intensity": "intensity",
    "Sub_metering_1": "sub_metering_1",
    "Sub_metering_2": "sub_metering_2",
    "Sub_metering_3": "sub_metering_3",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one meter table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the smart-meter feed as a batch table with its declared schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(folder, "reading_feed"))


def scan_delimited(spark: SparkSession, path: str, sep: str = ";", header: bool = True,
                   rename: dict[str, str] | None = None) -> DataFrame:
    """Read delimited text with a header, every column a string.

    Known export headers are renamed to the package's column names; other
    columns pass through unchanged. A missing path raises Spark's
    PATH_NOT_FOUND error when the reader resolves it.
    """
    df = spark.read.options(sep=sep, header=header, inferSchema=False).csv(path)
    names = EXPORT_HEADER_NAMES if rename is None else rename
    present = {k: v for k, v in names.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df
