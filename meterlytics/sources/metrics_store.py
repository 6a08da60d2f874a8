"""Stored evaluation metrics: one JSON document with rmse, r2 and mae."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

METRICS_SCHEMA = "rmse double, r2 double, mae double"


def write_metrics(metrics: DataFrame, path: str) -> None:
    """Write the one-row metrics as a JSON document, replacing an earlier copy."""
    metrics.select("rmse", "r2", "mae").coalesce(1).write.mode("overwrite").json(path)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """The stored metrics as one typed row; one row of nulls when none are stored.

    Reads single-line and indented documents alike.
    """
    try:
        df = spark.read.schema(METRICS_SCHEMA).option("multiLine", True).json(path)
        if not df.isEmpty():
            return df.limit(1)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
    return spark.createDataFrame([(None, None, None)], METRICS_SCHEMA)


def metrics_stored(spark: SparkSession, path: str) -> bool:
    try:
        return not spark.read.schema(METRICS_SCHEMA).option("multiLine", True).json(path).isEmpty()
    except AnalysisException:
        return False
