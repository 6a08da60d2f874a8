"""Reliable materialisation of intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.sources.storage import storage_root


#: A join side of plain ids is sent to all executors up to this many rows, some 30 MB.
SMALL_ROWS = 1_000_000


def small_side(ids: DataFrame) -> DataFrame:
    """Hint a broadcast for stored rows of ids if there are few; otherwise Spark shuffles both sides."""
    return F.broadcast(ids) if ids.count() <= SMALL_ROWS else ids


def materialise(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and keep them in the session's shared checkpoint folder.

    Later plans start from the stored rows, and a lost executor loses none of
    them.
    """
    storage_root(rows.sparkSession)
    return rows.checkpoint()


def release_unused(spark: SparkSession) -> None:
    """Let Spark delete shuffle files and checkpoints that no plan refers to any more.

    Spark does so only after a garbage collection of its driver, which a long loop over small
    tables may not cause before executors' disks fill up.
    """
    spark.sparkContext._jvm.System.gc()
