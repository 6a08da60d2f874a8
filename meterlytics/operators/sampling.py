"""Previews and deterministic samples of the featured table.

Limits sit inside the plan after an ordering, so Spark runs them as a
distributed top-k: each task keeps at most n rows and only those reach the
final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlytics import settings


def preview_rows(featured: DataFrame, n: int = 10,
                 order: Sequence[str] = ("meter_id", "ts", "date_str", "time_str")) -> DataFrame:
    """The first n rows in meter and time order, with their 1-based rank."""
    top = featured.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *featured.columns)


def sample_order(key: Sequence[str] = settings.READING_KEY, seed: int = settings.SEED):
    """A repeatable pseudo-random order of rows: a seeded hash of the key, then the key."""
    return [F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), *[F.col(k) for k in key]]


def deterministic_sample(df: DataFrame, n: int, key: Sequence[str] = settings.READING_KEY,
                         seed: int = settings.SEED) -> DataFrame:
    """min(n, rows) distinct rows chosen by a seeded hash of the key; a rerun picks the same rows."""
    return df.orderBy(*sample_order(key, seed)).limit(n)
