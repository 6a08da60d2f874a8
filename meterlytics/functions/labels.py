"""Display labels for profile keys, looked up inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlytics import settings


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(index: Column, names) -> Column:
    # try_element_at gives null for an index outside 1..len(names).
    return F.try_element_at(F.array(*[F.lit(n) for n in names]), index.cast("int"))


def weekday_label(day_of_week: str | Column = "day_of_week", names=settings.WEEKDAY_NAMES) -> Column:
    """'Sun' .. 'Sat' for day_of_week 1 .. 7."""
    return _lookup(_col(day_of_week), names)


def month_label(month: str | Column = "month", names=settings.MONTH_NAMES) -> Column:
    """'Jan' .. 'Dec' for month 1 .. 12."""
    return _lookup(_col(month), names)


def period_label(is_peak: str | Column = "is_peak", names=settings.PERIOD_NAMES) -> Column:
    """'Off-Peak' for 0 and 'Peak' for 1, taken from the key itself."""
    is_peak = _col(is_peak)
    return F.when(is_peak == 0, F.lit(names[0])).when(is_peak == 1, F.lit(names[1]))
