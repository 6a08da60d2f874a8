"""Calendar, peak-hour and season features of a reading time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlytics import settings


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_peak_hour(hour: str | Column, peak_hours=settings.PEAK_HOURS) -> Column:
    """1 when the hour lies in one of the inclusive peak ranges, else 0 (also for null)."""
    hour = _col(hour)
    cond = None
    for lo, hi in peak_hours:
        part = hour.between(lo, hi)
        cond = part if cond is None else (cond | part)
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def season_of_month(month: str | Column, seasons=settings.SEASONS, other=settings.OTHER_SEASON) -> Column:
    """Season name of a month number; a month not listed (or null) gives ``other``."""
    month = _col(month)
    expr = None
    for name, months in seasons:
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(other))


def calendar_columns(
    ts: str | Column = "ts",
    peak_hours=settings.PEAK_HOURS,
    seasons=settings.SEASONS,
    other_season=settings.OTHER_SEASON,
) -> dict[str, Column]:
    """The seven derived feature columns of a timestamp, in table order.

    ``day_of_week`` is 1 for Sunday to 7 for Saturday.
    """
    ts = _col(ts)
    hour = F.hour(ts)
    month = F.month(ts)
    return {
        "hour": hour,
        "day_of_week": F.dayofweek(ts),
        "month": month,
        "year": F.year(ts),
        "day_of_month": F.dayofmonth(ts),
        "is_peak": is_peak_hour(hour, peak_hours),
        "season": season_of_month(month, seasons, other_season),
    }
