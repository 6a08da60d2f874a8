"""Column expressions used by the operators; all run inside the JVM."""

from meterlytics.functions.calendar import calendar_columns, is_peak_hour, season_of_month
from meterlytics.functions.labels import month_label, period_label, weekday_label
from meterlytics.functions.parsing import parse_measure, parse_reading_time, reading_epoch_seconds

__all__ = [
    "calendar_columns",
    "is_peak_hour",
    "month_label",
    "parse_measure",
    "parse_reading_time",
    "period_label",
    "reading_epoch_seconds",
    "season_of_month",
    "weekday_label",
]
