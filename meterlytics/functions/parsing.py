"""Parsing of measure text and reading date/time text.

Both parsers are built from Spark SQL functions so they stay inside
whole-stage code generation and never start a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A plain decimal number, optionally signed, with surrounding white space.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"

# Shape of a reading's date and time text joined by one space: day and month
# of one or two digits, a four-digit year, two-digit hour, minute and second.
READING_TIME_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Spark datetime pattern of that text.
TIMESTAMP_PATTERN = "d/M/yyyy HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters a plain decimal number may consist of, white space included.
NUMBER_CHARS = "0123456789.+- \t\n\r\f\u000b"


def parse_measure(c: str | Column) -> Column:
    """Read measure text as a double.

    A plain decimal number (sign and surrounding white space allowed) gives its
    value and ``NaN`` gives NaN. Anything else - empty text, ``?``, ``n/a``, a
    decimal comma, exponents, ``Infinity`` - gives null instead of failing the
    query, whatever the session's ANSI setting. The text is first checked to
    hold only digits, dots, signs and white space (a character map, cheaper
    than a regular expression); ``try_cast`` then rejects malformed
    arrangements such as '1.2.3' or '1 2'.
    """
    text = _col(c)
    plain = F.translate(text, NUMBER_CHARS, "") == F.lit("")
    return (
        F.when(plain, text.try_cast("double"))
        .when(F.trim(text) == "NaN", F.lit(float("nan")))
    )


def parse_reading_time(
    date_col: str | Column = "date_str",
    time_col: str | Column = "time_str",
) -> Column:
    """Parse date text (d/M/yyyy) and time text (HH:mm:ss) into a wall-clock ``TIMESTAMP_NTZ``.

    Strict: day and month of one or two digits, a four-digit year from 0001,
    two-digit hour 00-23, minute and second 00-59, and a real calendar date.
    Other text ('3:04:00', '03:04', '24:00:00', two-digit years, ISO dates,
    '31/2/2022') gives null. The result has no zone, so it does not depend on
    the session time zone; a wall-clock time inside a daylight-saving gap keeps
    its written hour. ``to_timestamp_ntz`` fails on bad text under ANSI mode,
    so it only runs on text that the shape check and ``try_to_timestamp``
    accept.
    """
    date = _col(date_col).cast("string")
    text = F.concat(date, F.lit(" "), _col(time_col).cast("string"))
    fmt = F.lit(TIMESTAMP_PATTERN)
    ok = (text.rlike(READING_TIME_PATTERN) & ~date.endswith("/0000")
          & F.try_to_timestamp(text, fmt).isNotNull())
    return F.when(ok, F.to_timestamp_ntz(text, fmt))


def reading_epoch_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 of a wall-clock timestamp read as UTC.

    Built from the date and time parts so it ignores the session time zone.
    """
    ts = _col(ts)
    return (
        F.unix_date(F.to_date(ts)).cast("long") * 86400
        + F.hour(ts).cast("long") * 3600
        + F.minute(ts).cast("long") * 60
        + F.second(ts).cast("long")
    )


def instant_epoch_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 UTC of a zoned timestamp, rounded down."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000)).cast("long")
