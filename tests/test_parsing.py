"""Measure and reading-time parsers against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from meterlytics.functions.parsing import NUMBER_PATTERN, parse_measure, parse_reading_time
from tests.conftest import data_root

NUMBER = re.compile(NUMBER_PATTERN)
TIME_SHAPE = re.compile(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$")


def brute_number(text):
    if text is None:
        return None
    m = NUMBER.match(text)
    if m:
        return float(m.group(1))
    if text.strip() == "NaN":
        return float("nan")
    return None


def brute_time(date, time):
    if date is None or time is None:
        return None
    text = f"{date} {time}"
    if not TIME_SHAPE.match(text):
        return None
    d, mo, y = (int(x) for x in date.split("/"))
    h, mi, s = (int(x) for x in time.split(":"))
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


ODD_NUMBERS = ["1.5", " 2.25 ", "-0.625", "+3", "1.", ".5", ".", "", "?", "n/a", "NaN", " NaN", "nan", "1,5",
               "1e3", "Infinity", "-inf", "1.5d", "0x1p3", "1.2.3", "1 2", "--1", "+-1", "\t4.0\n", "99999.999",
               None, "٣.5", "1_0"]


def test_measure_parser_matches_brute_force(spark):
    values = ODD_NUMBERS[:]
    for folder_name in ("sf0.01", "odd"):
        raw = spark.read.parquet(os.path.join(data_root(), folder_name, "meter_readings.parquet"))
        for c in ("active_power", "reactive_power", "voltage", "intensity"):
            values += [r[0] for r in raw.select(c).distinct().collect()]
    df = spark.createDataFrame([(v,) for v in set(values)], "t string")
    for text, got in df.select("t", parse_measure("t")).collect():
        want = brute_number(text)
        if want is None:
            assert got is None, (text, got)
        elif math.isnan(want):
            assert got is not None and math.isnan(got), (text, got)
        else:
            assert got == want, (text, got, want)


ODD_TIMES = [("7/1/2024", "07:00:00"), ("07/01/2024", "07:00:00"), ("31/2/2024", "00:00:00"),
             ("29/2/2024", "10:59:00"), ("29/2/2023", "10:59:00"), ("2/1/2024", "3:04:00"),
             ("2/1/24", "03:04:00"), ("2/1/2024", "24:00:00"), ("2024-01-07", "03:04:00"),
             ("2/1/2024", "03:04"), ("2/1/2024", "03:04:60"), ("2/1/2024", "03:60:00"), ("0/1/2024", "00:00:00"),
             ("1/13/2024", "00:00:00"), ("25/3/2007", "02:30:00"), (" 2/1/2024", "03:04:00"),
             ("2/1/2024", "03:04:00 "), ("2/1/2024", None), (None, "03:04:00"), ("1/1/0000", "00:00:00"),
             ("123/1/2024", "00:00:00"), ("1/1/2024/1", "00:00:00"), ("1/1/2024", "00:00:00:00")]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Paris", "America/New_York"])
def test_time_parser_matches_brute_force(spark, zone):
    pairs = ODD_TIMES[:]
    raw = spark.read.parquet(os.path.join(data_root(), "odd", "meter_readings.parquet"))
    pairs += [tuple(r) for r in raw.select("date_str", "time_str").distinct().collect()]
    df = spark.createDataFrame(list(set(pairs)), "d string, t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows = df.select("d", "t", parse_reading_time("d", "t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for d, t, got in rows:
        want = brute_time(d, t)
        if want is not None and want.year == 0:
            want = None
        assert got == want, (d, t, got, want)


def test_spring_forward_keeps_written_hour(spark):
    df = spark.createDataFrame([("25/3/2007", "02:30:00")], "d string, t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        assert df.select(F.hour(parse_reading_time("d", "t"))).first()[0] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
