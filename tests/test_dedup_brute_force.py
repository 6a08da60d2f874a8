"""Cleaning and its audit against a plain-Python implementation on random dirty rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from meterlytics.operators import cleaning, quality

MEASURE_TEXTS = ["1.5", "0.25", "-0.5", "2", "NaN", "", "?", "n/a", "1,5", None, " 3.0 ", "0.250"]
TARGET_TEXTS = MEASURE_TEXTS + ["?", None, "4.75"]
DATES = ["1/1/2024", "01/01/2024", "31/2/2024", "2/1/24", None]
TIMES = ["00:00:00", "07:30:00", "3:04:00", None]


def number(text):
    if text is None:
        return None
    t = text.strip()
    if t == "NaN":
        return math.nan
    try:
        if t and all(c in "0123456789.+-" for c in t):
            return float(t)
    except ValueError:
        return None
    return None


def order_key(values):
    key = []
    for v in values:
        key.append((v is None, 1 if (v is not None and math.isnan(v)) else 0, 0.0 if v is None or math.isnan(v) else v))
    return tuple(key)


def brute_force(rows):
    """Sentinel filter, typing, survivor per key, missing-target drop; plus outcome counts."""
    outcomes = Counter()
    groups = defaultdict(list)
    for meter, date, time, ap, rp, v, i, f, line in rows:
        if ap is None or ap == "?":
            outcomes["sentinel"] += 1
            continue
        groups[(meter, date, time)].append(((number(ap), number(rp), number(v), number(i)), f, line))
    clean = {}
    for key, members in groups.items():
        members.sort(key=lambda m: (order_key(m[0]), m[1], m[2]))
        outcomes["duplicate"] += len(members) - 1
        values = members[0][0]
        if values[0] is None or math.isnan(values[0]):
            outcomes["missing_target"] += 1
        else:
            clean[key] = values
    return clean, outcomes


def test_random_dirty_rows(spark):
    rnd = random.Random(7)
    rows = []
    for n in range(3000):
        rows.append((rnd.randint(1, 5), rnd.choice(DATES), rnd.choice(TIMES), rnd.choice(TARGET_TEXTS),
                     rnd.choice(MEASURE_TEXTS), rnd.choice(MEASURE_TEXTS), rnd.choice(MEASURE_TEXTS),
                     f"f{rnd.randint(1, 3)}", n))
    df = spark.createDataFrame(rows, "meter_id long, date_str string, time_str string, active_power string, "
                                     "reactive_power string, voltage string, intensity string, "
                                     "source_file string, line_no long")
    want, want_outcomes = brute_force(rows)
    got = {(r.meter_id, r.date_str, r.time_str): (r.active_power, r.reactive_power, r.voltage, r.intensity)
           for r in cleaning.clean_readings(df).collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert order_key(got[key]) == order_key(values), (key, got[key], values)
    audit = {r.outcome: r.rows for r in quality.cleaning_audit(df).collect()}
    kept = cleaning.featured_readings(df).count()
    assert audit.get("kept", 0) == kept
    assert sum(audit.values()) == len(rows)
    for name in ("sentinel", "duplicate", "missing_target"):
        assert audit.get(name, 0) == want_outcomes[name], name
    assert audit.get("bad_timestamp", 0) == len(want) - kept
