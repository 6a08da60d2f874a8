"""Golden rows: a small hand-written export with every kind of dirt, read as delimited text."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from meterlytics.operators import cleaning, profiles, quality, statistics
from meterlytics.sources.tables import scan_delimited

# Made-up export lines for the test, one per kind of dirt.
GOLDEN = """Date;Time;Global_active_power;Global_reactive_power;Voltage;Global_intensity;Note
7/1/2024;06:59:00;1.000;0.100;240.0;4.0;before morning peak
7/1/2024;07:00:00;2.000;0.100;240.0;8.0;morning peak starts
7/1/2024;07:00:00;2.500;0.100;240.0;10.0;duplicate key
07/01/2024;07:00:00;3.000;0.100;240.0;12.0;same instant other spelling
29/2/2024;10:59:00;4.000;0.100;240.0;16.0;leap day and last peak minute
1/3/2024;11:00:00;1.500;0.100;240.0;6.0;spring starts
1/6/2024;17:59:00;0.500;?;240.0;2.0;sentinel in another measure
31/8/2024;18:00:00;3.500;0.100;240.0;14.0;evening peak starts
30/11/2024;22:59:00;2.500;0.100;240.0;10.0;last peak minute
1/12/2025;23:00:00;0.500;0.100;240.0;2.0;winter starts
2/1/2024;00:00:00;?;?;?;?;sentinel
2/1/2024;00:01:00;;0.100;240.0;4.0;empty target
2/1/2024;00:02:00;NaN;0.100;240.0;4.0;NaN target
2/1/2024;00:03:00;n/a;0.100;240.0;4.0;junk target
31/2/2024;00:00:00;1.000;0.100;240.0;4.0;impossible date
2/1/2024;3:04:00;1.000;0.100;240.0;4.0;one-digit hour
"""


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("golden") / "export.txt"
    path.write_text(GOLDEN)
    df = scan_delimited(spark, str(path))
    return df.withColumn("meter_id", F.lit(1).cast("long"))


@pytest.fixture(scope="module")
def featured(raw):
    return cleaning.featured_readings(raw)


def test_reader_types_and_names(raw):
    assert raw.columns[:6] == ["date_str", "time_str", "active_power", "reactive_power", "voltage", "intensity"]
    assert "Note" in raw.columns
    assert all(t == "string" for c, t in raw.dtypes if c != "meter_id")
    assert raw.count() == 16


def test_audit(raw):
    # The CSV reader turns the empty target into null, which the sentinel rule drops.
    audit = {r.outcome: r.rows for r in quality.cleaning_audit(raw).collect()}
    assert audit == {"sentinel": 2, "duplicate": 1, "missing_target": 2, "bad_timestamp": 2, "kept": 9}


def test_featured_rows(featured):
    rows = {(r.date_str, r.time_str): r for r in featured.collect()}
    assert len(rows) == 9
    expected = {
        ("7/1/2024", "06:59:00"): (1.0, 6, 1, 0, "Winter"),
        ("7/1/2024", "07:00:00"): (2.0, 7, 1, 1, "Winter"),
        ("07/01/2024", "07:00:00"): (3.0, 7, 1, 1, "Winter"),
        ("29/2/2024", "10:59:00"): (4.0, 10, 5, 1, "Winter"),
        ("1/3/2024", "11:00:00"): (1.5, 11, 6, 0, "Spring"),
        ("1/6/2024", "17:59:00"): (0.5, 17, 7, 0, "Summer"),
        ("31/8/2024", "18:00:00"): (3.5, 18, 7, 1, "Summer"),
        ("30/11/2024", "22:59:00"): (2.5, 22, 7, 1, "Fall"),
        ("1/12/2025", "23:00:00"): (0.5, 23, 2, 0, "Winter"),
    }
    for key, (ap, hour, dow, peak, season) in expected.items():
        r = rows[key]
        assert (r.active_power, r.hour, r.day_of_week, r.is_peak, r.season) == (ap, hour, dow, peak, season)
    assert rows[("1/6/2024", "17:59:00")].reactive_power is None


def test_profiles(featured):
    hourly = [(r.hour, r.avg_power) for r in profiles.profile_hourly(featured).collect()]
    assert hourly == [(6, 1.0), (7, 2.5), (10, 4.0), (11, 1.5), (17, 0.5), (18, 3.5), (22, 2.5), (23, 0.5)]
    weekday = {r.day_name: r.avg_power for r in profiles.profile_weekday(featured).collect()}
    assert weekday.keys() == {"Sun", "Mon", "Thu", "Fri", "Sat"}
    assert math.isclose(weekday["Sat"], 6.5 / 3)
    monthly = [r.month_name for r in profiles.profile_monthly(featured).collect()]
    assert monthly == ["Jan", "Feb", "Mar", "Jun", "Aug", "Nov", "Dec"]
    peak = [(r.period, r.avg_power, r.readings) for r in profiles.profile_peak(featured).collect()]
    assert peak == [("Off-Peak", 0.875, 4), ("Peak", 3.0, 5)]
    season = {r.season: r.avg_power for r in profiles.profile_season(featured).collect()}
    assert math.isclose(season["Winter"], 2.1) and season["Fall"] == 2.5
    shares = profiles.season_share(profiles.profile_season(featured)).collect()
    assert math.isclose(sum(r.share_of_means for r in shares), 100.0)


def test_statistics(featured):
    h = statistics.headline_stats(featured).first()
    assert (h.total_records, h.total_power, h.min, h.max) == (9, 18.5, 0.5, 4.0)
    assert math.isclose(h.mean, 18.5 / 9) and math.isclose(h.stddev, 1.2856041, rel_tol=1e-6)
    s = statistics.summary_table(featured).first()
    assert (s.q25, s.q50, s.q75) == (1.0, 2.0, 3.0)
    bins = statistics.value_histogram(featured).collect()
    assert sum(b.readings for b in bins) == 9 and bins[-1].bin == 50


def test_peak_only_and_constant_inputs(featured):
    peak_only = featured.where("is_peak = 1")
    assert [r.period for r in profiles.profile_peak(peak_only).collect()] == ["Peak"]
    constant = featured.withColumn("active_power", F.lit(2.0))
    assert [(b.bin, b.readings) for b in statistics.value_histogram(constant).collect()] == [(1, 9)]
    one = statistics.headline_stats(featured.limit(1)).first()
    assert one.total_records == 1 and one.stddev is None
    empty = statistics.headline_stats(featured.limit(0)).first()
    assert (empty.total_records, empty.total_power, empty.mean) == (0, 0.0, None)


def test_cleaning_is_idempotent(featured):
    again = cleaning.featured_readings(featured.select(
        "meter_id", "date_str", "time_str", "active_power", "reactive_power", "voltage", "intensity"))
    assert again.exceptAll(featured).count() == 0 and featured.exceptAll(again).count() == 0


def test_validation_errors(raw):
    with pytest.raises(ValueError, match="time_str"):
        cleaning.validate_readings(raw.drop("time_str"))
    with pytest.raises(ValueError, match="empty"):
        cleaning.validate_readings(raw.limit(0))
    report = cleaning.validation_report(raw.drop("time_str")).first()
    assert report.missing_columns == ["time_str"] and not report.valid


def test_missing_path_fails(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        scan_delimited(spark, str(tmp_path / "absent.txt")).count()
