"""Featured readings, profiles and statistics against DuckDB reference SQL."""

from __future__ import annotations

import pytest

from meterlytics.plans import readings as R
from tests.conftest import assert_same_rows, duck_for

CASES = [
    ("clean", R.clean_readings, R.CLEAN_READINGS_SQL, False),
    ("featured", R.build_featured_readings, R.FEATURED_READINGS_SQL, False),
    ("ts_failures", R.timestamp_parse_failures, R.TIMESTAMP_PARSE_FAILURES_SQL, False),
    ("flagship", R.flagship_hourly_profile, R.HOURLY_PROFILE_SQL, True),
    ("weekday", R.profile_weekday, R.WEEKDAY_PROFILE_SQL, True),
    ("monthly", R.profile_monthly, R.MONTHLY_PROFILE_SQL, True),
    ("peak", R.profile_peak, R.PEAK_PROFILE_SQL, True),
    ("season", R.profile_season, R.SEASON_PROFILE_SQL, False),
    ("season_share", R.season_share, R.SEASON_SHARE_SQL, False),
    ("dashboard", R.dashboard_bundle, R.DASHBOARD_BUNDLE_SQL, False),
    ("weekday_hour", R.weekday_hour_matrix, R.WEEKDAY_HOUR_MATRIX_SQL, False),
    ("season_year", R.season_by_year_profile, R.SEASON_BY_YEAR_SQL, False),
    ("year_month", R.year_month_profile, R.YEAR_MONTH_SQL, False),
    ("meter_hourly", R.meter_hourly_profile, R.METER_HOURLY_SQL, False),
    ("meter_daily", R.meter_daily_summary, R.METER_DAILY_SQL, False),
    ("meter_peak", R.meter_peak_share, R.METER_PEAK_SHARE_SQL, False),
    ("meter_season", R.meter_season_share, R.METER_SEASON_SHARE_SQL, False),
    ("region_tariff", R.region_tariff_profile, R.REGION_TARIFF_SQL, False),
    ("top_meters", R.top_meters_by_mean_power, R.TOP_METERS_SQL, True),
    ("headline", R.headline_stats, R.HEADLINE_STATS_SQL, False),
    ("meter_headline", R.meter_headline_stats, R.METER_HEADLINE_STATS_SQL, False),
    ("histogram", R.value_histogram, R.VALUE_HISTOGRAM_SQL, True),
    ("season_hist", R.season_histograms, R.SEASON_HISTOGRAMS_SQL, False),
    ("quartiles", R.meter_quartiles_exact, R.METER_QUARTILES_EXACT_SQL, False),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder_name, name, job, sql, ordered):
    from tests.conftest import data_root
    import os

    folder = os.path.join(data_root(), folder_name)
    assert_same_rows(job(spark, folder), duck_for(folder), sql, ordered=ordered)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approximate_quantiles_have_nearly_exact_ranks(spark, folder_name):
    import math
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    frame = R.featured(spark, folder).select("meter_id", "hour", "active_power").toPandas()
    cases = [(R.approx_hourly_quantiles(spark, folder), "hour", {"p50": 0.5, "p90": 0.9}),
             (R.approx_meter_medians(spark, folder), "meter_id", {"median": 0.5})]
    for found, by, quantiles in cases:
        rows = found.toPandas().set_index(by)
        assert set(rows.index) == set(frame[by])
        for key, values in frame.groupby(by)["active_power"]:
            assert rows["readings"][key] == len(values)
            for name, share in quantiles.items():
                low, high = (values < rows[name][key]).sum() + 1, (values <= rows[name][key]).sum()
                wanted, slack = math.ceil(share * len(values)), 0.001 * len(values) + 1
                assert low <= high and low - slack <= wanted <= high + slack
