"""Shape of the physical plans: pushdown, shuffles, scans, no Python evaluation, no cross joins."""

from __future__ import annotations

from meterlytics.operators import cleaning
from meterlytics.plans import readings as R


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_featured_plan(spark, sf001):
    plan = physical(cleaning.featured_readings(R.raw_readings(spark, sf001)))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # One shuffle by reading key for the deduplication (the round-robin spread is not keyed).
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(active_power), Not(EqualTo(active_power,?))]" in plan
    # Columns the job never reads stay out of the scan.
    assert "remark" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_profile_is_partial_then_final_aggregate(spark, sf001):
    plan = physical(R.profile_hourly(spark, sf001))
    assert "partial_avg" in plan and "HashAggregate" in plan


def test_dashboard_bundle_scans_once(spark, sf001):
    plan = physical(R.dashboard_bundle(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert "Expand" in plan


def test_histogram_has_no_cross_join(spark, sf001):
    plan = physical(R.value_histogram(spark, sf001))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_region_profile_joins_aggregates(spark, sf001):
    plan = physical(R.region_tariff_profile(spark, sf001))
    join_part = plan.split("Join")[1]
    # The readings side reaches the join already aggregated per meter and period.
    assert "HashAggregate(keys=[meter_id" in join_part
