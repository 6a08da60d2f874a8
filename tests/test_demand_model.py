"""Demand model jobs: split, fit against an exact minimiser, metrics, exports, scoring."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterlytics import settings
from meterlytics.operators import modeling
from meterlytics.plans import demand_model as D
from meterlytics.plans import readings as R
from tests.conftest import assert_same_rows, duck_for

FEATS = list(settings.FEATURES)


def exact_weights(pdf: pd.DataFrame) -> dict[str, float]:
    """Brute-force minimiser of the documented objective from population moments in numpy."""
    x = pdf[FEATS].to_numpy(dtype=float)
    y = pdf["active_power"].to_numpy(dtype=float)
    moments = {"my": y.mean(), "vy": y.var()}
    for i in range(len(FEATS)):
        moments[f"m{i}"] = x[:, i].mean()
        moments[f"v{i}"] = x[:, i].var()
        moments[f"cy{i}"] = np.mean((x[:, i] - x[:, i].mean()) * (y - y.mean()))
        for j in range(i + 1, len(FEATS)):
            moments[f"c{i}_{j}"] = np.mean((x[:, i] - x[:, i].mean()) * (x[:, j] - x[:, j].mean()))
    w, b0 = modeling.solve_elastic_net(len(FEATS), pd.Series(moments), settings.REG_PARAM, settings.ELASTIC_NET)
    return {**dict(zip(FEATS, w)), "intercept": b0}


def close(a, b, rel=0.05, abs_=0.002):
    return abs(a - b) <= max(abs_, rel * abs(b))


@pytest.fixture(scope="module")
def trained(spark, sf001):
    weights = {r.feature: r.weight for r in D.train_demand_model(spark, sf001).collect()}
    train = D.split_rows(R.featured(spark, sf001)).where("is_train").select(*FEATS, "active_power").toPandas()
    return weights, train


def test_weights_match_exact_minimiser(trained):
    weights, train = trained
    exact = exact_weights(train)
    assert set(weights) == set(exact)
    for f, w in exact.items():
        if f == "intercept":
            assert close(weights[f], w, rel=0.05, abs_=0.05), (f, weights[f], w)
        else:
            assert close(weights[f], w), (f, weights[f], w)


def test_split_is_stable_and_complete(spark, sf001):
    sizes = D.train_test_split(spark, sf001).first()
    again = D.train_test_split(spark, sf001).first()
    assert sizes == again
    n = sizes.model_rows
    assert sizes.train_rows + sizes.test_rows == n
    assert abs(sizes.train_rows - 0.8 * n) <= 4 * math.sqrt(0.16 * n) + 1


def test_model_frame_matches_sql(spark, sf001):
    assert_same_rows(D.model_frame(spark, sf001), duck_for(sf001), D.MODEL_FRAME_SQL)


def test_scaling_stats_close_to_all_rows(spark, sf001):
    stats = {r.feature: r for r in D.feature_scaling_stats(spark, sf001).collect()}
    frame = D.model_frame(spark, sf001)
    for f in FEATS:
        row = frame.agg(F.avg(f).alias("m"), F.stddev_samp(f).alias("s")).first()
        assert close(stats[f].mean, row.m, rel=0.01, abs_=0.0)
        assert close(stats[f].stddev, row.s, rel=0.01, abs_=0.0)


def test_metrics_and_exports_agree(spark, sf001, trained):
    metrics = D.evaluate_demand_model(spark, sf001).first()
    stored = D.load_stored_metrics(spark, sf001).first()
    assert (stored.rmse, stored.r2, stored.mae) == (metrics.rmse, metrics.r2, metrics.mae)
    exported = D.export_test_predictions(spark, sf001)
    assert exported.count() == metrics.test_rows == D.train_test_split(spark, sf001).first().test_rows
    weights, _ = trained
    feats = R.featured(spark, sf001).select("meter_id", "date_str", "time_str", *FEATS)
    pdf = exported.join(feats, ["meter_id", "date_str", "time_str"]).toPandas()
    manual = weights["intercept"] + sum(weights[f] * pdf[f] for f in FEATS)
    assert np.allclose(manual, pdf["prediction"], atol=1e-6)
    err = pdf["prediction"] - pdf["active_power"]
    assert math.isclose(metrics.rmse, math.sqrt((err ** 2).mean()), rel_tol=1e-9)
    assert math.isclose(metrics.mae, err.abs().mean(), rel_tol=1e-9)
    bounds = D.prediction_bounds(spark, sf001).first()
    assert bounds.min_actual == pdf["active_power"].min() and bounds.line_high >= bounds.max_actual
    by_hour = D.error_by_hour(spark, sf001).toPandas()
    assert by_hour["test_rows"].sum() == metrics.test_rows
    per_meter = D.meter_model_metrics(spark, sf001).toPandas()
    assert per_meter["test_rows"].sum() == metrics.test_rows


def test_scoring_and_sample(spark, sf001, trained):
    scored = D.score_featured_readings(spark, sf001)
    assert scored.count() == R.featured(spark, sf001).count()
    sample = D.prediction_sample(spark, sf001)
    assert sample.count() == 1000 and sample.where("is_fallback").count() == 0


def test_without_stored_results(spark, sf001, monkeypatch, tmp_path):
    monkeypatch.setattr(D, "model_folder", lambda *_: str(tmp_path))
    fallback = D.prediction_sample(spark, sf001)
    assert fallback.count() == 1000
    assert fallback.where("actual <> predicted OR NOT is_fallback").count() == 0
    row = D.load_stored_metrics(spark, sf001).collect()
    assert len(row) == 1 and set(row[0]) == {None}


def test_constant_features_weigh_nothing_in_any_partitioning(spark):
    # Made-up model rows: one year only, and one reading far outside the others.
    rows = [(1, h % 24, 1 + h % 7, 1 + h % 12, 2021, h % 2, 99999.999 if h == 500 else 0.1 * (h % 24)) for h in range(2000)]
    names = ["meter_id", *FEATS, "active_power"]
    frame = spark.createDataFrame(rows, names).repartition(13)
    got = {r.feature: r.weight for r in modeling.fit_group_models(frame, ["meter_id"]).collect()}
    assert got["year"] == 0.0 and all(abs(v) < 1e6 for v in got.values())


def test_reloaded_model_predicts_the_same(spark, sf001, tmp_path):
    model = D.stored_model(spark, sf001)
    path = str(tmp_path / "model")
    modeling.save_model(model, path)
    again = modeling.load_model(path)
    rows = R.featured(spark, sf001).limit(200)
    a = modeling.score(model, rows, ["meter_id", "date_str", "time_str"]).collect()
    b = modeling.score(again, rows, ["meter_id", "date_str", "time_str"]).collect()
    assert sorted(a) == sorted(b)
    assert modeling.load_model(str(tmp_path / "absent")) is None


def test_kpi_rounding(spark, sf001):
    row = D.kpi_report(spark, sf001).first()
    head = R.headline_stats(spark, sf001).first()
    assert row.total_records == head.total_records
    assert row.mean == modeling.round_half_away(head.mean, 2)
    assert modeling.round_half_away(1.005, 2) == 1.0
    assert modeling.round_half_away(0.125, 2) == 0.13
    assert modeling.round_half_away(-0.125, 2) == -0.13
    assert modeling.round_half_away(None, 2) is None


def test_meter_models_match_exact_minimiser(spark, sf001):
    weights = D.train_meter_models(spark, sf001).toPandas()
    train = (modeling.with_split(modeling.model_frame(R.featured(spark, sf001), keep=list(settings.READING_KEY)))
             .where("is_train").toPandas())
    assert set(weights["meter_id"]) == {m for m, g in train.groupby("meter_id") if len(g) >= 2}
    for meter, group in list(train.groupby("meter_id"))[:8]:
        exact = exact_weights(group)
        got = weights[weights.meter_id == meter].set_index("feature")["weight"]
        for f in FEATS:
            assert close(got[f], exact[f], rel=1e-6, abs_=1e-6), (meter, f, got[f], exact[f])


def test_empty_model_frame_fails(spark, sf001):
    empty = R.featured(spark, sf001).limit(0)
    with pytest.raises(ValueError):
        modeling.fit_demand_model(modeling.model_frame(empty))


def test_group_models_edge_cases(spark):
    # Made-up model rows: meter 1 has a constant target, meter 2 a constant year,
    # meter 3 a single training row.
    rows = []
    for h in range(24):
        rows.append((1, h, 1 + h % 7, 1 + h % 12, 2020 + h % 3, int(7 <= h <= 10), 1.5))
        rows.append((2, h, 1 + h % 7, 1 + h % 12, 2021, int(18 <= h <= 22), 0.5 + 0.1 * h))
    rows.append((3, 5, 1, 1, 2020, 0, 2.0))
    df = spark.createDataFrame(rows, "meter_id long, hour int, day_of_week int, month int, year int, "
                                     "is_peak int, active_power double")
    got = {(r.meter_id, r.feature): r.weight for r in modeling.fit_group_models(df, ["meter_id"]).collect()}
    assert {m for m, _ in got} == {1, 2}
    assert all(got[(1, f)] == 0.0 for f in FEATS) and math.isclose(got[(1, "intercept")], 1.5)
    assert got[(2, "year")] == 0.0
    exact = exact_weights(pd.DataFrame([r for r in rows if r[0] == 2],
                                       columns=["meter_id", *FEATS, "active_power"]))
    for f in FEATS:
        assert close(got[(2, f)], exact[f], rel=1e-6, abs_=1e-6)
