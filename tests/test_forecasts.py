"""Forward tests and forecasts against models fitted directly on the same rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from meterlytics import settings
from meterlytics.operators import modeling
from meterlytics.plans import demand_model, forecasts
from meterlytics.plans.readings import featured

FEATURES = list(settings.FEATURES)


def elastic_net(x: np.ndarray, y: np.ndarray, reg_param: float, share: float) -> tuple[np.ndarray, float]:
    """Proximal gradient descent on the rows themselves, on standardised features."""
    spread, sy = x.std(axis=0), y.std()
    used = spread > 0
    z = np.where(used, (x - x.mean(axis=0)) / np.where(used, spread, 1), 0)
    b, ridge = np.zeros(x.shape[1]), reg_param * (1 - share) / (sy or 1)
    if sy > 0:
        gram, pull = z.T @ z / len(y), z.T @ (y - y.mean()) / len(y)
        step = 1 / (np.linalg.eigvalsh(gram)[-1] + ridge)
        for _ in range(5000):
            b = b - step * (gram @ b - pull + ridge * b)
            b = np.sign(b) * np.maximum(np.abs(b) - step * reg_param * share, 0)
    w = np.where(used, b / np.where(used, spread, 1), 0)
    return w, y.mean() - w @ x.mean(axis=0)


@pytest.fixture(scope="module")
def frame(spark, sf001) -> pd.DataFrame:
    return featured(spark, sf001).select("meter_id", "ts", *FEATURES, "active_power").toPandas()


def test_each_year_is_tested_on_the_years_before(spark, sf001, frame):
    demand_model.train_demand_model(spark, sf001)
    trained = modeling.raw_weights(demand_model.stored_model(spark, sf001))
    found = forecasts.tune_demand_model(spark, sf001).toPandas()
    years = sorted(frame["year"].unique())
    assert len(found) == 9 * (len(years) - 1) and set(found["year"]) == set(years[1:])
    for row in found.itertuples():
        before, test = frame[frame["year"] < row.year], frame[frame["year"] == row.year]
        assert (row.train_rows, row.test_rows) == (len(before), len(test))
        w, b = elastic_net(before[FEATURES].to_numpy(float), before["active_power"].to_numpy(), row.reg_param, row.elastic_net)
        error = test[FEATURES].to_numpy(float) @ w + b - test["active_power"].to_numpy()
        assert row.mae == pytest.approx(np.abs(error).mean(), rel=1e-3)
        assert row.rmse == pytest.approx(np.sqrt((error ** 2).mean()), rel=1e-3)
    mean = found.groupby(["reg_param", "elastic_net"])["mae"].mean()
    best = found[found["best"]]
    assert set(zip(best["reg_param"], best["elastic_net"])) == {mean.idxmin()} and len(best) == len(years) - 1
    stored = modeling.load_model(forecasts.tuned_model_path(spark, sf001))
    w, _ = elastic_net(frame[FEATURES].to_numpy(float), frame["active_power"].to_numpy(), *mean.idxmin())
    assert list(stored.coefficients) == pytest.approx(w, rel=0.05, abs=2e-3)
    assert modeling.raw_weights(demand_model.stored_model(spark, sf001)) == trained


def test_one_year_tests_nothing(spark, frame):
    rows = spark.createDataFrame([(1, 2, 3, 2024, 0, 1.0, 2024)] * 3, "hour int, day_of_week int, month int, year int, "
                                 "is_peak int, active_power double, period int")
    assert modeling.forward_tests(rows, [(0.1, 0.5)]).empty


def test_merged_moments_equal_those_of_all_rows(spark, frame):
    rows = spark.createDataFrame(frame.drop(columns="ts").head(3000)).selectExpr("*", "meter_id % 5 AS part", "1 AS whole")
    merged = modeling.merge_moments(modeling.group_moments(rows, ["part"]).toPandas(), len(FEATURES))
    whole = modeling.group_moments(rows, ["whole"]).toPandas()
    assert merged.iloc[0].to_dict() == pytest.approx(whole[merged.columns].iloc[0].to_dict(), rel=1e-6, abs=1e-9)


def test_forecast_of_every_meter(spark, sf001, frame):
    found = forecasts.forecast_meter_demand(spark, sf001).toPandas()
    start = frame["ts"].max().normalize() + pd.Timedelta(days=1)
    sizes = frame.groupby("meter_id").size()
    assert set(found["meter_id"]) == set(sizes[sizes >= 2].index)
    for meter, rows in found.groupby("meter_id"):
        rows = rows.sort_values("ts")
        assert list(rows["ts"]) == [start + pd.Timedelta(hours=h) for h in range(168)]
        own = frame[frame["meter_id"] == meter]
        if own["active_power"].max() > 1000:
            continue
        w, b = elastic_net(own[FEATURES].to_numpy(float), own["active_power"].to_numpy(), settings.REG_PARAM, settings.ELASTIC_NET)
        t = rows["ts"].dt
        peak = t.hour.isin([7, 8, 9, 10, 18, 19, 20, 21, 22]).astype(int)
        x = np.column_stack([t.hour, (t.dayofweek + 1) % 7 + 1, t.month, t.year, peak])
        assert rows["prediction"].to_numpy() == pytest.approx(x @ w + b, rel=0.02, abs=0.01)
