"""Choosing the demand model's settings, forecasts for the coming week, and demand learned household by household."""

from __future__ import annotations

import logging
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics import settings
from meterlytics.functions.calendar import calendar_columns
from meterlytics.operators import demand_levels, modeling
from meterlytics.plans.readings import featured
from meterlytics.plans.usage import usable_messages
from meterlytics.sources.storage import job_folder, replace_table

log = logging.getLogger(__name__)

REG_PARAMS, ELASTIC_NETS = (0.01, 0.1, 1.0), (0.0, 0.5, 1.0)
FORECAST_HOURS = 168
TESTS_SCHEMA = ("reg_param double, elastic_net double, year int, train_rows bigint, test_rows bigint, rmse double, "
                "mae double, best boolean")


def tuned_model_path(spark: SparkSession, folder: str) -> str:
    return f"{job_folder(spark, 'tuned_demand_model', folder)}/model"


def tune_demand_model(spark: SparkSession, folder: str) -> DataFrame:
    """Test each year on models of the years before it, for all settings; store the best one's model of all years.

    The best setting has the smallest mean of its yearly mean absolute errors; of equal ones, the weakest
    penalty. The model that ``train_demand_model`` stored stays as it is.
    """
    rows = modeling.model_frame(featured(spark, folder)).withColumn("period", F.col("year"))
    tests = modeling.forward_tests(rows, list(product(REG_PARAMS, ELASTIC_NETS)))
    if tests.empty:
        log.info("fewer than two years of readings: no setting can be tested")
        return spark.createDataFrame([], TESTS_SCHEMA)
    ranked = tests.groupby(["reg_param", "elastic_net"])["mae"].mean().reset_index().sort_values(["mae", "reg_param", "elastic_net"])
    reg_param, elastic_net = ranked[["reg_param", "elastic_net"]].iloc[0]
    tests["best"] = (tests["reg_param"] == reg_param) & (tests["elastic_net"] == elastic_net)
    log.info("best setting: reg_param %s, elastic_net %s", reg_param, elastic_net)
    model = modeling.fit_demand_model(rows, persist=False, reg_param=float(reg_param), elastic_net=float(elastic_net))
    modeling.save_model(model, tuned_model_path(spark, folder))
    return spark.createDataFrame(tests, TESTS_SCHEMA)


def forecast_meter_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Power of every meter in each hour of the week after the last reading, from a model of its whole history.

    The forecasts are stored in place of the earlier ones.
    """
    rows = featured(spark, folder)
    weights = modeling.fit_group_models(modeling.model_frame(rows, keep=["meter_id"]), ["meter_id"])
    start = rows.agg(F.date_add(F.to_date(F.max("ts")), 1).alias("start")).first()["start"]
    hours = F.sequence(F.lit(start).cast("timestamp_ntz"), F.date_add(F.lit(start), FORECAST_HOURS // 24).cast("timestamp_ntz"),
                       F.expr("INTERVAL 1 HOUR"))
    future = (weights.select("meter_id").distinct()
              .select("meter_id", F.explode(F.slice(hours, 1, FORECAST_HOURS)).alias("ts")).withColumns(calendar_columns("ts")))
    forecasts = modeling.predicted_by_group(future, weights, ["meter_id"]).select("meter_id", "ts", "prediction")
    return replace_table(spark, job_folder(spark, "meter_forecasts", folder), forecasts)


def learn_household_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each household's newest calendar year from the years before.

    The fitted model and its mean absolute error, next to that of plain hourly averages, are stored in place of
    the earlier ones. The model that ``train_demand_model`` stored stays as it is.
    """
    messages = usable_messages(spark, folder)
    newest = messages.agg(F.max(F.year("event_time"))).first()[0]
    past = messages.where(F.year("event_time") < newest)
    base = job_folder(spark, "household_demand", folder)
    cells = replace_table(spark, f"{base}/cells", demand_levels.demand_cells(past))
    if cells.isEmpty():
        raise ValueError("no readings before the newest year: there is nothing to learn from")
    model = replace_table(spark, f"{base}/model", demand_levels.fit_levels(cells))
    predicted = demand_levels.expected_power(messages.where(F.year("event_time") == newest), model)
    errors = replace_table(spark, f"{base}/errors", demand_levels.forecast_errors(predicted, cells)).first()
    log.info("mean absolute error of %s: %s; of hourly averages: %s", newest, errors["mae"], errors["naive_mae"])
    return predicted.select("msg_id", "meter_id", F.col("event_time").alias("ts"), "active_power", "prediction")
