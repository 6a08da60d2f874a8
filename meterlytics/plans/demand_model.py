"""Training, storing, evaluating and applying the elastic-net demand model.

Model rows are featured readings with all five features and the target
present. The 80/20 split is a seeded hash of the reading key, so training,
evaluation and export jobs agree on the test rows without sharing state. The
fitted model, the metrics document and the test predictions are
stored under the job folder of the input (see ``sources.storage``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics import settings
from meterlytics.operators import modeling, sampling, statistics
from meterlytics.plans.readings import FEATURED_READINGS_SQL, featured, readings_version
from meterlytics.sources.metrics_store import read_metrics, write_metrics
from meterlytics.sources.storage import job_folder

log = logging.getLogger(__name__)

KEY = list(settings.READING_KEY)
PREDICTION_SCHEMA = "meter_id bigint, date_str string, time_str string, active_power double, prediction double"


def model_folder(spark: SparkSession, folder: str) -> str:
    """Where the model of the present readings and its results are kept."""
    return f"{job_folder(spark, 'demand_model', folder)}/{readings_version(spark, folder)}"


def split_rows(featured_df: DataFrame) -> DataFrame:
    """Model rows with their reading key and the ``is_train`` flag."""
    return modeling.with_split(modeling.model_frame(featured_df, keep=KEY))


def fit_and_store(spark: SparkSession, featured_df: DataFrame, model_path: str):
    """Fit on the training rows, log both sizes, store the model (replacing an earlier copy).

    The model rows are first written next to the model and read back, so the
    size count and the fitting passes scan a compact stored table instead of
    re-deriving the readings, and no pass depends on cached executor memory.
    """
    stage = f"{model_path}_rows"
    model_rows(featured_df).write.mode("overwrite").parquet(stage)
    model = fit_model(spark.read.parquet(stage), staged=True)
    modeling.save_model(model, model_path)
    return model


def model_rows(featured_df: DataFrame) -> DataFrame:
    """The five features, the target and the split flag of every model row."""
    return split_rows(featured_df).select(*settings.FEATURES, settings.TARGET, "is_train")


def fit_model(rows: DataFrame, staged: bool = False):
    """Fit on the training part of ``rows`` (from ``model_rows``) and log both sizes.

    An empty model frame is an error. Rows that are not ``staged`` in a stored
    table are persisted for the count and the fitting passes.
    """
    if not staged:
        rows = rows.persist()
    try:
        sizes = modeling.split_sizes(rows).first()
        log.info("model rows %s: %s training, %s test",
                 sizes["model_rows"], sizes["train_rows"], sizes["test_rows"])
        if sizes["train_rows"] == 0:
            raise ValueError("the model frame has no rows to train on")
        return modeling.fit_demand_model(rows.where("is_train"), persist=not staged, check_empty=False)
    finally:
        if not staged:
            rows.unpersist()


def stored_model(spark: SparkSession, folder: str):
    """The stored model of ``folder``'s present readings, fitted and stored first when there is none yet."""
    path = f"{model_folder(spark, folder)}/model"
    return modeling.load_model(path) or fit_and_store(spark, featured(spark, folder), path)


def test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Key, hour, active_power and prediction of every held-out model row."""
    model = stored_model(spark, folder)
    test = split_rows(featured(spark, folder)).where(~F.col("is_train"))
    return modeling.score(model, test, [*KEY, "hour", "active_power"])


def model_frame(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.model_frame(featured(spark, folder))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.split_sizes(split_rows(featured(spark, folder)))


def feature_scaling_stats(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.scaling_stats(split_rows(featured(spark, folder)).where("is_train"))


def train_demand_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the pooled model, store it (replacing an earlier copy) and return its raw-unit weights."""
    model = fit_and_store(spark, featured(spark, folder), f"{model_folder(spark, folder)}/model")
    return modeling.weights_frame(spark, modeling.raw_weights(model))


def evaluate_demand_model(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics of the stored model on the held-out rows, also written as a JSON document."""
    metrics = modeling.regression_metrics(test_predictions(spark, folder))
    row = metrics.first()
    result = spark.createDataFrame([row], metrics.schema)
    write_metrics(result, f"{model_folder(spark, folder)}/metrics")
    log.info("test rows %s: rmse %s, r2 %s, mae %s", row["test_rows"], row["rmse"], row["r2"], row["mae"])
    return result


def export_test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Write key, actual and predicted power of every held-out row as CSV; return what was written."""
    path = f"{model_folder(spark, folder)}/test_predictions"
    out = test_predictions(spark, folder).select(*KEY, "active_power", "prediction")
    out.write.mode("overwrite").option("header", True).csv(path)
    return spark.read.schema(PREDICTION_SCHEMA).option("header", True).csv(path)


def score_featured_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The stored model applied to every featured reading, training rows included."""
    model = stored_model(spark, folder)
    return modeling.score(model, featured(spark, folder), [*KEY, "active_power"])


def prediction_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Actual against predicted power for up to 1,000 featured readings.

    Without a stored model the prediction falls back to the actual value and
    ``is_fallback`` is true.
    """
    rows = sampling.deterministic_sample(featured(spark, folder), 1000)
    model = modeling.load_model(f"{model_folder(spark, folder)}/model")
    if model is None:
        return rows.select(*KEY, F.col("active_power").alias("actual"), F.col("active_power").alias("predicted"),
                           F.lit(True).alias("is_fallback"))
    return modeling.score(model, rows, [*KEY, "active_power"]).select(
        *KEY, F.col("active_power").alias("actual"), F.col("prediction").alias("predicted"),
        F.lit(False).alias("is_fallback"))


def prediction_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.prediction_bounds(test_predictions(spark, folder))


def error_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.error_by_group(test_predictions(spark, folder), ["hour"])


def meter_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE, MAE and mean actual power of the pooled model per meter's held-out rows."""
    pred = test_predictions(spark, folder)
    err = F.col("prediction") - F.col("active_power")
    return pred.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("test_rows"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"), F.avg("active_power").alias("mean_actual"))


def load_stored_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The stored metrics document read back as one typed row; nulls when none is stored."""
    return read_metrics(spark, f"{model_folder(spark, folder)}/metrics")


def kpi_report(spark: SparkSession, folder: str) -> DataFrame:
    """One dashboard row of rounded power statistics and model metrics.

    Both inputs are single-row aggregates; rounding is half away from zero on
    the exact binary value of each statistic.
    """
    h = statistics.headline_stats(featured(spark, folder)).first()
    m = evaluate_demand_model(spark, folder).first()
    r = modeling.round_half_away
    row = (h["total_records"], r(h["total_power"], 1, scale=-3), r(h["mean"], 2), r(h["min"], 2), r(h["max"], 2),
           r(h["stddev"], 2), r(m["rmse"], 3), r(m["mae"], 3), r(m["r2"], 1, scale=2))
    schema = ("total_records bigint, total_power_k double, mean double, min double, max double, stddev double, "
              "rmse double, mae double, r2_percent double")
    return spark.createDataFrame([row], schema)


def train_meter_models(spark: SparkSession, folder: str) -> DataFrame:
    """One elastic-net model per meter on its training rows, stored as a weights table."""
    train = modeling.with_split(modeling.model_frame(featured(spark, folder), keep=KEY)).where("is_train")
    weights = modeling.fit_group_models(train, ["meter_id"])
    path = f"{job_folder(spark, 'meter_models', folder)}/weights"
    weights.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


MODEL_FRAME_SQL = f"""
WITH featured AS ({FEATURED_READINGS_SQL})
SELECT hour, day_of_week, month, year, is_peak, active_power FROM featured
WHERE hour IS NOT NULL AND day_of_week IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL
  AND is_peak IS NOT NULL AND active_power IS NOT NULL AND NOT isnan(active_power)
"""
