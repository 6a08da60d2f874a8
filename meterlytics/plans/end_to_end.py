"""The whole batch job: ingest, validate, clean, feature, store, train, evaluate, export.

The raw table is scanned once to build and store the featured table; every
later stage reads the stored Parquet, so cleaning never runs twice. Outputs
(featured table, model, metrics document, test predictions) are written with
overwrite, so a rerun after a stop replaces them and never appends. Validation
failures raise before anything is written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.operators import cleaning, modeling
from meterlytics.plans.demand_model import KEY, split_rows
from meterlytics.plans.readings import raw_readings
from meterlytics.sources.metrics_store import write_metrics
from meterlytics.sources.storage import job_folder

log = logging.getLogger(__name__)

RUN_SCHEMA = ("raw_rows bigint, featured_rows bigint, train_rows bigint, test_rows bigint, "
              "rmse double, r2 double, mae double")


def run_pipeline(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Run every stage over ``raw``, writing under ``out``; returns the run's one-row report."""
    report = cleaning.validate_readings(raw).first()
    log.info("raw readings: %s rows, %s columns", report["rows"], report["column_count"])

    featured_path = f"{out}/featured"
    cleaning.featured_readings(raw).write.mode("overwrite").parquet(featured_path)
    featured = spark.read.parquet(featured_path)
    featured_rows = featured.count()
    log.info("featured readings stored: %s rows", featured_rows)

    # Later stages read the stored featured table; each pass is a pruned Parquet scan.
    rows = split_rows(featured)
    sizes = modeling.split_sizes(rows).first()
    log.info("model rows %s: %s training, %s test", sizes["model_rows"], sizes["train_rows"], sizes["test_rows"])
    if sizes["train_rows"] == 0:
        raise ValueError("the model frame has no rows to train on")
    model = modeling.fit_demand_model(rows.where("is_train"), persist=False, check_empty=False)
    modeling.save_model(model, f"{out}/model")
    predictions = modeling.score(model, rows.where(~F.col("is_train")), [*KEY, "active_power"])
    metrics = modeling.regression_metrics(predictions).first()
    predictions.write.mode("overwrite").option("header", True).csv(f"{out}/test_predictions")

    metrics_df = spark.createDataFrame([metrics], "test_rows bigint, rmse double, r2 double, mae double")
    write_metrics(metrics_df, f"{out}/metrics")
    log.info("metrics: rmse %s, r2 %s, mae %s", metrics["rmse"], metrics["r2"], metrics["mae"])

    row = (report["rows"], featured_rows, sizes["train_rows"], sizes["test_rows"],
           metrics["rmse"], metrics["r2"], metrics["mae"])
    return spark.createDataFrame([row], RUN_SCHEMA)


def end_to_end_run(spark: SparkSession, folder: str) -> DataFrame:
    return run_pipeline(spark, raw_readings(spark, folder), job_folder(spark, "end_to_end", folder))
