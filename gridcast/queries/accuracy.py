"""Accuracy of logged runs, based on their reported metrics and on later actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.functions.horizons import target_time
from gridcast.jobs import maintenance, reports
from gridcast.plans import accuracy, runs
from gridcast.schemas import MODEL_KEYS
from gridcast.storage.warehouse import Warehouse


def run_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction count and reported errors of each training run, ranked by recency."""
    return runs.compute_run_performance(
        Warehouse.over(spark, data_dir).read("model_predictions")
    )


def degradation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an alert for each run whose scatter index exceeds the target, with the count of consecutive breaches."""
    return reports.degradation_alerts(Warehouse.over(spark, data_dir))


def backfill_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill residuals (actual minus predicted) in the log and return every prediction with both residual columns."""
    log = maintenance.backfill_residuals(Warehouse.over(spark, data_dir))
    predictions = log.withColumn("target_datetime", target_time())
    return predictions.select(
        "pred_id",
        *MODEL_KEYS,
        "datetime",
        "predicted_load_mw",
        "residual_mw",
        "target_datetime",
        "target_residual_mw",
    )


def run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's RMSE, MAE, R squared, squared correlation and scatter index against actual load."""
    warehouse = Warehouse.over(spark, data_dir)
    return accuracy.compute_run_accuracy(
        warehouse.read("model_predictions"), warehouse.read("stg_load")
    )


def error_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forecast errors by horizon, day type and hour."""
    warehouse = Warehouse.over(spark, data_dir)
    return accuracy.compute_errors_by_calendar(
        *map(warehouse.read, ("model_predictions", "stg_load", "holiday_dates"))
    )


def version_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two model versions on the hours that both have forecast."""
    warehouse = Warehouse.over(spark, data_dir)
    return accuracy.compare_model_versions(
        warehouse.read("model_predictions"), warehouse.read("stg_load")
    )


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 5th, 50th and 95th percentiles of the residuals per area and horizon."""
    warehouse = Warehouse.over(spark, data_dir)
    return accuracy.compute_residual_quantiles(
        warehouse.read("model_predictions"), warehouse.read("stg_load")
    )
