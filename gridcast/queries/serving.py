"""Dashboard queries for actuals, predictions and model status."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridcast.jobs.prediction_log import get_latest_runs
from gridcast.plans import actuals, predictions, runs
from gridcast.queries import SNAPSHOT_TIME
from gridcast.storage.warehouse import Warehouse


def actuals_in_range(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the latest readings from the last seven days, limited to 1000 per area."""
    return actuals.get_actuals_in_range(
        Warehouse.over(spark, data_dir).read("stg_load"), now
    )


def recent_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest readings per area as a quick check that extracts are running."""
    return actuals.get_latest_readings(
        Warehouse.over(spark, data_dir).read("stg_load"), predictions.RECENT_ROWS
    )


def latest_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each area."""
    return actuals.get_latest_actual(Warehouse.over(spark, data_dir).read("stg_load"))


def history_tail(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each area's first 100 readings starting 24 hours before ``now``, to initialize a live chart."""
    return actuals.get_history_tail(
        Warehouse.over(spark, data_dir).read("stg_load"), now
    )


def load_summary(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the count, minimum, maximum and mean of each area's load over the last 30 days."""
    return actuals.summarize_load(Warehouse.over(spark, data_dir).read("stg_load"), now)


def data_explorer(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each area's 50 most recent readings with its latest actual and 30-day statistics."""
    return actuals.build_data_explorer(
        Warehouse.over(spark, data_dir).read("stg_load"), now
    )


def predictions_latest_run(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each latest run's predictions from a week before to a week after ``now``, newest first."""
    warehouse = Warehouse.over(spark, data_dir)
    return predictions.get_predictions_in_range(
        warehouse.read("model_predictions"), now, run_times=get_latest_runs(warehouse)
    )


def predictions_all_runs(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return all runs' predictions from a week before to a week after ``now``, showing each hour's revisions."""
    return predictions.get_all_predictions(
        Warehouse.over(spark, data_dir).read("model_predictions"), now
    )


def predictions_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's predictions from boosted trees with weather but no rolling features, oldest first."""
    predictions_df = Warehouse.over(spark, data_dir).read("model_predictions")
    return predictions.get_predictions_by_config(
        predictions_df, "boosted_trees", use_weather=True, use_rolling=False
    )


def latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction with the latest timestamp for each area and horizon."""
    return predictions.get_latest_prediction(
        Warehouse.over(spark, data_dir).read("model_predictions")
    )


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently generated predictions per area as a quick check that training is running."""
    return predictions.get_recent_predictions(
        Warehouse.over(spark, data_dir).read("model_predictions")
    )


def forecast_vs_actual(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return seven days of chart data per area, comparing actual load with the latest day-ahead run."""
    warehouse = Warehouse.over(spark, data_dir)
    load_df = warehouse.read("stg_load")
    predictions_df = warehouse.read("model_predictions")
    return predictions.forecast_vs_actual(
        load_df, predictions_df, now, run_times=get_latest_runs(warehouse)
    )


def forecast_vs_actual_at_target(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the seven-day forecast vs. actual data with no row limit and predictions aligned to their target hour."""
    warehouse = Warehouse.over(spark, data_dir)
    load_df = warehouse.read("stg_load")
    predictions_df = warehouse.read("model_predictions")
    return predictions.forecast_vs_actual_at_target(
        load_df, predictions_df, now, run_times=get_latest_runs(warehouse)
    )


def horizon_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each latest run's reported error metrics alongside the accuracy targets."""
    return runs.compute_horizon_performance(
        Warehouse.over(spark, data_dir).read("model_predictions")
    )


def model_variant_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and grade the latest run of each feature configuration within its area and horizon."""
    return runs.rank_variants(Warehouse.over(spark, data_dir).read("model_predictions"))


def model_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version, algorithm, run timestamp and error metrics of the model serving each area and horizon."""
    return runs.get_model_status(
        Warehouse.over(spark, data_dir).read("model_predictions")
    )
