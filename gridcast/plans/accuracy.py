"""Logged forecasts against the loads that were later measured."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    hour,
    lit,
    max_by,
    minute,
    percentile_approx,
    pmod,
    when,
)

from gridcast.functions import metrics
from gridcast.functions.calendar import is_weekend
from gridcast.functions.clock import to_date
from gridcast.functions.horizons import target_time
from gridcast.operators.balance import estimate_num_partitions
from gridcast.operators.columns import alias_columns
from gridcast.plans.calendar import with_holidays
from gridcast.plans.predictions import deduplicate_forecasts, filter_run_rows
from gridcast.plans.staging import deduplicate_readings
from gridcast.schemas import LOAD_KEYS, MODEL_KEYS, RUN_KEYS
from gridcast.sources.load_feed import is_plausible_load

TIE_MARGIN_MW = 1e-6
RESIDUAL_QUANTILES = {"residual_p05": 0.05, "residual_p50": 0.5, "residual_p95": 0.95}
QUANTILE_RANK_ACCURACY = 1000


def join_forecasts_to_actuals(log: DataFrame, load: DataFrame, *more: str) -> DataFrame:
    """Each run's forecasts that have both a ``predicted`` value and an ``actual`` at their target time."""
    known = deduplicate_forecasts(filter_run_rows(log), *more).filter(
        "predicted_load_mw IS NOT NULL"
    )
    aimed = known.withColumn("target_datetime", target_time()).withColumnRenamed(
        "predicted_load_mw", "predicted"
    )
    actuals = deduplicate_readings(load).selectExpr(
        "area_id", "datetime AS target_datetime", "load_mw AS actual"
    )
    return aimed.join(actuals, ["area_id", "target_datetime"])


def with_residuals(log: DataFrame, measured: DataFrame) -> DataFrame:
    """Fill actual minus predicted into every log row, at its own time and at its target time.

    ``measured`` has one ``load_mw`` per area and time. Horizons are whole days, so both actuals lie among the
    area's readings at the row's own time of day, and a single shuffle of the log finds them.
    """
    time = col("datetime")
    actuals = measured.dropna(subset=list(LOAD_KEYS)).selectExpr(
        *LOAD_KEYS, "load_mw AS _actual", "true AS _is_actual"
    )
    both = log.unionByName(actuals, allowMissingColumns=True)
    place = F.hash("area_id", hour(time), minute(time))
    tasks = estimate_num_partitions(log.sparkSession, log.count() + measured.count())
    placed = both.withColumn(
        "_place", pmod(place, lit(tasks)).cast("int")
    ).repartitionById(tasks, "_place")
    aimed = placed.withColumn(
        "_target", when(col("_is_actual"), time).otherwise(target_time())
    )

    def residual_at(moment: str) -> Column:
        return F.max("_actual").over(
            Window.partitionBy("area_id", moment, "_place")
        ) - col("predicted_load_mw")

    filled = aimed.withColumns(
        {
            "residual_mw": residual_at("datetime"),
            "target_residual_mw": residual_at("_target"),
        }
    )
    return filled.filter("_is_actual IS NULL").drop(
        "_actual", "_is_actual", "_place", "_target"
    )


def compute_run_accuracy(log: DataFrame, load: DataFrame) -> DataFrame:
    """RMSE, MAE, both kinds of R squared and the scatter index of every run."""
    return (
        join_forecasts_to_actuals(log, load)
        .groupBy(*RUN_KEYS)
        .agg(*_error_metric_columns("rmse", "mae", "r2", "rsq", "si_pct"))
    )


def daily_errors(log: DataFrame, load: DataFrame) -> DataFrame:
    """Errors per area, horizon and target date, over all runs."""
    target_date = to_date(col("target_datetime")).alias("target_date")
    return (
        join_forecasts_to_actuals(log, load)
        .groupBy(*MODEL_KEYS, target_date)
        .agg(*_error_metric_columns("rmse", "mae", "si_pct"))
    )


def compute_errors_by_calendar(
    log: DataFrame, load: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Errors by horizon, kind of day and hour of the target time, over all areas and runs."""
    time = col("target_datetime")
    day_type = (
        when(col("is_holiday"), "holiday")
        .when(is_weekend(time), "weekend")
        .otherwise("weekday")
    )
    return (
        with_holidays(join_forecasts_to_actuals(log, load), holidays, "target_datetime")
        .groupBy("forecast_horizon", *alias_columns(day_type=day_type, hour=hour(time)))
        .agg(*_error_metric_columns("bias_mw", "mae", "rmse", "si_pct"))
    )


def compare_model_versions(
    log: DataFrame, load: DataFrame, first: str = "v1.0", second: str = "v2.0"
) -> DataFrame:
    """Two model versions on exactly the hours that both have forecast, each by its latest run."""
    is_first = when(
        col("model_version").isin(first, second), col("model_version") == first
    )

    def latest_where(condition: Column) -> Column:
        return max_by("predicted", when(condition, col("model_run_at")))

    hours = (
        join_forecasts_to_actuals(
            log.withColumn("is_first", is_first), load, "is_first"
        )
        .groupBy(*MODEL_KEYS, "target_datetime")
        .agg(
            *alias_columns(
                actual=F.max("actual"),
                v1=latest_where(col("is_first")),
                v2=latest_where(~col("is_first")),
            )
        )
        .filter("v1 IS NOT NULL AND v2 IS NOT NULL")
    )
    errors = {
        f"{measure.__name__}_{side}": measure(col("actual"), col(side))
        for measure in (metrics.rmse, metrics.mae)
        for side in ("v1", "v2")
    }
    lead = col("rmse_v2") - col("rmse_v1")
    winner = (
        when(F.abs(lead) < TIE_MARGIN_MW, "tie").when(lead > 0, first).otherwise(second)
    )
    return (
        hours.groupBy(*MODEL_KEYS)
        .agg(*alias_columns(shared_count=count("*"), **errors))
        .withColumn("winner", winner)
    )


def compute_residual_quantiles(log: DataFrame, load: DataFrame) -> DataFrame:
    """The usual band of errors per area and horizon, from a sketch whose ranks are off by 0.1% at most."""
    band = percentile_approx(
        expr("actual - predicted"),
        list(RESIDUAL_QUANTILES.values()),
        QUANTILE_RANK_ACCURACY,
    )
    quantiles = (
        band[position].alias(name) for position, name in enumerate(RESIDUAL_QUANTILES)
    )
    return (
        join_forecasts_to_actuals(log, load)
        .groupBy(*MODEL_KEYS)
        .agg(count("*").alias("pair_count"), *quantiles)
    )


def cross_check_intertie(flows: DataFrame, load: DataFrame) -> DataFrame:
    """Per area with flows: how they move with its load, and how many flows pass or are stored as load."""
    marked = load.withColumn("is_flow", col("source").eqNullSafe("intertie"))
    both = flows.select(*LOAD_KEYS, "flow_mw").join(
        deduplicate_readings(marked, "is_flow"), list(LOAD_KEYS), "full"
    )
    is_matched = expr("flow_mw IS NOT NULL AND NOT is_flow")
    flow = when(is_matched, col("flow_mw"))
    matched_load = when(is_matched, col("load_mw"))
    figures = alias_columns(
        flow_count=count("flow_mw"),
        plausible_as_load=count_if(is_plausible_load("flow_mw")),
        matched_count=count(flow),
        mean_flow_mw=avg(flow),
        mean_load_mw=avg(matched_load),
        correlation=metrics.correlation(flow, matched_load),
        stored_as_load=count_if("is_flow"),
    )
    return both.groupBy("area_id").agg(*figures).filter("flow_count > 0")


_METRIC_FUNCTIONS = {
    "bias_mw": metrics.bias,
    "mae": metrics.mae,
    "rmse": metrics.rmse,
    "r2": metrics.r_squared,
    "rsq": metrics.squared_correlation,
    "si_pct": metrics.scatter_index,
}


def _error_metric_columns(*names: str) -> list[Column]:
    actual = col("actual")
    predicted = col("predicted")
    return alias_columns(
        pair_count=count("*"),
        **{name: _METRIC_FUNCTIONS[name](actual, predicted) for name in names},
    )
