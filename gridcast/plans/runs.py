"""Training run history, rankings, status and alerts, derived from the prediction log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    format_string,
    lag,
    lit,
    nullif,
    regexp_replace,
    row_number,
    when,
)

from gridcast.checkpoints import materialize
from gridcast.functions.grades import target_status
from gridcast.functions.horizons import (
    RMSE_TARGET_MW,
    SI_TARGET_PCT,
    VARIANT_RMSE_TARGET_MW,
    lookup_by_horizon,
)
from gridcast.functions.metrics import for_display
from gridcast.operators.columns import alias_columns
from gridcast.operators.picking import last_per_key, descending_id
from gridcast.operators.series import with_series_windows, with_preceding_max
from gridcast.plans.predictions import filter_run_rows
from gridcast.schemas import MODEL_KEYS, RUN_KEYS

DEFAULT_ALGORITHM = "boosted_trees"


def compute_run_performance(log: DataFrame, horizon: str | None = None) -> DataFrame:
    """Compute each run's prediction count and reported errors; ``recency`` is 1 for the latest per area and horizon."""
    runs = (
        filter_run_rows(log, horizon)
        .groupBy(*RUN_KEYS)
        .agg(
            *alias_columns(
                prediction_count=count("*"),
                avg_rmse=avg("run_rmse"),
                avg_si_pct=avg("run_si_pct"),
                first_datetime=F.min("datetime"),
                last_datetime=F.max("datetime"),
            )
        )
    )
    numbered_runs = with_series_windows(runs, MODEL_KEYS, time="model_run_at")
    return numbered_runs.selectExpr(
        *runs.columns, "CAST(series_rows - row_no + 1 AS int) AS recency"
    )


def summarize_prediction_log(log: DataFrame) -> DataFrame:
    """Summarize the prediction log by area and horizon, including unknown horizons."""
    return log.groupBy(*MODEL_KEYS).agg(
        *alias_columns(
            row_count=count("*"),
            run_count=count_distinct("model_run_at"),
            last_run_at=F.max("model_run_at"),
            rows_without_algorithm=count_if(col("model_algorithm").isNull()),
            weather_rows=count_if("use_weather"),
            predicted_sum=F.sum("predicted_load_mw"),
        )
    )


def compute_horizon_performance(
    log: DataFrame, horizon: str | None = None
) -> DataFrame:
    """Return the latest run's reported errors and targets per area and horizon. An error of 0 is treated as missing."""

    def reported_metric(name: str) -> Column:
        return when(avg(name) != 0, for_display(avg(name)))

    runs = (
        filter_run_rows(log, horizon)
        .groupBy(*MODEL_KEYS, col("model_run_at").alias("latest_run_at"))
        .agg(
            *alias_columns(
                prediction_count=count("*"),
                rmse=reported_metric("run_rmse"),
                si_pct=reported_metric("run_si_pct"),
            )
        )
    )
    targets = {
        "rmse_target": lookup_by_horizon(RMSE_TARGET_MW),
        "si_target_pct": lookup_by_horizon(SI_TARGET_PCT),
    }
    return last_per_key(runs, MODEL_KEYS, "latest_run_at").withColumns(targets)


def rank_variants(log: DataFrame, by_algorithm: bool = False) -> DataFrame:
    """Rank each configuration's latest run by RMSE within its area and horizon, and grade it against the target.

    A configuration is a combination of the weather and rolling feature flags, so a newer run supersedes
    an older one even if the algorithm differs. With ``by_algorithm``, each algorithm gets its own entry.
    """
    variant_keys = [
        *MODEL_KEYS,
        "use_weather",
        "use_rolling",
        *(["model_algorithm"] if by_algorithm else []),
    ]
    run_rows = filter_run_rows(log).fillna(False, ["use_weather", "use_rolling"])
    latest_runs = _first_row_of_latest_run(
        run_rows, variant_keys, "model_algorithm", "run_rmse", "run_si_pct"
    )

    config_key = expr(
        "concat(forecast_horizon, '_W', int(use_weather), '_R', int(use_rolling))"
    )
    if by_algorithm:
        config_key = concat_ws("_", config_key, "model_algorithm")
    algorithm_label = regexp_replace("model_algorithm", "^([^_]*)_", "$1 ")
    label = concat(
        algorithm_label,
        expr("IF(use_weather, ' (W)', ' (B)')"),
        expr("IF(use_rolling, '+R', '')"),
    )
    rank_window = Window.partitionBy(*MODEL_KEYS).orderBy(
        asc_nulls_last("run_rmse"), config_key
    )
    target = lookup_by_horizon(VARIANT_RMSE_TARGET_MW)
    return latest_runs.select(
        "area_id",
        config_key.alias("config_key"),
        "forecast_horizon",
        "model_run_at",
        label.alias("label"),
        "run_rmse",
        "run_si_pct",
        *alias_columns(
            position=row_number().over(rank_window),
            rmse_target=target,
            status=target_status(col("run_rmse"), target),
        ),
    )


def get_model_status(log: DataFrame) -> DataFrame:
    """Return the current model for each area and horizon, based on the latest run."""
    model_columns = ("model_version", "model_algorithm", "run_rmse", "run_si_pct")
    algorithm = coalesce(
        nullif(col("model_algorithm"), lit("")), lit(DEFAULT_ALGORITHM)
    )
    return _first_row_of_latest_run(
        filter_run_rows(log), list(MODEL_KEYS), *model_columns
    ).select(
        *RUN_KEYS,
        *model_columns,
        format_string("model_%s_%s.json", "forecast_horizon", algorithm).alias(
            "artifact_name"
        ),
        count("*").over(Window.partitionBy("area_id")).cast("int").alias("model_count"),
    )


def degradation_alerts(log: DataFrame) -> DataFrame:
    """Return runs whose reported scatter index exceeds the target, with a running count of consecutive breaches."""
    rows_with_si = filter_run_rows(log).filter("run_si_pct IS NOT NULL")
    runs = materialize(
        rows_with_si.groupBy(*RUN_KEYS).agg(F.max("run_si_pct").alias("si_pct"))
    )
    numbered_runs = with_series_windows(
        runs.withColumn("si_target_pct", lookup_by_horizon(SI_TARGET_PCT)),
        MODEL_KEYS,
        lambda window: {"previous_si_pct": lag("si_pct").over(window)},
        before=1,
        time="model_run_at",
    )
    on_target = expr("si_pct <= si_target_pct")
    run_history = with_preceding_max(
        materialize(numbered_runs),
        MODEL_KEYS,
        "model_run_at",
        when(on_target, col("row_no")),
        "last_on_target",
    )
    return run_history.filter(~on_target).selectExpr(
        *RUN_KEYS,
        "si_pct",
        "si_target_pct",
        "previous_si_pct",
        "CAST(row_no - coalesce(last_on_target, 0) AS int) AS streak",
        "row_no = series_rows AS is_latest",
    )


def _first_row_of_latest_run(
    df: DataFrame, keys: list[str], *columns: str
) -> DataFrame:
    selected_columns = dict.fromkeys([*keys, "model_run_at", "pred_id", *columns])
    return last_per_key(
        df.select(*selected_columns), keys, "model_run_at", descending_id("pred_id")
    )
