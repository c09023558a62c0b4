"""Build labelled training data from readings: features, targets, the chronological split and folds.

Offsets are measured in rows, not hours. Lags and leads for all horizons are computed in one pass
over the series, and the rows are then exploded by horizon without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    expr,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
)

from gridcast.functions.calendar import calendar_encodings, calendar_fields, season
from gridcast.functions.clock import timestamp_lit
from gridcast.functions.horizons import ALL_HORIZONS, HORIZON_HOURS, lookup_by_horizon
from gridcast.functions.weather import impute_weather, imputed_weather_features
from gridcast.operators.balance import attach
from gridcast.operators.columns import alias_columns
from gridcast.operators.series import with_series_windows
from gridcast.schemas import LOAD_KEYS

TRAINING_YEARS = 2
MIN_TRAINING_READINGS = 1000
TRAIN_PERCENT = 80
FOLDS = 3
ROLLING_READINGS = 24
CUTOFF_RANK_ACCURACY = 1000

# Model input features, by group.
BASE_INPUTS = (
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
    "month_sin",
    "month_cos",
    "is_weekend",
    "is_peak_hour",
    "is_holiday",
    "lag_horizon",
)
WEATHER_INPUTS = (
    "temp_c",
    "windspeed_kmh",
    "precip_mm",
    "hdd_flag",
    "cdd_flag",
    "windchill",
    "temp_squared",
)
ROLLING_INPUTS = {"temp_rolling_24h": "temp_c", "wind_rolling_24h": "windspeed_kmh"}

# Maps each horizon-specific column to its prefix in the wide format produced by ``with_shifts``.
SHIFTS = {
    "lag_horizon": "lag",
    "target_load": "target",
    "target_datetime": "target_time",
    "week_before_target": "week_before_target",
}


def get_input_names(use_weather: bool = True, use_rolling: bool = False) -> list[str]:
    """Return the feature names for a configuration. Rolling means are included only if weather is enabled."""
    if not use_weather:
        return list(BASE_INPUTS)
    return [*BASE_INPUTS, *WEATHER_INPUTS, *(ROLLING_INPUTS if use_rolling else ())]


def filter_training_window(df: DataFrame, now: datetime) -> DataFrame:
    """Keep rows from the last two years, plus any future-dated rows."""
    return df.filter(
        col("datetime") >= timestamp_lit(now) - expr(f"INTERVAL {TRAINING_YEARS} YEARS")
    )


def train_size(labelled_count: Column) -> Column:
    """Return the training set size, using integer arithmetic to avoid floating-point error."""
    return _integer_divide(labelled_count * TRAIN_PERCENT, lit(100))


def build_calendar_features(df: DataFrame) -> DataFrame:
    timestamp = col("datetime")
    return df.select(
        *LOAD_KEYS,
        *alias_columns(
            **calendar_fields(timestamp),
            **calendar_encodings(timestamp),
            season=season(timestamp),
        ),
    )


def build_weather_features(df: DataFrame) -> DataFrame:
    """Build imputed, derived and rolling-mean features from readings that include weather measures."""
    rolling_df = with_series_windows(
        df, ["area_id"], _rolling_means, before=ROLLING_READINGS - 1
    )
    return rolling_df.select(
        *LOAD_KEYS, *alias_columns(**imputed_weather_features()), *ROLLING_INPUTS
    )


def with_shifts(
    df: DataFrame, use_rolling: bool = False, exclude: Sequence[str] = ()
) -> DataFrame:
    """Add per-area row numbers and the lag and lead columns for each horizon.

    ``exclude`` lists the ``SHIFTS`` that are unused downstream and would only widen the stored rows.
    """

    def build_shift_columns(window: WindowSpec) -> dict[str, Column]:
        columns = _rolling_means(window) if use_rolling else {}
        for horizon, steps in HORIZON_HOURS.items():
            columns[f"lag_{horizon}"] = lag("load_mw", steps).over(window)
            columns[f"target_{horizon}"] = lead("load_mw", steps).over(window)
            columns[f"target_time_{horizon}"] = lead("datetime", steps).over(window)
            columns[f"week_before_target_{horizon}"] = lag(
                "load_mw", max_offset - steps
            ).over(window)
        return {
            name: column
            for name, column in columns.items()
            if name not in excluded_columns
        }

    excluded_columns = {
        f"{SHIFTS[name]}_{horizon}" for name in exclude for horizon in HORIZON_HOURS
    }
    max_offset = HORIZON_HOURS["H3"]
    return with_series_windows(
        df, ["area_id"], build_shift_columns, before=max_offset, after=max_offset
    )


def find_areas_with_insufficient_readings(
    shifted_df: DataFrame, areas_df: DataFrame, min_readings: int
) -> DataFrame:
    """Return reading counts for areas with too little data to train on, including areas with no readings."""
    series_lengths_df = shifted_df.filter("row_no = 1").select("area_id", "series_rows")
    all_areas_df = series_lengths_df.unionByName(
        areas_df.selectExpr("area_id", "0 AS series_rows")
    )
    counts_df = all_areas_df.groupBy("area_id").agg(
        F.max("series_rows").alias("readings")
    )
    return counts_df.filter(col("readings") < min_readings)


def explode_horizons(
    shifted_df: DataFrame,
    horizons: Sequence[str] = ALL_HORIZONS,
    min_readings: int = MIN_TRAINING_READINGS,
) -> DataFrame:
    """Explode shifted readings to one row per reading and horizon, for areas with enough readings.

    The latest readings have no ``target_load`` yet. The earliest 80% of the labelled rows are marked
    ``is_train`` and split into contiguous folds.
    """
    prefixes = {
        name: prefix
        for name, prefix in SHIFTS.items()
        if f"{prefix}_{ALL_HORIZONS[0]}" in shifted_df.columns
    }
    horizon_structs = (
        struct(
            lit(horizon).alias("forecast_horizon"),
            *(
                col(f"{prefix}_{horizon}").alias(name)
                for name, prefix in prefixes.items()
            ),
        )
        for horizon in horizons
    )
    per_horizon_columns = (
        f"{prefix}_{horizon}"
        for prefix in prefixes.values()
        for horizon in ALL_HORIZONS
    )
    exploded_df = shifted_df.filter(col("series_rows") >= min_readings).select(
        "*", inline(array(*horizon_structs))
    )
    with_train_size_df = exploded_df.drop(*per_horizon_columns).withColumn(
        "train_rows", train_size(col("series_rows") - lookup_by_horizon(HORIZON_HOURS))
    )
    is_train = col("row_no") <= col("train_rows")
    return with_train_size_df.withColumns(
        {"is_train": is_train, "fold": when(is_train, _fold_number())}
    )


def filter_labelled(df: DataFrame) -> DataFrame:
    return df.filter("target_load IS NOT NULL")


def build_supervised_dataset(
    df: DataFrame, min_readings: int = MIN_TRAINING_READINGS
) -> DataFrame:
    """Build the labelled dataset for all horizons from load readings."""
    return filter_labelled(explode_horizons(with_shifts(df), min_readings=min_readings))


def with_inputs_by_horizon(
    shifted_df: DataFrame,
    feature_names: Sequence[str],
    horizons: Sequence[str] = ALL_HORIZONS,
    min_readings: int = MIN_TRAINING_READINGS,
) -> DataFrame:
    """Apply ``explode_horizons`` and include the requested features as non-null doubles."""
    feature_exprs = {
        **calendar_encodings(col("datetime")),
        **imputed_weather_features(),
        "is_holiday": (
            col("is_holiday").eqNullSafe(True)
            if "is_holiday" in shifted_df.columns
            else lit(False)
        ),
    }
    shared_features = {
        name: feature_exprs.get(name, col(name)).cast("double")
        for name in feature_names
        if name != "lag_horizon"
    }
    return explode_horizons(
        shifted_df.withColumns(shared_features), horizons, min_readings
    ).fillna({"lag_horizon": 0.0})


def check_training_readiness(
    df: DataFrame, areas_df: DataFrame, min_readings: int = MIN_TRAINING_READINGS
) -> DataFrame:
    """Report whether each area and horizon has enough history, along with its train and test set sizes."""

    def count_labelled_rows(count_col: str, steps: Column | int) -> Column:
        return greatest(col(count_col) - steps, lit(0))

    def get_first_test_time(steps: int) -> Column:
        is_first_test_row = (
            col("row_no") == train_size(count_labelled_rows("series_rows", steps)) + 1
        )
        return F.min(
            when(is_first_test_row & (col("series_rows") > steps), col("datetime"))
        )

    numbered_df = with_series_windows(df, ["area_id"])
    history_stats_df = numbered_df.groupBy("area_id").agg(
        *alias_columns(
            readings=count("*"), earliest=F.min("datetime"), latest=F.max("datetime")
        ),
        *(
            get_first_test_time(steps).alias(horizon)
            for horizon, steps in HORIZON_HOURS.items()
        ),
    )
    all_areas_df = (
        areas_df.select("area_id")
        .join(history_stats_df, "area_id", "left")
        .fillna({"readings": 0})
    )
    stat_columns = ["readings", "earliest", "latest"]
    per_model_df = all_areas_df.unpivot(
        ["area_id", *stat_columns], list(ALL_HORIZONS), "forecast_horizon", "first_test"
    )
    labelled_count = count_labelled_rows("readings", lookup_by_horizon(HORIZON_HOURS))
    return per_model_df.select(
        "area_id",
        "forecast_horizon",
        *stat_columns,
        *alias_columns(
            is_ready=col("readings") >= min_readings,
            labelled_rows=labelled_count,
            train_rows=train_size(labelled_count),
            test_rows=labelled_count - train_size(labelled_count),
            first_test_datetime=col("first_test"),
        ),
    )


def estimate_split_cutoff(
    df: DataFrame, min_readings: int = MIN_TRAINING_READINGS
) -> DataFrame:
    """Estimate each area's 80/20 split timestamp to within 0.1%, using an approximate percentile to avoid a sort."""
    timestamps_df = df.select(*LOAD_KEYS)
    cutoff = percentile_approx("datetime", TRAIN_PERCENT / 100, CUTOFF_RANK_ACCURACY)
    cutoffs_df = timestamps_df.groupBy("area_id").agg(
        *alias_columns(readings=count("*"), cutoff=cutoff)
    )
    return (
        attach(
            timestamps_df,
            cutoffs_df.filter(col("readings") >= min_readings),
            ["area_id"],
        )
        .groupBy("area_id", "readings", "cutoff")
        .agg(
            expr("count_if(datetime <= cutoff) AS train_rows"),
            expr("count_if(datetime > cutoff) AS test_rows"),
        )
    )


def _rolling_means(window: WindowSpec) -> dict[str, Column]:
    rolling_window = window.rowsBetween(1 - ROLLING_READINGS, 0)
    imputed = impute_weather()
    row_count = least(row_number().over(window), lit(ROLLING_READINGS))
    return {
        name: F.round(F.sum(imputed[measure]).over(rolling_window) / row_count, 6)
        for name, measure in ROLLING_INPUTS.items()
    }


def _fold_number() -> Column:
    """Return a training row's fold number. Folds are contiguous, and the remainder goes to the earliest folds."""
    fold_size = _integer_divide(col("train_rows"), lit(FOLDS))
    remainder = col("train_rows") % FOLDS
    fold_ends = (
        fold_size * fold + least(remainder, lit(fold)) for fold in range(1, FOLDS)
    )
    return sum(((col("row_no") > end).cast("int") for end in fold_ends), lit(1))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend.cast("bigint"), divisor.cast("bigint"))
