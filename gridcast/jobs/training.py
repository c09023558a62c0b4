"""Train, evaluate and save one model per area and horizon, and log the predictions."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit

from gridcast.arguments import validate_choice, checked_horizon, wall_clock
from gridcast.checkpoints import materialize
from gridcast.functions.clock import timestamp_lit
from gridcast.functions.horizons import ALL_HORIZONS
from gridcast.functions.weather import WEATHER_MEASURES
from gridcast.jobs import prediction_log
from gridcast.jobs.fact import read_refreshed_fact
from gridcast.models.catalog import GRIDS, LEARNERS
from gridcast.models.evaluation import cross_validate, holdout_errors
from gridcast.operators.balance import attach
from gridcast.parallel import side_by_side
from gridcast.plans import fact, features, staging
from gridcast.schemas import LOAD_KEYS, MODEL_KEYS
from gridcast.storage.warehouse import Warehouse
from gridcast.storage.writes import upsert_into

log = logging.getLogger(__name__)

MODEL_VERSION = "v2.0"
EXAMPLE_COLUMNS = (*MODEL_KEYS, "datetime", "row_no", "is_train", "target_load")


@dataclass(frozen=True)
class TrainingOptions:
    """Training configuration. Rolling features require weather features; least squares has no hyperparameters."""

    algorithm: str = "boosted_trees"
    horizons: Sequence[str] = ALL_HORIZONS
    tune: bool = False
    use_weather: bool = True
    use_rolling: bool = False
    min_readings: int = features.MIN_TRAINING_READINGS

    def __post_init__(self) -> None:
        validate_choice("algorithm", self.algorithm, LEARNERS)
        object.__setattr__(
            self, "horizons", tuple(dict.fromkeys(map(checked_horizon, self.horizons)))
        )
        object.__setattr__(self, "use_rolling", self.use_rolling and self.use_weather)

    @property
    def inputs(self) -> list[str]:
        return features.get_input_names(self.use_weather, self.use_rolling)

    def description(self) -> dict[str, Column]:
        """Return the training metadata columns stored with logged predictions and saved models."""
        return {
            "model_version": lit(MODEL_VERSION),
            "model_algorithm": lit(self.algorithm),
            "use_weather": lit(self.use_weather),
            "use_rolling": lit(self.use_rolling),
        }


@dataclass(frozen=True)
class TrainingRun:
    models: DataFrame
    """The fitted models, before saving."""
    errors: DataFrame
    """One row per model with its test errors."""
    predictions: DataFrame
    """The scored rows, each with its model's test errors."""
    logged: DataFrame
    """The rows that the run added to the prediction log."""
    trials: DataFrame | None = None
    """The validation scores of each hyperparameter combination, if tuning was run."""


def train(
    warehouse: Warehouse, now: datetime, options: TrainingOptions = TrainingOptions()
) -> TrainingRun:
    """Fit on the earliest 80% of each area's labelled readings, test on the rest, and log predictions for all."""
    learner = LEARNERS[options.algorithm]
    input_cols = options.inputs
    examples = features.filter_labelled(build_examples(warehouse, now, options))
    train_df = examples.filter("is_train")
    trials = None
    if options.tune and options.algorithm in GRIDS:
        trials = _tune(warehouse, train_df, now, options)
        train_df = train_df.join(
            trials.filter("is_best").select(*MODEL_KEYS, "trees", "max_depth"),
            list(MODEL_KEYS),
        )
    models = materialize(learner.fit(train_df, MODEL_KEYS, input_cols))
    scored = learner.predict(
        examples.select(*EXAMPLE_COLUMNS, *input_cols), models, MODEL_KEYS, input_cols
    )
    metadata_cols = {**options.description(), "is_backtest": lit(False)}
    return finish_run(
        warehouse,
        now,
        options.algorithm,
        repr(options),
        models,
        scored,
        metadata_cols,
        trials,
    )


def backtest(
    warehouse: Warehouse, now: datetime, start: str | datetime, options: TrainingOptions
) -> DataFrame:
    """Train only on targets observed before ``start``, score the readings from then on, and log the predictions."""
    learner = LEARNERS[options.algorithm]
    input_cols = options.inputs
    cutoff = timestamp_lit(wall_clock(start))
    examples = features.filter_labelled(build_examples(warehouse, now, options))
    train_df = examples.filter(col("target_datetime") < cutoff)
    test_df = examples.filter(col("datetime") >= cutoff).withColumn(
        "is_train", lit(False)
    )
    models = learner.fit(train_df, MODEL_KEYS, input_cols)
    scored = materialize(
        learner.predict(
            test_df.select(*EXAMPLE_COLUMNS, *input_cols),
            models,
            MODEL_KEYS,
            input_cols,
        )
    )

    train_counts = train_df.groupBy(*MODEL_KEYS).agg(count("*").alias("train_rows"))
    errors = (
        holdout_errors(scored).drop("train_rows").join(train_counts, list(MODEL_KEYS))
    )
    result = attach(scored, errors, MODEL_KEYS).withColumns(
        {
            **options.description(),
            "is_backtest": lit(True),
            "model_run_at": timestamp_lit(now),
        }
    )
    prediction_log.append(warehouse, result, "backtest", f"{now} {start} {options!r}")
    return result.withColumn("residual_mw", expr("target_load - predicted_load_mw"))


def build_examples(
    warehouse: Warehouse, now: datetime, options: TrainingOptions
) -> DataFrame:
    """Build one row per reading and horizon in the training window, with the configured features."""
    rows = recent_readings_with_weather(warehouse, now)
    shifted = prepare_eligible_readings(
        warehouse,
        rows,
        options.min_readings,
        options.use_rolling,
        ["week_before_target"],
    )
    return features.with_inputs_by_horizon(
        shifted, options.inputs, options.horizons, options.min_readings
    )


def recent_readings(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Return the deduplicated readings in the training window."""
    return staging.deduplicate_readings(
        features.filter_training_window(warehouse.read("stg_load"), now)
    )


def recent_readings_with_weather(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Return the training window's readings and weather from the refreshed fact table, falling back to staging."""
    fact_df = read_refreshed_fact(warehouse)
    if fact_df is None:
        weather = warehouse.read("stg_weather")
        areas = warehouse.read("grid_areas")
        return fact.with_weather(recent_readings(warehouse, now), weather, areas).drop(
            "weather_id"
        )
    return features.filter_training_window(fact_df, now).select(
        *LOAD_KEYS, "load_mw", *WEATHER_MEASURES, "is_holiday"
    )


def prepare_eligible_readings(
    warehouse: Warehouse,
    rows: DataFrame,
    min_readings: int,
    use_rolling: bool = False,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Materialize the shifted readings for reuse, and record areas with too few readings in ``untrained_areas``."""
    shifted = materialize(features.with_shifts(rows, use_rolling, exclude))
    ineligible = features.find_areas_with_insufficient_readings(
        shifted, warehouse.read("grid_areas"), min_readings
    )
    if skipped_count := warehouse.table("untrained_areas").replace(ineligible).count:
        log.warning(
            "%d areas have fewer than %d readings and are left out",
            skipped_count,
            min_readings,
        )
    return shifted


def finish_run(
    warehouse: Warehouse,
    now: datetime,
    model_name: str,
    configuration: str,
    models: DataFrame,
    scored: DataFrame,
    metadata_cols: dict[str, Column],
    trials: DataFrame | None = None,
) -> TrainingRun:
    """Evaluate the scored rows, upsert the models, and log the predictions.

    Rerunning with the same time and configuration does not log duplicates.
    """
    scored = materialize(scored)
    token = f"{now} {configuration}"
    metrics = holdout_errors(scored).withColumns(
        {"model_name": lit(model_name), "model_run_at": timestamp_lit(now)}
    )
    metrics_write = warehouse.table("training_runs").append_once(
        metrics, model_name, token
    )
    errors = metrics_write.rows

    model_rows = models.join(errors, list(MODEL_KEYS)).withColumns(
        {**metadata_cols, "saved_at": timestamp_lit(now)}
    )
    predictions = scored.join(errors, list(MODEL_KEYS)).withColumns(metadata_cols)
    _, log_write = side_by_side(
        warehouse.spark,
        lambda: upsert_into(warehouse.table("models"), model_rows),
        lambda: prediction_log.append(warehouse, predictions, model_name, token),
    )
    log.info(
        "%s: %d models saved, %d predictions logged",
        model_name,
        metrics_write.count,
        log_write.count,
    )
    return TrainingRun(models, errors, predictions, log_write.rows, trials)


def _tune(
    warehouse: Warehouse, train_df: DataFrame, now: datetime, options: TrainingOptions
) -> DataFrame:
    """Cross-validate the hyperparameter grid and save all scores to ``tuning_trials``, with the best flagged."""
    trials = cross_validate(
        LEARNERS[options.algorithm], train_df, options.inputs, GRIDS[options.algorithm]
    )
    trial_rows = trials.withColumns(
        {"model_name": lit(options.algorithm), "model_run_at": timestamp_lit(now)}
    )
    stored = (
        warehouse.table("tuning_trials")
        .append_once(trial_rows, options.algorithm, f"{now} {options!r}")
        .rows
    )
    for num_trees, depth, num_models in (
        stored.filter("is_best").groupBy("trees", "max_depth").count().collect()
    ):
        log.info(
            "%s: %d trees of depth %d chosen for %d models",
            options.algorithm,
            num_trees,
            depth,
            num_models,
        )
    return stored
