"""Commands that run a batch job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from gridcast.arguments import HISTORY_START, area_folder, history_range
from gridcast.cli.command import Commands, Context, horizon_option, option, flag_option
from gridcast.functions.horizons import ALL_HORIZONS
from gridcast.jobs import (
    extract,
    fact,
    forecasting,
    imports,
    maintenance,
    nightly,
    reports,
    sequences,
    training,
)
from gridcast.jobs.seed import SOURCES, SeedOptions, seed_history
from gridcast.jobs.watermarks import bootstrap
from gridcast.models.catalog import LEARNERS
from gridcast.plans.fact import ALIGNMENTS, LAG_MODES
from gridcast.plans.features import MIN_TRAINING_READINGS
from gridcast.plans.watermarks import Period

COMMANDS = Commands()

DATE_OPTIONS = (
    option("--start", "first date, as YYYY-MM-DD", type=date.fromisoformat),
    option("--end", "last date, as YYYY-MM-DD", type=date.fromisoformat),
)
EXTRACT_OPTIONS = (
    *DATE_OPTIONS,
    flag_option("--dry-run", "show the rows that would be stored, and write no table"),
)
SEED_OPTIONS = (
    *DATE_OPTIONS,
    option(
        "--export-dir",
        "folder of export files, instead of the one in the landing folder",
    ),
    option(
        "--skip",
        "leave a source out; may be repeated",
        choices=SOURCES,
        action="append",
        default=[],
    ),
)
MIN_READINGS_OPTION = option(
    "--min-readings",
    "leave out areas with fewer readings",
    type=int,
    default=MIN_TRAINING_READINGS,
)
MODEL_OPTIONS = (
    option(
        "--algorithm",
        "the kind of model",
        choices=list(LEARNERS),
        default="boosted_trees",
    ),
    flag_option("--no-weather", "use calendar and lag inputs only"),
    flag_option("--rolling", "add rolling means of temperature and wind"),
    MIN_READINGS_OPTION,
)
TUNE_OPTION = flag_option(
    "--tune", "choose the number and depth of trees by cross-validation"
)


@COMMANDS.add()
def init(context: Context) -> DataFrame:
    """Create any missing tables and watermarks."""
    return bootstrap(context.warehouse, context.now)


@COMMANDS.add(*SEED_OPTIONS)
def seed(context: Context) -> DataFrame:
    """Load all landing files into staging, set the watermarks and report coverage."""
    return seed_history(
        context.warehouse,
        context.landing(context.options.export_dir),
        _seed_options(context),
    )


@COMMANDS.add(*SEED_OPTIONS, horizon_option(), *MODEL_OPTIONS)
def install(context: Context) -> DataFrame:
    """Run the pipeline end to end, from landing files to stored forecasts."""
    landing = context.landing(context.options.export_dir)
    result_df = sequences.first_installation(
        context.warehouse, landing, _seed_options(context), _training_options(context)
    )
    return _require_trained_model(result_df)


@COMMANDS.add(
    option(
        "folders",
        "an area id and its folder",
        type=area_folder,
        nargs="+",
        metavar="ID=FOLDER",
    ),
    *DATE_OPTIONS,
)
def import_exports(context: Context) -> DataFrame:
    """Import CSV exports from one flat directory per area and report the status of each file."""
    options = context.options
    if len(folders := dict(options.folders)) < len(options.folders):
        raise ValueError("an area can have only one folder in a run")
    seed_options = SeedOptions(context.now, options.start or HISTORY_START, options.end)
    return imports.import_export_folders(context.warehouse, folders, seed_options)


@COMMANDS.add()
def daily(context: Context) -> DataFrame:
    """Run the load extract, the weather extract and the fact table refresh."""
    refresh_result = sequences.daily_refresh(
        context.warehouse, context.landing(), context.now
    )
    if refresh_result.failed:
        raise RuntimeError(
            f"the fact was refreshed without these extracts: {', '.join(refresh_result.failed)}"
        )
    return refresh_result.summary


@COMMANDS.add(*EXTRACT_OPTIONS)
def extract_load(context: Context) -> DataFrame:
    """Ingest report pages newer than each area's watermark."""
    return extract.extract_load(
        context.warehouse, context.landing(), _period(context), context.options.dry_run
    )


@COMMANDS.add(*EXTRACT_OPTIONS)
def extract_weather(context: Context) -> DataFrame:
    """Ingest weather observations newer than each station's watermark."""
    return extract.extract_weather(
        context.warehouse, context.landing(), _period(context), context.options.dry_run
    )


@COMMANDS.add(*EXTRACT_OPTIONS)
def extract_feed(context: Context) -> DataFrame:
    """Ingest feed rows newer than the watermark for their area and source."""
    return extract.extract_feed(
        context.warehouse,
        context.read("load_feed"),
        _period(context),
        context.options.dry_run,
    )


@COMMANDS.add()
def store_feed(context: Context) -> DataFrame:
    """Quarantine invalid feed rows and ingest all valid ones, including late arrivals."""
    extract.validate_feed(context.warehouse, context.read("load_feed"), context.now)
    return extract.store_feed(context.warehouse, context.read("load_feed"), context.now)


@COMMANDS.add()
def replay_feed(context: Context) -> DataFrame:
    """Replay quarantined feed rows that pass validation under the given bounds."""
    return extract.replay_quarantine(context.warehouse, context.now)


@COMMANDS.add(
    option(
        "--lag-mode",
        "count lags in readings or in hours",
        choices=LAG_MODES,
        default="rows",
    ),
    option(
        "--align",
        "match weather on the exact time or the full hour",
        choices=ALIGNMENTS,
        default="exact",
    ),
)
def build_fact(context: Context) -> DataFrame:
    """Build the gold fact table from all staging data."""
    return fact.build(
        context.warehouse,
        lag_mode=context.options.lag_mode,
        align=context.options.align,
    )


@COMMANDS.add()
def refresh_fact(context: Context) -> DataFrame:
    """Incrementally refresh the gold fact table with new load and weather rows."""
    return fact.refresh(context.warehouse).filter("action != 'kept'")


@COMMANDS.add()
def enrich_fact(context: Context) -> DataFrame:
    """Build the calendar and populate the fact table's holiday flag and land-use shares."""
    reports.build_calendar(context.warehouse)
    fact.apply_holidays(context.warehouse)
    return fact.apply_land_use(context.warehouse)


@COMMANDS.add(horizon_option(), *MODEL_OPTIONS, TUNE_OPTION)
def train(context: Context) -> DataFrame:
    """Train, evaluate and save one model per area and horizon, and log the predictions."""
    run = training.train(
        context.warehouse, context.now, _training_options(context, context.options.tune)
    )
    return _require_trained_model(run.errors)


@COMMANDS.add(
    horizon_option(),
    MIN_READINGS_OPTION,
    flag_option("--backtest", "flag the logged predictions as a backtest"),
)
def retrain(context: Context) -> DataFrame:
    """Run the nightly retraining job on standardized features."""
    options = context.options
    nightly.retrain(
        context.warehouse,
        context.now,
        _horizons(context),
        options.backtest,
        options.min_readings,
    )
    return _require_trained_model(context.read("retrain_summary"))


@COMMANDS.add(
    option("--start", "forecast from this ISO date or time on", required=True),
    horizon_option("H1"),
    *MODEL_OPTIONS,
)
def backtest(context: Context) -> DataFrame:
    """Backtest from a start date using models trained only on earlier data."""
    result_df = training.backtest(
        context.warehouse,
        context.now,
        context.options.start,
        _training_options(context),
    )
    return _require_trained_model(result_df)


@COMMANDS.add(
    option(
        "--model",
        "which saved models to use",
        choices=forecasting.MODEL_NAMES,
        default="boosted_trees",
    ),
    horizon_option(),
    MIN_READINGS_OPTION,
)
def forecast(context: Context) -> DataFrame:
    """Generate forecasts from the latest readings using the saved models."""
    model_name = context.options.model
    min_readings = context.options.min_readings
    forecasts_df = forecasting.forecast_ahead(
        context.warehouse, context.now, model_name, _horizons(context), min_readings
    )
    if forecasts_df.isEmpty():
        raise ValueError(
            f"no area has both a saved {model_name} model and enough readings"
        )
    return forecasts_df


@COMMANDS.add()
def backfill_residuals(context: Context) -> DataFrame:
    """Backfill residuals (actual minus predicted) in the prediction log."""
    return maintenance.backfill_residuals(context.warehouse)


@COMMANDS.add()
def compact(context: Context) -> DataFrame:
    """Deduplicate the load staging table by area and timestamp, and show the conflicts."""
    return maintenance.compact_staging(context.warehouse).filter("conflicting")


@COMMANDS.add(
    option("table", "what to tidy"),
    option("--keep", "versions to keep readable", type=int, default=100),
)
def tidy(context: Context) -> DataFrame:
    """Compact a table's small appends and list the directories that can then be deleted."""
    return maintenance.compact_table(
        context.warehouse, context.options.table, context.options.keep
    )


@COMMANDS.add(
    option("folder", "new folder for the files"),
    option("--table", "what to back up", default="stg_load"),
)
def backup(context: Context) -> None:
    """Back up a table as CSV files."""
    maintenance.back_up(
        context.warehouse, context.options.table, context.options.folder
    )


@COMMANDS.add(
    option("folder", "folder of the CSV files"),
    option("--table", "what to restore", default="stg_load"),
)
def restore(context: Context) -> DataFrame:
    """Restore a CSV backup as the latest version of its table."""
    table = context.options.table
    return context.warehouse.publish(
        table, maintenance.restore(context.warehouse, table, context.options.folder)
    )


@COMMANDS.add(
    option("folder", "new folder for the maps"),
    horizon_option("H1"),
    option("--time", "ISO time to show (default: each area's latest predicted time)"),
    flag_option("--file-per-area", "write one file per area instead of one line"),
)
def export_zones(context: Context) -> DataFrame:
    """Export each area's map as GeoJSON with predicted and actual loads."""
    options = context.options
    return reports.export_zone_maps(
        context.warehouse,
        context.landing(),
        options.folder,
        options.horizon,
        options.time,
        options.file_per_area,
    )


@COMMANDS.add()
def report_coverage(context: Context) -> DataFrame:
    """Write the coverage, gap and source reports."""
    return reports.coverage_report(context.warehouse, *history_range(context.now))


@COMMANDS.add()
def report_headers(context: Context) -> DataFrame:
    """Write the header audit for load files in the landing zone."""
    return reports.header_audit(context.warehouse, context.landing())


@COMMANDS.add()
def report_ranges(context: Context) -> DataFrame:
    """Write a report of values outside their documented range."""
    return reports.check_value_ranges(context.warehouse)


@COMMANDS.add()
def report_alerts(context: Context) -> DataFrame:
    """Write an alert for each run that misses its accuracy target."""
    return reports.degradation_alerts(context.warehouse)


@COMMANDS.add()
def report_sources(context: Context) -> DataFrame:
    """Write an alert for each failed or stale daily extract."""
    return reports.check_sources(context.warehouse, context.now).filter(
        "health != 'ok'"
    )


@COMMANDS.add()
def report_drift(context: Context) -> DataFrame:
    """Write a drift report comparing the last week's inputs with historical data."""
    return reports.input_drift(context.warehouse, context.now)


@COMMANDS.add()
def map_zones(context: Context) -> DataFrame:
    """Write the mapping from land-use zones to map zones."""
    return reports.build_zone_mapping(context.warehouse, context.landing())


@COMMANDS.add()
def report_zone_loads(context: Context) -> DataFrame:
    """Write the hourly load of each land-use zone."""
    return reports.load_by_zone(context.warehouse, context.now)


def _seed_options(context: Context) -> SeedOptions:
    options = context.options
    return SeedOptions(
        context.now,
        options.start or HISTORY_START,
        options.end,
        frozenset(options.skip),
    )


def _period(context: Context) -> Period:
    return Period(context.now, context.options.start, context.options.end)


def _horizons(context: Context) -> tuple[str, ...]:
    return (context.options.horizon,) if context.options.horizon else ALL_HORIZONS


def _training_options(context: Context, tune: bool = False) -> training.TrainingOptions:
    options = context.options
    return training.TrainingOptions(
        options.algorithm,
        _horizons(context),
        tune,
        not options.no_weather,
        options.rolling,
        options.min_readings,
    )


def _require_trained_model(result_df: DataFrame) -> DataFrame:
    if result_df.isEmpty():
        raise ValueError("no area has enough readings to train a model")
    return result_df
