"""Table maintenance: compaction, CSV backups, and prediction log appends and backfills."""

from __future__ import annotations

import logging
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from gridcast.checkpoints import materialize, materialize_with_metrics
from gridcast.jobs import prediction_log
from gridcast.plans import accuracy, staging
from gridcast.sources.csv_backup import read_backup, write_backup
from gridcast.storage.warehouse import Warehouse
from gridcast.storage.writes import update_columns

log = logging.getLogger(__name__)


def compact_staging(warehouse: Warehouse) -> DataFrame:
    """Deduplicate ``stg_load``, keeping the first row per area and time. Returns those rows with duplicate stats."""
    table = warehouse.table("stg_load")
    deduplicated, stats = materialize_with_metrics(
        staging.compact_load(table.read()),
        dropped=F.sum(col("copies") - 1),
        conflicts=count_if("conflicting"),
    )
    table.replace(deduplicated)
    log.info(
        "compaction dropped %d rows; %d times had conflicting loads",
        stats["dropped"] or 0,
        stats["conflicts"],
    )
    return deduplicated


def compact_table(
    warehouse: Warehouse, table_name: str, keep_versions: int
) -> DataFrame:
    """Compact a table's small appends, and return each ``folder`` that the retained versions no longer reference.

    Deleting them is left to the storage administrator. A reader that lags past the retained versions then fails
    or rebuilds instead of missing rows. Streams can't detect this, so retain more versions than any stream lags.
    """
    table = warehouse.table(table_name)
    table.compact()
    return warehouse.spark.createDataFrame(
        pa.table({"folder": pa.array(table.expired(keep_versions), pa.string())})
    )


def back_up(warehouse: Warehouse, table_name: str, folder: str) -> None:
    """Write a table as CSV files with headers into a new folder."""
    write_backup(warehouse.read(table_name), folder)


def restore(warehouse: Warehouse, table_name: str, folder: str) -> DataFrame:
    """Read a backup using its table's declared schema."""
    return read_backup(warehouse.spark, folder, warehouse.table(table_name).columns)


def append_predictions(warehouse: Warehouse, predictions: DataFrame) -> int:
    """Atomically append a trainer's predictions to the log. Columns missing from its schema are read as null."""
    return prediction_log.append(warehouse, predictions, "delivery").count


def backfill_residuals(warehouse: Warehouse) -> DataFrame:
    """Backfill residuals (actual minus predicted) wherever the actual is known. Returns the full prediction log."""
    table = warehouse.table("model_predictions")
    actuals = materialize(staging.deduplicate_readings(warehouse.read("stg_load")))
    update_columns(
        table,
        ["residual_mw", "target_residual_mw"],
        partial(accuracy.with_residuals, measured=actuals),
    )
    prediction_log.store_latest_runs(warehouse)
    return table.read()
