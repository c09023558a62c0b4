"""Append to the prediction log, and track each model's latest run time in a small summary table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridcast.plans.predictions import get_latest_run_times
from gridcast.schemas import RUN_KEYS
from gridcast.storage.table import Table, WriteResult
from gridcast.storage.warehouse import Warehouse

PREDICTIONS_TABLE = "model_predictions"


def append(
    warehouse: Warehouse, rows: DataFrame, writer: str, token: str | None = None
) -> WriteResult:
    """Atomically append predictions to the log. Passing a ``token`` makes the write idempotent."""
    log_table = warehouse.table(PREDICTIONS_TABLE)
    result = (
        log_table.append(rows, writer)
        if token is None
        else log_table.append_once(rows, writer, token)
    )
    store_latest_runs(warehouse)
    return result


def get_latest_runs(warehouse: Warehouse) -> DataFrame:
    """Return the latest run time per area and horizon, scanning only log rows not yet reflected in ``latest_runs``."""
    return _merge_new_runs(
        warehouse.table("latest_runs"), warehouse.table(PREDICTIONS_TABLE)
    )


def store_latest_runs(warehouse: Warehouse) -> None:
    runs_table = warehouse.table("latest_runs")
    log_table = warehouse.table(PREDICTIONS_TABLE)
    if runs_table.notes.get("log_version") != log_table.version:
        runs_table.replace(
            _merge_new_runs(runs_table, log_table),
            notes={"log_version": log_table.version},
        )


def _merge_new_runs(runs_table: Table, log_table: Table) -> DataFrame:
    last_version = runs_table.notes.get("log_version")
    if last_version is None or not log_table.only_appended_since(last_version):
        return get_latest_run_times(log_table.read())
    return get_latest_run_times(
        runs_table.read().unionByName(
            log_table.appended_since(last_version).select(*RUN_KEYS)
        )
    )
