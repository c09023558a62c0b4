"""Build and incrementally refresh the gold fact table, and enrich it with holiday and land-use columns."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridcast.functions.clock import to_date, truncate_to_day
from gridcast.operators.balance import build_day_filter, lookup
from gridcast.operators.merge import find_changed_rows
from gridcast.plans import calendar, fact, land_use
from gridcast.schemas import LOAD_KEYS
from gridcast.storage.table import Table
from gridcast.storage.warehouse import Warehouse
from gridcast.storage.writes import (
    VERSION_COLUMNS,
    get_upsert_action_since,
    materialize_batch,
    overwrite_with,
    update_columns,
    upsert_into,
)

log = logging.getLogger(__name__)

FACT_TABLE = "fact_energy_weather"


def build(
    warehouse: Warehouse,
    areas: DataFrame | None = None,
    lag_mode: str = "rows",
    align: str = "exact",
) -> DataFrame:
    """Build fact rows from all of staging and merge them into the fact table. Returns the full table.

    If staging was rewritten since it was last processed, fact rows that are no longer in staging are deleted.
    """
    table = warehouse.table(FACT_TABLE)
    load = warehouse.table("stg_load")
    weather = warehouse.table("stg_weather")
    partitioner = table.placed if table.is_empty else None
    rows = fact.build_fact(
        load.read(),
        weather.read(),
        _resolve_areas(warehouse, areas),
        lag_mode,
        align,
        partitioner,
    )
    metadata = {
        **_staging_progress(load, weather),
        "lag_mode": lag_mode,
        "align": align,
    }
    if not _was_rewritten(table, load, weather):
        return merge(warehouse, rows, metadata)
    result = overwrite_with(
        table,
        rows,
        fact.ENRICHMENT_COLUMNS,
        {**metadata, "shrunk_after": table.version},
    )
    log.info("fact: staging was rewritten; %d rows rebuilt", result.count)
    return changes_since(table, table.version - 1)


def merge(
    warehouse: Warehouse, batch: DataFrame, notes: dict[str, object] | None = None
) -> DataFrame:
    """Upsert fact rows, preserving holiday and land-use values. Returns the full table with each row's ``action``."""
    table = warehouse.table(FACT_TABLE)
    version = table.version
    log.info(
        "fact: %d rows written",
        upsert_into(table, batch, keep=fact.ENRICHMENT_COLUMNS, notes=notes).count,
    )
    return changes_since(table, version)


def changes_since(table: Table, version: int) -> DataFrame:
    """Return the fact table with each row marked as ``inserted``, ``updated`` or ``kept`` since ``version``."""
    action = get_upsert_action_since(version).alias("action")
    return table.read().select(
        *LOAD_KEYS, action, *fact.COMPUTED_COLUMNS, *fact.ENRICHMENT_COLUMNS
    )


def refresh(warehouse: Warehouse, areas: DataFrame | None = None) -> DataFrame:
    """Apply the staging rows appended since the last build or refresh. Returns the same output as ``merge``.

    Falls back to a full build if there is no fact table yet, its lags are time-based, or staging was rewritten.
    """
    table = warehouse.table(FACT_TABLE)
    load = warehouse.table("stg_load")
    weather = warehouse.table("stg_weather")
    metadata = table.notes
    if _staging_progress(load, weather).items() <= metadata.items():
        return changes_since(table, table.version)
    if metadata.get("lag_mode") != "rows" or _was_rewritten(table, load, weather):
        return build(
            warehouse,
            areas,
            metadata.get("lag_mode", "rows"),
            metadata.get("align", "exact"),
        )
    new_load = load.appended_since(metadata["load_version"])
    new_weather = weather.appended_since(metadata["weather_version"])
    return apply_late_rows(
        warehouse, new_load, new_weather, areas, _staging_progress(load, weather)
    )


def apply_late_rows(
    warehouse: Warehouse,
    new_load: DataFrame,
    new_weather: DataFrame,
    areas: DataFrame | None = None,
    progress: dict[str, object] | None = None,
) -> DataFrame:
    """Update the fact table with unprocessed staging rows, however late they arrive.

    Only the days around those rows are rebuilt, and only the partitions that change are rewritten.
    """
    table = warehouse.table(FACT_TABLE)
    load = warehouse.table("stg_load")
    weather = warehouse.table("stg_weather")
    if table.notes.get("lag_mode", "rows") != "rows":
        raise ValueError(
            "only a fact whose lags count readings can be repaired; build it again instead"
        )
    areas = _resolve_areas(warehouse, areas)
    days = fact.compute_refresh_scope(
        get_daily_row_counts(warehouse),
        fact.find_changed_days(new_load, new_weather, areas),
    )
    scope = materialize_batch(
        table, days.withColumn("datetime", truncate_to_day(col("day")))
    )

    day = to_date(col("datetime"))
    filter_area_days = build_day_filter(scope.rows.select("area_id", "day"))
    filter_station_days = build_day_filter(
        scope.rows.join(areas, "area_id").select("station_id", "day")
    )
    filter_affected_days = build_day_filter(
        scope.rows.filter("is_affected").select("area_id", "day")
    )
    rebuilt = fact.build_fact(
        filter_area_days(load.read(scope.labels), day),
        filter_station_days(weather.read(scope.labels), day),
        areas,
        align=table.notes.get("align", "exact"),
    )
    existing = filter_affected_days(table.read(scope.labels), day)
    changes = find_changed_rows(
        filter_affected_days(rebuilt, day), existing, LOAD_KEYS, fact.COMPUTED_COLUMNS
    )
    return merge(
        warehouse,
        changes,
        {**(progress or _staging_progress(load, weather)), "lag_mode": "rows"},
    )


def get_daily_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return fact row counts per area and day, cached in ``fact_days``. Only changed partitions are recounted."""
    table = warehouse.table(FACT_TABLE)
    counts = warehouse.table("fact_days", table.buckets)
    counted_version = counts.notes.get("fact_version", 0)
    if counted_version == table.version:
        return counts.read()
    metadata = {"fact_version": table.version}
    if counted_version <= table.notes.get("shrunk_after", 0):
        return counts.replace(
            fact.count_rows_per_day(table.read()), notes=metadata
        ).rows
    partitions = table.changed_since(counted_version)
    unchanged = (
        counts.read(partitions)
        .withColumn("datetime", col("day"))
        .filter(~table.belongs_with(partitions))
    )
    counts.replace(
        unchanged.drop("datetime").unionByName(
            fact.count_rows_per_day(table.read(partitions))
        ),
        partitions,
        metadata,
    )
    return counts.read()


def read_refreshed_fact(warehouse: Warehouse) -> DataFrame | None:
    """Refresh the fact table from staging and return it, or return None if the table is empty."""
    return (
        None
        if warehouse.table(FACT_TABLE).is_empty
        else refresh(warehouse).drop("action")
    )


def get_or_build_fact(warehouse: Warehouse) -> Table:
    """Return the fact table, building it first if it is empty."""
    if warehouse.table(FACT_TABLE).is_empty:
        build(warehouse)
    return warehouse.table(FACT_TABLE)


def apply_holidays(warehouse: Warehouse) -> DataFrame:
    """Set ``is_holiday`` in the fact table from the holiday dates. Returns the full table."""
    table = get_or_build_fact(warehouse)
    update_columns(
        table,
        ["is_holiday"],
        partial(calendar.with_holidays, holidays=warehouse.read("holiday_dates")),
    )
    return table.read().drop(*VERSION_COLUMNS)


def apply_land_use(warehouse: Warehouse) -> DataFrame:
    """Set the two land share columns in the fact table from the land-use zones. Returns the full table."""
    table = get_or_build_fact(warehouse)
    shares = lookup(land_use.land_shares(warehouse.read("geo_land_use")))
    update_columns(
        table,
        list(land_use.LAND_SHARES),
        partial(land_use.with_land_shares, shares=shares),
    )
    return table.read().drop(*VERSION_COLUMNS)


def _resolve_areas(warehouse: Warehouse, areas: DataFrame | None) -> DataFrame:
    return warehouse.read("grid_areas") if areas is None else areas


def _staging_progress(load: Table, weather: Table) -> dict[str, object]:
    """Return the staging versions to record as processed. They are committed atomically with the fact rows."""
    return {"load_version": load.version, "weather_version": weather.version}


def _was_rewritten(table: Table, load: Table, weather: Table) -> bool:
    """Return whether staging has had non-append changes since the versions recorded in the fact table."""
    metadata = table.notes
    return "load_version" in metadata and not (
        load.only_appended_since(metadata["load_version"])
        and weather.only_appended_since(metadata["weather_version"])
    )
