"""Builders for small test tables from plain Python rows. Each row is a tuple of the table's leading columns."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gridcast.schemas import TABLES

HOUR = timedelta(hours=1)
NOW = datetime(2025, 1, 20, 6)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_INPUT_TABLES = (
    "grid_areas holiday_dates geo_land_use load_files report_pages weather_files zone_files load_feed "
    "stg_load stg_weather etl_watermark model_predictions"
).split()
_JOB_GENERATED_COLUMNS = (
    "origin_id",
    "created_in",
    "updated_in",
    "residual_mw",
    "target_residual_mw",
)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(table_or_ddl: str, rows) -> pa.Table:
    """Build an Arrow table for a table name or DDL schema string. Missing trailing values are null."""
    fields = [
        column.split()
        for column in (
            TABLES[table_or_ddl].columns if table_or_ddl in TABLES else table_or_ddl
        ).split(",")
    ]
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[sql_type])
            for name, sql_type in fields
            if name not in _JOB_GENERATED_COLUMNS
        ]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, table_or_ddl: str, rows):
    table = make_arrow_table(table_or_ddl, rows)
    sql_types = {arrow_type: sql_type for sql_type, arrow_type in _ARROW_TYPES.items()}
    return spark.createDataFrame(
        table,
        ", ".join(f"{field.name} {sql_types[field.type]}" for field in table.schema),
    )


def write_snapshot(folder: Path, **tables) -> str:
    """Write every input table to ``<name>.parquet``. Tables that are not provided are written empty."""
    for name in _INPUT_TABLES:
        table = make_arrow_table(name, tables.get(name, []))
        if name == "etl_watermark":
            table = table.add_column(
                0, "watermark_id", pa.array(range(table.num_rows), pa.int64())
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def values(df, *columns):
    """Collect columns as a sorted list of tuples, or of scalars for a single column. Nulls sort first."""
    rows = [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_partition_names(files) -> set[str]:
    return {Path(file).parent.name for file in files}


def make_load_rows(
    area_id: int, start: datetime, hours: int, noise: float = 10.0
) -> list[tuple]:
    """Generate hourly load staging rows with a daily cycle and lower weekend load."""
    rng, rows = random.Random(area_id), []
    for step in range(hours):
        time = start + step * HOUR
        load = (
            1000
            + 200 * math.sin(math.tau * time.hour / 24)
            - 80 * (time.weekday() >= 5)
            + rng.gauss(0, noise)
        )
        rows.append(
            (
                area_id * 100_000 + step,
                area_id,
                time,
                round(load, 1),
                "export",
                time + HOUR,
                False,
            )
        )
    return rows


def make_weather_rows(station_id: int, start: datetime, hours: int) -> list[tuple]:
    """Generate hourly weather staging rows with a daily temperature cycle and some null measurements."""
    rng, rows = random.Random(station_id), []
    for step in range(hours):
        time = start + step * HOUR
        measures = (
            18 + 7 * math.sin(math.tau * time.hour / 24) + rng.gauss(0, 2),
            rng.uniform(0, 30),
            rng.random(),
        )
        nullable_measures = (
            round(value, 1) if rng.random() > 0.05 else None for value in measures
        )
        rows.append(
            (
                station_id * 100_000 + step,
                station_id,
                time,
                *nullable_measures,
                50.0,
                "weather",
                time + HOUR,
            )
        )
    return rows


def make_report_page(load: str, updated: str | None = None) -> str:
    time_row = f"<tr><td>Last Updated: {updated}</td><td></td></tr>" if updated else ""
    return f"<html><table><tr><td>Net Load</td><td>{load}</td></tr>{time_row}</table></html>"
