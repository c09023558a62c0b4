"""Data quality checks for stored tables: row counts, duplicate keys and documented value ranges."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from gridcast.operators.columns import alias_columns
from gridcast.schemas import TABLES

TableReader = Callable[[str], DataFrame]

TIME_SERIES_TABLES = ("stg_load", "stg_weather", "model_predictions")
ID_COLUMNS = {
    **{name: TABLES[name].id_column for name in TIME_SERIES_TABLES},
    "geo_land_use": "zone_id",
}


@dataclass(frozen=True)
class ValueRange:
    """Inclusive bounds for a column's values. Nulls do not count as violations."""

    column: str
    low: float
    high: float = float("inf")

    @property
    def too_low(self) -> Column:
        return col(self.column) < self.low

    @property
    def too_high(self) -> Column:
        return col(self.column) > self.high


# The documented value ranges, by table.
VALUE_RANGES = {
    "stg_load": [ValueRange("load_mw", 500, 2500)],
    "stg_weather": [
        ValueRange("temp_c", -40, 40),
        ValueRange("windspeed_kmh", 0, 150),
        ValueRange("precip_mm", 0),
        ValueRange("humidity_pct", 0, 100),
    ],
    "model_predictions": [
        ValueRange("predicted_load_mw", 500, 2500),
        ValueRange("run_rmse", 0),
    ],
    "geo_land_use": [
        ValueRange("commercial_pct", 0, 1),
        ValueRange("industrial_pct", 0, 1),
    ],
}


def compute_table_counts(read_table: TableReader) -> DataFrame:
    """Return row counts, site counts and time ranges for the staging tables and prediction log. Empty tables count as 0."""
    return _union_by_name(
        read_table(table).agg(
            *alias_columns(
                table_name=lit(table),
                row_count=count("*"),
                site_count=count_distinct(TABLES[table].keys[0]),
                earliest=F.min("datetime"),
                latest=F.max("datetime"),
            )
        )
        for table in TIME_SERIES_TABLES
    )


def find_duplicate_keys(read_table: TableReader) -> DataFrame:
    """Return duplicate natural keys, with the lowest and highest row ID for each."""

    def find_table_duplicates(table: str) -> DataFrame:
        site_key, *other_keys = TABLES[table].keys
        id_column = ID_COLUMNS[table]
        agg_exprs = alias_columns(
            table_name=lit(table),
            first_id=F.min(id_column),
            last_id=F.max(id_column),
            copies=count("*"),
        )
        return (
            read_table(table)
            .groupBy(col(site_key).alias("site_id"), *other_keys)
            .agg(*agg_exprs)
            .filter("copies > 1")
        )

    return _union_by_name(map(find_table_duplicates, TIME_SERIES_TABLES)).select(
        "table_name",
        "first_id",
        "last_id",
        "site_id",
        "datetime",
        "forecast_horizon",
        "model_run_at",
        "copies",
    )


def summarize_range_violations(read_table: TableReader) -> DataFrame:
    """Return violation counts for each range rule, scanning each table once."""

    def build_summary_struct(table: str, rule: ValueRange) -> Column:
        return struct(
            *alias_columns(
                table_name=lit(table),
                column_name=lit(rule.column),
                row_count=count("*"),
                null_count=count_if(col(rule.column).isNull()),
                too_low=count_if(rule.too_low),
                too_high=count_if(rule.too_high),
                min_value=F.min(rule.column),
                max_value=F.max(rule.column),
            )
        )

    return _union_by_name(
        read_table(table)
        .agg(
            array(*(build_summary_struct(table, rule) for rule in rules)).alias("rules")
        )
        .select(inline("rules"))
        for table, rules in VALUE_RANGES.items()
    )


def find_range_violations(read_table: TableReader) -> DataFrame:
    """Return each out-of-range value with its row ID and the bound it violates."""

    def build_check_struct(rule: ValueRange) -> Column:
        violation = when(rule.too_low, "too_low").when(rule.too_high, "too_high")
        return struct(
            *alias_columns(
                column_name=lit(rule.column),
                value=col(rule.column),
                violation=violation,
            )
        )

    def find_table_violations(table: str, rules: list[ValueRange]) -> DataFrame:
        invalid_df = read_table(table).filter(
            reduce(or_, (rule.too_low | rule.too_high for rule in rules))
        )
        checks = inline(array(*map(build_check_struct, rules)))
        results_df = invalid_df.select(
            *alias_columns(table_name=lit(table), row_id=col(ID_COLUMNS[table])), checks
        )
        return results_df.filter("violation IS NOT NULL")

    return _union_by_name(
        find_table_violations(table, rules) for table, rules in VALUE_RANGES.items()
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
