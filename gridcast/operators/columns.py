"""Helpers for aliasing, validating, casting and adding DataFrame columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.types import StructType


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def require_columns(df: DataFrame, *names: str) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, filling missing columns with null."""
    existing_columns = set(df.columns)
    sources = (
        f"`{field.name}`" if field.name in existing_columns else "NULL"
        for field in schema
    )
    return df.selectExpr(
        *(
            f"CAST({source} AS {field.dataType.simpleString()}) `{field.name}`"
            for source, field in zip(sources, schema)
        )
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new, expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it. It cannot
    inline generator output, so the columns are wrapped in a single-row generator.
    """
    return df.select("*", inline(array(struct(*alias_columns(**columns)))))
