"""Lossless table backup and restore using CSV files.

Plain CSV can't distinguish null from an empty string, and a line break inside a field prevents Spark
from splitting the file. Strings are therefore escaped as in a database dump: ``\\N`` is null, and
backslash, line feed, carriage return and NUL are ``\\\\``, ``\\n``, ``\\r`` and ``\\0``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, replace, split, transform, when

_ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}
_CSV_OPTIONS = {
    "header": True,
    "nullValue": r"\N",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_backup(df: DataFrame, folder: str) -> None:
    escaped_df = df.withColumns(
        {name: _escape(col(name)) for name in _get_string_columns(df)}
    )
    escaped_df.write.options(**_CSV_OPTIONS).csv(folder)


def read_backup(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a backup, failing on a malformed record or a header that doesn't match ``schema``."""
    df = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False)
        .csv(folder)
    )
    return df.withColumns(
        {name: _unescape(col(name)) for name in _get_string_columns(df)}
    )


def _get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def _escape(text: Column) -> Column:
    for char, escaped in {"\\": "\\\\", **_ESCAPES}.items():
        text = replace(text, lit(char), lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for char, escaped in _ESCAPES.items():
            segment = replace(segment, lit(escaped), lit(char))
        return segment

    segments = split(text, r"\\\\")
    return when(
        text.contains("\\"), array_join(transform(segments, unescape_segment), "\\")
    ).otherwise(text)
