"""Strict parsers for numbers, timestamps and CSV fields. Malformed input returns null instead of raising.

Each parser validates the format first, because Spark's casts also accept ``NaN``, ``1d`` or a bare
year. The patterns use possessive quantifiers, so they run in linear time on very long strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    coalesce,
    concat,
    lit,
    nullifzero,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from gridcast.functions.clock import plus_seconds

WHITE_SPACE = " \t\n\x0b\f\r"

_NUMBER = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_INTEGER = r"^\s*+[+-]?+\d++\s*+\z"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_CLOCK = rf"[ T]{_HOUR_MINUTE}(?::[0-5]\d)?+"
_LOCAL_TIME = rf"^\s*+{_DATE}(?:{_CLOCK})?+\s*+\z"
_ZONED_TIME = rf"^\s*+({_DATE}{_CLOCK})(?:Z|[+-]{_HOUR_MINUTE})\s*+\z"
_CSV_FIELD = r',((?:"[^"]*+")*+[^,]*+)'
_QUOTED = r'^"((?:[^"]++|"")*+)"'


def strip(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    return strip(text) == ""


def remove_prefix(text: Column, prefix: str) -> Column:
    return when(text.startswith(prefix), substr(text, lit(len(prefix) + 1))).otherwise(
        text
    )


def to_number(text: Column) -> Column:
    """Parse a finite double from digits with an optional sign, decimal point and exponent."""
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER) & (F.abs(value) < float("inf")), value)


def to_integer(text: Column) -> Column:
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def to_local_time(text: Column) -> Column:
    """Parse a timestamp from ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm[:ss]``."""
    return when(text.rlike(_LOCAL_TIME), text.try_cast("timestamp_ntz"))


def to_utc_time(text: Column) -> Column:
    """Parse a timestamp with an optional ``Z`` or ``+HH:mm`` offset (default UTC) into a UTC ``timestamp_ntz``."""
    trimmed = strip(text)
    local_ts = regexp_extract(text, _ZONED_TIME, 1).try_cast("timestamp_ntz")
    minutes = substring(trimmed, -5, 2).try_cast("int") * 60 + substring(
        trimmed, -2, 2
    ).try_cast("int")
    utc_shift = (
        when(trimmed.endswith("Z"), 0)
        .when(substring(trimmed, -6, 1) == "-", minutes)
        .otherwise(-minutes)
    )
    return when(
        text.rlike(_ZONED_TIME), plus_seconds(local_ts, utc_shift * 60)
    ).otherwise(to_local_time(text))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line on commas outside quotes. Fields keep their quotes; see ``unquote``."""
    quoted_fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD), 1)
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    unquoted = replace(regexp_replace(field, _QUOTED, "$1"), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def field_at(fields: Column, position: Column) -> Column:
    """Return the unquoted field at a 1-based position, or null if the position is null or out of bounds."""
    return unquote(try_element_at(fields, position))


def find_first_position(names: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the 1-based position of the first name that satisfies ``predicate``, or null."""
    return nullifzero(array_position(transform(names, predicate), True)).cast("int")


def find_alias_position(names: Column, aliases: Iterable[str]) -> Column:
    """Return the 1-based position in ``names`` of the first alias that is present, or null."""
    return coalesce(
        *(nullifzero(array_position(names, alias)) for alias in aliases)
    ).cast("int")
