"""Test file readers against hand-computed results, and individual files against their packed form."""

import json
import os
from datetime import date
from pathlib import Path

import pytest
from gridcast.sources.csv_backup import read_backup, write_backup
from gridcast.sources.load_feed import parse_feed
from gridcast.storage.warehouse import Warehouse
from gridcast.streaming.ingest import ingest_weather
from tests.builders import make_df, ts, values


@pytest.fixture
def odd(spark, odd_dir):
    return Warehouse.over(spark, odd_dir)


def test_rejects_feed_with_missing_load_column(odd):
    with pytest.raises(ValueError, match="load_text"):
        parse_feed(odd.read("load_feed").drop("load_text"))


def test_csv_backup_round_trip_preserves_values(spark, tmp_path):
    null_like_values = [None, "", " ", '""', "\\N", "null"]
    texts = [
        *null_like_values,
        '"',
        "\\",
        "\\\\n",
        "a,b",
        "x\r\ny\n",
        "\0",
        "#c",
        "\tÎle ☃ ",
        "\ufeff",
    ]
    numbers = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -0.0, None]
    times = [ts("2024-03-10 02:30:00.000001"), ts("1500-02-28 23:59:59.999999"), None]
    schema = "id int, text string, number double, time timestamp_ntz"
    rows = [(i, text, numbers[i % 5], times[i % 3]) for i, text in enumerate(texts)]
    write_backup(make_df(spark, schema, rows), str(tmp_path / "backup"))
    restored = (
        read_backup(spark, str(tmp_path / "backup"), schema).toArrow().sort_by("id")
    )
    assert [tuple(row.values()) for row in restored.to_pylist()] == rows
