"""Check that the skew-resistant operators match their plain, single-task equivalents."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, lead, row_number, when

from gridcast.operators.merge import find_new_rows, find_changed_rows, upsert
from gridcast.operators.picking import (
    first_per_key,
    last_per_key,
    descending_id,
    top_n_per_group,
)
from gridcast.operators.series import with_series_windows, with_preceding_max
from tests.builders import make_df, ts, values
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def series(spark):
    """Build randomly ordered time series with skewed lengths, intraday bursts and multi-week gaps."""
    rng, rows = random.Random(5), []
    for key, length in enumerate([1, 7, 60, 900]):
        time = ts("2024-01-01") + timedelta(microseconds=key)
        for _ in range(length):
            time += timedelta(
                minutes=rng.choices([1, 60, 1500, 30_000], [12, 6, 3, 1])[0]
            )
            rows.append((key, time, rng.random()))
    rng.shuffle(rows)
    return make_df(
        spark, "key int, datetime timestamp_ntz, value double", rows
    ).repartition(5)


@pytest.mark.parametrize("keys", [["key"], []], ids=["panel", "single series"])
@pytest.mark.parametrize(
    ("block_rows", "before", "after"),
    [(1, 3, 0), (10, 80, 45), (60, 1, 1), (10_000, 24, 24)],
)
def test_blockwise_windows_match_single_window(series, keys, block_rows, before, after):
    def build_window_columns(window):
        return {
            "earlier": lag("value", before).over(window),
            "later": lead("value", after).over(window),
            "around": F.sum("value").over(window.rowsBetween(-before, after)),
        }

    series_window = Window.partitionBy(*keys)
    row_no = row_number().over(series_window.orderBy("datetime")).cast("bigint")
    position_columns = {"row_no": row_no, "series_rows": count("*").over(series_window)}
    expected = series.withColumns(
        {**position_columns, **build_window_columns(series_window.orderBy("datetime"))}
    )
    assert_same_rows(
        with_series_windows(
            series,
            keys,
            build_window_columns,
            before=before,
            after=after,
            block_rows=block_rows,
        ),
        expected,
    )


def test_preceding_max_matches_single_window(series):
    sparse_value = when(col("value") < 0.1, col("value"))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("datetime")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = series.withColumn("best", F.max(sparse_value).over(preceding_window))
    assert_same_rows(
        with_preceding_max(series, ["key"], "datetime", sparse_value, "best"), expected
    )


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_below_and_above_window_group_limit_threshold(spark, limit):
    df = spark.range(5000).selectExpr("IF(id < 2, 0, 1) AS key", "id")
    expected = [(0, 1, 1), (0, 2, 0)] + [
        (1, position, 5000 - position) for position in range(1, limit + 1)
    ]
    assert (
        values(
            top_n_per_group(df, ["key"], [desc("id")], limit), "key", "position", "id"
        )
        == expected
    )


def test_first_and_last_per_key_take_all_columns_from_one_row(spark):
    df = make_df(
        spark,
        "key int, id int, rank int, text string",
        [(1, 2, 5, "b"), (1, 1, None, None), (1, 3, 5, "c")],
    )
    first_df = first_per_key(df, ["key"], "id", copies=count("*"))
    assert values(first_df, "rank", "text", "copies") == [(None, None, 3)]
    assert values(last_per_key(df, ["key"], "rank", descending_id("id")), "text") == [
        "b"
    ]


def test_change_detection_and_idempotent_upsert(spark):
    schema = "key int, computed double, edited boolean"
    target_df = make_df(
        spark, schema, [(1, 5.0, True), (2, 6.0, None), (3, None, True), (5, 9.0, True)]
    )
    batch_df = make_df(
        spark,
        schema,
        [(1, None, False), (2, 7.0, False), (3, None, False), (4, None, False)],
    )
    assert values(find_new_rows(batch_df, target_df, ["key"]), "key") == [4]
    assert values(
        find_changed_rows(batch_df, target_df, ["key"], ["computed"]), "key"
    ) == [1, 2, 4]

    merged_df = upsert(target_df, batch_df, ["key"], keep=["edited"])
    expected = [
        (1, None, True),
        (2, 7.0, None),
        (3, None, True),
        (4, None, False),
        (5, 9.0, True),
    ]
    assert values(merged_df, *merged_df.columns) == expected
    assert (
        values(
            upsert(merged_df, batch_df, ["key"], keep=["edited"]), *merged_df.columns
        )
        == expected
    )
