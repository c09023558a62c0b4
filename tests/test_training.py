"""Test training queries at full settings: output rows, error metrics and accuracy on held-out rows."""

import numpy as np
import pandas as pd
import pytest
from gridcast.jobs.training import TrainingOptions, backtest, train
from gridcast.queries.features_sql import FEATURE_MATRIX
from tests.builders import NOW, make_load_rows, ts, values, write_snapshot
from tests.compare import assert_same_rows, run_sql
from tests.odd_rows import make_edge_case_tables

AWKWARD, STUCK, REGULAR = 1, 2, 4
MODEL_KEY_COLUMNS = ["area_id", "forecast_horizon"]
ROW_KEY_COLUMNS = [*MODEL_KEY_COLUMNS, "datetime"]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write the edge-case snapshot with one additional regular area.

    Only the regular area can show whether a model learns. The edge-case area ends in a spike, and its
    outage shifts a week of targets by half a day because target offsets are row-based.
    """
    tables = make_edge_case_tables()
    tables["stg_load"] += make_load_rows(REGULAR, ts("2024-11-25"), 1300)
    return write_snapshot(tmp_path_factory.mktemp("training"), **tables)


@pytest.fixture(scope="module")
def matrix(data_dir):
    return (
        run_sql(FEATURE_MATRIX, data_dir)
        .to_pandas()
        .sort_values(ROW_KEY_COLUMNS, ignore_index=True)
    )


def assert_same_columns(actual, expected, columns):
    left, right = (
        df.sort_values(ROW_KEY_COLUMNS, ignore_index=True)[columns]
        for df in (actual, expected)
    )
    pd.testing.assert_frame_equal(left, right, check_dtype=False)


def test_backtest_does_not_leak_test_period_load_into_training(warehouse_with):
    start = ts("2025-01-01")
    load_rows = make_load_rows(1, ts("2024-11-20"), 1200)
    perturbed_rows = [(*row[:3], row[3] + 500 * (row[2] >= start)) for row in load_rows]
    first_day_predictions = (
        backtest(
            warehouse_with(stg_load=rows), NOW, start, TrainingOptions("linear", ["H1"])
        )
        .where("datetime < '2025-01-02'")
        .select("datetime", "predicted_load_mw")
        for rows in (load_rows, perturbed_rows)
    )
    assert_same_rows(*first_day_predictions)
