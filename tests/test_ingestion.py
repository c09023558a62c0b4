"""Ingestion job tests: options, idempotency, and recovery from a crash between two writes."""

from datetime import date
from itertools import product
from pathlib import Path

import pytest

from gridcast.jobs import extract, maintenance, prediction_log
from gridcast.storage.table import Table
from gridcast.storage.warehouse import Warehouse
from gridcast.storage.writes import VERSION_COLUMNS
from tests.builders import HOUR, NOW, make_df, get_partition_names, ts, values
from tests.compare import assert_same_rows


class SimulatedTermination(BaseException):
    """Raised to simulate termination of the job's process."""


def stop(*_args):
    raise SimulatedTermination


def assert_same_tables(left, right, *table_names):
    for name in table_names:
        assert_same_rows(
            *(
                warehouse.read(name).drop("load_id", "weather_id", *VERSION_COLUMNS)
                for warehouse in (left, right)
            )
        )


@pytest.fixture
def odd(spark, odd_dir):
    return Warehouse.over(spark, odd_dir)


def test_feed_quarantine_and_ingestion_are_idempotent(odd):
    for _ in range(2):
        extract.validate_feed(odd, odd.read("load_feed"), NOW)
    invalid_loads_df = odd.read("feed_quarantine").filter("verdict != 'bad_time'")
    assert values(invalid_loads_df, "load_text") == ["299.99", "3000.01", "abc"]
    assert [
        extract.store_feed(odd, odd.read("load_feed"), NOW).count() for _ in range(2)
    ] == [8, 0]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (maintenance.compact_staging, "stg_load"),
        (maintenance.backfill_residuals, "model_predictions"),
    ],
)
def test_maintenance_jobs_are_idempotent(odd, job, table):
    original_df = odd.read(table)
    job(odd)
    first_run_df = odd.read(table)
    job(odd)
    assert not original_df.exceptAll(first_run_df).isEmpty()
    assert_same_rows(odd.read(table), first_run_df)


def test_backfill_rewrites_only_partitions_with_changed_residuals(
    spark, warehouse_with
):
    times = [ts("2024-11-10"), ts("2024-12-10")]
    prediction_rows = [
        (pred_id, 1, time, 900.0, None, None, horizon)
        for pred_id, (time, horizon) in enumerate(product(times, ["H1", "H2"]))
    ]
    warehouse = warehouse_with(model_predictions=prediction_rows)
    initial_files = set(maintenance.backfill_residuals(warehouse).inputFiles())
    assert (
        len(initial_files) == 4
        and set(maintenance.backfill_residuals(warehouse).inputFiles()) == initial_files
    )

    warehouse.table("stg_load").append(
        make_df(spark, "stg_load", [(1, 1, ts("2024-12-12"), 950.0)])
    )
    backfilled_df = maintenance.backfill_residuals(warehouse)
    assert get_partition_names(initial_files ^ set(backfilled_df.inputFiles())) == {
        "part=2024-12__H2"
    }
    assert values(backfilled_df, "pred_id", "target_residual_mw") == [
        (0, None),
        (1, None),
        (2, None),
        (3, 50),
    ]


def test_append_predictions_keeps_all_rows_of_both_schemas_and_updates_latest_runs(
    spark, warehouse_with
):
    def make_predictions_df(run_at, *horizons):
        rows = [
            (
                7,
                1,
                NOW,
                900.0,
                1.0,
                1.0,
                horizon,
                "v",
                run_at,
                False,
                "linear",
                True,
                False,
            )
            for horizon in horizons
        ]
        return make_df(spark, "model_predictions", rows)

    def collect_latest_runs():
        return values(
            prediction_log.get_latest_runs(warehouse),
            "forecast_horizon",
            "model_run_at",
        )

    warehouse = warehouse_with()
    optional_columns = ("model_algorithm", "use_weather", "use_rolling")
    assert (
        maintenance.append_predictions(
            warehouse,
            make_predictions_df(NOW, "H1", "H1", None).drop(*optional_columns),
        )
        == 3
    )
    assert (
        maintenance.append_predictions(
            warehouse, make_predictions_df(NOW - HOUR, "H1", "H2", "h1")
        )
        == 3
    )
    assert values(
        warehouse.read("model_predictions"), "model_algorithm", "forecast_horizon"
    ) == [
        *((None, horizon) for horizon in (None, "H1", "H1")),
        *(("linear", horizon) for horizon in ("H1", "H2", "h1")),
    ]
    assert collect_latest_runs() == [("H1", NOW), ("H2", NOW - HOUR)]
    assert all(
        "/latest_runs/" in file
        for file in prediction_log.get_latest_runs(warehouse).inputFiles()
    )

    warehouse.table("model_predictions").append(make_predictions_df(NOW, "H2"))
    assert collect_latest_runs() == [("H1", NOW), ("H2", NOW)]
    warehouse.publish("model_predictions", make_predictions_df(NOW - HOUR, "H1"))
    assert collect_latest_runs() == [("H1", NOW - HOUR)]


def test_interrupted_quarantine_replay_recovers_without_data_loss_or_duplicates(
    warehouse_with, monkeypatch
):
    raw_readings = [
        ("01", "0"),
        ("01", "20"),
        ("02", "30"),
        ("02", "400"),
        ("03", "-1"),
        ("04", "much"),
        ("25", "40"),
    ]
    feed_rows = [
        (feed_id, 1, "intertie", f"2025-01-19 {hour}:00", load, NOW)
        for feed_id, (hour, load) in enumerate(raw_readings)
    ]
    warehouse = warehouse_with(
        load_feed=[
            *feed_rows,
            feed_rows[0],
            (9, 1, None, "2025-01-19 05:00", "50", NOW),
        ]
    )
    extract.store_feed(warehouse, warehouse.read("load_feed"), NOW)
    extract.validate_feed(warehouse, warehouse.read("load_feed"), NOW)

    def replay():
        return dict(
            values(
                extract.replay_quarantine(warehouse, NOW, {"intertie": (0, 3000)}),
                "feed_id",
                "outcome",
            )
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedTermination):
        patch.setattr(Table, "replace", stop)
        replay()
    still_quarantined = {
        4: "out_of_range",
        5: "unreadable",
        6: "unreadable",
        9: "out_of_range",
    }
    assert replay() == {
        0: "inserted",
        1: "repeated",
        2: "already_stored",
        **still_quarantined,
    }
    assert replay() == still_quarantined
    assert values(warehouse.read("stg_load"), "load_mw") == [0, 400]
