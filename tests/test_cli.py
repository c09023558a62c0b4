"""CLI tests: commands share one warehouse, and failures return a non-zero exit code."""

import pytest

from gridcast.cli import COMMANDS, main, reading
from gridcast.storage.warehouse import Warehouse
from tests.builders import NOW, values
from tests.compare import assert_same_rows


@pytest.fixture
def warehouse(spark, odd_dir, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse", odd_dir)


@pytest.fixture
def run(warehouse):
    common_args = [
        "--warehouse",
        warehouse.root,
        "--data-dir",
        warehouse.data_dir,
        "--now",
        NOW.isoformat(),
    ]
    return lambda line: main([*common_args, *line.split()])


def get_command_name(command):
    return command.run.__name__.replace("_", "-")


def test_end_to_end_from_staging_to_served_forecasts(spark, run, tmp_path):
    for line in (
        "build-fact",
        "extract-feed",
        "refresh-fact",
        "train --algorithm linear --horizon h1 --rolling",
    ):
        assert run(line) == 0, line
    for line in (
        "forecast --model linear",
        "release first --model linear",
        "roll-back --area 1",
        "tidy stg_load",
    ):
        assert run(line) == 0, line
    assert (
        run(f"--output {tmp_path}/served show-predictions --horizon H1 --limit 5") == 0
    )
    served_df = spark.read.parquet(f"{tmp_path}/served").filter("area_id IN (1, 2)")
    assert values(served_df, "model_run_at") == [NOW] * 10


def test_imports_flat_folder_with_custom_bounds(run, warehouse, tmp_path):
    (tmp_path / "downloads").mkdir()
    (tmp_path / "downloads" / "small.csv").write_text(
        "datetime,load\n2023-05-01 12:00,42\n"
    )
    assert run(f"--bounds export=10:100 import-exports 1={tmp_path}/downloads") == 0
    assert values(
        warehouse.table("stg_load").appended_since(0), "area_id", "load_mw"
    ) == [(1, 42)]


def test_restoring_backup_reverts_compaction(run, warehouse, tmp_path):
    original_df = warehouse.read("stg_load")
    assert [
        run(f"backup {tmp_path}/csv"),
        run("compact"),
        run(f"restore {tmp_path}/csv"),
    ] == [0, 0, 0]
    assert_same_rows(warehouse.read("stg_load"), original_df)


@pytest.mark.parametrize(
    "command", [get_command_name(command) for command in reading.COMMANDS]
)
def test_read_commands_print_a_table(run, command, capsys):
    assert run(command) == 0
    assert capsys.readouterr().out.startswith("+--")


@pytest.mark.parametrize(
    "line",
    [
        "show-actuals --limit 10001",
        "show-summary --days 400",
        "train --algorithm linear --min-readings 5000",
        "forecast --model linear",
    ],
)
def test_failures_return_nonzero_exit_code(run, line):
    assert run(line) == 1


def test_every_command_prints_help(run, capsys):
    for command in COMMANDS:
        with pytest.raises(SystemExit) as exc_info:
            run(f"{get_command_name(command)} --help")
        assert (
            exc_info.value.code == 0
            and command.run.__doc__.split()[0] in capsys.readouterr().out
        )
