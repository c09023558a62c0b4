"""Command-line interface: ``python -m gridcast --warehouse FOLDER COMMAND``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime

from gridcast.arguments import source_bounds, wall_clock
from gridcast.cli import batch, reading, releases, streams
from gridcast.cli.command import Context
from gridcast.session import build_session
from gridcast.storage.table import DEFAULT_BUCKETS, GRAIN_PREFIX_LENGTHS
from gridcast.storage.warehouse import Warehouse

log = logging.getLogger("gridcast")

COMMANDS = (*batch.COMMANDS, *releases.COMMANDS, *reading.COMMANDS, *streams.COMMANDS)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 0 on success, 1 on failure."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(options.master)
    bounds = dict(options.bounds)
    try:
        warehouse = Warehouse(
            spark,
            options.warehouse,
            options.data_dir,
            options.grain,
            options.buckets,
            bounds,
        )
        result_df = options.run(Context(warehouse, options))
        if result_df is not None and options.output:
            result_df.write.parquet(options.output)
        elif result_df is not None:
            result_df.show(options.show, truncate=False)
    except ValueError as exc:
        log.error("%s: %s", options.command, exc)
        return 1
    except Exception:
        log.exception("%s failed", options.command)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridcast", description="Electricity load analytics and forecasting."
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder of the tables that jobs write"
    )
    parser.add_argument(
        "--data-dir",
        help="folder of <table>.parquet data to start from; it is only read",
    )
    parser.add_argument(
        "--grain",
        choices=list(GRAIN_PREFIX_LENGTHS),
        default="month",
        help="how new tables are partitioned",
    )
    parser.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="buckets of areas in new derived tables",
    )
    parser.add_argument(
        "--bounds",
        type=source_bounds,
        action="append",
        default=[],
        metavar="SOURCE=LOW:HIGH",
        help="a source's own range of plausible loads in MW; may be repeated",
    )
    parser.add_argument(
        "--landing",
        help="folder of landed files (default: <data dir>/landing, or else tables)",
    )
    parser.add_argument(
        "--now",
        type=wall_clock,
        default=datetime.now(),
        help="the current wall-clock time",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet, instead of printing it",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many rows of the result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in COMMANDS:
        command.register(subparsers.add_parser)
    return parser
