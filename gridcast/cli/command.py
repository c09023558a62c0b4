"""Helpers for defining CLI commands and options. A function's name and docstring become the command's name and help."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from gridcast.functions.horizons import ALL_HORIZONS
from gridcast.sources.landing import Landing, open_landing
from gridcast.storage.warehouse import Warehouse

Option = tuple[str, dict[str, Any]]


@dataclass(frozen=True)
class Context:
    warehouse: Warehouse
    options: Namespace

    @property
    def now(self) -> datetime:
        return self.options.now

    def read(self, table: str) -> DataFrame:
        return self.warehouse.read(table)

    def landing(self, export_dir: str | None = None) -> Landing:
        return open_landing(self.warehouse, self.options.landing, export_dir)


@dataclass(frozen=True)
class Command:
    run: Callable[[Context], DataFrame | None]
    options: tuple[Option, ...]

    def register(self, add_parser: Callable[..., ArgumentParser]) -> None:
        parser = add_parser(
            self.run.__name__.replace("_", "-"),
            help=self.run.__doc__,
            description=self.run.__doc__,
        )
        for flag, kwargs in self.options:
            parser.add_argument(flag, **kwargs)
        parser.set_defaults(run=self.run)


class Commands(list[Command]):
    def add(self, *options: Option) -> Callable[[Callable], Callable]:
        """Return a decorator that registers a function as a command."""

        def decorator(func: Callable) -> Callable:
            self.append(Command(func, options))
            return func

        return decorator


def option(flag: str, help: str, **kwargs: Any) -> Option:
    return flag, {"help": help, **kwargs}


def flag_option(flag: str, help: str) -> Option:
    return option(flag, help, action="store_true")


def horizon_option(default: str | None = None) -> Option:
    help_text = f"forecast horizon (default: {default or 'all'})"
    return option(
        "--horizon", help_text, type=str.upper, choices=ALL_HORIZONS, default=default
    )
