"""Command line: ``python -m marketloom JOB --data-dir DIR [--out-dir DIR] [options]``.

Every query, job and stream is a subcommand. Parameters of supported types become its options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from types import ModuleType
from typing import get_type_hints

from pyspark.sql import DataFrame

from marketloom.plans import (
    behavior,
    clustering,
    cohorts,
    embeddings,
    full_run,
    orders,
    sales,
    scoring,
    segmentation,
    segments,
    sketches,
    upkeep,
)
from marketloom.session import build_session
from marketloom.streaming import activity as activity_streams
from marketloom.streaming import orders as order_streams

_MODULES = (
    sales,
    upkeep,
    cohorts,
    orders,
    behavior,
    embeddings,
    clustering,
    segmentation,
    scoring,
    segments,
    sketches,
    order_streams,
    activity_streams,
    full_run,
)

_OPTION_TYPES = {
    str: {"type": str},
    int: {"type": int},
    float: {"type": float},
    Decimal: {"type": Decimal},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    list[str]: {"nargs": "*"},
}


def discover_commands(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Map names to public functions in ``modules`` that take a session and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
        and get_type_hints(function)["return"] is DataFrame
    }


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "marketloom", description="Marketplace analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, function in discover_commands(modules).items():
        doc = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the input tables"
        )
        _add_options(subparser, function)
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="a new Parquet folder for the result"
        )
        subparser.add_argument(
            "--explain", action="store_true", help="print the result's query plan"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job_name, num_rows, save_path, explain = map(
        options.pop, ("job", "show", "save", "explain")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketloom").setLevel(logging.INFO)
    spark = build_session(f"marketloom {job_name}")
    result = discover_commands(modules)[job_name](spark, **options)
    if explain:
        result.explain("formatted")
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    if num_rows:
        result.show(num_rows, truncate=60)


def _add_options(
    parser: argparse.ArgumentParser, function: Callable[..., DataFrame]
) -> None:
    hints = get_type_hints(function)
    for name, parameter in list(inspect.signature(function).parameters.items())[2:]:
        for option_type, option_kwargs in _OPTION_TYPES.items():
            if hints[name] in (option_type, option_type | None):
                flag = f"--{name.replace('_', '-')}"
                default = parameter.default
                help_text = None if default is None else f"default: {default}"
                parser.add_argument(
                    flag, default=default, help=help_text, **option_kwargs
                )
