"""Command line: ``python -m reelwright <command> --source FOLDER [--target FOLDER] [options]``.

Every query and job is exposed as a subcommand, with its keyword arguments as options.
"""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelwright import jobs, models, plans, streaming
from reelwright.jobs.stores import NewStore
from reelwright.sources.dumps import read_dump_files
from reelwright.sources.relational import Database
from reelwright.sources.tables import Source, open_tables
from reelwright.sources.warehouse import Location

_logger = logging.getLogger(__name__)

# Keyword arguments for argparse's add_argument, keyed by parameter type annotation.
_OPTION_KWARGS_BY_TYPE = {
    Source: {
        "action": "append",
        "metavar": "FOLDER",
        "help": "repeat to lay one over another",
    },
    Location: {"metavar": "FOLDER"},
    Location | None: {"metavar": "FOLDER", "help": "leave out for a trial run"},
    Database: {"metavar": "JDBC_URL"},
    DataFrame: {"metavar": "PARQUET"},
    NewStore: {
        "nargs": len(NewStore._fields),
        "metavar": tuple(map(str.upper, NewStore._fields)),
    },
    Sequence[str]: {"nargs": "+"},
    Mapping[str, str]: {"nargs": "+", "metavar": "KEY=VALUE"},
    Mapping[str, str] | None: {"nargs": "+", "metavar": "KEY=VALUE"},
    str: {},
    str | None: {},
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    int | None: {"type": int},
    Decimal: {"type": Decimal},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    datetime | None: {"type": datetime.fromisoformat},
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelwright").setLevel(logging.INFO)

    command = discover_commands()[options["command"]]
    spark = SparkSession.builder.appName(
        f"reelwright {options['command']}"
    ).getOrCreate()
    parameters = _get_command_parameters(command)
    if dates := [
        f"{p.name} {options[p.name]}" for p in parameters if isinstance(p.default, date)
    ]:
        _logger.info("Using %s", ", ".join(dates))
    if "target" in options and options["target"] is None:
        _logger.warning("This is a trial run: without --target, nothing is kept")
    result = command(
        spark, **{p.name: _resolve_argument(spark, p, options) for p in parameters}
    )
    if options["output"]:
        result.write.parquet(options["output"])
    else:
        result.show(options["show"], truncate=60)


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that take ``spark`` then ``source`` or ``database``, by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, jobs, streaming, models)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_command(function)
    }


def _is_command(function: Callable) -> bool:
    leading_params = tuple(inspect.signature(function).parameters)[:2]
    is_public = not function.__name__.startswith("_")
    return is_public and leading_params in {("spark", "source"), ("spark", "database")}


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(command).parameters.values())[1:]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelwright")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in discover_commands().items():
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in _get_command_parameters(command):
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_get_option_kwargs(parameter)
            )
            if parameter.annotation == Source and parameter.name == "source":
                subparser.add_argument(
                    "--dump-files", metavar="FOLDER", help="read as dump_lines"
                )
            if parameter.annotation is Database:
                subparser.add_argument(
                    "--properties", metavar="JSON_FILE", help="JDBC options"
                )
        subparser.add_argument(
            "--output", metavar="FOLDER", help="write the whole result as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=25, metavar="ROWS", help="rows to print"
        )
    return parser


def _get_option_kwargs(parameter: inspect.Parameter) -> dict:
    type_kwargs = _OPTION_KWARGS_BY_TYPE[parameter.annotation]
    if parameter.default is parameter.empty:
        return {"required": True, **type_kwargs}
    return {"default": parameter.default, "help": "default: %(default)s", **type_kwargs}


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, options: dict
) -> object:
    value = options[parameter.name]
    if parameter.annotation == Source and parameter.name != "source":
        return ChainMap(
            *(open_tables(spark, folder, schemas={}) for folder in reversed(value))
        )
    if parameter.annotation == Source:
        if len(value) == 1 and not options["dump_files"]:
            return value[0]
        layers = [open_tables(spark, folder) for folder in value]
        if options["dump_files"]:
            layers.append({"dump_lines": read_dump_files(spark, options["dump_files"])})
        return ChainMap(*reversed(layers))
    if parameter.annotation is Database:
        path = options["properties"]
        return Database(
            value, json.loads(Path(path).read_text("utf-8")) if path else {}
        )
    if parameter.annotation is DataFrame:
        return spark.read.parquet(value)
    if parameter.annotation in (Mapping[str, str], Mapping[str, str] | None):
        return dict(pair.split("=", 1) for pair in value or ())
    return NewStore(*value) if parameter.annotation is NewStore else value
