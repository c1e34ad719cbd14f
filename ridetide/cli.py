"""The command line. Its commands and their options are those of the functions that they call."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from ridetide import commands
from ridetide.catalog import discover_queries, get_public_functions
from ridetide.session import build_session

# How an option is read, by its parameter's type; all others are plain text.
ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    datetime: {"type": datetime.fromisoformat},
    datetime | None: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command or query, and return the exit status."""
    options = vars(_build_parser().parse_args(arguments))
    function = options.pop("function")
    output = options.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ridetide").setLevel(logging.INFO)
    result = function(build_session(), **options)
    if isinstance(result, dict):
        print(json.dumps(result, ensure_ascii=False))
        return 0 if result.get("passed", True) else 1
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ridetide", description="Amusement-park queue analytics."
    )
    choices = parser.add_subparsers(required=True, metavar="command")
    for command in get_public_functions(commands).values():
        _add_subcommand(choices, command)
    query = choices.add_parser(
        "query", help="Run a report, model or replay on a folder of tables."
    )
    names = query.add_subparsers(required=True, metavar="name")
    for function in discover_queries().values():
        _add_subcommand(names, function).add_argument(
            "--output",
            help="a new folder for the whole result; without it, some rows are shown",
        )
    return parser


def _add_subcommand(choices, function: Callable) -> argparse.ArgumentParser:
    """Parameters after the session become arguments, or options if they have a default."""
    description = inspect.getdoc(function)
    summary = description.splitlines()[0]
    parser = choices.add_parser(
        function.__name__, help=summary, description=description
    )
    parser.set_defaults(function=function)
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        kind = ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {})
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **kind)
        else:
            option = "--" + parameter.name.replace("_", "-")
            shown = None if parameter.default is None else "default: %(default)s"
            parser.add_argument(option, default=parameter.default, help=shown, **kind)
    return parser
