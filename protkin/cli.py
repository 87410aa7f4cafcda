"""Command-line interface. Options are generated from command and named query signatures."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from protkin.commands import COMMANDS, show
from protkin.plans.catalog import QUERIES
from protkin.session import build_session, load_settings

_HELP = {
    "input_path": "a file, a folder or a pattern",
    "output": "the folder in which tables are published",
    "data": "folders with <table>.parquet or published tables; the first that has a table counts",
    "threshold": "the Jaccard similarity that makes two proteins similar",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, and one per named query under ``query``."""
    parser = argparse.ArgumentParser(
        prog="protkin",
        description="Protein similarity graphs and enzyme annotation on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = _add_subcommand(
            subparsers.add_parser, command.__name__.replace("_", "-"), command
        )
        if command is show:
            _add_result_options(subparser)
    query_parser = subparsers.add_parser(
        "query", help="Run a named query and show or save its rows."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, query_fn in QUERIES.items():
        subparser = _add_subcommand(query_subparsers.add_parser, name, query_fn)
        subparser.add_argument(
            "--data", dest="data_dir", nargs="+", required=True, help=_HELP["data"]
        )
        _add_result_options(subparser)
    return parser


def _add_subcommand(
    add_parser: Callable[..., argparse.ArgumentParser],
    name: str,
    handler: Callable[..., Any],
) -> argparse.ArgumentParser:
    description = inspect.getdoc(handler)
    subparser = add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(action=handler)
    for parameter in inspect.signature(handler).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            flag = "--" + parameter.name.removesuffix("_path").replace("_", "-")
            subparser.add_argument(
                flag, dest=parameter.name, **_argparse_kwargs(parameter)
            )
    subparser.add_argument(
        "--settings", metavar="FILE", help="a JSON object of Spark properties"
    )
    return subparser


def _argparse_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    """Derive ``add_argument`` kwargs from a parameter's type annotation and default."""
    param_type = parameter.annotation
    default = parameter.default
    if get_origin(param_type) is UnionType:
        param_type = get_args(param_type)[0]
    kwargs: dict[str, Any] = {"help": _HELP.get(parameter.name, "")}
    if get_origin(param_type) is Literal:
        kwargs["choices"] = get_args(param_type)
    elif get_origin(param_type) is list:
        kwargs["nargs"] = "+"
    else:
        kwargs["type"] = param_type
    if default is parameter.empty:
        kwargs["required"] = True
    elif default is not None:
        kwargs |= {"default": default, "help": f"{kwargs['help']} (default: {default})"}
    return kwargs


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--save", metavar="FOLDER", help="write all rows to a new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show (default: 20)"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A job prints its report as JSON; a query shows or saves its rows."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    handler = args.pop("action")
    settings_path = args.pop("settings")
    save_path = args.pop("save", None)
    num_rows = args.pop("rows", None)
    try:
        result = handler(
            build_session(load_settings(settings_path) if settings_path else None),
            **args,
        )
        if not isinstance(result, DataFrame):
            print(json.dumps(result, indent=2))
        elif save_path:
            result.write.parquet(save_path)
        else:
            result.show(num_rows, truncate=40)
    except (ValueError, OSError, AnalysisException) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
