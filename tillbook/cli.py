"""Runs any plan from the command line. A plan's parameters are its options."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import datetime
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame

from tillbook.config import Rules
from tillbook.plans import (
    blocks,
    documents,
    invoicing,
    lookups,
    models,
    reports,
    steps,
    streams,
)
from tillbook.session import build_session

_MODULES = (invoicing, blocks, lookups, documents, streams, reports, models, steps)


def settings_file(path: str) -> dict[str, str]:
    """Parse ``name=value`` settings from a file, so passwords stay off the command line."""
    lines = (line.partition("=") for line in Path(path).read_text("utf-8").splitlines())
    pairs = (
        (name.strip(), value.strip()) for name, separator, value in lines if separator
    )
    return {name: value for name, value in pairs if not name.startswith("#")}


_ARGUMENT_PARSERS = {
    int: int,
    datetime: datetime.fromisoformat,
    Mapping[str, str]: settings_file,
}


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the public plan functions, keyed by command name."""
    return {
        name.replace("_", "-"): plan
        for module in _MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per plan."""
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, plan in discover_commands().items():
        summary = plan.__doc__.partition("\n")[0]
        command = subcommands.add_parser(name, help=summary, description=plan.__doc__)
        command.set_defaults(plan=plan)
        command.add_argument("folder", help="the folder that holds the source tables")
        command.add_argument(
            "--save", metavar="PATH", help="save the result as Parquet"
        )
        _, _, *options = inspect.signature(plan).parameters.values()
        for option in options:
            if option.annotation is Rules:
                _add_rule_options(command)
                continue
            option_type = (get_args(option.annotation) or (option.annotation,))[0]
            command.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=_ARGUMENT_PARSERS.get(option_type, str),
                required=option.default is option.empty or option.name == "output",
                default=argparse.SUPPRESS,
            )
    return parser


def _add_rule_options(command: argparse.ArgumentParser) -> None:
    group = command.add_argument_group("business rules")
    for rule in fields(Rules):
        type_args = get_args(rule.type)
        group.add_argument(
            f"--{rule.name.replace('_', '-')}",
            type=type_args[0] if type_args else rule.type,
            nargs="+" if type_args else None,
            default=argparse.SUPPRESS,
            help=f"by default {rule.default}",
        )


def _list_to_tuple(value: object) -> object:
    return tuple(value) if isinstance(value, list) else value


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one plan, and save its result or show the first rows."""
    options = vars(build_parser().parse_args(arguments))
    plan = options.pop("plan")
    save_path = options.pop("save")
    if overrides := options.keys() & {rule.name for rule in fields(Rules)}:
        options["rules"] = Rules(
            **{name: _list_to_tuple(options.pop(name)) for name in overrides}
        )
    result_df = plan(build_session(), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=False)
