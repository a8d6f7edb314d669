"""Command-line interface. Each function in ``commands.COMMANDS`` is a subcommand, with its parameters as arguments."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date

from porchlight.commands import COMMANDS
from porchlight.functions.mail_query import MailQueryError
from porchlight.session import build_session
from porchlight.workspace import CHECKPOINT_SETTING

_SHOW_MAX_ROWS = 20
_SHOW_TRUNCATE_WIDTH = 80


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. If it returns a DataFrame, write it to ``--output`` when given, otherwise show its first rows."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    output = options.pop("output", None)
    settings = (
        {CHECKPOINT_SETTING: checkpoint_dir}
        if (checkpoint_dir := options.pop("checkpoint_dir"))
        else {}
    )
    try:
        result = command(build_session(master, settings), **options)
    except MailQueryError as error:
        raise SystemExit(str(error)) from None
    if output:
        result.write.parquet(output)
    elif result is not None:
        result.show(_SHOW_MAX_ROWS, _SHOW_TRUNCATE_WIDTH)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="porchlight", description="Housing-listing ingest and analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or this machine",
    )
    parser.add_argument(
        "--checkpoint-dir",
        help="a folder for intermediate results that every executor can reach",
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        description = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        _add_arguments(
            subcommands.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            command,
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add the command's required parameters as positional arguments, booleans as flags, and the rest as options."""
    parser.set_defaults(command=command)
    hints = typing.get_type_hints(command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        option = f"--{name.replace('_', '-')}"
        if parameter.default is parameter.empty:
            parser.add_argument(name)
        elif hints[name] is bool:
            parser.add_argument(option, action="store_true")
        elif date in typing.get_args(hints[name]):
            parser.add_argument(option, type=date.fromisoformat, metavar="YYYY-MM-DD")
        else:
            parser.add_argument(
                option,
                type=int if hints[name] is int else str,
                default=parameter.default,
            )
    if hints["return"] is not type(None):
        parser.add_argument(
            "--output", help="a new Parquet folder for the whole result"
        )
