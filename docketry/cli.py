"""Command-line interface with one subcommand per job and one argument per job parameter."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction
from collections.abc import Sequence
from datetime import date
from types import NoneType
from typing import get_args, get_origin, get_type_hints

from docketry.plans.catalog import Job, discover_commands
from docketry.rules import Rules
from docketry.scrapes import Scrape
from docketry.session import build_session


def scrape(text: str) -> Scrape:
    """Parse a ``YEAR:DATE`` argument, such as ``2022:2022-12-03``, into a ``Scrape``."""
    year, scrape_date = text.split(":")
    return Scrape(int(year), date.fromisoformat(scrape_date))


_ARGUMENT_PARSERS = {date: date.fromisoformat, Scrape: scrape, Rules: Rules.from_toml}
_OPTION_HELP = {
    "out_dir": "where to write; by default a new folder under spark.checkpoint.dir",
    "rules": "a TOML file with the rules to change",
    "scrapes": "scrapes written as YEAR:DATE, in the order in which to stack them",
}


def build_parser() -> ArgumentParser:
    """Build the argument parser from job signatures and docstrings."""
    parser = ArgumentParser(prog="docketry", description="Jobs on court records.")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_commands().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--result", help="write the returned rows to this new Parquet folder"
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and either write its result to Parquet or print it."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()


def _add_options(subparser: ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if parameter.default is parameter.empty:
            subparser.add_argument(name)
            continue
        option = f"--{name.replace('_', '-')}"
        if hints[name] is bool:
            subparser.add_argument(
                option, action=BooleanOptionalAction, default=parameter.default
            )
            continue
        value_type = next(
            (arg for arg in get_args(hints[name]) if arg is not NoneType), hints[name]
        )
        subparser.add_argument(
            option,
            type=_ARGUMENT_PARSERS.get(value_type, value_type),
            nargs="+" if get_origin(hints[name]) is tuple else None,
            default=parameter.default,
            help=_OPTION_HELP.get(name, "default: %(default)s"),
        )
