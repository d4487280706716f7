"""Command-line interface with one subcommand per job. Exits with 1 on a reported failure so schedulers detect it."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from starmart.cli import analysing, building, loading, maintaining, tracking
from starmart.runtime import scratch_scope
from starmart.session import create_session


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``run``, a handler taking the session and the parsed arguments."""
    parser = ArgumentParser(
        prog="starmart",
        description="Build, load, check and query a marketplace data warehouse.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (building, loading, maintaining, analysing, tracking):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand in its own Spark session and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    with create_session(f"starmart {args.command}") as spark, scratch_scope():
        return args.run(spark, args) or 0
