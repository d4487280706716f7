"""Shared CLI options and the helpers that convert their parsed values to library objects."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.csv_fields import NULL_TOKENS
from starmart.loading.screening import FileFormat
from starmart.plans.extracts import ExtractLayout
from starmart.plans.releases import PublishedStar
from starmart.schemas import BUILD_SOURCES
from starmart.sources.catalog import Warehouse
from starmart.sources.parquet import read_star
from starmart.streaming.sinks import Progress

CommandHandler = Callable[[SparkSession, Namespace], int | None]

MAX_PRINTED_ROWS = 1000


def add_command(subparsers, handler: CommandHandler) -> ArgumentParser:
    """Register a subcommand named after its handler, using the handler's docstring as help text."""
    parser = subparsers.add_parser(
        handler.__name__.replace("_", "-"),
        help=handler.__doc__,
        description=handler.__doc__,
    )
    parser.set_defaults(run=handler)
    return parser


def show(df: DataFrame, failure_condition: str | None = None) -> int:
    """Print a result and return the exit code: 1 if any row matches ``failure_condition``, otherwise 0."""
    df.show(MAX_PRINTED_ROWS, truncate=False)
    return int(
        failure_condition is not None and not df.where(failure_condition).isEmpty()
    )


def add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet, instead of printing its start",
    )


def deliver(df: DataFrame, args: Namespace) -> None:
    """Write the full result as Parquet if ``--output`` is set; otherwise print its first rows."""
    if args.output:
        df.write.parquet(args.output)
    else:
        show(df)


def assignment(text: str) -> tuple[str, str]:
    """Parse an argument of the form ``NAME=VALUE``."""
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def add_extract_options(parser: ArgumentParser) -> None:
    parser.add_argument("input_root", help="folder of the raw CSV extracts")
    parser.add_argument(
        "--file",
        type=assignment,
        action="append",
        default=[],
        metavar="EXTRACT=NAME",
        help="an extract's file name",
    )
    parser.add_argument(
        "--single-line",
        choices=BUILD_SOURCES,
        action="append",
        default=[],
        metavar="EXTRACT",
        help="an extract without line breaks in its fields, whose large files may be split",
    )


def extract_layout(args: Namespace) -> ExtractLayout:
    return ExtractLayout(dict(args.file), args.single_line)


def add_warehouse_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--database", required=True, help="catalog database, created if absent"
    )
    parser.add_argument("--location", help="folder of a new database")


def warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse.create(spark, args.database, args.location)


def add_file_format_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--null-token",
        action="append",
        help=f"a spelling of null, instead of {NULL_TOKENS}",
    )
    parser.add_argument(
        "--multiline", action="store_true", help="quoted fields may hold line breaks"
    )
    parser.add_argument(
        "--by-header",
        action="store_true",
        help="match fields to columns by name, not position",
    )
    parser.add_argument(
        "--rename",
        type=assignment,
        action="append",
        default=[],
        metavar="HEADER=COLUMN",
        help="with --by-header",
    )


def file_format(args: Namespace) -> FileFormat:
    return FileFormat(
        null_tokens=tuple(args.null_token or NULL_TOKENS),
        multiline=args.multiline,
        by_header=args.by_header,
        renames=dict(args.rename),
    )


def add_star_source_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--star", help="folder of a stored star")
    source_group.add_argument(
        "--published",
        help="folder of released deliveries, of which the live one is read",
    )
    source_group.add_argument(
        "--database", help="catalog database with the star's tables"
    )


def star(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    if args.published:
        return PublishedStar(spark, args.published).read()
    return (
        read_star(spark, args.star)
        if args.star
        else Warehouse(spark, args.database).read_star()
    )


def add_streaming_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--progress", required=True, help="folder from which the job resumes"
    )
    parser.add_argument(
        "--interval",
        help="such as '1 minute'; without it, stop when the arrived files are done",
    )
    parser.add_argument(
        "--state-partitions",
        type=int,
        help="tasks that hold the state, fixed at the first start",
    )


def progress(args: Namespace) -> Progress:
    return Progress(args.progress, args.interval, args.state_partitions)
