"""Subcommands that load warehouse tables."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from starmart.cli import options
from starmart.loading.csv_load import reload_table
from starmart.loading.incremental import IncrementalTable
from starmart.loading.repair import repair_rejects
from starmart.loading.star_load import (
    load_star_from_csv,
    load_star_from_parquet,
    replace_warehouse,
)
from starmart.reports.business import run_report
from starmart.schemas import STAR_SCHEMAS, STAR_TABLES
from starmart.sources import stage
from starmart.streaming.ingest import load_stage


def list_stage(spark: SparkSession, args: Namespace) -> None:
    """List the staged files with their sizes and target tables."""
    options.deliver(stage.list_stage(spark, args.stage).orderBy("file_name"), args)


def load_csv(spark: SparkSession, args: Namespace) -> int:
    """Create or replace the five tables and load them from staged CSV files."""
    load_options = {
        "pattern": args.pattern,
        "on_error": args.on_error,
        "file_format": options.file_format(args),
    }
    if args.replace_database:
        summary = replace_warehouse(
            spark, args.stage, args.database, args.location, **load_options
        )
    else:
        summary = load_star_from_csv(
            options.warehouse(spark, args), args.stage, **load_options
        )
    return options.show(summary, "status = 'aborted'")


def repair(spark: SparkSession, args: Namespace) -> None:
    """Load the rejected lines whose only error is a currency symbol, a thousands separator or an integer's ``.0``."""
    options.deliver(repair_rejects(options.warehouse(spark, args)), args)


def load_parquet(spark: SparkSession, args: Namespace) -> None:
    """Create or replace the five tables with length-limited strings, load them from Parquet and show the top states."""
    warehouse = options.warehouse(spark, args)
    options.show(load_star_from_parquet(warehouse, args.star_root))
    options.show(run_report("revenue_by_state", warehouse.read_star()))


def reload(spark: SparkSession, args: Namespace) -> None:
    """Drop, recreate and load one table, then count its values."""
    warehouse = options.warehouse(spark, args)
    columns = STAR_SCHEMAS[args.table].names
    options.show(
        reload_table(
            warehouse,
            args.table,
            _list_staged_files(spark, args),
            columns,
            options.file_format(args),
        )
    )


def load_new(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load one table's staged files, skipping those already loaded."""
    table = _incremental_table(spark, args)
    table.load_new_files(_list_staged_files(spark, args), args.max_files)
    options.deliver(
        table.ledger().orderBy("run_no", "file_name", ascending=[False, True]), args
    )


def watch_stage(spark: SparkSession, args: Namespace) -> None:
    """Load one table's files as they arrive in the stage."""
    load_stage(
        spark.readStream,
        args.stage,
        _incremental_table(spark, args),
        options.progress(args),
    ).awaitTermination()


def add_commands(subparsers) -> None:
    parser = options.add_command(subparsers, list_stage)
    parser.add_argument("stage", help="folder of the staged files")
    options.add_output_options(parser)

    parser = _add_csv_load_command(subparsers, load_csv, one_table=False)
    _add_pattern_option(parser)
    parser.add_argument(
        "--on-error",
        choices=("continue", "abort"),
        default="continue",
        help="what a bad line does",
    )
    parser.add_argument(
        "--replace-database",
        action="store_true",
        help="drop the database's other tables too",
    )

    parser = options.add_command(subparsers, repair)
    options.add_warehouse_options(parser)
    options.add_output_options(parser)

    parser = options.add_command(subparsers, load_parquet)
    parser.add_argument("star_root", help="folder of the stored star")
    options.add_warehouse_options(parser)

    _add_pattern_option(_add_csv_load_command(subparsers, reload))

    parser = _add_csv_load_command(subparsers, load_new)
    _add_pattern_option(parser)
    parser.add_argument(
        "--max-files",
        type=int,
        help="stop after this many files; the next run takes the rest",
    )
    options.add_output_options(parser)

    options.add_streaming_options(_add_csv_load_command(subparsers, watch_stage))


def _add_csv_load_command(
    subparsers, run: options.CommandHandler, one_table: bool = True
) -> ArgumentParser:
    parser = options.add_command(subparsers, run)
    parser.add_argument("stage", help="folder of the staged files")
    if one_table:
        parser.add_argument("table", choices=STAR_TABLES)
    options.add_warehouse_options(parser)
    options.add_file_format_options(parser)
    return parser


def _add_pattern_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--pattern",
        default=stage.ANY_CSV,
        help="regular expression for a table's files: %(default)s",
    )


def _list_staged_files(spark: SparkSession, args: Namespace) -> list[str]:
    return stage.group_files_by_table(spark, args.stage, [args.table], args.pattern)[
        args.table
    ]


def _incremental_table(spark: SparkSession, args: Namespace) -> IncrementalTable:
    warehouse = options.warehouse(spark, args)
    return IncrementalTable(
        warehouse, args.table, STAR_SCHEMAS[args.table], options.file_format(args)
    )
