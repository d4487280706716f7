"""Subcommands that build tables from raw extracts."""

from argparse import Namespace

from pyspark.sql import SparkSession

from starmart.cli import options
from starmart.plans.build import build_warehouse
from starmart.plans.discovery import discover_sources
from starmart.plans.end_to_end import build_and_load
from starmart.plans.export import export_all
from starmart.plans.extracts import open_extracts
from starmart.plans.onboarding import onboard_folder
from starmart.plans.refresh import refresh_star
from starmart.quality.audit import audit_dropped_rows
from starmart.schemas import STAR_TABLES
from starmart.sources.datasets import read_source
from starmart.streaming.ingest import ingest_orders


def discover(spark: SparkSession, args: Namespace) -> None:
    """Infer the schema of every CSV source and make it queryable."""
    options.deliver(
        discover_sources(options.warehouse(spark, args), args.raw_root), args
    )


def onboard(spark: SparkSession, args: Namespace) -> None:
    """Register the sources in a raw folder, build the star schema from them and profile every column."""
    database = options.warehouse(spark, args).database
    options.deliver(
        onboard_folder(spark, args.raw_root, database, args.star_root), args
    )


def build(spark: SparkSession, args: Namespace) -> None:
    """Build the star schema from the raw extracts and store it as Parquet."""
    tables = args.table or STAR_TABLES
    layout = options.extract_layout(args)
    options.show(
        build_warehouse(
            spark, args.input_root, args.star_root, tables, args.resume, layout
        )
    )


def audit(spark: SparkSession, args: Namespace) -> None:
    """Count the raw rows that a build drops, by reason, and quarantine them for repair."""
    model = open_extracts(spark, args.input_root, options.extract_layout(args))
    options.show(
        audit_dropped_rows(model, args.quarantine).orderBy("table_name", "outcome")
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Apply the order and customer change feeds to a stored star schema."""
    model = open_extracts(spark, args.input_root, options.extract_layout(args))
    feeds = (
        read_source(spark, args.feeds, name)
        for name in ("order_updates", "customer_updates")
    )
    options.show(refresh_star(spark, args.star_root, model, *feeds))


def export(spark: SparkSession, args: Namespace) -> int:
    """Export every stored table to CSV."""
    return options.show(
        export_all(spark, args.star_root, args.stage, args.single_file),
        "status = 'failed'",
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Build, export and load end to end, verify the row counts and show the revenue check."""
    warehouse = options.warehouse(spark, args)
    layout = options.extract_layout(args)
    options.show(
        build_and_load(warehouse, args.input_root, args.star_root, args.stage, layout)
    )


def watch_orders(spark: SparkSession, args: Namespace) -> None:
    """Clean order extracts as their files arrive and append them to a partitioned table."""
    ingest_orders(
        spark.readStream, args.inbox, args.target, options.progress(args)
    ).awaitTermination()


def add_commands(subparsers) -> None:
    parser = options.add_command(subparsers, discover)
    parser.add_argument(
        "raw_root", help="folder of CSV files, loose or in one folder per source"
    )
    options.add_warehouse_options(parser)
    options.add_output_options(parser)

    parser = options.add_command(subparsers, onboard)
    parser.add_argument(
        "raw_root", help="folder of CSV files, loose or in one folder per source"
    )
    parser.add_argument(
        "star_root", help="folder of the five tables, which are replaced"
    )
    options.add_warehouse_options(parser)
    options.add_output_options(parser)

    parser = options.add_command(subparsers, build)
    options.add_extract_options(parser)
    parser.add_argument(
        "star_root", help="folder of the five tables, which are replaced"
    )
    parser.add_argument(
        "--table", choices=STAR_TABLES, action="append", help="build only this table"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep tables already built from the same input",
    )

    parser = options.add_command(subparsers, audit)
    options.add_extract_options(parser)
    parser.add_argument("quarantine", help="folder for the lost rows")

    parser = options.add_command(subparsers, refresh)
    options.add_extract_options(parser)
    parser.add_argument("star_root", help="folder of the stored star")
    parser.add_argument(
        "feeds", help="folder of order_updates.parquet and customer_updates.parquet"
    )

    parser = options.add_command(subparsers, export)
    parser.add_argument("star_root", help="folder of Parquet tables")
    parser.add_argument("stage", help="folder for the CSV files")
    parser.add_argument(
        "--single-file",
        action="store_true",
        help="one file per table; for small tables only",
    )

    parser = options.add_command(subparsers, run)
    options.add_extract_options(parser)
    parser.add_argument("star_root", help="folder for the Parquet star")
    parser.add_argument("stage", help="folder for the CSV files")
    options.add_warehouse_options(parser)

    parser = options.add_command(subparsers, watch_orders)
    parser.add_argument("inbox", help="folder in which the CSV files arrive")
    parser.add_argument("target", help="folder of the order table")
    options.add_streaming_options(parser)
