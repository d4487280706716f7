"""Subcommands that maintain a stored star schema: releases, retention and compaction."""

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from starmart.cli import options
from starmart.plans import compaction
from starmart.plans.extracts import open_extracts
from starmart.plans.releases import PublishedStar
from starmart.plans.retention import RetentionPolicy
from starmart.schemas import FACT, MONTH_COLUMNS
from starmart.sources.parquet import star_table


def release(spark: SparkSession, args: Namespace) -> int:
    """Build a star schema from a batch of extracts and publish it only if it passes validation."""
    published_star = PublishedStar(spark, args.published_root)
    checks = published_star.deliver(
        open_extracts(spark, args.input_root, options.extract_layout(args)),
        args.max_orphans,
    )
    return options.show(checks, "NOT published")


def expire(spark: SparkSession, args: Namespace) -> None:
    """Archive the sales before a cutoff date, along with their date dimension rows and inactive customers."""
    retention = RetentionPolicy(spark, args.star_root, args.archive_root, args.cutoff)
    retention.run()
    options.show(retention.census())


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the fact table's monthly partitions."""
    file_stats = compaction.compact(
        star_table(spark, args.star_root, FACT), args.target_bytes
    )
    options.show(file_stats.orderBy(*MONTH_COLUMNS))


def add_commands(subparsers) -> None:
    parser = options.add_command(subparsers, release)
    options.add_extract_options(parser)
    parser.add_argument(
        "published_root", help="folder of all deliveries and of their check results"
    )
    parser.add_argument(
        "--max-orphans",
        type=float,
        default=0.05,
        help="share of the fact that may lack a dimension",
    )

    parser = options.add_command(subparsers, expire)
    parser.add_argument("star_root", help="folder of the stored star")
    parser.add_argument("archive_root", help="folder of the archive")
    parser.add_argument(
        "cutoff", type=date.fromisoformat, help="the first day to keep, as yyyy-MM-dd"
    )

    parser = options.add_command(subparsers, compact)
    parser.add_argument("star_root", help="folder of the stored star")
    parser.add_argument(
        "--target-bytes",
        type=int,
        default=compaction.TARGET_FILE_BYTES,
        help="size of a full file",
    )
