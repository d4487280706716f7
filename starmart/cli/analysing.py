"""Subcommands that validate and query a star schema."""

from argparse import Namespace

from pyspark.sql import SparkSession

from starmart.cli import options
from starmart.plans.publish import publish_reports
from starmart.quality import diagnostics
from starmart.quality.contents import compare_contents
from starmart.quality.integrity import count_key_violations
from starmart.queries import named_queries
from starmart.reports.business import REPORTS, run_report
from starmart.runtime import materialize, create_summary_df
from starmart.schemas import FACT
from starmart.sources.parquet import read_star


def check(spark: SparkSession, args: Namespace) -> int:
    """Show table sizes, statuses, key violations and sample rows; fail on unexpected counts or contents."""
    star = options.star(spark, args)
    options.show(diagnostics.diagnose(star))
    options.show(count_key_violations(star))
    for table in (FACT, "dim_customer"):
        options.show(diagnostics.labelled_sample(star[table], table))

    exit_code = 0
    if args.expect:
        expected_counts = {table: int(row_count) for table, row_count in args.expect}
        expected = create_summary_df(
            spark, expected_counts.items(), "table_name string, row_count bigint"
        )
        actual = diagnostics.row_counts(
            {table: star[table] for table in expected_counts}
        )
        exit_code |= options.show(
            materialize(diagnostics.reconcile_counts(actual, expected)), "NOT ok"
        )
    if args.same_as:
        exit_code |= options.show(
            materialize(compare_contents(read_star(spark, args.same_as), star)),
            "NOT intact",
        )
    return exit_code


def report(spark: SparkSession, args: Namespace) -> None:
    """Run one of the six business reports."""
    options.deliver(run_report(args.name, options.star(spark, args)), args)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Write all six business reports as Parquet, and show their control totals."""
    options.show(publish_reports(options.star(spark, args), args.output_root))


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query with the five star schema tables registered as temporary views."""
    for name, df in options.star(spark, args).items():
        df.createOrReplaceTempView(name)
    options.deliver(spark.sql(args.statement), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the named queries on a folder of Parquet source tables."""
    options.deliver(named_queries()[args.name](spark, args.data_dir), args)


def add_commands(subparsers) -> None:
    parser = options.add_command(subparsers, check)
    options.add_star_source_options(parser)
    parser.add_argument(
        "--expect",
        type=options.assignment,
        action="append",
        metavar="TABLE=ROWS",
        help="a size",
    )
    parser.add_argument(
        "--same-as",
        metavar="STAR",
        help="folder of a stored star that must hold the same values",
    )

    parser = options.add_command(subparsers, report)
    parser.add_argument("name", choices=REPORTS)
    options.add_star_source_options(parser)
    options.add_output_options(parser)

    parser = options.add_command(subparsers, publish)
    parser.add_argument("output_root", help="folder for the reports")
    options.add_star_source_options(parser)

    parser = options.add_command(subparsers, sql)
    parser.add_argument("statement")
    options.add_star_source_options(parser)
    options.add_output_options(parser)

    parser = options.add_command(subparsers, query)
    parser.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    parser.add_argument(
        "data_dir", help="folder of the source tables, each named <table>.parquet"
    )
    options.add_output_options(parser)
