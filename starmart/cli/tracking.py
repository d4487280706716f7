"""Streaming subcommands that update a target table as Parquet files arrive in a data directory's source tables."""

from argparse import Namespace

from pyspark.sql import SparkSession

from starmart.cli import options
from starmart.model.fact import filter_by_status
from starmart.model.star import StarModel
from starmart.sources.catalog import Warehouse
from starmart.sources.datasets import stream_source
from starmart.streaming import order_feed, sales, sessions


def track_orders(spark: SparkSession, args: Namespace) -> None:
    """Track each order's status and milestones from the change feed."""
    feed = stream_source(spark, args.data_dir, "order_updates")
    table = order_feed.order_state_table(spark, args.target)
    order_feed.track_order_state(feed, table, options.progress(args)).awaitTermination()


def track_statuses(spark: SparkSession, args: Namespace) -> None:
    """Count the change feed's messages by status in sliding 24-hour windows."""
    feed = stream_source(spark, args.data_dir, "order_updates")
    table = order_feed.status_window_table(spark, args.target)
    order_feed.count_status_windows(
        feed, table, options.progress(args)
    ).awaitTermination()


def track_sessions(spark: SparkSession, args: Namespace) -> None:
    """Group each customer's incoming orders into shopping sessions."""
    orders = stream_source(spark, args.data_dir, "raw_orders")
    table = sessions.session_table(spark, args.target)
    sessions.track_sessions(orders, table, options.progress(args)).awaitTermination()


def track_revenue(spark: SparkSession, args: Namespace) -> None:
    """Add incoming items to the delivered revenue per month and state. Their orders must exist at startup."""
    model = StarModel.open(spark, args.data_dir)
    order_lookup = sales.write_order_lookup(
        Warehouse.scratch(spark), filter_by_status(model.orders), model.dim_customer
    )
    items = stream_source(spark, args.data_dir, "raw_order_items")
    table = sales.state_revenue_table(spark, args.target)
    sales.track_state_revenue(
        items, order_lookup, table, options.progress(args)
    ).awaitTermination()


def track_items(spark: SparkSession, args: Namespace) -> None:
    """Join the item and order streams, regardless of which side arrives first."""
    items, orders = (
        stream_source(spark, args.data_dir, name)
        for name in ("raw_order_items", "raw_orders")
    )
    table = sales.matched_item_table(spark, args.target)
    sales.match_items_to_orders(
        items, orders, table, options.progress(args)
    ).awaitTermination()


def add_commands(subparsers) -> None:
    for handler in (
        track_orders,
        track_statuses,
        track_sessions,
        track_revenue,
        track_items,
    ):
        parser = options.add_command(subparsers, handler)
        parser.add_argument(
            "data_dir",
            help="folder of the source tables, each a folder named <table>.parquet",
        )
        parser.add_argument("target", help="folder of the table to keep current")
        options.add_streaming_options(parser)
