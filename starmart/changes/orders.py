"""Apply the order change feed to the orders table and the fact table.

Each message contains the full order after a change, or only its id for a delete. Messages may be duplicated or arrive
out of order, within or across batches, so each table keeps a journal of applied messages.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from starmart.changes import MESSAGE_ORDER
from starmart.changes.journal import Journal
from starmart.functions.dates import month_columns
from starmart.functions.money import money_total
from starmart.model.cleaning import clean_orders, has_purchase_time
from starmart.model.fact import fact_orders, aggregate_payments_and_reviews
from starmart.model.star import StarModel
from starmart.operators.joins import skew_join
from starmart.operators.merge import replace_by_key
from starmart.operators.selection import latest_per_key
from starmart.runtime import materialize
from starmart.schemas import (
    CLEAN_ORDER_SCHEMA,
    DELIVERED,
    LONG,
    MONTH_COLUMNS,
    SOURCE_SCHEMAS,
    extend,
)
from starmart.sources.parquet import ParquetTable, monthly_table


def orders_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the cleaned orders table, partitioned by purchase month, with each order's latest ``update_id``, if any."""
    return monthly_table(spark, path, extend(CLEAN_ORDER_SCHEMA, update_id=LONG))


def overwrite_orders(table: ParquetTable, orders: DataFrame) -> int:
    """Overwrite an :func:`orders_table` with a snapshot of cleaned orders, setting ``update_id`` to null."""
    return table.overwrite(
        _with_partition_columns(orders).withColumn("update_id", lit(None).cast(LONG))
    )


def get_order_journal(table: ParquetTable) -> Journal:
    """Return the journal of order messages applied to ``table``."""
    return Journal.of(table, "order_id", SOURCE_SCHEMAS["order_updates"])


def get_upserted_orders(feed: DataFrame) -> DataFrame:
    """Return the cleaned orders that the feed inserts or updates."""
    return _clean_non_deleted_orders(
        latest_per_key(feed.where(_is_valid_message()), ["order_id"], MESSAGE_ORDER)
    )


def get_current_orders(table: ParquetTable, orders: DataFrame) -> DataFrame:
    """Return the cleaned ``orders`` snapshot that ``table`` was built from, with all journaled changes applied."""
    changes = get_order_journal(table).latest()
    unchanged_orders = skew_join(
        orders, changes.select("order_id"), "order_id", "left_anti"
    )
    return unchanged_orders.unionByName(
        _clean_non_deleted_orders(changes).drop("update_id")
    )


def quarantine_invalid_messages(feed: DataFrame, quarantine_path: str) -> None:
    """Append non-delete messages without a valid purchase time to ``quarantine_path`` as Parquet, skipping duplicates."""
    quarantine = ParquetTable(feed.sparkSession, quarantine_path, feed.schema)
    invalid = feed.where(~_is_valid_message()).distinct()
    quarantine.append(
        invalid.join(quarantine.read(), "update_id", "left_anti")
        if quarantine.exists()
        else invalid
    )


def merge_order_feed(
    table: ParquetTable, feed: DataFrame, quarantine_path: str
) -> list[str]:
    """Apply the feed's upserts and deletes to the orders table and return the rewritten month partitions.

    Non-delete messages without a valid purchase time are appended to ``quarantine_path`` as Parquet, skipping duplicates.
    """
    quarantine_invalid_messages(feed, quarantine_path)
    changes = get_order_journal(table).admit(feed.where(_is_valid_message()))
    return replace_by_key(
        table,
        ["order_id"],
        _with_partition_columns(_clean_non_deleted_orders(changes)),
        retired=changes,
    )


def refresh_fact(table: ParquetTable, feed: DataFrame, model: StarModel) -> list[str]:
    """Rebuild the fact rows for orders changed by the feed and return the rewritten month partitions.

    Items, payments and reviews come from ``model`` and are filtered to those orders first. Partitions that
    contain none of the orders, before or after the change, are not rewritten.
    """
    changes = get_order_journal(table).admit(feed.where(_is_valid_message()))
    items, payments, reviews = (
        skew_join(df, changes.select("order_id"), "order_id", "left_semi")
        for df in (model.items, model.payments, model.reviews)
    )
    rebuilt = fact_orders(
        items,
        _clean_non_deleted_orders(changes),
        aggregate_payments_and_reviews(payments, reviews),
    )
    return replace_by_key(table, ["order_id"], materialize(rebuilt), retired=changes)


def refresh_fact_with_report(
    table: ParquetTable, feed: DataFrame, model: StarModel
) -> DataFrame:
    """Run :func:`refresh_fact` and report each month's row count and delivered revenue before and after.

    The ``rewritten`` column flags the month partitions that were rewritten.
    """
    metrics_before = materialize(_compute_monthly_metrics(table, "before"))
    rewritten_partitions = refresh_fact(table, feed, model)
    metric_cols = ["rows_before", "rows_after", "revenue_before", "revenue_after"]
    report = metrics_before.join(
        _compute_monthly_metrics(table, "after"), list(MONTH_COLUMNS), "full"
    ).fillna(0, metric_cols)
    return report.select(
        *MONTH_COLUMNS,
        *metric_cols,
        table.folder().isin(rewritten_partitions).alias("rewritten"),
    )


def _is_valid_message() -> Column:
    return col("is_deleted") | has_purchase_time()


def _clean_non_deleted_orders(changes: DataFrame) -> DataFrame:
    return clean_orders(changes.where(~col("is_deleted")), "update_id")


def _with_partition_columns(orders: DataFrame) -> DataFrame:
    return orders.withColumns(month_columns("order_purchase_timestamp"))


def _compute_monthly_metrics(table: ParquetTable, suffix: str) -> DataFrame:
    revenue = money_total(when(col("order_status") == DELIVERED, col("total_value")))
    by_month = table.read().groupBy(*MONTH_COLUMNS)
    return by_month.agg(
        count("*").alias(f"rows_{suffix}"), revenue.alias(f"revenue_{suffix}")
    )
