"""Sessionize each customer's purchases by inactivity gap, grouping those that could ship together.

Spark's session windows either drop late rows or re-emit every session in every batch. This module uses the stored
table as state instead: each batch is merged with its customers' sessions, and only changed sessions are replaced.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import month_columns
from starmart.model.cleaning import clean_orders
from starmart.operators.joins import skew_join
from starmart.operators.merge import replace_by_key
from starmart.operators.selection import union_all
from starmart.schemas import LONG, MONTH_COLUMNS, TEXT, TIMESTAMP, struct_of
from starmart.sources.parquet import ParquetTable, monthly_table
from starmart.streaming.sinks import Progress, each_batch

_PURCHASE = ["customer_id", "order_id", "order_purchase_timestamp"]
_SESSION_KEY = [*MONTH_COLUMNS, "customer_id", "session_start"]


def session_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table with one row per session, partitioned by session start month."""
    schema = struct_of(
        customer_id=TEXT,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        purchase_count=LONG,
    )
    return monthly_table(spark, path, schema)


def track_sessions(
    raw_orders_df: DataFrame,
    table: ParquetTable,
    progress: Progress,
    gap_minutes: int = 30,
) -> StreamingQuery:
    """Update a :func:`session_table` from a stream of deduplicated purchases. A late one can merge two sessions."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Adding counts is not idempotent, so persist the result first: a replayed batch reapplies the same changes.
        updates_df = progress.pinned(
            "changes",
            compute_session_updates(table.read(), batch_df, gap_minutes),
            batch_id,
        )
        session_starts = explode(array_union("absorbed", array("session_start"))).alias(
            "session_start"
        )
        partition_columns = month_columns("session_start")
        delete_keys_df = updates_df.select("customer_id", session_starts).withColumns(
            partition_columns
        )
        replace_by_key(
            table,
            _SESSION_KEY,
            updates_df.withColumns(partition_columns),
            delete_keys_df,
        )

    table.create()
    purchases_df = (
        clean_orders(raw_orders_df)
        .select(*_PURCHASE)
        .dropna()
        .dropDuplicates(_PURCHASE)
    )
    return progress.start(each_batch(purchases_df, merge_batch))


def compute_session_updates(
    sessions_df: DataFrame, purchases_df: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return new or extended sessions, with the start times of the stored sessions merged into each in ``absorbed``.

    Purchases in the same gap-sized tumbling window always share a session, so they are pre-aggregated. Stored sessions
    are more than one gap apart. The intervals per customer are therefore bounded by time range, not purchase volume.
    """
    new_intervals_df = purchases_df.groupBy(
        "customer_id", window("order_purchase_timestamp", f"{gap_minutes} minutes")
    ).agg(
        F.min("order_purchase_timestamp").alias("session_start"),
        F.max("order_purchase_timestamp").alias("session_end"),
        count("*").alias("purchase_count"),
    )
    gap = expr(f"INTERVAL {gap_minutes:d} MINUTES")
    # Let Parquet statistics skip sessions that ended more than one gap before the batch's first purchase.
    is_candidate = (
        col("session_end")
        >= purchases_df.agg(F.min("order_purchase_timestamp") - gap).scalar()
    )
    customers_df = purchases_df.select("customer_id").distinct()
    stored_df = skew_join(
        sessions_df.where(is_candidate), customers_df, "customer_id", "left_semi"
    )
    intervals_df = union_all(
        [
            stored_df.withColumn("stored_start", col("session_start")),
            new_intervals_df.drop("window"),
        ]
    )

    customer_window = Window.partitionBy("customer_id").orderBy(
        "session_start", "session_end", "stored_start"
    )
    max_previous_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("session_start") > max_previous_end + gap
    return (
        intervals_df.withColumn("after_pause", is_new_session)
        .withColumn("session_no", count_if("after_pause").over(customer_window))
        .groupBy("customer_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("purchase_count").alias("purchase_count"),
            collect_list("stored_start").alias("absorbed"),
            bool_or(col("stored_start").isNull()).alias("is_changed"),
        )
        .where("is_changed")
        .drop("session_no", "is_changed")
    )
