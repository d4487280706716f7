"""Streaming jobs over the order change feed. Each message is counted once, even if it is redelivered or late."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, window
from pyspark.sql.streaming import StreamingQuery

from starmart.changes import MESSAGE_ORDER
from starmart.functions.dates import month_columns
from starmart.schemas import (
    BOOLEAN,
    DELIVERED,
    LONG,
    MONTH_COLUMNS,
    TEXT,
    TIMESTAMP,
    struct_of,
)
from starmart.sources.parquet import ParquetTable, monthly_table
from starmart.streaming.latest import LatestRows
from starmart.streaming.sinks import Progress, upsert_into


def order_state_table(spark: SparkSession, path: str) -> LatestRows:
    """Return the table of each order's current status and milestone timestamps."""
    schema = struct_of(
        order_id=TEXT,
        order_status=TEXT,
        is_deleted=BOOLEAN,
        last_changed_at=TIMESTAMP,
        update_count=LONG,
        first_shipped_at=TIMESTAMP,
        first_delivered_at=TIMESTAMP,
    )
    return LatestRows.at(spark, path, schema, "order_id")


def track_order_state(
    feed_df: DataFrame, table: LatestRows, progress: Progress
) -> StreamingQuery:
    """Upsert the orders changed by each batch into an :func:`order_state_table`.

    The state consists only of max, count and min aggregates, so the result is independent of arrival order.
    """
    latest_update = F.max(struct(*MESSAGE_ORDER, "order_status", "is_deleted"))
    order_state_df = (
        feed_df.dropDuplicates(["update_id"])
        .groupBy("order_id")
        .agg(
            latest_update["order_status"].alias("order_status"),
            latest_update["is_deleted"].alias("is_deleted"),
            latest_update["changed_at"].alias("last_changed_at"),
            count("*").alias("update_count"),
            _first_status_time("shipped").alias("first_shipped_at"),
            _first_status_time(DELIVERED).alias("first_delivered_at"),
        )
    )
    return progress.start(
        order_state_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    )


def status_window_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of message counts per sliding window and status, partitioned by window start month."""
    schema = struct_of(
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        order_status=TEXT,
        update_count=LONG,
    )
    return monthly_table(spark, path, schema)


def count_status_windows(
    feed_df: DataFrame,
    table: ParquetTable,
    progress: Progress,
    duration: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Upsert message counts into a :func:`status_window_table`. Deletes are excluded; windows use wall-clock time."""
    counts_df = (
        feed_df.where(~col("is_deleted"))
        .dropDuplicates(["update_id"])
        .groupBy(window("changed_at", duration, slide), "order_status")
        .agg(count("*").alias("update_count"))
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .withColumns(month_columns("window_start"))
    )
    return progress.start(
        upsert_into(counts_df, table, [*MONTH_COLUMNS, "window_start", "order_status"])
    )


def _first_status_time(status: str) -> Column:
    return F.min(
        when(~col("is_deleted") & (col("order_status") == status), col("changed_at"))
    )
