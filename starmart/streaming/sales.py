"""Streaming jobs over order items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, year
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import month_columns
from starmart.functions.money import money_sum
from starmart.functions.parsing import parse_timestamp
from starmart.model.cleaning import clean_items, clean_orders
from starmart.model.fact import with_customer_state
from starmart.operators.joins import skew_join
from starmart.operators.selection import union_all
from starmart.schemas import (
    DOUBLE,
    INT,
    LONG,
    MONTH_COLUMNS,
    TEXT,
    TIMESTAMP,
    extend,
    struct_of,
)
from starmart.sources.catalog import Clustering, TableLayout, Warehouse
from starmart.sources.parquet import ParquetTable
from starmart.streaming.sinks import Progress, each_batch

SHIPPING_WINDOW = "INTERVAL 720 HOURS"

# Maximum number of calendar months the shipping window extends ahead, e.g. from the last day of January.
_SHIPPING_WINDOW_MONTHS = 2
_ORDER, _ITEM = range(2)

MATCHED_ITEM_SCHEMA = struct_of(
    order_id=TEXT,
    order_item_id=INT,
    customer_id=TEXT,
    product_id=TEXT,
    seller_id=TEXT,
    order_status=TEXT,
    order_purchase_timestamp=TIMESTAMP,
    shipping_deadline=TIMESTAMP,
    total_value=DOUBLE,
)


def matched_item_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of items joined to their orders, partitioned by the batch that produced each match."""
    return ParquetTable(
        spark, path, extend(MATCHED_ITEM_SCHEMA, batch_no=INT), ("batch_no",)
    )


def match_items_to_orders(
    raw_items_df: DataFrame,
    raw_orders_df: DataFrame,
    table: ParquetTable,
    progress: Progress,
) -> StreamingQuery:
    """Join items to orders and write each match to a :func:`matched_item_table` once, whichever side arrives first.

    An item matches if its shipping deadline is 0 to 720 hours after the purchase. Spark's stream-stream join cannot
    split its state when an order becomes a hot key. Instead, all input rows are stored in a table partitioned by
    month, and each batch is joined to the relevant months with a batch join that splits the currently skewed keys.
    A replayed batch overwrites its own input rows and matches.
    """
    deadline = col("shipping_deadline")
    purchased_at = col("order_purchase_timestamp")
    items_df = clean_items(
        raw_items_df, parse_timestamp(deadline).alias("shipping_deadline")
    )
    items_df = items_df.withColumn(
        "total_value", col("price") + col("freight_value")
    ).drop("price", "freight_value")
    orders_df = clean_orders(raw_orders_df).select(
        "order_id", "customer_id", "order_status", purchased_at
    )
    columns_by_side = {_ITEM: items_df.columns, _ORDER: orders_df.columns}
    event_time = coalesce(deadline, purchased_at)
    events_df = (
        union_all(
            [
                items_df.withColumn("side", lit(_ITEM)),
                orders_df.withColumn("side", lit(_ORDER)),
            ]
        )
        .withColumn("month_no", year(event_time) * 12 + F.month(event_time))
        .dropna(subset=["order_id", "month_no"])
    )
    partition_by = ("side", "month_no", "batch_no")
    schema = extend(events_df.schema, batch_no=INT)
    state_table = ParquetTable(
        table.spark, progress.path("arrivals"), schema, partition_by, packed=True
    )

    def select_side(df: DataFrame, side: int) -> DataFrame:
        return df.where(col("side") == side).select(*columns_by_side[side])

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        months = batch_df.select("side", "month_no").distinct().collect()
        history_df = state_table.read().where(col("batch_no") < batch_id)

        def get_candidates(side: int, direction: int) -> DataFrame:
            offsets = range(_SHIPPING_WINDOW_MONTHS + 1)
            target_months = {
                month + direction * n
                for row_side, month in months
                if row_side != side
                for n in offsets
            }
            return select_side(
                history_df.where(col("month_no").isin(list(target_months))), side
            )

        new_items_df = select_side(batch_df, _ITEM)
        new_orders_df = select_side(batch_df, _ORDER)
        joined_df = skew_join(
            new_items_df, new_orders_df.union(get_candidates(_ORDER, -1)), "order_id"
        ).union(skew_join(get_candidates(_ITEM, 1), new_orders_df, "order_id"))
        matched_df = joined_df.where(
            deadline.between(purchased_at, purchased_at + expr(SHIPPING_WINDOW))
        )
        table.overwrite_partitions(
            matched_df.withColumn("batch_no", lit(batch_id)), rebalance=False
        )
        state_table.overwrite_partitions(batch_df.withColumn("batch_no", lit(batch_id)))

    table.create()
    state_table.create()
    return progress.start(each_batch(events_df, join_batch))


def write_order_lookup(
    warehouse: Warehouse, orders_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Write and return a lookup table of each order's purchase month, customer state and row count (``copies``).

    The table is clustered by order, so joining a batch of items to it shuffles only the batch.
    """
    lookup_df = (
        with_customer_state(orders_df.where(col("order_id").isNotNull()), customers_df)
        .withColumns(month_columns("order_purchase_timestamp"))
        .groupBy("order_id", *MONTH_COLUMNS, "customer_state")
        .agg(count("*").alias("copies"))
    )
    warehouse.recreate(
        "order_places",
        lookup_df.schema,
        TableLayout(clustering=Clustering("order_id", ("order_id",))),
    )
    warehouse.append("order_places", lookup_df)
    return warehouse.read("order_places")


def state_revenue_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of item counts and revenue per purchase month and customer state."""
    schema = struct_of(
        year=INT, month=INT, customer_state=TEXT, item_count=LONG, revenue=DOUBLE
    )
    return ParquetTable(spark, path, schema)


def track_state_revenue(
    raw_items_df: DataFrame,
    order_lookup_df: DataFrame,
    summary_table: ParquetTable,
    progress: Progress,
) -> StreamingQuery:
    """Update a :func:`state_revenue_table` from streamed items, joined to the output of :func:`write_order_lookup`.

    Each batch is pre-aggregated to one row per order, so hot keys don't skew the join. Running totals alternate
    between two tables in the job's progress folder, so a replayed batch starts from the same previous totals.
    """
    group_keys = [*MONTH_COLUMNS, "customer_state"]

    def get_totals_table(batch_id: int) -> ParquetTable:
        return state_revenue_table(
            summary_table.spark, progress.path(f"totals_{batch_id % 2}")
        )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        order_totals_df = batch_df.groupBy("order_id").agg(
            count("*").alias("item_count"),
            money_sum(col("price") + col("freight_value")).alias("revenue"),
        )
        metrics_df = order_lookup_df.join(order_totals_df, "order_id").select(
            *group_keys,
            *(
                (col(name) * col("copies")).alias(name)
                for name in ("item_count", "revenue")
            ),
        )
        if batch_id > 0:
            metrics_df = metrics_df.unionByName(get_totals_table(batch_id - 1).read())
        agg_exprs = [
            F.sum("item_count").alias("item_count"),
            money_sum("revenue").alias("revenue"),
        ]
        get_totals_table(batch_id).overwrite(
            metrics_df.groupBy(*group_keys).agg(*agg_exprs)
        )
        summary_table.overwrite(get_totals_table(batch_id).read())

    summary_table.create()
    items_df = clean_items(raw_items_df).select("order_id", "price", "freight_value")
    return progress.start(items_df.writeStream.foreachBatch(update_totals))
