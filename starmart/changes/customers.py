"""Apply the customer change feed as upserts (SCD Type 1) or as a version history (SCD Type 2).

Each message contains the full customer record after a change. Messages may be duplicated or arrive out of order,
even across batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, struct, when

from starmart.changes.journal import Journal
from starmart.functions.money import money_sum, money_total
from starmart.operators.joins import skew_join
from starmart.operators.merge import replace_by_key
from starmart.operators.selection import latest_per_key, union_all
from starmart.operators.temporal import as_of_join, build_version_history
from starmart.runtime import materialize
from starmart.schemas import SOURCE_SCHEMAS, STAR_SCHEMAS
from starmart.sources.parquet import ParquetTable

KEY, *ATTRIBUTES = STAR_SCHEMAS["dim_customer"].names


def get_customer_journal(table: ParquetTable) -> Journal:
    """Return the journal of customer messages applied to ``table``."""
    return Journal.of(table, KEY, SOURCE_SCHEMAS["customer_updates"])


def merge_customer_feed(table: ParquetTable, feed: DataFrame) -> DataFrame:
    """Upsert each customer's latest message into the dimension table.

    Returns the updated dimension with a ``change`` column set to ``inserted``, ``updated`` or ``unchanged``.
    """
    updates = get_customer_journal(table).admit(feed).select(KEY, *ATTRIBUTES)
    existing = table.read().select(KEY, struct(*ATTRIBUTES).alias("stored"))
    change_type = when(col("stored").isNull(), "inserted").when(
        col("stored") != struct(*ATTRIBUTES), "updated"
    )
    compared = (
        updates.join(existing, KEY, "left")
        .withColumn("change", change_type)
        .drop("stored")
    )
    upserts = materialize(compared.where(col("change").isNotNull()))
    replace_by_key(table, [KEY], upserts)
    return (
        table.read()
        .join(upserts.select(KEY, "change"), KEY, "left")
        .fillna("unchanged", ["change"])
    )


def build_customer_change_log(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Union the ``customers`` snapshot with the change feed. ``valid_from`` is null for snapshot rows.

    Messages with the same customer and timestamp are deduplicated, keeping the highest ``update_id``.
    """
    messages = latest_per_key(feed, [KEY, "changed_at"], ["update_id"]).drop(
        "update_id"
    )
    return union_all(
        [
            customers.where(col(KEY).isNotNull()),
            messages.withColumnRenamed("changed_at", "valid_from"),
        ]
    )


def build_customer_history(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer history with a validity interval per version. No-op updates add no version."""
    return build_version_history(
        build_customer_change_log(customers, feed), KEY, "valid_from", ATTRIBUTES
    )


def revenue_by_state_as_of(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate revenue by customer state at purchase time, breaking out revenue from customers who have since moved.

    ``history`` is the output of :func:`build_customer_history` or the cheaper :func:`build_customer_change_log`.
    It is read twice.
    """
    purchases = fact.groupBy(KEY, "order_id", "order_purchase_timestamp").agg(
        money_sum("total_value").alias("revenue")
    )
    latest_versions = latest_per_key(
        history.select(KEY, "valid_from", "customer_state"), [KEY], ["valid_from"]
    )
    current = latest_versions.select(KEY, col("customer_state").alias("current_state"))
    has_moved = ~col("customer_state").eqNullSafe(col("current_state"))
    state_history = skew_join(history, current, KEY).select(
        KEY, "valid_from", "customer_state", has_moved.alias("moved")
    )
    purchases_with_state = as_of_join(
        purchases, state_history, KEY, "order_purchase_timestamp", "valid_from"
    )
    return purchases_with_state.groupBy("customer_state").agg(
        money_total("revenue").alias("total_revenue"),
        count_distinct("order_id").alias("order_count"),
        money_total(when(col("moved"), col("revenue"))).alias("moved_revenue"),
    )
