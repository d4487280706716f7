"""Audit and reconcile the raw data: dropped rows, duplicates and payment mismatches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    create_map,
    explode,
    lit,
    when,
)

from starmart.functions.dates import month_columns
from starmart.functions.money import round_for_comparison, money_sum, money_total
from starmart.model import cleaning
from starmart.model.fact import aggregate_payments_by_order
from starmart.model.star import StarModel
from starmart.operators.joins import skew_join
from starmart.operators.selection import union_all
from starmart.quality.diagnostics import reconcile_counts, row_counts
from starmart.runtime import run_concurrently, materialize
from starmart.schemas import FACT, MONTH_COLUMNS
from starmart.sources import storage

USED = "used"

# Extract -> (validation rule, outcome for invalid rows, outcome for rows whose order is not in the fact table).
_DROP_RULES = {
    "raw_orders": (cleaning.has_purchase_time, "bad_purchase_time", "no_items"),
    "raw_order_items": (cleaning.has_positive_price, "bad_price", "no_order"),
    "raw_payments": (cleaning.has_numeric_payment, "bad_number", "no_fact_row"),
    "raw_reviews": (cleaning.has_valid_score, "bad_score", "no_fact_row"),
}


def audit_dropped_rows(model: StarModel, quarantine_root: str) -> DataFrame:
    """Count raw order, item, payment and review rows by outcome: used in the fact table, or the drop reason.

    Dropped rows overwrite ``<quarantine_root>/<extract>``, unchanged except for an added ``outcome`` column. Returns
    ``(table_name, outcome, row_count)``. The fact table is never built: only order IDs are shuffled, to find those
    missing an order or an item, and the raw rows are joined to that small set.
    """
    unmatched_ids = materialize(_find_unmatched_order_ids(model)).withColumn(
        "_stranded", lit(True)
    )
    spark = unmatched_ids.sparkSession

    def audit_table(table: str) -> DataFrame:
        is_valid, invalid_reason, unmatched_reason = _DROP_RULES[table]
        raw_df = model.raw(table)
        path = storage.join(quarantine_root, table)
        is_unmatched = col("order_id").isNull() | col("_stranded")
        outcome = when(
            is_valid(), when(is_unmatched, unmatched_reason).otherwise(USED)
        ).otherwise(invalid_reason)
        classified_df = (
            skew_join(raw_df, unmatched_ids, "order_id", "left")
            .withColumn("outcome", outcome)
            .drop("_stranded")
        )
        classified_df.where(col("outcome") != USED).write.mode("overwrite").parquet(
            path
        )

        # Count every raw row as used, then add -1 to used and +1 to the drop reason for each quarantined row.
        dropped_df = spark.read.schema(classified_df.schema).parquet(
            storage.escape_glob(path)
        )
        adjustments = dropped_df.select(
            explode(create_map("outcome", lit(1), lit(USED), lit(-1)))
        )
        count_deltas = (
            raw_df.select(lit(USED), lit(1)).union(adjustments).toDF("outcome", "n")
        )
        return count_deltas.withColumn("table_name", lit(table))

    by_outcome = union_all(run_concurrently(spark, audit_table, _DROP_RULES)).groupBy(
        "table_name", "outcome"
    )
    return by_outcome.agg(F.sum("n").alias("row_count")).where(col("row_count") > 0)


def reconcile_with_sources(model: StarModel) -> DataFrame:
    """Reconcile each star table's row count with its extract, or with the distinct fact dates for ``dim_date``."""
    daily_counts = materialize(model.sales.groupBy("date_id").count())
    fact_count = daily_counts.agg(
        lit(FACT).alias("table_name"), F.sum("count").alias("row_count")
    )
    sources = {
        "dim_customer": model.raw("raw_customers"),
        "dim_product": model.raw("raw_products"),
        "dim_seller": model.raw("raw_sellers"),
        "dim_date": daily_counts,
        FACT: model.raw("raw_order_items"),
    }
    return reconcile_counts(
        row_counts(model.dimensions()).unionByName(fact_count), row_counts(sources)
    )


def find_payment_mismatches(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders whose payments differ from their items' price plus freight, or that lack items or payments."""
    item_total = col("price") + coalesce("freight_value", lit(0.0))
    billed = items.groupBy("order_id").agg(money_sum(item_total).alias("billed"))
    paid = aggregate_payments_by_order(payments).select(
        "order_id", col("total_payment_value").alias("paid")
    )
    has_id = col("order_id").isNotNull()
    issue = (
        when(col("billed").isNull(), "no_items")
        .when(col("paid").isNull(), "unpaid")
        .when(col("difference") < 0, "underpaid")
        .when(col("difference") > 0, "overpaid")
    )
    return (
        billed.where(has_id)
        .join(paid.where(has_id), "order_id", "full")
        .withColumn("difference", round_for_comparison(col("paid") - col("billed")))
        .withColumn("issue", issue)
        .where(col("issue").isNotNull())
    )


def measure_duplicate_impact(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Measure the extra fact rows and revenue per month caused by exact duplicates in the cleaned orders and items.

    The fact table is not deduplicated, so a duplicate order fans out its items. Duplicates are counted before the
    join and the counts multiplied afterwards, so the check stays cheap even when the fan-out is large.
    """
    distinct_items = items.groupBy(*items.columns).agg(count("*").alias("item_copies"))
    distinct_orders = orders.groupBy(*orders.columns).agg(
        count("*").alias("order_copies")
    )
    joined_df = skew_join(distinct_items, distinct_orders, "order_id")
    copies = col("item_copies") * col("order_copies")
    item_total = col("price") + col("freight_value")
    by_month = joined_df.withColumns(month_columns("order_purchase_timestamp")).groupBy(
        *MONTH_COLUMNS
    )
    return by_month.agg(
        F.sum(copies).alias("fact_rows"),
        F.sum(copies - 1).alias("repeated_rows"),
        money_total(item_total * copies).alias("revenue"),
        money_total(item_total * (copies - 1)).alias("repeated_revenue"),
    )


def _find_unmatched_order_ids(model: StarModel) -> DataFrame:
    """Return the order IDs of cleaned rows that are excluded from the fact table for lacking an order or an item."""
    all_ids = union_all(
        [
            model.orders.select("order_id", lit(True).alias("has_order")),
            model.items.select("order_id", lit(True).alias("has_item")),
            model.payments.select("order_id"),
            model.reviews.select("order_id"),
        ]
    )
    flagged_ids = all_ids.groupBy("order_id").agg(
        (bool_or("has_order") & bool_or("has_item")).alias("in_fact")
    )
    return flagged_ids.where(col("in_fact").isNull()).select("order_id")
