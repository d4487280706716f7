"""The six standard business reports, computed on star schema tables from any source.

Revenue is the sum of ``total_value``. Averages are at the fact grain (order items) unless stated otherwise. Each
report filters to delivered orders by default; pass another ``status``, or ``None`` to include all orders.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    lag,
    try_divide,
)

from starmart.functions.dates import month_offset, month_start
from starmart.functions.money import (
    bucket_amount,
    round_for_comparison,
    money_mean,
    money_sum,
    round_half_away,
    to_ticks,
)
from starmart.model.fact import with_category, with_customer_state, filter_by_status
from starmart.operators.ranking import top_k_with_rank
from starmart.operators.selection import top_per_group
from starmart.schemas import DELIVERED, FACT, MONTH_COLUMNS

# Customer tiers with the lifetime spend threshold a customer must exceed. All other customers get the base tier.
SPEND_TIERS = (("VIP", 2000.0), ("Premium", 500.0), ("Regular", 100.0))
BASE_TIER = "Casual"


def revenue_by_state(
    fact: DataFrame, customers: DataFrame, top: int = 10, status: str | None = DELIVERED
) -> DataFrame:
    """Return the top customer states by revenue, with distinct order and customer counts and averages."""
    sort_order = [
        round_for_comparison("total_revenue").desc_nulls_last(),
        asc_nulls_last("customer_state"),
    ]
    return _aggregate_by_state(fact, customers, status).orderBy(*sort_order).limit(top)


def revenue_check(
    fact: DataFrame, customers: DataFrame, top: int = 10, status: str | None = DELIVERED
) -> DataFrame:
    """Return the :func:`revenue_by_state` metrics rounded to two decimals, for manual validation after a load."""
    rounded = _aggregate_by_state(fact, customers, status).select(
        "customer_state",
        col("order_count").alias("orders"),
        col("customer_count").alias("customers"),
        round_half_away("total_revenue", 2).alias("revenue"),
        round_half_away("avg_order_value", 2).alias("avg_order_value"),
        round_half_away("avg_review_score", 2).alias("avg_review_score"),
    )
    return rounded.orderBy(
        desc_nulls_last("revenue"), asc_nulls_last("customer_state")
    ).limit(top)


def top_category_per_state(
    fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    n: int = 1,
    status: str | None = DELIVERED,
) -> DataFrame:
    """Return the top ``n`` categories by revenue in each state, using English names. Ties are broken by name."""
    order_items = with_customer_state(
        with_category(filter_by_status(fact, status), products), customers
    )
    totals = order_items.groupBy("customer_state", "product_category_en").agg(
        money_sum("total_value").alias("category_revenue")
    )
    revenue_desc = round_for_comparison("category_revenue").desc_nulls_last()
    top_categories = top_per_group(
        totals, ["customer_state"], [revenue_desc, asc("product_category_en")], n
    )
    return top_categories.drop("position").orderBy(
        revenue_desc, asc_nulls_last("customer_state")
    )


def monthly_growth(fact: DataFrame, status: str | None = DELIVERED) -> DataFrame:
    """Compute monthly revenue and its percent change from the previous month that had sales."""
    totals = (
        filter_by_status(fact, status)
        .groupBy(*MONTH_COLUMNS)
        .agg(money_sum("total_value").alias("monthly_revenue"))
    )
    # The unpartitioned window is safe: it has one row per calendar month, regardless of fact table size.
    previous_revenue = lag("monthly_revenue").over(Window.orderBy(*MONTH_COLUMNS))
    current = to_ticks("monthly_revenue")
    previous = to_ticks("previous_month_revenue")
    return (
        totals.withColumn("previous_month_revenue", previous_revenue)
        .withColumn(
            "growth_pct",
            round_half_away(try_divide((current - previous) * 100, previous), 2),
        )
        .orderBy(*MONTH_COLUMNS)
    )


def customer_segments(
    fact: DataFrame,
    tiers: Sequence[tuple[str, float]] = SPEND_TIERS,
    status: str | None = DELIVERED,
) -> DataFrame:
    """Segment customers into tiers by lifetime spend. Averages in this report are per customer."""
    customer_totals = (
        filter_by_status(fact, status)
        .groupBy("customer_id")
        .agg(
            money_sum("total_value").alias("spend"),
            count_distinct("order_id").alias("orders"),
        )
    )
    segments = customer_totals.groupBy(
        bucket_amount("spend", tiers, BASE_TIER).alias("customer_segment")
    ).agg(
        count("*").alias("customer_count"),
        money_sum("spend").alias("segment_revenue"),
        money_mean("spend").alias("avg_customer_value"),
        avg("orders").alias("avg_orders_per_customer"),
    )
    return segments.orderBy(desc_nulls_last("segment_revenue"), "customer_segment")


def seller_scorecard(
    fact: DataFrame,
    sellers: DataFrame,
    min_orders: int = 100,
    top: int = 20,
    status: str | None = DELIVERED,
) -> DataFrame:
    """Return the top sellers by revenue with at least ``min_orders`` orders, counting reviewed items only.

    Sellers are ranked before the ``min_orders`` filter is applied, so the returned ranks may have gaps.
    """
    totals = (
        filter_by_status(fact, status)
        .where(col("review_score").isNotNull())
        .groupBy("seller_id")
        .agg(
            money_sum("total_value").alias("total_revenue"),
            count_distinct("order_id").alias("order_count"),
            round_half_away(avg("review_score"), 2).alias("avg_review_score"),
            round_half_away(avg("delivery_days"), 1).alias("avg_delivery_days"),
        )
    )
    seller_metrics = sellers.select("seller_id", "seller_state").join(
        totals, "seller_id"
    )
    top_sellers = top_k_with_rank(
        seller_metrics,
        round_for_comparison("total_revenue"),
        "seller_id",
        col("order_count") >= min_orders,
        top,
    )
    return top_sellers.select(
        *seller_metrics.columns, col("rank").cast("int").alias("revenue_rank")
    )


def cohort_retention(fact: DataFrame, status: str | None = DELIVERED) -> DataFrame:
    """Compute the percentage of each monthly customer cohort that purchases again in each later month."""
    metrics = compute_cohort_metrics(
        filter_by_status(fact, status), "customer_id"
    ).drop("revenue")
    return metrics.withColumnRenamed("members", "customer_count").orderBy(
        "cohort_month", "months_since_first_order"
    )


def compute_cohort_metrics(fact: DataFrame, member_key: str) -> DataFrame:
    """Compute active ``members``, retention rate and revenue by cohort month and months since first purchase.

    Purchases are pre-aggregated to one row per member and month, so both windows are bounded by the number of months.
    """
    activity = (
        fact.where(col(member_key).isNotNull())
        .groupBy(member_key, month_start("order_purchase_timestamp").alias("active"))
        .agg(money_sum("total_value").alias("revenue"))
        .withColumn("cohort", F.min("active").over(Window.partitionBy(member_key)))
    )
    cohort_totals = activity.groupBy("cohort", "active").agg(
        count("*").alias("members"), money_sum("revenue").alias("revenue")
    )
    # Every member is active in the cohort's first month, so the maximum monthly count is the cohort size.
    with_cohort_size = cohort_totals.withColumn(
        "cohort_size", F.max("members").over(Window.partitionBy("cohort"))
    )
    return with_cohort_size.select(
        col("cohort").cast("timestamp_ntz").alias("cohort_month"),
        "cohort_size",
        month_offset("cohort", "active").alias("months_since_first_order"),
        "members",
        round_half_away(col("members") * 100 / col("cohort_size"), 2).alias(
            "retention_rate_pct"
        ),
        "revenue",
    )


def _aggregate_by_state(
    fact: DataFrame, customers: DataFrame, status: str | None
) -> DataFrame:
    order_items = with_customer_state(filter_by_status(fact, status), customers)
    return order_items.groupBy("customer_state").agg(
        money_sum("total_value").alias("total_revenue"),
        count_distinct("order_id").alias("order_count"),
        count_distinct("customer_id").alias("customer_count"),
        money_mean("total_value").alias("avg_order_value"),
        avg("review_score").alias("avg_review_score"),
    )


# Maps each report name to its function and the dimension tables passed after the fact table.
REPORTS = {
    "revenue_by_state": (revenue_by_state, ("dim_customer",)),
    "top_category_per_state": (top_category_per_state, ("dim_customer", "dim_product")),
    "monthly_growth": (monthly_growth, ()),
    "customer_segments": (customer_segments, ()),
    "seller_scorecard": (seller_scorecard, ("dim_seller",)),
    "cohort_retention": (cohort_retention, ()),
}


def run_report(name: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run a report from :data:`REPORTS` on the five star schema tables, using its default settings."""
    report, dimensions = REPORTS[name]
    return report(tables[FACT], *(tables[dimension] for dimension in dimensions))
