"""Approximate analytics using sketches and samples, for when exact reports are too expensive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    struct,
    unix_date,
)

from starmart.functions.dates import day_of
from starmart.functions.money import money_sum
from starmart.model.fact import with_customer_state
from starmart.operators.sampling import stratified_sample
from starmart.operators.selection import deduplicate_by_key
from starmart.operators.sketches import distinct_sketch, heavy_hitters

QUANTILE_MEASURES = ("delivery_days", "freight_value", "total_value")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
DISTRIBUTION_KEYS = ("customer_id", "product_id", "seller_id")


def estimate_customers_by_state(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute exact item counts and revenue per state, with approximate distinct order and customer counts."""
    line_items = with_customer_state(fact, customers)
    return line_items.groupBy("customer_state").agg(
        count("*").alias("item_count"),
        money_sum("total_value").alias("total_revenue"),
        hll_sketch_estimate(distinct_sketch("order_id")).alias("approx_orders"),
        hll_sketch_estimate(distinct_sketch("customer_id")).alias("approx_customers"),
    )


def build_daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Build daily HLL sketches of active customers, which can be merged over any range without rescanning orders."""
    valid_orders = orders.where(col("customer_id").isNotNull())
    return valid_orders.groupBy(
        day_of("order_purchase_timestamp").alias("full_date")
    ).agg(distinct_sketch("customer_id").alias("customers"))


def estimate_rolling_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 30-day and cumulative active customers. Expects one input row per day."""
    date_window = Window.orderBy(unix_date("full_date"))
    merged_sketch = hll_union_agg("customers")
    return sketches.select(
        "full_date",
        hll_sketch_estimate("customers").alias("customers_day"),
        hll_sketch_estimate(merged_sketch.over(date_window.rangeBetween(-29, 0))).alias(
            "customers_30d"
        ),
        hll_sketch_estimate(merged_sketch.over(date_window)).alias("customers_to_date"),
    )


def estimate_delivery_quantiles(
    fact: DataFrame, customers: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 per state for each of :data:`QUANTILE_MEASURES`."""
    summaries = [
        struct(
            count(name).alias("value_count"),
            percentile_approx(
                col(name).cast("double"), [*QUANTILES.values()], round(1 / rank_error)
            ).alias("at"),
        ).alias(name)
        for name in QUANTILE_MEASURES
    ]
    state_summaries = (
        with_customer_state(fact, customers).groupBy("customer_state").agg(*summaries)
    )
    quantiles = [
        col("summary.at")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        state_summaries.unpivot(
            "customer_state", list(QUANTILE_MEASURES), "measure", "summary"
        )
        .select("customer_state", "measure", "summary.value_count", *quantiles)
        .where(col("value_count") > 0)
    )


def find_hot_keys(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find customers, products and sellers with at least ``min_share`` of fact rows, to assess distribution key skew."""
    return heavy_hitters(fact, DISTRIBUTION_KEYS, min_share)


def sample_orders_by_state(
    orders: DataFrame, customers: DataFrame, one_in_n: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a deterministic audit sample of ``1 / one_in_n`` of orders, stratified by the state on their earliest row."""
    orders_with_state = with_customer_state(orders, customers).where(
        col("order_id").isNotNull()
    )
    purchased_at = col("order_purchase_timestamp").alias("purchased_at")
    unique_orders = deduplicate_by_key(
        orders_with_state.select(
            "order_id", purchased_at, "customer_id", "customer_state"
        ),
        "order_id",
    )
    population = unique_orders.select("order_id", "customer_state", "purchased_at")
    sample = stratified_sample(population, "customer_state", "order_id", one_in_n, seed)
    return sample.withColumnRenamed("stratum_size", "state_orders")
