"""Analytics queries that run on the source tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import baskets, buyers, estimates, logistics, sales
from starmart.model.fact import filter_by_status
from starmart.model.star import StarModel
from starmart.operators.selection import union_all
from starmart.runtime import materialize
from starmart.sources.datasets import read_source


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact table to one row per order, regardless of status."""
    return sales.order_summary(StarModel.open(spark, data_dir).fact_orders)


def payment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments for delivered orders by month and payment type."""
    model = StarModel.open(spark, data_dir)
    return sales.payment_mix(model.payments, filter_by_status(model.orders))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivered revenue by year, state and category, with all subtotals."""
    model = StarModel.open(spark, data_dir)
    return sales.revenue_cube(
        model.delivered_sales, model.dim_customer, model.dim_product
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivered revenue per calendar day, with a 7-day moving average and year-to-date total."""
    return sales.daily_trend(StarModel.open(spark, data_dir).delivered_sales)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by delivered revenue per year and category."""
    model = StarModel.open(spark, data_dir)
    return sales.top_products(model.delivered_sales, model.dim_product)


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's rank, cumulative share and ABC class by delivered revenue."""
    return sales.product_pareto(StarModel.open(spark, data_dir).delivered_sales)


def seller_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's cumulative revenue and rolling 30-day order count as of each delivered order."""
    return sales.seller_running_revenue(StarModel.open(spark, data_dir).delivered_sales)


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention by buyer, so that those who return with a new account count as retained."""
    model = StarModel.open(spark, data_dir)
    return buyers.cohort_retention(model.delivered_sales, model.dim_customer)


def buyer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every buyer's recency, frequency and spend, each scored from 1 to 5."""
    model = StarModel.open(spark, data_dir)
    return buyers.add_rfm_scores(
        buyers.compute_rfm_measures(model.delivered_sales, model.dim_customer)
    )


def buyer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that belong to the same person, using all buyer ids in the registrations and the change feed."""
    sources = (
        read_source(spark, data_dir, name)
        for name in ("raw_customers", "customer_updates")
    )
    return buyers.resolve_identities(union_all(sources))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two delivered orders, with their lift."""
    return baskets.compute_copurchase_pairs(
        StarModel.open(spark, data_dir).delivered_sales
    )


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return baskets.compute_copurchase_pagerank(
        products_bought_together(spark, data_dir)
    )


def category_basket_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent category itemsets in delivered orders."""
    model = StarModel.open(spark, data_dir)
    return baskets.find_frequent_category_sets(model.delivered_sales, model.dim_product)


def delivery_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery time, late delivery rate and late vs. on-time review scores per seller and customer state."""
    model = StarModel.open(spark, data_dir)
    return logistics.delivery_by_lane(
        filter_by_status(model.reviewed_sales), model.dim_customer, model.dim_seller
    )


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean freight and delivery time for delivered items in 250 km distance bands."""
    model = StarModel.open(spark, data_dir)
    locations = materialize(
        logistics.compute_zip_locations(model.raw("raw_geolocation"))
    )
    return logistics.freight_by_distance(
        model.delivered_sales, model.dim_customer, model.dim_seller, locations
    )


def approx_state_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivered revenue per state, with approximate distinct order and customer counts."""
    model = StarModel.open(spark, data_dir)
    return estimates.estimate_customers_by_state(
        model.delivered_sales, model.dim_customer
    )


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling 30-day and cumulative active customers from materialized daily sketches."""
    sketches = materialize(
        estimates.build_daily_customer_sketches(StarModel.open(spark, data_dir).orders)
    )
    return estimates.estimate_rolling_active_customers(sketches)


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of delivery time, freight and item value per state."""
    model = StarModel.open(spark, data_dir)
    return estimates.estimate_delivery_quantiles(
        model.delivered_sales, model.dim_customer
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, products and sellers that account for at least 1% of fact rows."""
    return estimates.find_hot_keys(StarModel.open(spark, data_dir).sales)


def order_sample_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 10% sample of orders, stratified by state."""
    model = StarModel.open(spark, data_dir)
    return estimates.sample_orders_by_state(model.orders, model.dim_customer)
