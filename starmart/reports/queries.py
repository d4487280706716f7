"""Business reports computed directly from the source tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starmart.model.star import StarModel
from starmart.reports import business


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states by delivered revenue."""
    model = StarModel.open(spark, data_dir)
    return business.revenue_by_state(
        model.located_sales(reviewed=True), model.dim_customer
    )


def revenue_by_state_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states by revenue across all order statuses.

    If this returns rows while the delivered-only report is empty, the status values are probably invalid.
    """
    model = StarModel.open(spark, data_dir)
    top_states = business.revenue_by_state(
        model.located_sales(reviewed=True), model.dim_customer, status=None
    )
    return top_states.drop("customer_count")


def revenue_check_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states by revenue, rounded to two decimals. A loaded warehouse should match these values."""
    model = StarModel.open(spark, data_dir)
    return business.revenue_check(
        model.located_sales(reviewed=True), model.dim_customer
    )


def top_category_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top category by delivered revenue in each state."""
    model = StarModel.open(spark, data_dir)
    return business.top_category_per_state(
        model.located_sales(), model.dim_customer, model.dim_product
    )


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly delivered revenue and its percent change."""
    return business.monthly_growth(StarModel.open(spark, data_dir).sales)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count and revenue for each of the four lifetime spend tiers."""
    return business.customer_segments(StarModel.open(spark, data_dir).sales)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 sellers by revenue that have at least 100 orders, with review score, delivery time and rank."""
    model = StarModel.open(spark, data_dir)
    return business.seller_scorecard(model.reviewed_sales, model.dim_seller)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for each first-purchase cohort."""
    return business.cohort_retention(StarModel.open(spark, data_dir).sales)
