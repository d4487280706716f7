"""Entry points that train and apply the models on the source tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics.buyers import compute_rfm_measures
from starmart.learning.features import is_before
from starmart.learning.forecast import forecast_category_demand
from starmart.learning.order_models import predict_delivery_days, predict_low_reviews
from starmart.learning.recommendations import recommend
from starmart.learning.segments import cluster_buyers
from starmart.model.star import StarModel

TRAINING_CUTOFF = date(2024, 1, 1)
FIRST_FORECAST_WEEK = date(2024, 7, 1)


def delivery_days_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return predicted and actual delivery days for delivered orders on or after the cutoff."""
    model = StarModel.open(spark, data_dir)
    return predict_delivery_days(
        model.delivered_sales, model.dim_customer, model.dim_seller, cutoff
    )


def low_review_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of a score <= 2 for reviewed orders on or after the cutoff, for proactive support."""
    return predict_low_reviews(StarModel.open(spark, data_dir).reviewed_sales, cutoff)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into four segments by recency, frequency and spend (RFM)."""
    model = StarModel.open(spark, data_dir)
    return cluster_buyers(
        compute_rfm_measures(model.delivered_sales, model.dim_customer)
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten unpurchased products per customer, based on delivered purchases made before the cutoff."""
    delivered_sales = StarModel.open(spark, data_dir).delivered_sales
    return recommend(
        delivered_sales.where(is_before("order_purchase_timestamp", cutoff))
    )


def category_demand_forecast(
    spark: SparkSession, data_dir: str, first_week: date = FIRST_FORECAST_WEEK
) -> DataFrame:
    """Return eight weeks of forecast and actual units per category, training on the weeks before ``first_week``."""
    model = StarModel.open(spark, data_dir)
    return forecast_category_demand(model.sales, model.dim_product, first_week)
