"""Queries that return the cleaned tables and star schema tables for a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starmart.model import cleaning, fact
from starmart.model.star import StarModel
from starmart.sources.datasets import read_source


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have a valid purchase timestamp, with all three timestamps parsed."""
    return StarModel.open(spark, data_dir).orders


def clean_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed order items with a positive price."""
    return StarModel.open(spark, data_dir).items


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed payments whose installments and value match the numeric patterns."""
    return StarModel.open(spark, data_dir).payments


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews scored from 1 to 5, with their raw comment and creation timestamp."""
    return cleaning.clean_reviews(
        read_source(spark, data_dir, "raw_reviews"),
        "review_comment",
        "review_created_at",
    )


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products with their weight, size and photo count parsed as numbers."""
    return StarModel.open(spark, data_dir).products


def payments_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments to one row per order to avoid fan-out when joining to items."""
    return fact.aggregate_payments_by_order(StarModel.open(spark, data_dir).payments)


def reviews_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average score for each reviewed order."""
    return fact.aggregate_reviews_by_order(StarModel.open(spark, data_dir).reviews)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension: one row per account."""
    return StarModel.open(spark, data_dir).dim_customer


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension: one row per product, with its English category."""
    return StarModel.open(spark, data_dir).dim_product


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller dimension: one row per seller."""
    return StarModel.open(spark, data_dir).dim_seller


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension: one row per purchase date."""
    return StarModel.open(spark, data_dir).dim_date


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table: one row per order item, with its order, payment and review columns."""
    return StarModel.open(spark, data_dir).fact_orders
