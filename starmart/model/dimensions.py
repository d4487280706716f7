"""The four dimension tables. Each is deduplicated deterministically, keeping one whole row per key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    dayofmonth,
    dayofweek,
    month,
    quarter,
    weekofyear,
    year,
)

from starmart.functions.dates import date_key, day_of
from starmart.operators.joins import skew_join
from starmart.operators.selection import deduplicate_by_key
from starmart.schemas import STAR_SCHEMAS


def dim_customer(customers: DataFrame) -> DataFrame:
    """Return one row per customer account. Zip prefixes remain strings to preserve leading zeros."""
    return deduplicate_by_key(
        customers.select(*STAR_SCHEMAS["dim_customer"].names), "customer_id"
    )


def dim_seller(sellers: DataFrame) -> DataFrame:
    """Return one row per seller."""
    return deduplicate_by_key(
        sellers.select(*STAR_SCHEMAS["dim_seller"].names), "seller_id"
    )


def dim_product(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Return one row per cleaned product, with its category in Portuguese and English (null if untranslated).

    Translations are deduplicated by category first to avoid join fan-out.
    """
    category_names = translations.select(
        col("product_category_name").alias("product_category_pt"),
        col("product_category_name_english").alias("product_category_en"),
    )
    deduped_df = deduplicate_by_key(
        products.withColumnRenamed("product_category_name", "product_category_pt"),
        "product_id",
    )
    translated_df = skew_join(
        deduped_df,
        deduplicate_by_key(category_names, "product_category_pt"),
        "product_category_pt",
        "left",
    )
    return translated_df.select(*STAR_SCHEMAS["dim_product"].names)


def dim_date(orders: DataFrame) -> DataFrame:
    """Return one row per purchase date in the cleaned orders. Sunday is weekday 1, and weeks are ISO weeks."""
    day = col("full_date")
    order_dates = orders.select(
        day_of("order_purchase_timestamp").alias("full_date")
    ).distinct()
    return order_dates.select(
        date_key(day).alias("date_id"),
        day,
        year(day).alias("year"),
        month(day).alias("month"),
        dayofmonth(day).alias("day"),
        quarter(day).alias("quarter"),
        dayofweek(day).alias("weekday"),
        weekofyear(day).alias("week_of_year"),
    )
