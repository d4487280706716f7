"""Row-level cleaning rules for the raw extracts. They support batch and streaming input and do not deduplicate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from starmart.functions.parsing import parse_count, parse_number, parse_timestamp

PRODUCT_MEASURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

# Valid formats for installment counts, payment values and review scores. Values are not trimmed before matching.
_INSTALLMENTS_PATTERN = r"\A[0-9]+\z"
_PAYMENT_VALUE_PATTERN = r"\A[0-9.]+\z"
_VALID_REVIEW_SCORES = ("1", "2", "3", "4", "5")


def has_purchase_time() -> Column:
    """Check whether a raw order has a parseable purchase timestamp."""
    return parse_timestamp("order_purchase_timestamp").isNotNull()


def has_positive_price() -> Column:
    """Check whether a raw item's price is greater than zero."""
    return parse_number("price") > 0


def has_numeric_payment() -> Column:
    """Check whether a raw payment's installments and value match the unsigned numeric patterns."""
    return col("payment_installments").rlike(_INSTALLMENTS_PATTERN) & col(
        "payment_value"
    ).rlike(_PAYMENT_VALUE_PATTERN)


def has_valid_score() -> Column:
    """Check whether a raw review's score is a single digit from 1 to 5."""
    return col("review_score").isin(*_VALID_REVIEW_SCORES)


def clean_orders(raw_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Keep orders with a valid purchase timestamp and parse all three timestamps. ``extra_columns`` pass through."""
    return raw_df.where(has_purchase_time()).select(
        "order_id",
        "customer_id",
        "order_status",
        col("order_purchase_timestamp")
        .try_cast("timestamp_ntz")
        .alias("order_purchase_timestamp"),
        parse_timestamp("order_delivered_customer_date").alias(
            "order_delivered_customer_date"
        ),
        parse_timestamp("order_estimated_delivery_date").alias(
            "order_estimated_delivery_date"
        ),
        *extra_columns,
    )


def clean_items(raw_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return typed items with a positive price. Unparseable freight becomes null. ``extra_columns`` pass through."""
    return raw_df.where(has_positive_price()).select(
        "order_id",
        parse_count("order_item_id").alias("order_item_id"),
        "product_id",
        "seller_id",
        col("price").try_cast("double").alias("price"),
        parse_number("freight_value").alias("freight_value"),
        *extra_columns,
    )


def clean_payments(raw_df: DataFrame) -> DataFrame:
    """Return typed payments matching the numeric patterns. A value like ``1.2.3`` becomes null and its row is kept."""
    return raw_df.where(has_numeric_payment()).select(
        "order_id",
        "payment_type",
        col("payment_installments").try_cast("int").alias("payment_installments"),
        parse_number("payment_value").alias("payment_value"),
    )


def clean_reviews(raw_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Keep reviews with a valid score and cast it to an integer. ``extra_columns`` pass through."""
    score = col("review_score").try_cast("int").alias("review_score")
    return raw_df.where(has_valid_score()).select("order_id", score, *extra_columns)


def clean_products(raw_df: DataFrame) -> DataFrame:
    """Return all products with their measurements and photo count parsed as numbers."""
    return raw_df.select(
        "product_id",
        "product_category_name",
        *(parse_number(name).alias(name) for name in PRODUCT_MEASURES),
        parse_count("product_photos_qty").alias("product_photos_qty"),
    )
