"""The fact table: one row per order item."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, struct

from starmart.functions.dates import date_key, days_between, month_columns
from starmart.functions.money import money_sum
from starmart.operators.joins import skew_join
from starmart.operators.selection import union_all
from starmart.schemas import DELIVERED, FACT, STAR_SCHEMAS


def aggregate_payments_by_order(payments: DataFrame) -> DataFrame:
    """Return each order's total payment value, total installments and the type of its largest payment."""
    return payments.groupBy("order_id").agg(*_payment_aggregates())


def aggregate_reviews_by_order(reviews: DataFrame) -> DataFrame:
    """Return the average review score per order."""
    return reviews.groupBy("order_id").agg(_avg_review_score())


def aggregate_payments_and_reviews(
    payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute payment and review metrics in a single aggregation, with one row per paid or reviewed order."""
    return (
        union_all([payments, reviews])
        .groupBy("order_id")
        .agg(*_payment_aggregates(), _avg_review_score())
    )


def fact_orders(
    items: DataFrame,
    orders: DataFrame,
    order_metrics: DataFrame | None = None,
    carried: Sequence[str] = (),
    spread: bool = True,
) -> DataFrame:
    """Build the fact table by joining each cleaned item to every cleaned order row with the same ``order_id``.

    ``order_metrics`` has one row per order, as returned by :func:`aggregate_payments_and_reviews`; its values repeat
    on each of the order's fact rows. It is joined to the orders first so that items, the largest table, is shuffled
    only once. Jobs that don't need all payment or review columns can pass a subset or none, and the result omits the
    rest. ``carried`` lists extra columns to pass through.

    ``spread`` enables skew handling. Without it, the result is the same and all tables are joined in one shuffle, but
    all rows of a hot ``order_id`` go to a single task.
    """

    def join_on_order_id(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        return (
            skew_join(left, right, "order_id", how)
            if spread
            else left.join(right, "order_id", how)
        )

    if order_metrics is not None:
        orders = join_on_order_id(orders, order_metrics, "left")
    purchase_ts = col("order_purchase_timestamp")
    fact_df = join_on_order_id(items, orders, "inner").withColumns(
        {
            "date_id": date_key(purchase_ts),
            "total_value": col("price") + col("freight_value"),
            "delivery_days": days_between(purchase_ts, "order_delivered_customer_date"),
            **month_columns(purchase_ts),
        }
    )
    available_columns = set(fact_df.columns)
    return fact_df.select(
        *(name for name in STAR_SCHEMAS[FACT].names if name in available_columns),
        *carried
    )


def filter_by_status(df: DataFrame, status: str | None = DELIVERED) -> DataFrame:
    """Filter order or fact rows by exact status, or return all rows if ``status`` is ``None``."""
    return df if status is None else df.where(col("order_status") == status)


def with_customer_state(
    df: DataFrame, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``customer_state`` if it is not already present. An inner join drops rows with no matching customer."""
    if "customer_state" in df.columns:
        return df
    return skew_join(
        df, customers.select("customer_id", "customer_state"), "customer_id", how
    )


def with_customer_unique_id(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_unique_id``, which identifies a person across accounts, and drop rows without one."""
    return skew_join(
        df,
        customers.select("customer_id", "customer_unique_id").dropna(),
        "customer_id",
    )


def with_category(df: DataFrame, products: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``product_category_en``. An inner join leaves out rows of unknown or untranslated products."""
    return skew_join(
        df,
        products.select("product_id", "product_category_en").dropna(),
        "product_id",
        how,
    )


def _payment_aggregates() -> list[Column]:
    largest_payment = F.max(struct("payment_value", "payment_type"))
    return [
        money_sum("payment_value").alias("total_payment_value"),
        largest_payment["payment_type"].alias("payment_type"),
        F.sum("payment_installments").try_cast("int").alias("total_installments"),
    ]


def _avg_review_score() -> Column:
    return avg("review_score").alias("review_score")
