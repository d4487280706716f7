"""The star schema as lazy DataFrames over a set of raw extracts."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from starmart.model import cleaning, dimensions, fact
from starmart.operators.joins import has_hot_key
from starmart.schemas import DIMENSION_KEYS, STAR_TABLES
from starmart.sources.datasets import read_source


class StarModel:
    """Builds each table on first access, so a job reads only the extracts it needs.

    ``raw`` returns an extract by name, such as ``raw_orders``, with string columns. Extra columns are ignored.
    """

    def __init__(self, raw: Callable[[str], DataFrame]):
        self.raw = raw

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "StarModel":
        """Create a model from the Parquet source tables in ``data_dir``."""
        return cls(partial(read_source, spark, data_dir))

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw("raw_orders"))

    @cached_property
    def items(self) -> DataFrame:
        return cleaning.clean_items(self.raw("raw_order_items"))

    @cached_property
    def payments(self) -> DataFrame:
        return cleaning.clean_payments(self.raw("raw_payments"))

    @cached_property
    def reviews(self) -> DataFrame:
        return cleaning.clean_reviews(self.raw("raw_reviews"))

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw("raw_products"))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.dim_customer(self.raw("raw_customers"))

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(
            self.products, self.raw("raw_category_translation")
        )

    @cached_property
    def dim_seller(self) -> DataFrame:
        return dimensions.dim_seller(self.raw("raw_sellers"))

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.orders)

    @cached_property
    def fact_orders(self) -> DataFrame:
        """The full fact table.

        First access scans ``order_id`` for skew, since shuffling the orders twice only pays off with a hot key.
        """
        order_metrics = fact.aggregate_payments_and_reviews(self.payments, self.reviews)
        is_skewed = has_hot_key([self.items, self.orders], "order_id")
        return fact.fact_orders(
            self.items, self.orders, order_metrics, spread=is_skewed
        )

    @cached_property
    def sales(self) -> DataFrame:
        """The fact table without the payment and review columns."""
        return fact.fact_orders(self.items, self.orders)

    @cached_property
    def delivered_sales(self) -> DataFrame:
        """:attr:`sales` filtered to delivered orders."""
        return fact.filter_by_status(self.sales)

    @cached_property
    def reviewed_sales(self) -> DataFrame:
        """The fact table without the payment columns."""
        return fact.fact_orders(
            self.items, self.orders, fact.aggregate_reviews_by_order(self.reviews)
        )

    def located_sales(self, reviewed: bool = False) -> DataFrame:
        """Return sales for known customers, with ``customer_state``.

        The state is joined to the orders first so that items are shuffled only once.
        """
        review_scores = (
            fact.aggregate_reviews_by_order(self.reviews) if reviewed else None
        )
        orders = fact.with_customer_state(self.orders, self.dim_customer)
        return fact.fact_orders(
            self.items, orders, review_scores, carried=["customer_state"]
        )

    def table(self, name: str) -> DataFrame:
        """Return one of the five star schema tables by name."""
        if name not in STAR_TABLES:
            raise ValueError(f"{name!r} is not one of the star tables {STAR_TABLES}")
        return getattr(self, name)

    def dimensions(self) -> dict[str, DataFrame]:
        """Return the four dimension tables, keyed by name."""
        return {name: self.table(name) for name in DIMENSION_KEYS}

    def tables(self) -> dict[str, DataFrame]:
        """Return the five star schema tables, keyed by name, with dimensions first."""
        return {name: self.table(name) for name in STAR_TABLES}
