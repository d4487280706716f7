"""Queries that apply a data directory's change feeds to tables in scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from starmart.changes import customers, orders
from starmart.model.star import StarModel
from starmart.runtime import materialize, create_scratch_folder
from starmart.schemas import FACT, MONTH_COLUMNS, STAR_SCHEMAS
from starmart.sources import storage
from starmart.sources.catalog import Warehouse
from starmart.sources.datasets import read_source
from starmart.sources.managed import ManagedTable
from starmart.workbench import stored_table


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order change feed into the cleaned orders table and return the result."""
    scratch_dir = create_scratch_folder(spark, "orders")
    table = orders.orders_table(spark, storage.join(scratch_dir, "orders"))
    orders.overwrite_orders(table, StarModel.open(spark, data_dir).orders)
    orders.merge_order_feed(
        table,
        read_source(spark, data_dir, "order_updates"),
        storage.join(scratch_dir, "quarantine"),
    )
    return table.read().drop(*MONTH_COLUMNS)


def fact_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the fact table from the order feed and return a before/after report that flags rewritten months."""
    table = ManagedTable.declare(
        Warehouse.scratch(spark), FACT, STAR_SCHEMAS[FACT], MONTH_COLUMNS
    )
    model = StarModel.open(spark, data_dir)
    table.overwrite(model.fact_orders)
    return orders.refresh_fact_with_report(
        table, read_source(spark, data_dir, "order_updates"), model
    )


def dim_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer change feed into the customer dimension and return each row with its merge outcome."""
    table = stored_table(spark, data_dir, "dim_customer")
    return customers.merge_customer_feed(
        table, read_source(spark, data_dir, "customer_updates")
    )


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each customer with its validity period (SCD Type 2)."""
    dim_customer = StarModel.open(spark, data_dir).dim_customer
    return customers.build_customer_history(
        dim_customer, read_source(spark, data_dir, "customer_updates")
    )


def revenue_by_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered revenue by the customer's state at the time of purchase."""
    model = StarModel.open(spark, data_dir)
    change_log = customers.build_customer_change_log(
        model.dim_customer, read_source(spark, data_dir, "customer_updates")
    )
    state_history = materialize(
        change_log.select("customer_id", "customer_state", "valid_from")
    )
    return customers.revenue_by_state_as_of(model.delivered_sales, state_history)
