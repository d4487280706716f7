"""Data quality checks on the source tables in a data directory and the star schema built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmart.model.fact import filter_by_status
from starmart.model.star import StarModel
from starmart.operators.selection import union_all
from starmart.quality import audit, diagnostics, integrity, profile
from starmart.runtime import run_concurrently, create_scratch_folder
from starmart.schemas import BUILD_SOURCES, FACT, RAW_KEYS
from starmart.sources.datasets import read_source, read_source_as_stored
from starmart.workbench import loaded_warehouse


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each star schema table, ordered by table name."""
    model = StarModel.open(spark, data_dir)
    return diagnostics.row_counts({**model.dimensions(), FACT: model.sales}).orderBy(
        "table_name"
    )


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per order status, which makes misspelled statuses easy to spot."""
    return diagnostics.value_counts(
        StarModel.open(spark, data_dir).sales, "order_status"
    )


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customer IDs in the fact table and in the customer dimension."""
    model = StarModel.open(spark, data_dir)
    counts = diagnostics.key_cardinality(
        {FACT: model.sales, "dim_customer": model.dim_customer}, "customer_id"
    )
    return counts.toDF("source", "distinct_customers")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's row count and the non-null count of each foreign key."""
    return diagnostics.null_profile(
        StarModel.open(spark, data_dir).sales, diagnostics.FOREIGN_KEYS
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows that have a match in the customer dimension."""
    model = StarModel.open(spark, data_dir)
    return diagnostics.join_coverage(model.sales, model.dim_customer, "customer_id")


def table_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three arbitrary fact rows, labelled with the table name."""
    return diagnostics.labelled_sample(
        StarModel.open(spark, data_dir).fact_orders, FACT
    )


def customer_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three customers by ID, labelled with the table name."""
    customers = StarModel.open(spark, data_dir).dim_customer
    return diagnostics.labelled_sample(
        customers, "dim_customer", order_by=["customer_id"]
    )


def load_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, status distribution, key cardinality, null keys and join coverage in one DataFrame."""
    model = StarModel.open(spark, data_dir)
    return diagnostics.diagnose({**model.dimensions(), FACT: model.sales})


def row_count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each star schema table's row count with the count expected from error-free source data."""
    return audit.reconcile_with_sources(StarModel.open(spark, data_dir))


def key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and orphan keys in the warehouse loaded from the archived stage."""
    return integrity.count_key_violations(loaded_warehouse(spark, data_dir).read_star())


def catalog_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load a warehouse, then list each column with its data type and non-null count."""
    return profile.data_dictionary(loaded_warehouse(spark, data_dir))


def raw_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order, customer, seller and product keys that have conflicting records in the raw extracts."""
    return union_all(
        integrity.find_key_conflicts(read_source(spark, data_dir, name), key).select(
            lit(name).alias("table_name"), "*"
        )
        for name, key in RAW_KEYS.items()
    )


def repeated_row_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate raw rows inflate each month's delivered revenue."""
    model = StarModel.open(spark, data_dir)
    return audit.measure_duplicate_impact(model.items, filter_by_status(model.orders))


def build_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every raw order, item, payment and review row, quarantining dropped rows in a scratch folder."""
    return audit.audit_dropped_rows(
        StarModel.open(spark, data_dir), create_scratch_folder(spark, "quarantine")
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count and maximum length of each column in the build's eight extracts."""
    tables = run_concurrently(
        spark, lambda name: read_source_as_stored(spark, data_dir, name), BUILD_SOURCES
    )
    return profile.column_profile(dict(zip(BUILD_SOURCES, tables)))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are underpaid, overpaid or unpaid, or that have payments but no items."""
    model = StarModel.open(spark, data_dir)
    return audit.find_payment_mismatches(model.items, model.payments)
