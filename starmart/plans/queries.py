"""File-to-file jobs, each run in scratch space against the source tables in a data directory."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod

from starmart.analytics.sales import customer_activity
from starmart.loading.parquet_load import load_parquet
from starmart.loading.star_load import load_star_from_parquet
from starmart.model.star import StarModel
from starmart.plans.build import build_warehouse
from starmart.plans.compaction import compact
from starmart.plans.discovery import discover_sources
from starmart.plans.end_to_end import build_and_load, export_and_load
from starmart.plans.publish import publish_stored_star
from starmart.plans.refresh import refresh_star, compute_segment_metrics
from starmart.plans.retention import RetentionPolicy
from starmart.quality.contents import compare_contents
from starmart.quality.diagnostics import count_rows_and_keys, partition_totals
from starmart.reports.business import revenue_by_state
from starmart.runtime import create_scratch_folder
from starmart.schemas import FACT, RAW_SCHEMAS, STAR_SCHEMAS
from starmart.sources import storage
from starmart.sources.catalog import FACT_CLUSTERING, TableLayout, Warehouse
from starmart.sources.csv_files import read_csv, write_csv
from starmart.sources.datasets import read_source
from starmart.sources.parquet import read_months, read_star
from starmart.workbench import csv_extracts, daily_fact, stored_star, stored_table

logger = logging.getLogger(__name__)

HOLIDAY_SEASON = ((2023, 11), (2024, 2))
RETENTION_CUTOFF = date(2022, 9, 15)


def csv_scan_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviews from CSV, preserving commas, quotes and line breaks in their comments."""
    return read_csv(
        spark,
        storage.join(csv_extracts(spark, data_dir, ["raw_reviews"]), "raw_reviews"),
    )


def schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl and register the nine CSV extracts, and return their columns and inferred types."""
    return discover_sources(
        Warehouse.scratch(spark), csv_extracts(spark, data_dir, list(RAW_SCHEMAS))
    )


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from CSV extracts and return the number of rows written per table."""
    return build_warehouse(
        spark, csv_extracts(spark, data_dir), create_scratch_folder(spark, "star")
    )


def warehouse_build_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a build that stopped after two tables, and return row and distinct key counts per table."""
    raw_root = csv_extracts(spark, data_dir)
    star_root = create_scratch_folder(spark, "star")
    build_warehouse(spark, raw_root, star_root, tables=[FACT, "dim_customer"])
    build_warehouse(spark, raw_root, star_root, resume=True)
    return count_rows_and_keys(read_star(spark, star_root))


def parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product dimension twice to the same path and read it back, showing that overwrites are idempotent."""
    table = stored_table(spark, data_dir, "dim_product")
    table.overwrite(StarModel.open(spark, data_dir).dim_product)
    return table.read()


def parquet_scan_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact rows for November 2023 to February 2024, pruning the scan to those four partitions."""
    return read_months(stored_table(spark, data_dir, FACT), *HOLIDAY_SEASON)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored fact table to CSV and read it back with its schema."""
    export_path = storage.join(create_scratch_folder(spark, "export"), FACT)
    write_csv(stored_table(spark, data_dir, FACT).read(), export_path)
    return read_csv(spark, export_path, STAR_SCHEMAS[FACT])


def parquet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored fact into a catalog table and return it, with year and month taken from the partition paths."""
    warehouse = Warehouse.scratch(spark)
    warehouse.declare(FACT, STAR_SCHEMAS[FACT])
    load_parquet(warehouse, {FACT: stored_table(spark, data_dir, FACT).path})
    return warehouse.read(FACT)


def warehouse_load_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored star schema into tables with column length limits.

    Returns loaded and rejected row counts per table, and logs the top states by revenue as a sanity check.
    """
    warehouse = Warehouse.scratch(spark)
    summary = load_star_from_parquet(warehouse, stored_star(spark, data_dir))
    top_states = revenue_by_state(
        warehouse.read(FACT), warehouse.read("dim_customer")
    ).drop("customer_count")
    logger.info("leading states after the load: %s", top_states.collect())
    return summary


def clustered_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's row count, order count, spend and active period from a customer-clustered fact table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.declare(FACT, STAR_SCHEMAS[FACT], TableLayout(clustering=FACT_CLUSTERING))
    warehouse.append(FACT, StarModel.open(spark, data_dir).fact_orders)
    return customer_activity(warehouse.read(FACT))


def report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema once, publish all six reports from it, and return their row counts and control totals."""
    return publish_stored_star(
        spark, stored_star(spark, data_dir), create_scratch_folder(spark, "reports")
    )


def raw_to_revenue_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CSV extracts through build, export and load, and return the warehouse's rounded revenue by state."""
    star_root = create_scratch_folder(spark, "star")
    staging_root = create_scratch_folder(spark, "stage")
    return build_and_load(
        Warehouse.scratch(spark),
        csv_extracts(spark, data_dir, gzip=True),
        star_root,
        staging_root,
    )


def load_content_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each column of the stored star schema is unchanged after a CSV export and load."""
    star_root = stored_star(spark, data_dir)
    staging_root = create_scratch_folder(spark, "stage")
    warehouse = Warehouse.scratch(spark)
    export_and_load(warehouse, star_root, staging_root)
    return compare_contents(read_star(spark, star_root), warehouse.read_star())


def star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both change feeds in two batches, and return row counts and revenue per status, state and month."""
    star_root = stored_star(spark, data_dir)
    model = StarModel.open(spark, data_dir)
    feeds = [
        read_source(spark, data_dir, name)
        for name in ("order_updates", "customer_updates")
    ]
    for batch_id in (0, 1):
        refresh_star(
            spark,
            star_root,
            model,
            *(feed.where(pmod("update_id", 2) == batch_id) for feed in feeds)
        )
    return compute_segment_metrics(read_star(spark, star_root))


def star_retention(
    spark: SparkSession, data_dir: str, cutoff: date = RETENTION_CUTOFF
) -> DataFrame:
    """Resume a retention run that stopped after archiving, and return totals for the live and archived tables."""
    retention = RetentionPolicy(
        spark,
        stored_star(spark, data_dir),
        create_scratch_folder(spark, "archive"),
        cutoff,
    )
    retention.archive()
    retention.run()
    return retention.census()


def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the daily fact files, and return each month's file counts before and after along with its totals."""
    table = daily_fact(spark, data_dir)
    file_counts = compact(table)
    return file_counts.join(
        partition_totals(table).drop("folder"), list(table.partition_by)
    )
