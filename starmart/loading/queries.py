"""Queries that run each load mode against a data directory's archived stage and a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart import workbench
from starmart.loading.append import BAD_HEADER, LOAD_LOG
from starmart.loading.csv_load import load_csv
from starmart.loading.repair import repair_rejects
from starmart.loading.screening import HEADER_FORMAT, validate_files
from starmart.loading.star_load import load_star_from_csv, replace_warehouse
from starmart.schemas import FACT, STAR_SCHEMAS, TEXT, extend
from starmart.sources.catalog import Warehouse
from starmart.sources.stage import NUMBERED_CSV, list_stage


def stage_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged files with their sizes and target tables."""
    return list_stage(spark, workbench.stage(spark, data_dir))


def csv_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged customers with the warehouse's file format, unquoting fields and converting null tokens to null."""
    table = "dim_customer"
    return validate_files(
        spark, workbench.staged_files(spark, data_dir, table), STAR_SCHEMAS[table]
    ).accepted


def csv_load_continue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the fact table, skipping invalid lines."""
    warehouse = Warehouse.scratch(spark)
    warehouse.declare(FACT, STAR_SCHEMAS[FACT])
    load_csv(warehouse, {FACT: workbench.staged_files(spark, data_dir, FACT)})
    return warehouse.read(FACT)


def warehouse_load_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a database, load all five tables skipping invalid lines, and return their file, row and reject counts."""
    existing = Warehouse.scratch(spark)
    summary = replace_warehouse(
        spark, workbench.stage(spark, data_dir), existing.database, existing.location()
    )
    return summary.select("table_name", "file_count", "loaded", "rejected")


def csv_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load log of a full load in ``continue`` mode: each rejected line with its file and reason."""
    return workbench.loaded_warehouse(spark, data_dir).read(LOAD_LOG)


def csv_rejects_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix number formatting in a full load's rejects and return each line's repair status and new value."""
    return repair_rejects(workbench.loaded_warehouse(spark, data_dir)).drop("reason")


def csv_load_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the numbered files, aborting any table with rejects, and return each table's load status."""
    summary = load_star_from_csv(
        Warehouse.scratch(spark),
        workbench.stage(spark, data_dir),
        NUMBERED_CSV,
        "abort",
    )
    return summary.select(
        "table_name", "file_count", "status", col("loaded").alias("row_count")
    )


def csv_load_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product table by header name and return it with each row's source file."""
    products = _load_products_by_header(spark, data_dir).read("dim_product")
    return products.select("file_name", *STAR_SCHEMAS["dim_product"].names)


def csv_refused_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product files rejected when loading by header name, with the invalid column name and the header."""
    rejected_files = (
        _load_products_by_header(spark, data_dir)
        .read(LOAD_LOG)
        .where(col("reason") == BAD_HEADER)
    )
    return rejected_files.select("file_name", "column_name", "line_text").toDF(
        "file_name", "offending_name", "header"
    )


def _load_products_by_header(spark: SparkSession, data_dir: str) -> Warehouse:
    table = "dim_product"
    warehouse = Warehouse.scratch(spark)
    warehouse.declare(table, extend(STAR_SCHEMAS[table], file_name=TEXT))
    load_csv(
        warehouse,
        {table: workbench.staged_files(spark, data_dir, table)},
        file_format=HEADER_FORMAT,
    )
    return warehouse
