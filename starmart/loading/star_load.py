"""Load the full star schema into a warehouse, replacing all five tables, including any from an earlier session."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starmart.functions import quoted
from starmart.loading.append import (
    LOAD_LOG,
    LOAD_LOG_SCHEMA,
    OnError,
    ValidationResult,
    append_validated,
)
from starmart.loading.csv_load import load_csv
from starmart.loading.parquet_load import validate_parquet
from starmart.loading.screening import LINE_FORMAT, FileFormat
from starmart.quality.diagnostics import row_counts
from starmart.runtime import run_concurrently, create_summary_df
from starmart.schemas import FACT, STAR_SCHEMAS, STAR_TABLES, STRING_LIMITS
from starmart.sources import storage
from starmart.sources.catalog import FACT_CLUSTERING, Clustering, TableLayout, Warehouse
from starmart.sources.stage import ANY_CSV, group_files_by_table


def create_star_tables(
    warehouse: Warehouse,
    string_limits: Mapping[str, int] | None = None,
    fact_clustering: Clustering | None = None,
) -> None:
    """Create or replace the five typed tables and the load log, all empty."""
    for table, schema in STAR_SCHEMAS.items():
        warehouse.recreate(
            table,
            schema,
            TableLayout(
                string_limits, clustering=fact_clustering if table == FACT else None
            ),
        )
    warehouse.recreate(LOAD_LOG, LOAD_LOG_SCHEMA)


def load_star_from_csv(
    warehouse: Warehouse,
    stage: str,
    pattern: str = ANY_CSV,
    on_error: OnError = "continue",
    file_format: FileFormat = LINE_FORMAT,
) -> DataFrame:
    """Recreate the star schema tables and load the staged files that match ``pattern``.

    Returns one row per table with its ``file_count``, ``status``, ``loaded`` row count (read from the table after
    the load) and ``rejected`` line count.
    """
    _check_sources_outside_tables(warehouse, stage)
    files = group_files_by_table(warehouse.spark, stage, pattern=pattern)
    create_star_tables(warehouse)
    results = load_csv(warehouse, files, on_error, file_format)
    loaded_counts = _count_table_rows(warehouse)
    summary = (
        (
            table,
            len(files[table]),
            "aborted" if result.aborted else "loaded",
            loaded_counts[table],
            result.rejected,
        )
        for table, result in results.items()
    )
    summary_schema = "table_name string, file_count bigint, status string, loaded bigint, rejected bigint"
    return create_summary_df(warehouse.spark, summary, summary_schema)


def replace_warehouse(
    spark: SparkSession,
    stage: str,
    database: str,
    location: str | None = None,
    **load_options: object,
) -> DataFrame:
    """Create or replace ``database``, dropping any other tables in it, and run :func:`load_star_from_csv`."""
    if not storage.exists(spark, stage):
        raise FileNotFoundError(stage)
    if spark.catalog.databaseExists(quoted(database)):
        _check_source_outside_target(
            spark, stage, Warehouse(spark, database).location()
        )
    return load_star_from_csv(
        Warehouse.create(spark, database, location, replace=True), stage, **load_options
    )


def load_star_from_parquet(warehouse: Warehouse, star_root: str) -> DataFrame:
    """Recreate the star schema tables and load them from Parquet.

    The tables enforce string length limits, and the fact table is clustered by customer. A missing directory or
    column fails the job before the warehouse is modified. Returns one row per table with the number of rows
    ``loaded`` (read from the table after the load) and ``rejected`` for exceeding a length limit.
    """
    spark = warehouse.spark
    _check_sources_outside_tables(warehouse, star_root)

    def validate_table(table: str) -> ValidationResult:
        return validate_parquet(
            spark, storage.join(star_root, table), STAR_SCHEMAS[table], STRING_LIMITS
        )

    validations = dict(
        zip(STAR_TABLES, run_concurrently(spark, validate_table, STAR_TABLES))
    )
    create_star_tables(warehouse, STRING_LIMITS, FACT_CLUSTERING)
    results = append_validated(warehouse, validations)
    loaded_counts = _count_table_rows(warehouse)
    summary = (
        (table, loaded_counts[table], result.rejected)
        for table, result in results.items()
    )
    return create_summary_df(
        spark, summary, "table_name string, loaded bigint, rejected bigint"
    )


def _check_sources_outside_tables(warehouse: Warehouse, source: str) -> None:
    for table in STAR_TABLES:
        _check_source_outside_target(
            warehouse.spark, storage.join(source, table), warehouse.folder(table)
        )


def _check_source_outside_target(spark: SparkSession, source: str, target: str) -> None:
    if f"{storage.qualify_path(spark, source)}/".startswith(
        f"{storage.qualify_path(spark, target)}/"
    ):
        raise ValueError(f"the load would replace its own source {source}")


def _count_table_rows(warehouse: Warehouse) -> dict[str, int]:
    return dict(row_counts(warehouse.read_star()).collect())
