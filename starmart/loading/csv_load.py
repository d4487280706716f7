"""Append staged CSV files to declared tables and record rejected lines in the warehouse's load log."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starmart.loading.append import (
    LoadResult,
    OnError,
    ValidationResult,
    append_validated,
)
from starmart.loading.screening import LINE_FORMAT, FileFormat, validate_files
from starmart.quality.diagnostics import null_profile
from starmart.runtime import run_concurrently, scratch_scope
from starmart.schemas import STAR_SCHEMAS
from starmart.sources.catalog import Warehouse


def load_csv(
    warehouse: Warehouse,
    files: Mapping[str, Sequence[str]],
    on_error: OnError = "continue",
    file_format: FileFormat = LINE_FORMAT,
) -> dict[str, LoadResult]:
    """Load each declared table from its ``files``. A ``file_name`` column, if present, is set to the source file."""

    def validate_table(table: str) -> ValidationResult:
        schema = StructType(
            [field for field in warehouse.schema(table) if field.name != "file_name"]
        )
        return validate_files(warehouse.spark, files[table], schema, file_format)

    with scratch_scope():
        return append_validated(
            warehouse,
            dict(zip(files, run_concurrently(warehouse.spark, validate_table, files))),
            on_error,
        )


def reload_table(
    warehouse: Warehouse,
    table: str,
    files: Sequence[str],
    required_columns: Sequence[str],
    file_format: FileFormat = LINE_FORMAT,
) -> DataFrame:
    """Drop, recreate and reload a star schema table to recover from a bad load.

    Returns one row with the row counts before the drop, after recreation and after the load (``total``), and the
    non-null count for each of ``required_columns``.
    """
    rows_before = warehouse.read(table).count() if warehouse.has(table) else 0
    warehouse.recreate(table, STAR_SCHEMAS[table])
    rows_after_create = warehouse.read(table).count()
    load_csv(warehouse, {table: files}, file_format=file_format)
    return null_profile(warehouse.read(table), required_columns).select(
        lit(rows_before).cast("bigint").alias("rows_before"),
        lit(rows_after_create).cast("bigint").alias("rows_after_create"),
        "*",
    )
