"""Append Parquet directories to declared tables, enforcing any string length limits."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.functions import coalesce, length, lit, struct, to_json, when
from pyspark.sql.types import StructType

from starmart.functions import quoted
from starmart.loading.append import (
    TOO_LONG,
    LoadResult,
    OnError,
    ValidationResult,
    append_validated,
)
from starmart.schemas import TEXT, extend
from starmart.sources import storage
from starmart.sources.catalog import Warehouse
from starmart.sources.text_lines import source_file_name


def load_parquet(
    warehouse: Warehouse, table_paths: Mapping[str, str], on_error: OnError = "continue"
) -> dict[str, LoadResult]:
    """Append each Parquet directory to its declared table, matching data and partition columns by name."""
    validations = {
        table: validate_parquet(
            warehouse.spark,
            path,
            warehouse.schema(table),
            warehouse.string_limits(table),
        )
        for table, path in table_paths.items()
    }
    return append_validated(warehouse, validations, on_error)


def validate_parquet(
    spark: SparkSession, path: str, schema: StructType, string_limits: Mapping[str, int]
) -> ValidationResult:
    """Conform a Parquet directory to ``schema`` and reject rows that exceed a string length limit.

    Values are never truncated: the whole row is rejected and logged as JSON. A missing column raises an error, because
    filling it with nulls would hide a wrong path or a schema change.
    """
    source_df = spark.read.parquet(storage.escape_glob(path))
    missing_columns = sorted(set(schema.names) - set(source_df.columns))
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {missing_columns}")
    df = source_df.withColumn("file_name", source_file_name()).to(
        extend(schema, file_name=TEXT)
    )

    limited_columns = [name for name in schema.names if name in string_limits]
    length_violations = [
        when(length(quoted(name)) > string_limits[name], name)
        for name in limited_columns
    ]
    first_violation = coalesce(*length_violations, lit(None).cast(TEXT))
    rejected_df = df.where(first_violation.isNotNull()).select(
        "file_name",
        lit(TOO_LONG).alias("reason"),
        first_violation.alias("column_name"),
        to_json(struct(*map(quoted, schema.names))).alias("line_text"),
    )
    return ValidationResult(df.where(first_violation.isNull()), rejected_df)
