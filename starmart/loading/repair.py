"""Repair and load lines that were rejected only because of number formatting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    get,
    lit,
    md5,
    regexp_replace,
    size,
    struct,
    when,
)
from pyspark.sql.types import DataType, StructType

from starmart.functions.csv_fields import NULL_TOKENS, null_if_token, split_fields
from starmart.functions.parsing import parse_as
from starmart.loading.append import BAD_VALUE, LOAD_LOG, LOAD_LOG_SCHEMA
from starmart.operators.selection import union_all
from starmart.runtime import run_concurrently, materialize
from starmart.schemas import DOUBLE, FACT, INT, STAR_SCHEMAS
from starmart.sources import storage
from starmart.sources.catalog import Warehouse

# Patterns to strip, in order: currency symbols then thousands separators for doubles, an all-zero fraction for ints.
_CLEANUP_PATTERNS = {
    DOUBLE: (r"\p{Sc}", r"(?<=[0-9]),(?=[0-9]{3}(?![0-9]))"),
    INT: (r"\.0*(?=\s*\z)",),
}

_REPAIRS_DIR = "_repairs"


def repair_rejects(
    warehouse: Warehouse, null_tokens: tuple[str, ...] = NULL_TOKENS
) -> DataFrame:
    """Append rejected lines that match their table's schema after normalizing numbers like ``$5``, ``1,200`` or ``6.0``.

    Applies only to positional loads. The load log is not modified. Reruns are idempotent, even after an interrupted
    run. Returns the log with a ``repaired`` flag and, for repaired lines, the ``new_value`` of ``column_name``.
    """
    for name, schema in {LOAD_LOG: LOAD_LOG_SCHEMA, **STAR_SCHEMAS}.items():
        warehouse.declare(name, schema)
    log_df = warehouse.read(LOAD_LOG).withColumn("log_file", md5("_metadata.file_name"))
    tables = [
        name
        for name, schema in STAR_SCHEMAS.items()
        if any(field.dataType in _CLEANUP_PATTERNS for field in schema)
    ]
    is_retryable = col("table_name").isin(tables) & (col("reason") == BAD_VALUE)

    def repair_table(table: str) -> DataFrame:
        rejected_df = log_df.where(is_retryable & (col("table_name") == table))
        reparsed_df = materialize(
            _reparse_rejects(rejected_df, STAR_SCHEMAS[table], null_tokens)
        )
        _append_idempotent(
            warehouse,
            table,
            reparsed_df.where("repaired").select("log_file", "record.*"),
        )
        return reparsed_df.drop("record")

    results = [
        *run_concurrently(warehouse.spark, repair_table, set(tables) - {FACT}),
        repair_table(FACT),
    ]
    non_retryable_df = log_df.where(~is_retryable).withColumn("repaired", lit(False))
    return union_all([*results, non_retryable_df]).select(
        *LOAD_LOG_SCHEMA.names, "repaired", "new_value"
    )


def _reparse_rejects(
    rejected_df: DataFrame, schema: StructType, null_tokens: tuple[str, ...]
) -> DataFrame:
    raw_values = [
        null_if_token(get("fields", position), null_tokens)
        for position in range(len(schema))
    ]
    parsed_values = [col("record")[name] for name in schema.names]
    record = struct(
        *(
            _clean_and_parse(raw, field.dataType).alias(field.name)
            for raw, field in zip(raw_values, schema)
        )
    )
    all_valid = array_min(
        array(
            *(
                raw.isNull() | value.isNotNull()
                for raw, value in zip(raw_values, parsed_values)
            )
        )
    )
    new_values = [
        when(col("column_name") == field.name, value.cast("double"))
        for value, field in zip(parsed_values, schema)
        if field.dataType in _CLEANUP_PATTERNS
    ]
    parsed_df = rejected_df.withColumn("fields", split_fields("line_text")).withColumn(
        "record", record
    )
    validated_df = parsed_df.withColumn(
        "repaired", all_valid & size("fields").eqNullSafe(len(schema))
    ).drop("fields")
    return validated_df.withColumn(
        "new_value", when(col("repaired"), coalesce(*new_values))
    )


def _clean_and_parse(text: Column, data_type: DataType) -> Column:
    for pattern in _CLEANUP_PATTERNS.get(data_type, ()):
        text = regexp_replace(text, pattern, "")
    return parse_as(text, data_type)


def _append_idempotent(warehouse: Warehouse, table: str, df: DataFrame) -> None:
    """Append the rows of each ``log_file`` that has not been processed by an earlier run.

    Each run writes its rows, partitioned by log file, to a numbered staging directory that table readers ignore. The
    files are moved into the table only once that write is complete. The empty partition directories record which log
    files were processed, and are deleted when the table is replaced.
    """
    spark = warehouse.spark
    table_dir = warehouse.folder(table)
    run_dirs = [storage.join(table_dir, _REPAIRS_DIR, "1")]
    while storage.exists(spark, storage.join(run_dirs[-1], "_WHOLE")):
        run_dirs.append(storage.join(table_dir, _REPAIRS_DIR, str(len(run_dirs) + 1)))
    processed = [
        name.removeprefix("log_file=")
        for run_dir in run_dirs[:-1]
        for name in storage.list_folders(spark, run_dir)
    ]
    pending_df = df.where(~col("log_file").isin(processed))
    if pending_df.isEmpty():
        run_dirs.pop()
    else:
        pending_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy("log_file").parquet(run_dirs[-1])
        storage.touch(spark, storage.join(run_dirs[-1], "_WHOLE"))
    for file in (
        file for run_dir in run_dirs for file in storage.list_files(spark, run_dir)
    ):
        partition, name = file.split("/")[-2:]
        storage.move(
            spark,
            file,
            storage.join(
                table_dir, f"repaired-{partition.removeprefix('log_file=')}-{name}"
            ),
        )
