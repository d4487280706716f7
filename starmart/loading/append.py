"""Final step of every load: append accepted rows to their tables and rejected rows to the load log."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal, get_args

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit

from starmart.operators.selection import union_all
from starmart.runtime import run_concurrently
from starmart.schemas import FACT, text_struct
from starmart.sources.catalog import Warehouse

# Reason codes for rejected records.
MALFORMED = "malformed"
BAD_VALUE = "bad_value"
BAD_HEADER = "bad_header"
TOO_LONG = "too_long"

REJECT_SCHEMA = text_struct("file_name", "reason", "column_name", "line_text")
LOAD_LOG = "load_log"
LOAD_LOG_SCHEMA = text_struct("table_name", *REJECT_SCHEMA.names)

OnError = Literal["continue", "abort"]


@dataclass(frozen=True)
class ValidationResult:
    """``accepted`` holds ``file_name`` and the table's typed columns; ``rejected`` has :data:`REJECT_SCHEMA`."""

    accepted: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class LoadResult:
    """Result of loading one table: the rejected record count and whether the load was aborted."""

    rejected: int
    aborted: bool


def append_validated(
    warehouse: Warehouse,
    validations: Mapping[str, ValidationResult],
    on_error: OnError = "continue",
) -> dict[str, LoadResult]:
    """Log each table's rejected records and append its accepted records.

    With ``continue``, rejected records are skipped. With ``abort``, a table with any rejects is left unchanged while
    the other tables still load. Dimensions load concurrently and the fact table loads last, so readers never see a
    fact row before its dimension rows.
    """
    if on_error not in get_args(OnError):
        raise ValueError(
            f"on_error must be one of {get_args(OnError)}, not {on_error!r}"
        )
    results = {
        table: LoadResult(
            reject_count, aborted=on_error == "abort" and reject_count > 0
        )
        for table, reject_count in _log_rejects(warehouse, validations).items()
    }
    tables_to_load = {table for table, result in results.items() if not result.aborted}
    for tables in (tables_to_load - {FACT}, tables_to_load & {FACT}):
        run_concurrently(
            warehouse.spark,
            lambda table: warehouse.append(table, validations[table].accepted),
            tables,
        )
    return results


def _log_rejects(
    warehouse: Warehouse, validations: Mapping[str, ValidationResult]
) -> dict[str, int]:
    rejects = union_all(
        result.rejected.withColumn("table_name", lit(table))
        for table, result in validations.items()
    )
    observation = Observation()
    count_exprs = [
        count_if(col("table_name") == table).alias(table) for table in validations
    ]
    warehouse.declare(LOAD_LOG, LOAD_LOG_SCHEMA)
    warehouse.append(LOAD_LOG, rejects.observe(observation, *count_exprs))
    return dict.fromkeys(validations, 0) | observation.get
