"""Build the warehouse's five Parquet tables from eight raw CSV extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.extracts import (
    STANDARD_LAYOUT,
    ExtractLayout,
    fingerprint,
    open_extracts,
)
from starmart.runtime import (
    HIGH_COMPRESSION_CODEC,
    run_concurrently,
    materialize,
    scratch_scope,
    create_summary_df,
)
from starmart.schemas import FACT, STAR_TABLES
from starmart.sources import storage
from starmart.sources.parquet import star_table

# Orders are parsed once and reused for both of these tables.
_ORDER_DERIVED_TABLES = {FACT, "dim_date"}


def build_warehouse(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    tables: Sequence[str] = STAR_TABLES,
    resume: bool = False,
    layout: ExtractLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Build the star schema under ``output_root``, overwriting earlier output, and return ``(table_name, row_count)``.

    Each completed table gets a marker file named with a fingerprint of the input files. With ``resume``, tables
    whose marker matches the current input are skipped; partially written or stale tables are rebuilt.
    """
    marker_name = f"_BUILT_FROM_{fingerprint(spark, input_root, layout)}"
    model = open_extracts(spark, input_root, layout)

    def get_marker_path(name: str) -> str:
        return storage.join(output_root, name, marker_name)

    pending_tables = [
        name
        for name in tables
        if not (resume and storage.exists(spark, get_marker_path(name)))
    ]

    def build_table(name: str) -> tuple[str, int]:
        table = star_table(spark, output_root, name)
        if name not in pending_tables:
            return name, table.read().count()
        row_count = table.overwrite(model.table(name))
        storage.touch(spark, get_marker_path(name))
        return name, row_count

    def build_table_group(names: list[str]) -> list[tuple[str, int]]:
        if len(set(names) & set(pending_tables) & _ORDER_DERIVED_TABLES) > 1:
            model.orders = materialize(model.orders, HIGH_COMPRESSION_CODEC)
        return run_concurrently(spark, build_table, names)

    groups = [
        [name for name in tables if (name in _ORDER_DERIVED_TABLES) == from_orders]
        for from_orders in (True, False)
    ]
    with scratch_scope():
        row_counts = dict(
            result
            for results in run_concurrently(spark, build_table_group, groups)
            for result in results
        )
    return create_summary_df(
        spark,
        ((name, row_counts[name]) for name in tables),
        "table_name string, row_count bigint",
    )
