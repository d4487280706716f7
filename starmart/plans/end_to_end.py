"""End-to-end pipeline from raw extracts to a loaded and verified warehouse."""

from pyspark.sql import DataFrame

from starmart.loading.star_load import load_star_from_csv
from starmart.plans.build import build_warehouse
from starmart.plans.export import export_all
from starmart.plans.extracts import STANDARD_LAYOUT, ExtractLayout
from starmart.reports.business import revenue_check
from starmart.schemas import FACT
from starmart.sources.catalog import Warehouse
from starmart.sources.stage import ANY_CSV_OR_GZIP


class IncompleteLoadError(RuntimeError):
    """Raised when the built tables are not fully loaded into the warehouse."""


def build_and_load(
    warehouse: Warehouse,
    input_root: str,
    star_root: str,
    stage: str,
    layout: ExtractLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Build the star schema, export it to the stage, load it, and return the revenue check of the loaded tables.

    Raises :class:`IncompleteLoadError` if any table's loaded row count differs from its built row count. A failed
    export stops the job before the warehouse is modified.
    """
    built_counts = dict(
        build_warehouse(warehouse.spark, input_root, star_root, layout=layout).collect()
    )
    load_results = export_and_load(warehouse, star_root, stage)
    loaded_counts = {row.table_name: row.loaded for row in load_results.collect()}
    if loaded_counts != built_counts:
        raise IncompleteLoadError(f"built {built_counts} but loaded {loaded_counts}")
    return revenue_check(warehouse.read(FACT), warehouse.read("dim_customer"))


def export_and_load(warehouse: Warehouse, star_root: str, stage: str) -> DataFrame:
    """Export the star schema tables as gzipped CSV and load them into the warehouse.

    Raises :class:`IncompleteLoadError` before loading anything if an export fails.
    """
    export_results = export_all(warehouse.spark, star_root, stage, gzip=True).collect()
    if failures := {row.table_name: row.error for row in export_results if row.error}:
        raise IncompleteLoadError(f"tables could not be exported: {failures}")
    return load_star_from_csv(warehouse, stage, ANY_CSV_OR_GZIP)
