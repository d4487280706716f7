"""Onboard a folder of CSV extracts as is: register its sources and build the star schema from them."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.build import build_warehouse
from starmart.plans.discovery import discover_sources
from starmart.quality.profile import completeness_profile
from starmart.sources.catalog import Warehouse
from starmart.sources.parquet import read_star


def onboard_folder(
    spark: SparkSession, raw_root: str, database: str, output_root: str
) -> DataFrame:
    """Register the sources under ``raw_root`` in ``database`` and write the star schema to ``output_root``.

    Sources may be standalone files or numbered parts, and may have missing, extra or reordered columns. Returns a
    profile for reviewing the result: ``row_count``, ``filled`` and ``distinct_count`` for every column of the source
    and star tables, plus the inferred ``data_type`` for source columns.
    """
    warehouse = Warehouse.create(spark, database)
    column_types = discover_sources(warehouse, raw_root).drop("position")
    build_warehouse(spark, raw_root, output_root)
    sources = {
        name: warehouse.read(name)
        for name in {row.table_name for row in column_types.collect()}
    }
    profile = completeness_profile(sources | read_star(spark, output_root))
    return column_types.join(profile, ["table_name", "column_name"], "right")
