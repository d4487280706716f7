"""Materialize a data directory's source tables as inputs for the file-based jobs, each in a fresh scratch directory."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from starmart.loading.star_load import load_star_from_csv
from starmart.model.star import StarModel
from starmart.runtime import run_concurrently, create_scratch_folder
from starmart.schemas import BUILD_SOURCES, FACT, MONTH_COLUMNS
from starmart.sources import storage
from starmart.sources.catalog import Warehouse
from starmart.sources.csv_files import write_csv
from starmart.sources.datasets import read_source, read_source_as_stored
from starmart.sources.parquet import ParquetTable, star_table, write_star
from starmart.sources.stage import group_files_by_table, unpack_lines


def csv_extracts(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str] = BUILD_SOURCES,
    gzip: bool = False,
) -> str:
    """Write each source table to its own directory as CSV with a header, optionally gzipped; return the root path."""
    root = create_scratch_folder(spark, "extracts")

    def export_table(table_name: str) -> None:
        write_csv(
            read_source_as_stored(spark, data_dir, table_name),
            storage.join(root, table_name),
            gzip=gzip,
        )

    run_concurrently(spark, export_table, table_names)
    return root


def stored_star(spark: SparkSession, data_dir: str) -> str:
    """Write the five star schema tables as Parquet and return the root path."""
    root = create_scratch_folder(spark, "star")
    write_star(spark, root, StarModel.open(spark, data_dir).tables())
    return root


def stored_table(spark: SparkSession, data_dir: str, table_name: str) -> ParquetTable:
    """Write one star schema table as Parquet and return it."""
    table = star_table(spark, create_scratch_folder(spark, "star"), table_name)
    table.overwrite(StarModel.open(spark, data_dir).table(table_name))
    return table


def daily_fact(spark: SparkSession, data_dir: str) -> ParquetTable:
    """Write the fact table with one file per purchase day to simulate daily appends."""
    table = star_table(spark, create_scratch_folder(spark, "star"), FACT)
    daily_dir = storage.join(create_scratch_folder(spark, "days"), FACT)
    fact_df = StarModel.open(spark, data_dir).fact_orders.withColumn(
        "day", col("date_id")
    )
    fact_df.hint("rebalance", "day").write.partitionBy(*MONTH_COLUMNS, "day").parquet(
        daily_dir
    )

    def move_to_month_partition(file_path: str) -> None:
        year, month, day, name = file_path.split("/")[-4:]
        storage.make_folder(spark, storage.join(table.path, year, month))
        storage.move(
            spark,
            file_path,
            storage.join(table.path, year, month, f"{day.removeprefix('day=')}-{name}"),
        )

    table.create()
    run_concurrently(
        spark, move_to_month_partition, storage.list_files(spark, daily_dir)
    )
    return table


def stage(spark: SparkSession, data_dir: str, prefix: str = "") -> str:
    """Unpack the files in ``staged_lines`` whose names start with ``prefix`` and return the staging directory."""
    stage_dir = create_scratch_folder(spark, "stage")
    unpack_lines(
        read_source(spark, data_dir, "staged_lines").where(
            col("file_name").startswith(prefix)
        ),
        stage_dir,
    )
    return stage_dir


def staged_files(spark: SparkSession, data_dir: str, table_name: str) -> list[str]:
    """Unpack one table's files with :func:`stage` and return their paths."""
    return group_files_by_table(
        spark, stage(spark, data_dir, prefix=table_name), [table_name]
    )[table_name]


def loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse and load all five tables from a :func:`stage` directory."""
    warehouse = Warehouse.scratch(spark)
    load_star_from_csv(warehouse, stage(spark, data_dir))
    return warehouse
