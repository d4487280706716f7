"""Read and write partitioned or unpartitioned Parquet tables on any file system."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit
from pyspark.sql.types import StructType

from starmart.operators.packing import rebalance_packed
from starmart.runtime import HIGH_COMPRESSION_CODEC, run_concurrently, write_and_count
from starmart.schemas import FACT, INT, MONTH_COLUMNS, STAR_SCHEMAS, extend
from starmart.sources import storage


@dataclass(frozen=True)
class ParquetTable:
    """A folder of Parquet files with a declared schema. Partition columns are non-null integers.

    If ``packed`` is set, rows are shuffled to the partition writers in compressed blocks, which suits bulk writes.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    packed: bool = False

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return storage.exists(self.spark, self.path)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        storage.make_folder(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table without schema inference, so files in pruned partitions are never opened."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(storage.escape_glob(self.path))
            .select(*self.schema.names)
        )

    def folder(self) -> Column:
        """A row's partition folder below the table, such as ``year=2023/month=7``."""
        return concat_ws(
            "/", *(concat(lit(f"{name}="), col(name)) for name in self.partition_by)
        )

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the whole table, including partitions absent from ``df``, and return the number of rows written."""
        row_count = write_and_count(
            self._arranged(df), lambda counted_df: self._write(counted_df, "static")
        )
        if self.partition_by and not row_count:
            # An empty partitioned write produces no files, leaving other readers with no schema to infer.
            self._no_rows().write.mode("overwrite").parquet(self.path)
        return row_count

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        writer = self._arranged(df).write.mode("append")
        writer.partitionBy(*self.partition_by).parquet(
            self.path, compression=HIGH_COMPRESSION_CODEC
        )

    def overwrite_partitions(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite only the partitions present in ``df``, which may read from this table.

        New files are swapped in only when the job commits, so task failures and executor loss are safe. Without
        ``rebalance``, each task writes its own rows with no extra shuffle.
        """
        self._write(
            self._arranged(df) if rebalance else df.select(*self.schema.names),
            "dynamic",
        )

    def empty_partition(self, partition_path: str) -> None:
        """Truncate a partition, identified by its relative path as returned by :meth:`folder`."""
        self._no_rows().drop(*self.partition_by).write.mode("overwrite").parquet(
            storage.join(self.path, partition_path)
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Select the table's columns and rebalance, so small partitions get one file and large ones span many tasks."""
        df = df.select(*self.schema.names)
        if not self.partition_by:
            return df
        return (
            rebalance_packed(df, self.partition_by)
            if self.packed
            else df.hint("rebalance", *self.partition_by)
        )

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*self.partition_by).parquet(
            self.path, compression=HIGH_COMPRESSION_CODEC
        )

    def _no_rows(self) -> DataFrame:
        columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(0).select(*columns)


def monthly_table(spark: SparkSession, path: str, schema: StructType) -> ParquetTable:
    """Return a table with ``schema`` plus ``year`` and ``month`` partition columns."""
    return ParquetTable(spark, path, extend(schema, year=INT, month=INT), MONTH_COLUMNS)


def star_table(spark: SparkSession, root: str, name: str) -> ParquetTable:
    """Return the star schema table ``name`` under ``root``. The fact table is partitioned by year and month."""
    partition_by = MONTH_COLUMNS if name == FACT else ()
    return ParquetTable(
        spark,
        storage.join(root, name),
        STAR_SCHEMAS[name],
        partition_by,
        packed=name == FACT,
    )


def write_star(
    spark: SparkSession, root: str, tables: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Overwrite the given star schema tables under ``root`` and return the number of rows written per table."""
    row_counts = run_concurrently(
        spark,
        lambda name: star_table(spark, root, name).overwrite(tables[name]),
        tables,
    )
    return dict(zip(tables, row_counts))


def read_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read the five star schema tables under ``root``."""
    return {name: star_table(spark, root, name).read() for name in STAR_SCHEMAS}


def read_months(
    table: ParquetTable, start_month: tuple[int, int], end_month: tuple[int, int]
) -> DataFrame:
    """Read the rows in an inclusive ``(year, month)`` range. Partitions outside the range are pruned."""
    bounds = (year * 100 + month for year, month in (start_month, end_month))
    return table.read().where((col("year") * 100 + col("month")).between(*bounds))
