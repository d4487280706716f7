"""Parquet table operations that Spark only supports through its catalog."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starmart.runtime import scratch_scope, create_summary_df, write_and_count
from starmart.schemas import INT, extend
from starmart.sources import storage
from starmart.sources.catalog import TableLayout, Warehouse
from starmart.sources.parquet import ParquetTable


@dataclass(frozen=True, kw_only=True)
class ManagedTable(ParquetTable):
    """A partitioned table managed by a warehouse, which allows emptied partitions to be dropped."""

    warehouse: Warehouse
    name: str

    @classmethod
    def declare(
        cls,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        partition_by: tuple[str, ...],
    ) -> "ManagedTable":
        """Return the warehouse table ``name``, creating an empty one if it does not exist."""
        warehouse.declare(name, schema, TableLayout(partition_by=partition_by))
        return cls(
            warehouse.spark,
            warehouse.folder(name),
            schema,
            partition_by,
            warehouse=warehouse,
            name=name,
        )

    def empty_partition(self, partition_path: str) -> None:
        """Drop a partition and delete its folder."""
        spec = dict(segment.split("=") for segment in partition_path.split("/"))
        self.warehouse.drop_partition(
            self.name, {column: int(value) for column, value in spec.items()}
        )

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        super()._write(df, overwrite_mode)
        self.warehouse.sync_partitions(self.name)


def replace_table_data(table: ParquetTable, df: DataFrame) -> None:
    """Overwrite an unpartitioned table, writing the data only once. ``df`` may read from the table itself.

    A plain overwrite clears the folder before writing. Spark only swaps files at commit time for partitions, so the
    folder is registered as the only partition of a sibling scratch table. A failed job leaves the old data intact.
    """
    with scratch_scope():
        warehouse = Warehouse.scratch(
            table.spark, parent=storage.parent(table.spark, table.path)
        )
        layout = TableLayout(partition_by=("whole",), overwrites_by_partition=True)
        warehouse.declare_external("holder", extend(table.schema, whole=INT), layout)
        warehouse.add_partition("holder", {"whole": 0}, table.path)
        partition_df = df.select(*table.schema.names, lit(0))
        if not write_and_count(
            partition_df, lambda counted_df: warehouse.overwrite("holder", counted_df)
        ):
            table.overwrite(create_summary_df(table.spark, [], table.schema.toDDL()))
