"""Manage the warehouse, a database of typed Parquet tables in the Spark catalog."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from starmart.functions import quoted
from starmart.runtime import (
    HIGH_COMPRESSION_CODEC,
    register_cleanup,
    create_scratch_folder,
    create_summary_df,
    unique_name,
)
from starmart.schemas import MONTH_COLUMNS, STAR_TABLES
from starmart.session import SHUFFLE_PARTITIONS_SETTING
from starmart.sources import storage


@dataclass(frozen=True)
class Clustering:
    """Bucketing specification: rows are bucketed by ``key`` and sorted by ``sort_by`` within each file.

    ``buckets`` defaults to the session's number of shuffle partitions.
    """

    key: str
    sort_by: tuple[str, ...]
    buckets: int | None = None


@dataclass(frozen=True)
class TableLayout:
    """Storage layout of a table. Columns listed in ``string_limits`` become ``VARCHAR(n)``.

    ``overwrites_by_partition`` enables dynamic partition overwrite: only partitions in the incoming data are replaced.
    """

    string_limits: Mapping[str, int] | None = None
    partition_by: tuple[str, ...] = ()
    clustering: Clustering | None = None
    overwrites_by_partition: bool = False


DEFAULT_LAYOUT = TableLayout()
FACT_CLUSTERING = Clustering("customer_id", MONTH_COLUMNS)


@dataclass(frozen=True)
class Warehouse:
    """A database in the Spark catalog. Its tables are managed, so dropping a table also deletes its data."""

    spark: SparkSession
    database: str

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        replace: bool = False,
    ) -> "Warehouse":
        """Create the database if it does not exist, at ``location`` or else in the session's warehouse directory.

        If ``replace`` is set, first drop any existing database of that name, including its tables.
        """
        if replace:
            spark.sql(f"DROP DATABASE IF EXISTS {quoted(database)} CASCADE")
        location_sql = _location_clause(spark, location) if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}{location_sql}")
        return cls(spark, database)

    @classmethod
    def scratch(cls, spark: SparkSession, parent: str | None = None) -> "Warehouse":
        """Create an empty temporary database with the same lifetime as its scratch folder."""
        warehouse = cls.create(
            spark, unique_name("db"), create_scratch_folder(spark, "db", parent)
        )
        register_cleanup(
            lambda: spark.sql(f"DROP DATABASE {quoted(warehouse.database)} CASCADE")
        )
        return warehouse

    def use(self) -> None:
        """Set this as the session's current database, so that SQL can use unqualified table names."""
        self.spark.catalog.setCurrentDatabase(quoted(self.database))

    def declare(
        self, table: str, schema: StructType, layout: TableLayout = DEFAULT_LAYOUT
    ) -> None:
        """Create an empty table if it does not exist.

        Without a metastore, table metadata is lost when the session ends but the data files remain. The table is then
        re-registered over those files, so that a later session can resume from the existing data. Bucketed tables are
        not recovered this way, because the bucket count cannot be inferred from their files.
        """
        if self.has(table):
            return
        folder = self.folder(table)
        can_recover = not layout.clustering and storage.exists(self.spark, folder)
        self._create(table, schema, layout, folder if can_recover else None)
        if can_recover and layout.partition_by:
            self.spark.catalog.recoverPartitions(self._name(table))

    def declare_external(
        self, table: str, schema: StructType, layout: TableLayout = DEFAULT_LAYOUT
    ) -> None:
        """Create an external table. Dropping it leaves its files and partitions in place."""
        self._create(table, schema, layout, self.folder(table))

    def recreate(
        self, table: str, schema: StructType, layout: TableLayout = DEFAULT_LAYOUT
    ) -> None:
        """Drop the table if it exists and recreate it empty.

        If a session without a metastore left orphaned files, register the table over their folder and overwrite them.
        """
        self.spark.sql(f"DROP TABLE IF EXISTS {self._name(table)}")
        folder_exists = storage.exists(self.spark, self.folder(table))
        self._create(
            table, schema, layout, self.folder(table) if folder_exists else None
        )
        if folder_exists:
            self.overwrite(
                table, create_summary_df(self.spark, [], self.schema(table).toDDL())
            )

    def register_csv(
        self, table: str, folder: str, schema: StructType, options: Mapping[str, str]
    ) -> None:
        """Create or replace an external table over CSV files. Dropping it leaves the files in place."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._name(table)}")
        path = storage.qualify_path(self.spark, folder)
        self.spark.catalog.createTable(
            self._name(table), path, "csv", schema, **options
        )

    def define_view(self, view: str, tables: Sequence[str], schema: StructType) -> None:
        """Create or replace a view that unions ``tables``, cast to ``schema``. Missing columns are filled with null."""

        def build_select(table: str) -> str:
            source_columns = self.schema(table).names
            exprs = {
                field: quoted(field.name) if field.name in source_columns else "NULL"
                for field in schema
            }
            casts = (
                f"try_cast({expr} AS {field.dataType.simpleString()})"
                for field, expr in exprs.items()
            )
            columns = (
                f"{cast} AS {quoted(name)}" for cast, name in zip(casts, schema.names)
            )
            return f"SELECT {', '.join(columns)} FROM {self._name(table)}"

        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._name(view)} AS {' UNION ALL '.join(map(build_select, tables))}"
        )

    def folder(self, table: str) -> str:
        """Return the path of a table stored under the database location."""
        return storage.join(self.location(), table.lower())

    def location(self) -> str:
        """Return the database's storage location."""
        return unquote(
            self.spark.catalog.getDatabase(quoted(self.database)).locationUri
        )

    def has(self, table: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self._name(table))

    def schema(self, table: str) -> StructType:
        """Return the table's schema."""
        return self.spark.table(self._name(table)).schema

    def read(self, table: str) -> DataFrame:
        """Refresh and read the table, so that writes from other sessions are visible."""
        self.spark.catalog.refreshTable(self._name(table))
        return self.spark.table(self._name(table))

    def read_star(self) -> dict[str, DataFrame]:
        """Read the five star schema tables, keyed by name."""
        return {table: self.read(table) for table in STAR_TABLES}

    def details(self, table: str) -> dict[str, str]:
        """Return the table's catalog metadata, such as ``Location`` and ``Num Buckets``."""
        metadata_rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._name(table)}"
        ).collect()
        return {row.col_name: row.data_type for row in metadata_rows}

    def string_limits(self, table: str) -> dict[str, int]:
        """Return the maximum length of each ``VARCHAR`` column in the table."""
        matches = {
            name: re.fullmatch(r"varchar\((\d+)\)", dtype)
            for name, dtype in self.details(table).items()
        }
        return {name: int(match[1]) for name, match in matches.items() if match}

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to the table, matching columns by name.

        For a bucketed table, rows are first rebalanced by bucket ID; otherwise every task would write a file to every
        bucket. Rebalancing still splits a skewed bucket across multiple tasks.
        """
        df = df.select(*map(quoted, self.schema(table).names))
        metadata = self.details(table)
        if "Num Buckets" in metadata:
            bucket_id = pmod(
                F.hash(metadata["Bucket Columns"].strip("[]")),
                lit(int(metadata["Num Buckets"])),
            )
            df = (
                df.withColumn("_bucket", bucket_id)
                .hint("rebalance", "_bucket")
                .drop("_bucket")
            )
        df.write.insertInto(self._name(table))

    def overwrite_partition(
        self, table: str, partition_col: str, value: int, df: DataFrame
    ) -> None:
        """Overwrite a single partition with ``df``. The operation is idempotent."""
        data_cols = [name for name in self.schema(table).names if name != partition_col]
        target = f"{self._name(table)} {_partition_clause({partition_col: value})}"
        df.sparkSession.sql(
            f"INSERT OVERWRITE TABLE {target} SELECT {_column_list(data_cols)} FROM {{rows}}",
            rows=df,
        )

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, matching columns by position."""
        df.write.insertInto(self._name(table), overwrite=True)

    def add_partition(
        self, table: str, partition_spec: Mapping[str, int], folder: str
    ) -> None:
        """Add a partition with ``folder`` as its location."""
        location_sql = _location_clause(self.spark, folder)
        self.spark.sql(
            f"ALTER TABLE {self._name(table)} ADD {_partition_clause(partition_spec)}{location_sql}"
        )

    def drop_partition(self, table: str, partition_spec: Mapping[str, int]) -> None:
        """Drop a partition, if it exists."""
        self.spark.sql(
            f"ALTER TABLE {self._name(table)} DROP IF EXISTS {_partition_clause(partition_spec)}"
        )

    def sync_partitions(self, table: str) -> None:
        """Sync the catalog's partition metadata with the partition directories in storage."""
        self.spark.sql(f"REPAIR TABLE {self._name(table)} SYNC PARTITIONS")

    def _create(
        self,
        table: str,
        schema: StructType,
        layout: TableLayout,
        folder: str | None = None,
    ) -> None:
        varchar_types = {
            name: f"varchar({limit})"
            for name, limit in (layout.string_limits or {}).items()
        }
        columns = (
            f"{quoted(field.name)} {varchar_types.get(field.name, field.dataType.simpleString())}"
            for field in schema
        )
        statement = (
            f"CREATE TABLE {self._name(table)} ({', '.join(columns)}) USING parquet"
        )
        overwrite_option = (
            ", partitionOverwriteMode 'dynamic'"
            if layout.overwrites_by_partition
            else ""
        )
        statement += (
            f" OPTIONS (compression '{HIGH_COMPRESSION_CODEC}'{overwrite_option})"
        )
        if layout.partition_by:
            statement += f" PARTITIONED BY ({_column_list(layout.partition_by)})"
        if clustering := layout.clustering:
            num_buckets = clustering.buckets or int(
                self.spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
            )
            statement += f" CLUSTERED BY ({quoted(clustering.key)})"
            statement += f" SORTED BY ({_column_list(clustering.sort_by)}) INTO {num_buckets} BUCKETS"
        if folder:
            statement += _location_clause(self.spark, folder)
        self.spark.sql(statement)

    def _name(self, table: str) -> str:
        return f"{quoted(self.database)}.{quoted(table)}"


def _location_clause(spark: SparkSession, folder: str) -> str:
    escaped_path = (
        storage.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    return f" LOCATION '{escaped_path}'"


def _partition_clause(partition_spec: Mapping[str, int]) -> str:
    return f"PARTITION ({', '.join(f'{quoted(column)} = {value:d}' for column, value in partition_spec.items())})"


def _column_list(names: Sequence[str]) -> str:
    return ", ".join(map(quoted, names))
