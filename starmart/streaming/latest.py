"""A merge-on-read keyed table that upserts small batches without a full scan of the existing rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from starmart.operators.selection import latest_per_key
from starmart.schemas import INT, LONG, extend
from starmart.sources.parquet import ParquetTable


@dataclass(frozen=True)
class LatestRows:
    """Stores changed rows with their batch ID and returns the latest version of each key on read.

    Compaction follows a binary counter: every second batch is merged with the previous one, every fourth with the
    previous three, and so on. After n batches there are log n ``level`` partitions, and each row has been rewritten
    at most log n times.
    """

    versions: ParquetTable
    key: str

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, schema: StructType, key: str
    ) -> "LatestRows":
        """Open the table at ``path``, creating an empty one if it does not exist."""
        versions = ParquetTable(
            spark, path, extend(schema, batch_no=LONG, level=INT), ("level",)
        )
        versions.create()
        return cls(versions, key)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with one row per key. IDs must be consecutive from 0; the latest batch may be replayed."""
        batch_count = batch_id + 1
        level = (batch_count & -batch_count).bit_length() - 1
        lower_levels_df = self.versions.read().where(col("level") < level).drop("level")
        merged_df = self._latest(
            lower_levels_df.unionByName(batch_df.withColumn("batch_no", lit(batch_id)))
        )
        self.versions.overwrite_partitions(
            merged_df.withColumn("level", lit(level)), rebalance=False
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self.versions.read().drop("level")).drop("batch_no")

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return latest_per_key(versions_df, [self.key], ["batch_no"])
