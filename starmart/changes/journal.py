"""Track the messages applied to a table, so stale messages in a later batch cannot overwrite newer changes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from starmart.changes import MESSAGE_ORDER
from starmart.operators.selection import latest_per_key
from starmart.runtime import materialize
from starmart.sources import storage
from starmart.sources.parquet import ParquetTable


@dataclass(frozen=True)
class Journal:
    """An append-only table of the accepted messages for each ``key``, including deletes."""

    messages: ParquetTable
    key: str

    @classmethod
    def of(cls, table: ParquetTable, key: str, schema: StructType) -> "Journal":
        """Open or create the journal for ``table`` at ``_journals/<table>`` under its parent directory."""
        path = storage.join(
            storage.parent(table.spark, table.path),
            "_journals",
            storage.base_name(table.path),
        )
        messages = ParquetTable(table.spark, path, schema)
        messages.create()
        return cls(messages, key)

    def admit(self, feed: DataFrame) -> DataFrame:
        """Record and return the latest message per key, unless the journal already has a newer one.

        The journal acts as a write-ahead log: messages are recorded before they are applied and are accepted again
        on replay. If a run fails in between, stale messages are still rejected and a retry completes the change.
        """
        version = struct(*MESSAGE_ORDER)
        max_versions = (
            self.messages.read().groupBy(self.key).agg(F.max(version).alias("recorded"))
        )
        latest = latest_per_key(
            feed.select(*self.messages.schema.names), [self.key], MESSAGE_ORDER
        )
        is_new = col("recorded").isNull() | (col("recorded") < version)
        accepted = materialize(
            latest.join(max_versions, self.key, "left").where(
                is_new | (col("recorded") == version)
            )
        )
        self.messages.append(accepted.where(is_new))
        return accepted.drop("recorded")

    def latest(self) -> DataFrame:
        """Return the latest message per key across all batches."""
        return latest_per_key(self.messages.read(), [self.key], MESSAGE_ORDER)
