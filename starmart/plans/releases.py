"""Write-audit-publish: expose a newly built star schema to readers only after it passes validation.

Each delivery is written to its own numbered folder and published with an empty marker file. Readers use the
highest-numbered delivery with a marker, so all five tables switch atomically, and a failed check or a crash leaves
the live version unchanged.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.model.star import StarModel
from starmart.quality.integrity import count_key_violations
from starmart.runtime import create_summary_df
from starmart.schemas import (
    BOOLEAN,
    DIMENSION_KEYS,
    FACT,
    INT,
    LONG,
    STAR_SCHEMAS,
    TEXT,
    struct_of,
)
from starmart.sources import storage
from starmart.sources.parquet import ParquetTable, read_star, write_star

CHECK_SCHEMA = struct_of(
    delivery=INT, table_name=TEXT, row_count=LONG, orphan_rows=LONG, passed=BOOLEAN
)

_DELIVERY_PREFIX = "delivery_"
_PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class PublishedStar:
    """Versioned deliveries of a star schema under ``root``, at most one of which is live."""

    spark: SparkSession
    root: str

    def deliver(self, model: StarModel, max_orphan_share: float = 0.05) -> DataFrame:
        """Build and validate the next delivery, publish it if all tables pass, and return its :meth:`checks` rows.

        Every table must be non-empty. A dimension also fails if more than ``max_orphan_share`` of the fact rows
        reference a key that is missing from it.
        """
        delivery_id = max(self._deliveries(), default=0) + 1
        folder = self._folder(delivery_id)
        row_counts = write_star(self.spark, folder, model.tables())
        violations = {
            row.check_name: row.violations
            for row in count_key_violations(read_star(self.spark, folder)).collect()
        }
        orphan_counts = {
            table: violations[f"orphan_{key}"] for table, key in DIMENSION_KEYS.items()
        } | {FACT: 0}
        orphan_shares = {
            table: count / max(row_counts[FACT], 1)
            for table, count in orphan_counts.items()
        }
        passed = {
            table: row_counts[table] > 0 and orphan_shares[table] <= max_orphan_share
            for table in row_counts
        }

        results = [
            (delivery_id, table, row_counts[table], orphan_counts[table], passed[table])
            for table in row_counts
        ]
        self._log.append(
            create_summary_df(self.spark, results, CHECK_SCHEMA.toDDL()).coalesce(1)
        )
        if all(passed.values()):
            storage.touch(self.spark, storage.join(folder, _PUBLISHED_MARKER))
        return self.checks().where(f"delivery = {delivery_id}")

    def checks(self) -> DataFrame:
        """Return the per-table validation results of all deliveries, with a ``published`` flag."""
        results = self._log.read()
        return results.withColumn(
            "published", results["delivery"].isin(self._published())
        )

    def live_folder(self) -> str | None:
        """Return the path of the latest published delivery, or ``None`` if nothing has been published."""
        return (
            self._folder(max(published_ids))
            if (published_ids := self._published())
            else None
        )

    def read(self) -> dict[str, DataFrame]:
        """Read the five live tables, which are empty until a delivery has been published."""
        if folder := self.live_folder():
            return read_star(self.spark, folder)
        return {
            table: create_summary_df(self.spark, [], schema.toDDL())
            for table, schema in STAR_SCHEMAS.items()
        }

    @property
    def _log(self) -> ParquetTable:
        return ParquetTable(self.spark, storage.join(self.root, "checks"), CHECK_SCHEMA)

    def _folder(self, delivery_id: int) -> str:
        return storage.join(self.root, f"{_DELIVERY_PREFIX}{delivery_id}")

    def _deliveries(self) -> list[int]:
        folders = (
            storage.list_folders(self.spark, self.root)
            if storage.exists(self.spark, self.root)
            else []
        )
        return [
            int(name.removeprefix(_DELIVERY_PREFIX))
            for name in folders
            if name.startswith(_DELIVERY_PREFIX)
        ]

    def _published(self) -> list[int]:
        markers = {
            delivery_id: storage.join(self._folder(delivery_id), _PUBLISHED_MARKER)
            for delivery_id in self._deliveries()
        }
        return [
            delivery_id
            for delivery_id, marker in markers.items()
            if storage.exists(self.spark, marker)
        ]
