"""Move expired fact rows, their dates and the customers only they reference from a star schema to an archive."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, lit, when

from starmart.functions.money import money_sum
from starmart.operators.merge import delete_where, replace_by_key
from starmart.operators.selection import union_all
from starmart.quality.diagnostics import count_rows_and_keys
from starmart.runtime import run_concurrently, materialize, scratch_scope
from starmart.schemas import DIMENSION_KEYS, FACT, INT, STAR_SCHEMAS, extend
from starmart.sources import storage
from starmart.sources.parquet import ParquetTable, read_star, star_table

TABLES = (FACT, "dim_date", "dim_customer")


@dataclass(frozen=True)
class RetentionPolicy:
    """Archives and deletes sales with a purchase date before ``cutoff``.

    The archive tables are partitioned by cutoff, and a marker file records that a cutoff is fully archived. Rows are
    deleted only once the marker exists and are never archived again after that, so an interrupted run is safe to
    retry. No other job may write to the star schema until the run has finished.
    """

    spark: SparkSession
    star_root: str
    archive_root: str
    cutoff: date

    def run(self) -> None:
        """Archive the expired rows and delete them from the live tables. A no-op once completed for this cutoff."""
        if storage.exists(self.spark, self._marker("REMOVED")):
            return
        self.archive()
        # Delete from the fact table first, so no fact row ever references a deleted date or customer.
        delete_where(star_table(self.spark, self.star_root, FACT), self._is_expired)
        with scratch_scope():
            run_concurrently(self.spark, self._remove_archived, TABLES[1:])
        storage.touch(self.spark, self._marker("REMOVED"))

    def archive(self) -> None:
        """Copy the expired rows to the archive without deleting them, so they can be inspected before :meth:`run`."""
        if storage.exists(self.spark, self._marker("ARCHIVED")):
            return
        if unfinished := self._unfinished_cutoffs():
            raise RuntimeError(
                f"finish the run for the cut-off {unfinished[0]} first, or its rows are archived twice"
            )
        star = read_star(self.spark, self.star_root)
        lapsed_customers = (
            star[FACT]
            .groupBy("customer_id")
            .agg(bool_and(self._is_expired).alias("lapsed"))
            .where("lapsed")
        )
        expired_dfs = {
            name: star[name].where(self._is_expired) for name in (FACT, "dim_date")
        }
        expired_dfs["dim_customer"] = star["dim_customer"].join(
            lapsed_customers, "customer_id", "left_semi"
        )

        def archive_table(name: str) -> None:
            self._archived(name).overwrite_partitions(
                expired_dfs[name].withColumn("cutoff", lit(self._cutoff_key))
            )

        run_concurrently(self.spark, archive_table, TABLES)
        storage.touch(self.spark, self._marker("ARCHIVED"))

    def census(self) -> DataFrame:
        """Return row counts, distinct key counts and total fact value for the ``live`` and ``archive`` tables."""
        star = read_star(self.spark, self.star_root)
        stores = {
            "live": {name: star[name] for name in TABLES},
            "archive": {name: self._archived(name).read() for name in TABLES},
        }

        def summarize_store(store: str) -> DataFrame:
            fact_total = stores[store][FACT].agg(money_sum("total_value")).scalar()
            total_value = when(col("table_name") == FACT, fact_total).alias(
                "total_value"
            )
            return count_rows_and_keys(stores[store]).select(
                lit(store).alias("store"), "*", total_value
            )

        return union_all(map(summarize_store, stores))

    @property
    def _cutoff_key(self) -> int:
        return int(self.cutoff.strftime("%Y%m%d"))

    @property
    def _is_expired(self) -> Column:
        """Predicate for rows before the cutoff. The year/month condition is only there for partition pruning."""
        return (col("year") * 100 + col("month") <= self._cutoff_key // 100) & (
            col("date_id") < self._cutoff_key
        )

    def _archived(self, name: str) -> ParquetTable:
        schema = extend(STAR_SCHEMAS[name], cutoff=INT)
        return ParquetTable(
            self.spark, storage.join(self.archive_root, name), schema, ("cutoff",)
        )

    def _marker(self, step: str) -> str:
        return storage.join(self.archive_root, f"_{step}_{self._cutoff_key}")

    def _unfinished_cutoffs(self) -> list[str]:
        storage.make_folder(self.spark, self.archive_root)
        names = {entry.name for entry in storage.entries(self.spark, self.archive_root)}
        archived_cutoffs = (
            name.removeprefix("_ARCHIVED_")
            for name in names
            if name.startswith("_ARCHIVED_")
        )
        return sorted(
            cutoff for cutoff in archived_cutoffs if f"_REMOVED_{cutoff}" not in names
        )

    def _remove_archived(self, name: str) -> None:
        live_table = star_table(self.spark, self.star_root, name)
        key = DIMENSION_KEYS[name]
        archived_df = (
            self._archived(name).read().where(col("cutoff") == self._cutoff_key)
        )
        rows_to_delete = materialize(
            archived_df.join(live_table.read(), key, "left_semi")
        )
        replace_by_key(
            live_table, [key], rows_to_delete.limit(0), retired=rows_to_delete
        )
