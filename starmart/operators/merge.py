"""Upserts and deletes on a Parquet table that rewrite only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lit

from starmart.operators.joins import skew_join
from starmart.runtime import run_concurrently
from starmart.sources.managed import replace_table_data
from starmart.sources.parquet import ParquetTable


def replace_by_key(
    table: ParquetTable,
    on: Sequence[str],
    new_rows: DataFrame,
    retired: DataFrame | None = None,
) -> list[str]:
    """Delete the rows whose key is in ``retired``, insert ``new_rows``, and return the rewritten folders.

    ``retired`` must have unique keys and defaults to the keys of ``new_rows``, which makes this an upsert. Key
    matching is null-safe. If ``retired`` covers every key in ``new_rows``, the merge is idempotent and can be
    retried after an interruption. Both inputs are read twice and should be materialized or cached.

    Finding the affected partitions requires a scan of the table's key columns. If ``on`` includes the partition
    columns, the scan is pruned to the partitions that the inputs reference.

    An unpartitioned table is fully rewritten unless both inputs are empty. Old files are kept until the write ends.
    """
    existing_df = table.read()
    delete_keys = (new_rows if retired is None else retired).select(*on)

    def apply_merge(df: DataFrame) -> DataFrame:
        return skew_join(df, delete_keys, on, "left_anti", null_safe=True).unionByName(
            new_rows.select(*df.columns)
        )

    if not table.partition_by:
        if not existing_df.inputFiles():
            raise FileNotFoundError(
                f"{table.path} holds no finished write; merging would leave only the new rows"
            )
        if delete_keys.isEmpty() and (retired is None or new_rows.isEmpty()):
            return []
        replace_table_data(table, apply_merge(existing_df))
        return [""]

    if set(table.partition_by) <= set(on):
        candidate_folders = (
            delete_keys.union(new_rows.select(*on)).select(table.folder()).distinct()
        )
        existing_df = existing_df.where(
            table.folder().isin([folder for (folder,) in candidate_folders.collect()])
        )
    return _rewrite_partitions(
        table,
        _find_affected_partitions(table, existing_df, on, delete_keys, new_rows),
        apply_merge,
    )


def delete_where(table: ParquetTable, condition: Column) -> list[str]:
    """Delete the rows matching ``condition`` from a partitioned table and return the rewritten folders."""
    is_retained = ~condition.eqNullSafe(True)
    affected_folders = [
        folder
        for (folder,) in table.read()
        .where(condition)
        .select(table.folder())
        .distinct()
        .collect()
    ]
    has_rows_df = (
        table.read()
        .where(table.folder().isin(affected_folders))
        .groupBy(table.folder())
        .agg(bool_or(is_retained))
    )
    return _rewrite_partitions(
        table, dict(has_rows_df.collect()), lambda df: df.where(is_retained)
    )


def _rewrite_partitions(
    table: ParquetTable,
    has_rows_by_folder: dict[str, bool],
    transform: Callable[[DataFrame], DataFrame],
) -> list[str]:
    """Rewrite the given partition folders with ``transform`` applied, clearing those left with no rows."""
    if any(has_rows_by_folder.values()):
        table.overwrite_partitions(
            transform(table.read().where(table.folder().isin(*has_rows_by_folder)))
        )
    run_concurrently(
        table.spark,
        table.empty_partition,
        [folder for folder, has_rows in has_rows_by_folder.items() if not has_rows],
    )
    return sorted(has_rows_by_folder)


def _find_affected_partitions(
    table: ParquetTable,
    existing_df: DataFrame,
    on: Sequence[str],
    delete_keys: DataFrame,
    new_rows: DataFrame,
) -> dict[str, bool]:
    """Map each affected partition folder to whether it has rows after the merge. Reads only the key columns."""
    flagged = skew_join(
        existing_df,
        delete_keys.withColumn("_retired", lit(True)),
        on,
        "left",
        null_safe=True,
    )
    is_deleted = col("_retired").isNotNull()
    row_flags = flagged.select(
        *table.partition_by, is_deleted.alias("touches"), (~is_deleted).alias("fills")
    ).union(new_rows.select(*table.partition_by, lit(True), lit(True)))
    agg_exprs = [bool_or(name).alias(name) for name in ("touches", "fills")]
    partitions = row_flags.groupBy(*table.partition_by).agg(*agg_exprs)
    return dict(partitions.where("touches").select(table.folder(), "fills").collect())
