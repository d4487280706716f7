"""Compact the small files that frequent appends leave in a partitioned table, without changing its data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    pmod,
    regexp_extract,
    xxhash64,
)

from starmart.runtime import materialize
from starmart.sources import storage
from starmart.sources.parquet import ParquetTable

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact(table: ParquetTable, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite each partition with more than ``ceil(bytes / target_bytes)`` files into that many similarly sized files.

    Other partitions are not read. One job writes all new files and Spark swaps them in on commit, so a run that
    stops earlier changes nothing. Returns every partition's ``bytes_before``, ``files_before`` and ``files_after``.
    """
    partition_cols = list(table.partition_by)
    stats_before = materialize(get_partition_file_stats(table))
    target_files = col("allowance")
    fragmented = stats_before.withColumn(
        "allowance", ceil(col("bytes") / target_bytes)
    ).where(col("files") > target_files)
    # The plan has at most one row per date partition, so the global window, collect and broadcast stay small.
    plan = fragmented.withColumn(
        "first_writer",
        F.sum(target_files).over(Window.orderBy(*partition_cols)) - target_files,
    )
    if files_per_folder := dict(plan.select(table.folder(), target_files).collect()):
        existing_df = table.read().where(table.folder().isin(*files_per_folder))
        # Hashing the file path and row index distributes even duplicate rows and is deterministic across task retries.
        salted = existing_df.withColumn(
            "draw", xxhash64("_metadata.file_path", "_metadata.row_index")
        )
        writer_id = (col("first_writer") + pmod("draw", target_files)).cast("int")
        repartitioned = salted.join(broadcast(plan), partition_cols).repartitionById(
            sum(files_per_folder.values()), writer_id
        )
        table.overwrite_partitions(repartitioned, rebalance=False)
    stats_after = get_partition_file_stats(table).select(
        *partition_cols, col("files").alias("files_after")
    )
    return stats_before.withColumnsRenamed(
        {"bytes": "bytes_before", "files": "files_before"}
    ).join(stats_after, partition_cols)


def get_partition_file_stats(table: ParquetTable) -> DataFrame:
    """Return each partition's size in ``bytes`` and number of data ``files``, using only the file listing."""
    reader = table.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    path_pattern = (
        "/".join(rf"{name}=(-?\d+)" for name in table.partition_by) + r"/[^/]+\z"
    )
    partition_values = [
        regexp_extract("path", path_pattern, group_index).try_cast("int").alias(name)
        for group_index, name in enumerate(table.partition_by, start=1)
    ]
    files = (
        reader.load(storage.escape_glob(table.path))
        .select(*partition_values, "length")
        .dropna()
    )
    return files.groupBy(*table.partition_by).agg(
        F.sum("length").alias("bytes"), count("*").alias("files")
    )
