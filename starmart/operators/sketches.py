"""Mergeable, bounded-size sketches for approximate aggregation without shuffling the underlying rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    inline,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from starmart.functions import ColumnLike, as_column

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# Counters per potential heavy hitter. Keeps the count error below a tenth of the frequency threshold.
_COUNTERS_PER_HITTER = 50

# Per-task sketches are first merged in this many groups, so that no single task has to read them all.
_MERGE_GROUPS = 128


def distinct_sketch(value: ColumnLike) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch. Values are hashed first because the sketch skips ``''``."""
    value = as_column(value)
    return hll_sketch_agg(
        when(value.isNotNull(), xxhash64(value)), DISTINCT_SKETCH_BITS
    )


def heavy_hitters(df: DataFrame, columns: Sequence[str], min_share: float) -> DataFrame:
    """Find non-null values that occur in at least ``min_share`` of the rows, using one-pass frequent-items sketches.

    Regardless of row order, every such value is included and none below half of ``min_share`` is. Returns
    ``key_name``, ``key_value``, ``approx_rows`` and the exact ``total_rows``.
    """
    max_hitters = math.ceil(1 / min_share)
    k = lit(2 * max_hitters)
    num_counters = lit(_COUNTERS_PER_HITTER * max_hitters)
    sketches = [
        call_function("approx_top_k_accumulate", col(name), num_counters).alias(name)
        for name in columns
    ]
    merged = call_function("approx_top_k_combine", col("sketch"), num_counters)
    return (
        df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(count("*").alias("_rows"), *sketches)
        .unpivot("_rows", list(columns), "key_name", "sketch")
        .groupBy("key_name")
        .agg(
            F.sum("_rows").alias("total_rows"),
            call_function("approx_top_k_estimate", merged, k).alias("top"),
        )
        .select(
            "key_name", inline("top").alias("key_value", "approx_rows"), "total_rows"
        )
        .where(
            col("key_value").isNotNull()
            & (col("approx_rows") >= col("total_rows") * (0.75 * min_share))
        )
    )
