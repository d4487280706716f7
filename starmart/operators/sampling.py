"""Deterministic sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from starmart.operators.ordered import GroupSum, OrderedGroups, RunningSum


def stratified_sample(
    df: DataFrame,
    stratum_col: str,
    unique_key: str,
    downsample_factor: int,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ``ceil(n / downsample_factor)`` of the n rows in each stratum, adding n as ``stratum_size``.

    Rows are selected in the order of a seeded hash of their key, so the sample is independent of row order and
    partitioning, and a retried task selects the same rows.
    """
    hashed = df.withColumn("_draw", xxhash64(lit(seed), unique_key))
    strata = OrderedGroups.of(hashed, [stratum_col], ["_draw", unique_key])
    numbered = strata.with_columns(
        _place=RunningSum(lit(1)), stratum_size=GroupSum(lit(1))
    ).rows
    return numbered.where(
        (col("_place") - 1) * downsample_factor < col("stratum_size")
    ).drop("_draw", "_place")
