"""Exact ranks and quantiles that never sort a whole table, or hold a whole group, in one task."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count_if, desc, lit, when

from starmart.operators.ordered import GroupSum, OrderedGroups, RunningSum
from starmart.runtime import materialize
from starmart.schemas import LONG, extend


def top_k_with_rank(
    df: DataFrame, measure: Column, tiebreak_col: str, is_eligible: Column, k: int
) -> DataFrame:
    """Return the top ``k`` eligible rows by ``measure``, nulls last, with their ``rank`` among *all* rows.

    A rank is 1 plus the number of rows with a higher measure, so it can be counted in one pass without a global sort.
    """
    df = materialize(df.withColumn("_measure", coalesce(measure, lit(float("-inf")))))
    top_rows = (
        df.where(is_eligible).orderBy(desc("_measure"), tiebreak_col).limit(k).toArrow()
    )
    top_values = top_rows["_measure"].to_pylist()
    # Only rows above the lowest top-k value affect the ranks. Parquet statistics let the scan skip the rest.
    higher_df = df.where(col("_measure") > min(top_values, default=float("inf")))
    ranks = (
        higher_df.agg(
            *(count_if(col("_measure") > value) + 1 for value in top_values)
        ).first()
        if top_values
        else []
    )
    ranked = top_rows.drop_columns("_measure").append_column(
        "rank", pa.array(list(ranks), pa.int64())
    )
    schema = extend(df.drop("_measure").schema, rank=LONG)
    return df.sparkSession.createDataFrame(ranked, schema)


def compute_rank_ranges(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct non-null value, with the value's rank range in the sorted group.

    The range runs from ``below`` (exclusive) to ``through`` (inclusive), out of ``total`` non-null values.
    """
    counts = df.where(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    frequency = col("count")
    cumulative = OrderedGroups.of(counts, keys, [value_col]).with_columns(
        through=RunningSum(frequency), total=GroupSum(frequency)
    )
    return cumulative.rows.select(
        *keys,
        value_col,
        (col("through") - frequency).alias("below"),
        "through",
        "total"
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``median``, averaging the two middle values when the count is even."""
    in_middle = (col("below") * 2 <= col("total")) & (
        col("through") * 2 >= col("total")
    )
    return (
        compute_rank_ranges(df, keys, value_col)
        .where(in_middle)
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )


def compute_quantile_boundaries(
    df: DataFrame, keys: Sequence[str], value_col: str, num_buckets: int
) -> DataFrame:
    """Return each group's ``num_buckets - 1`` quantile boundaries in ``cuts``.

    Boundary i, counting from 1, is the smallest value whose cumulative share is at least ``i / num_buckets``.
    """
    boundaries = [
        F.min(when(col("through") * num_buckets >= col("total") * i, col(value_col)))
        for i in range(1, num_buckets)
    ]
    return (
        compute_rank_ranges(df, keys, value_col)
        .groupBy(*keys)
        .agg(array(*boundaries).alias("cuts"))
    )
