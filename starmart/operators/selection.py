"""Deduplication and top-N selection per group. Rows are reduced map-side, so no task receives an entire hot key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the smallest row per key, compared in column order with nulls first. A deterministic ``dropDuplicates``."""
    value_cols = [name for name in df.columns if name != key]
    return (
        df.groupBy(key)
        .agg(F.min(struct(*value_cols)).alias("_row"))
        .select(key, "_row.*")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_by, *value_cols)).alias("_row"))
        .select(*keys, "_row.*")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``position``.

    Spark applies the limit inside every task before the shuffle (for ``n`` up to 1,000 by default).
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= n)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
