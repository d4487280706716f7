"""Equi-joins that tolerate skewed join keys."""

from collections.abc import Sequence
from statistics import median
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when
from pyspark.sql.types import NumericType, StructField

from starmart.operators.selection import union_all
from starmart.session import SHUFFLE_PARTITIONS_SETTING, warn_if_skew_undetectable

_SKEW_FACTOR_SETTING = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that lets Spark split hot keys across tasks.

    Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly from a shuffle
    and nothing downstream relies on the join's partitioning. Deduplicating a dimension on the join key just before,
    or aggregating or joining on it afterwards, prevents the split and sends the entire hot key to one task.

    Adding a hash of the key to the join condition preserves the result but forces dedicated shuffles, so the split
    is always possible. The hash is seeded with the input column names so that two joins on the same key do not share
    a partitioning. Spark still broadcasts a side that it measures as small.
    """
    warn_if_skew_undetectable(left.sparkSession)
    join_keys = [on] if isinstance(on, str) else list(on)
    right_keys = {key: f"_right_{key}" for key in join_keys}
    seed = lit(crc32(",".join(left.columns + right.columns).encode()))
    conditions = [
        col(key).eqNullSafe(col(right_key)) if null_safe else col(key) == col(right_key)
        for key, right_key in right_keys.items()
    ]
    renamed = right.withColumnsRenamed(right_keys)
    hash_inputs = [
        _normalize_join_keys(left.schema[key], renamed.schema[right_key])
        for key, right_key in right_keys.items()
    ]
    left_hash, right_hash = (F.hash(seed, *side) for side in zip(*hash_inputs))
    return left.join(renamed, [*conditions, left_hash == right_hash], how).drop(
        *right_keys.values()
    )


def has_hot_key(tables: Sequence[DataFrame], key: str) -> bool:
    """Return whether shuffling any table by its non-null ``key`` would produce a partition Spark considers skewed.

    Rows are counted per partition in one scan, so each task shuffles only those counts. Without a hot key, several
    joins on the key can share one shuffle of each table, which :func:`skew_join` never does.
    """
    conf = tables[0].sparkSession.conf
    num_partitions = conf.get(SHUFFLE_PARTITIONS_SETTING)
    if not num_partitions.isdigit():
        return True
    partition_expr = pmod(F.hash(key), lit(int(num_partitions))).alias("partition")
    assignments = union_all(
        df.where(col(key).isNotNull()).select(
            lit(table_index).alias("table"), partition_expr
        )
        for table_index, df in enumerate(tables)
    )
    skew_factor = float(conf.get(_SKEW_FACTOR_SETTING))
    counts = assignments.groupBy("table", "partition").count().collect()
    partition_sizes = [[0] * int(num_partitions) for _ in tables]
    for table_index, partition_id, count in counts:
        partition_sizes[table_index][partition_id] = count
    return any(max(sizes) > skew_factor * median(sizes) for sizes in partition_sizes)


def _normalize_join_keys(
    left_field: StructField, right_field: StructField
) -> tuple[Column, Column]:
    """Return expressions that hash equally for equal keys. An int and a bigint would otherwise hash differently."""
    left_key = col(left_field.name)
    right_key = col(right_field.name)
    if left_field.dataType.simpleString() == right_field.dataType.simpleString():
        return left_key, right_key
    if isinstance(left_field.dataType, NumericType) and isinstance(
        right_field.dataType, NumericType
    ):
        # Spark widens both branches as it does for the comparison, then optimises away the unreachable branch.
        return when(lit(True), left_key).otherwise(right_key), when(
            lit(True), right_key
        ).otherwise(left_key)
    # Coercion of other types depends on the session configuration, so exclude these keys from the hash.
    return lit(0), lit(0)
