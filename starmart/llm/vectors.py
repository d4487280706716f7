"""Shared helpers for vector operators: validation, normalisation and partitioning into blocks of bounded size."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starmart.llm.tasks import repartition_and_group
from starmart.operators.joins import skew_join
from starmart.runtime import materialize


def is_valid_vector(vector: Column | str) -> Column:
    """Return false or null for a vector that is null, empty or zero, or has a null or non-finite component."""
    is_finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    return is_finite & exists(vector, lambda component: component != 0)


def to_unit_vectors(
    vectors: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """Convert vectors to L2-normalised double-precision rows, zero-padded to ``dim`` or to the largest dimension."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dim or lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def group_into_blocks(
    df: DataFrame, keys: Sequence[str], block_rows: int
) -> GroupedData:
    """Group rows so that every query-candidate pair with equal ``keys`` appears in exactly one group.

    The ``seeks`` column is true for queries and false for candidates. A side with more than ``block_rows`` rows is
    hash-partitioned by ``id`` into blocks of about that size, and every block of the other side is replicated to each
    of them. This splits a key of any size into tasks with bounded memory use.
    """
    is_query = col("seeks")
    sides = {"seeker_block": is_query, "sought_block": ~is_query}
    block_counts = [
        greatest(ceil(count_if(side) / block_rows), lit(1)).alias(name)
        for name, side in sides.items()
    ]
    oversized_keys = materialize(
        df.groupBy(*keys).agg(*block_counts).where(greatest(*sides) > 1)
    )
    assigned = skew_join(df, oversized_keys, keys, "left").fillna(1, list(sides))
    for name, side in sides.items():
        own_block = array(pmod(xxhash64("id"), name))
        all_blocks = sequence(lit(0), col(name) - 1)
        assigned = assigned.withColumn(
            name, explode(when(side, own_block).otherwise(all_blocks))
        )
    return repartition_and_group(assigned, *keys, *sides)
