"""Helpers for running Python on small batches within a task, regardless of Spark's Arrow batch size."""

import pickle
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from starmart.session import SHUFFLE_PARTITIONS_SETTING

SLICE_ROWS = 1 << 10
SLICE_LENGTH = 1 << 17
_BATCH_SIZE = 128


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Split a binary or list array into slices, each at most ``SLICE_LENGTH`` long in total plus its last value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = (
        length_func(values).fill_null(0).to_numpy().astype(np.int64)
        + SLICE_LENGTH // SLICE_ROWS
    )
    _, starts, sizes = np.unique(
        (lengths.cumsum() - lengths) // SLICE_LENGTH,
        return_index=True,
        return_counts=True,
    )
    return map(values.slice, starts, sizes)


def map_slices(
    values: Column | str, func: Callable[[pa.Array], Collection], result_type: str
) -> Column:
    """Apply ``func`` to a binary or array column, in slices that fit in the CPU cache."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(func(chunk), arrow_type) for chunk in iter_slices(batch)]
        )

    return arrow_udf(process_batch, result_type)(values)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterator[tuple]],
    output_schema: str,
) -> DataFrame:
    """Map each partition with ``func``, a generator of tuples matching the DDL string ``output_schema``.

    Numeric and boolean arrays are passed as NumPy arrays.
    """
    schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _BATCH_SIZE)
            for batch in batches
            for offset in range(0, len(batch), _BATCH_SIZE)
        )
        results = func(
            row
            for chunk in chunks
            for row in zip(*map(_to_python_values, chunk.columns))
        )
        while rows := list(islice(results, _BATCH_SIZE)):
            yield pa.record_batch(
                [
                    pa.array(values, field.type)
                    for values, field in zip(zip(*rows), schema)
                ],
                schema,
            )

    return df.mapInArrow(process_partition, output_schema)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group across all shuffle partitions. AQE would otherwise coalesce them by size, a poor proxy for compute cost."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value together with its code. Each Python worker reuses the value and its caches across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _to_python_values(column: pa.Array) -> Sequence:
    if pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type):
        return column.to_numpy(zero_copy_only=False)
    return column.to_pylist()
