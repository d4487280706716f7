"""Repartition wide rows by a low-cardinality key, such as month, with reduced shuffle size."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

# Uncompressed input bytes that a task buffers at a time.
CHUNK_BYTES = 32 * 1024**2


def rebalance_packed(
    df: DataFrame, keys: Sequence[str], chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Rebalance ``df`` by ``keys``, sending each small group to one task and splitting large groups across tasks.

    Spark's row-based shuffle compresses poorly. Packing rows with the same key into Parquet blocks roughly halves
    the shuffle size. This helps only for low-cardinality keys, where each block holds many rows.
    """
    keys = list(keys)

    def encode_blocks(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = pa.Table.from_batches(batches).sort_by(
            [(key, "ascending") for key in keys]
        )
        group_counts = chunk.group_by(keys, use_threads=False).aggregate(
            [([], "count_all")]
        )
        offset = 0
        for row_count in group_counts.sort_by([(key, "ascending") for key in keys])[
            "count_all"
        ].to_pylist():
            group = chunk.slice(offset, row_count)
            sink = pa.BufferOutputStream()
            pq.write_table(
                group,
                sink,
                compression="zstd",
                use_dictionary=False,
                write_statistics=False,
            )
            key_row = group.slice(0, 1).select(keys)
            yield from key_row.append_column(
                "_block", pa.array([sink.getvalue().to_pybytes()])
            ).to_batches()
            offset += row_count

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= chunk_bytes:
                yield from encode_blocks(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from encode_blocks(buffer)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["_block"]:
                yield from pq.ParquetFile(
                    pa.BufferReader(block.as_buffer())
                ).iter_batches(use_threads=False)

    packed_schema = StructType(
        [*(df.schema[key] for key in keys), StructField("_block", BinaryType())]
    )
    return (
        df.mapInArrow(pack, packed_schema)
        .hint("rebalance", *keys)
        .mapInArrow(unpack, df.schema)
    )
