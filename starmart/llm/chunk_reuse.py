"""Byte-pair encoding with chunk deduplication, so text shared across documents is encoded only once.

Texts are split by content-defined chunking with a rolling hash, so a passage produces the same chunks regardless of
its offset. Then:

1. Chunk digests are counted, and those found in multiple documents are added to a Bloom filter.
2. A document with no shared chunks has nothing to reuse and no boundaries to repair. It is encoded without a shuffle.
3. The remaining documents' chunks are shuffled by digest, and each distinct chunk is encoded once.
4. Each document's tokens are reassembled. A chunk boundary may split a word, so an expanding window around the
   boundary is re-encoded until it matches the existing tokens on both sides.

The result is identical to encoding each text whole. A Bloom filter false positive costs only an unnecessary shuffle.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_set,
    count_if,
    explode_outer,
    expr,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_digest

from starmart.llm.byte_bpe import ByteBpe
from starmart.llm.corpus import utf8
from starmart.llm.tasks import map_rows, map_slices, share
from starmart.runtime import materialize

_HASH_WINDOW_BYTES = 16
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

# A digest's low bits select a 64-bit filter word; the 6-bit field at each of these offsets selects a bit in that word.
_BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class Chunker:
    """Splits text where a 16-byte rolling hash falls below a threshold, about every ``min_bytes + spacing`` bytes."""

    min_bytes: int = 256
    spacing: int = 512

    def chunks(self, text: bytes) -> list[bytes]:
        """Split text on UTF-8 character boundaries. Each chunk has at least ``min_bytes`` unless it is the only one."""
        offsets = [0]
        if len(text) >= max(2 * self.min_bytes, _HASH_WINDOW_BYTES):
            # Reading eight bytes as a uint64 gives their base-256 rolling hash. Each window combines two of these.
            rolling = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
            hashes = (
                rolling[:-8] * _HASH_MULTIPLIERS[0] + rolling[8:] * _HASH_MULTIPLIERS[1]
            )
            for offset in (
                np.flatnonzero(hashes <= ((1 << 64) - 1) // self.spacing)
                + _HASH_WINDOW_BYTES
            ).tolist():
                if (
                    offsets[-1] + self.min_bytes <= offset <= len(text) - self.min_bytes
                    and text[offset] >> 6 != 0b10
                ):
                    offsets.append(offset)
        return [text[start:end] for start, end in pairwise([*offsets, len(text)])]


def encode_documents(
    docs: DataFrame,
    bpe: ByteBpe,
    round_trip: bool = False,
    chunker: Chunker = Chunker(),
    max_filter_bytes: int = 1 << 26,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each row and return ``(id_column, token_ids)``. Use ``bpe.decoded("token_ids")`` to recover the text.

    With ``round_trip``, the task that encodes a row also decodes it into an extra ``decoded`` column. This needs half
    as many Python workers as decoding in a separate step.

    Null or empty text produces no tokens, and text is never truncated. Rows with null or duplicate ids are preserved,
    other columns are ignored, and empty input produces empty output. The only data broadcast is the Bloom filter,
    capped at ``max_filter_bytes``. If a frequent chunk causes Spark to split a skewed partition, that chunk is encoded
    once per split.
    """
    texts = docs.select(col(id_column).alias("id"), utf8(text_column).alias("text"))
    id_field = f"id {texts.schema['id'].dataType.simpleString()}"
    bloom_filter = _build_shared_chunk_filter(texts, chunker, max_filter_bytes)
    encoder = _ChunkEncoder(
        share(docs.sparkSession, bpe), bloom_filter, chunker, round_trip
    )

    chunks = map_rows(
        texts,
        encoder.split_shared,
        f"{id_field}, version binary, place int, chunk binary",
    )
    rebalanced = chunks.withColumn("digest", xxhash64("chunk")).hint(
        "rebalance", "digest"
    )
    sorted_chunks = rebalanced.sortWithinPartitions("digest").drop("digest")
    encoded = map_rows(
        sorted_chunks,
        encoder.encode_once,
        f"{id_field}, version binary, place int, tokens binary",
    )
    parts = sort_array(collect_set(struct("place", "tokens")))["tokens"].alias("parts")
    num_copies = count_if(col("place") == 0).alias("copies")
    grouped = encoded.groupBy("id", "version").agg(parts, num_copies).drop("version")

    schema = f"{id_field}, token_ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    tokenised = map_rows(texts, encoder.encode_unshared, schema).union(
        map_rows(grouped, encoder.reassemble, schema)
    )
    return tokenised.withColumnRenamed("id", id_column)


def repair_joins(parts: Sequence[np.ndarray], bpe: ByteBpe) -> np.ndarray:
    """Concatenate the tokens of consecutive chunks, re-encoding around the chunk boundaries.

    A word that spans a boundary is re-encoded with its neighbours. The window doubles until, on each side, either the
    outermost word's tokens are unchanged or the window reaches the edge of the text or of the previous repair.
    """
    tokens = np.concatenate(parts).astype(np.int32)
    breaks = bpe.word_breaks(tokens).tolist()
    last_break = len(breaks) - 1
    repaired, repaired_end = [], 0
    for boundary in accumulate(map(len, parts[:-1])):
        word_end = bisect_left(breaks, boundary)
        if word_end <= repaired_end or breaks[word_end] == boundary:
            continue
        radius = 1
        while True:
            start = max(repaired_end, word_end - 1 - radius)
            end = min(last_break, word_end + radius)
            reencoded = bpe.encode(bpe.decode(tokens[breaks[start] : breaks[end]]))
            head = (
                b""
                if start == repaired_end
                else tokens[breaks[start] : breaks[start + 1]].tobytes()
            )
            tail = (
                b""
                if end == last_break
                else tokens[breaks[end - 1] : breaks[end]].tobytes()
            )
            if (window := reencoded.tobytes()).startswith(head) and window.endswith(
                tail
            ):
                break
            radius *= 2
        repaired += [tokens[breaks[repaired_end] : breaks[start]], reencoded]
        repaired_end = end
    return np.concatenate([*repaired, tokens[breaks[repaired_end] :]])


@dataclass(frozen=True)
class _ChunkEncoder:
    """Executor-side encoding steps, each a generator over a partition's rows."""

    bpe: Broadcast
    shared_chunks: Broadcast
    chunker: Chunker
    round_trip: bool

    def encode_unshared(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            if not self._may_be_shared(self.chunker.chunks(text)).any():
                yield self._result(doc_id, self._encode(text))

    def split_shared(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            chunks = self.chunker.chunks(text)
            if (mask := self._may_be_shared(chunks)).any():
                digest = xxh3_64_digest(text)
                yield from (
                    (doc_id, digest, i, part)
                    for i, part in enumerate(_merge_unshared_chunks(chunks, mask))
                )

    def encode_once(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for chunk, chunk_rows in groupby(rows, itemgetter(-1)):
            tokens = self._encode(chunk).astype(self.bpe.value.id_type).tobytes()
            yield from ((*row[:-1], tokens) for row in chunk_rows)

    def reassemble(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, parts, num_copies in rows:
            bpe = self.bpe.value
            ids = repair_joins(
                [np.frombuffer(part, bpe.id_type) for part in parts], bpe
            )
            yield from repeat(self._result(doc_id, ids), num_copies)

    def _may_be_shared(self, chunks: Sequence[bytes]) -> np.ndarray:
        bloom_filter = self.shared_chunks.value
        digests = _hash_chunks(chunks)[:, None]
        return (
            bloom_filter[digests % len(bloom_filter)]
            >> (digests >> _BLOOM_FILTER_SHIFTS & 63)
            & 1
        ).all(axis=1)

    def _encode(self, text: bytes) -> np.ndarray:
        return self.bpe.value.encode(text.decode(errors="replace"))

    def _result(self, doc_id: object, ids: np.ndarray) -> tuple:
        return (
            (doc_id, ids, self.bpe.value.decode(ids))
            if self.round_trip
            else (doc_id, ids)
        )


def _build_shared_chunk_filter(
    texts: DataFrame, chunker: Chunker, max_bytes: int
) -> Broadcast:
    """Build and broadcast a blocked Bloom filter of the chunks that occur in more than one row.

    The filter is sized at one 64-bit word per shared chunk, up to ``max_bytes``.
    """

    def hash_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_hash_chunks(set(chunker.chunks(text))) for text in batch.to_pylist()],
            pa.list_(pa.int64()),
        )

    digests = texts.select(
        explode_outer(map_slices(col("text"), hash_batch, "array<long>")).alias(
            "digest"
        )
    )
    shared = materialize(
        digests.groupBy("digest").count().where(col("count") > 1).select("digest")
    )
    words = np.zeros(max(1, min(shared.count(), max_bytes // 8)), np.int64)
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(digest, {shift}) & 63))"
            for shift in _BLOOM_FILTER_SHIFTS
        )
    )
    bitmasks = (
        shared.groupBy(pmod("digest", len(words)).alias("word"))
        .agg(bit_or(bits).alias("bits"))
        .toArrow()
    )
    words[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    return texts.sparkSession.sparkContext.broadcast(words)


def _hash_chunks(chunks: Sequence[bytes] | set[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh3_64_digest, chunks)), np.int64)


def _merge_unshared_chunks(
    chunks: Sequence[bytes], shared_mask: np.ndarray
) -> Iterator[bytes]:
    """Yield shared chunks individually and merge consecutive unshared chunks, leaving fewer boundaries to repair."""
    for is_shared, group in groupby(zip(shared_mask, chunks), itemgetter(0)):
        texts = [chunk for _, chunk in group]
        yield from texts if is_shared else [b"".join(texts)]
