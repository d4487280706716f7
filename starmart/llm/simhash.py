"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits.

Each text is read once, and only 16 bytes per document are passed downstream. Fingerprints are deduplicated before the
search, so a text that makes up a third of the corpus costs no more than any other.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    explode,
    pmod,
    struct,
)
from xxhash import xxh64_intdigest

from starmart.llm.corpus import utf8
from starmart.llm.hamming_trie import MAX_ROWS_PER_TASK, find_spanning_edges
from starmart.llm.linkage import with_component_ids
from starmart.llm.tasks import map_slices
from starmart.operators.joins import skew_join
from starmart.operators.selection import top_per_group
from starmart.runtime import materialize

SHINGLE_SEED = 42

# The largest count that fits in a byte, so eight bit counters can be summed as one integer without overflow.
_COUNT_BATCH_SIZE = 255

# Salt buckets for joining component ids back to rows. A fingerprint is replicated only to the buckets its rows use.
_LANES = 1024


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash as a long. A bit is set if it is set in the XXH64 of more than half of the shingles.

    A shingle is ``shingle_words`` consecutive words joined by spaces, with A-Z lowercased; every occurrence counts. A
    shorter text is a single shingle. A text that is null or has no words gives 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [_fingerprint(text, shingle_words) for text in texts.to_pylist()]
            )
        )

    return map_slices(utf8(text), compute_fingerprints, "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Return ``(id_column, fingerprint, component_id)`` for every row. Ids must be integers.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and no such link is missed.
    ``component_id`` is the smallest id in the connected component. Null and empty texts share the fingerprint 0, which
    is treated like any other. Duplicate rows are preserved, other columns are ignored, and empty input gives no rows.
    """
    fingerprinted = docs.select(
        col(id_column).cast("long"), fingerprint(text_column, shingle_words)
    )
    salted = materialize(fingerprinted.toDF("id", "fingerprint")).withColumn(
        "lane", pmod(F.hash("id"), _LANES)
    )
    by_fingerprint = salted.groupBy("fingerprint").agg(
        F.min("id").alias("node"), collect_set("lane").alias("lane")
    )
    nodes = materialize(by_fingerprint.dropna())
    components = with_component_ids(
        nodes, find_spanning_edges(nodes, max_distance, task_rows)
    )
    joined = skew_join(
        salted,
        components.withColumn("lane", explode("lane")),
        ["fingerprint", "lane"],
        "left",
    )
    return joined.select(col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest id in each of the :func:`near_duplicate_groups`, breaking ties by text.

    Rows with a null id are dropped. The ids to drop are materialized so that Spark knows their size: if they are small
    enough to broadcast, no text is shuffled; otherwise each text is shuffled once.
    """
    groups = near_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text_column
    )
    is_duplicate = bool_or(col(id_column) != col("component_id")).alias("is_copy")
    id_flags = groups.groupBy(col(id_column).alias("id")).agg(
        is_duplicate, (count("*") > 1).alias("is_repeated")
    )
    affected_ids = materialize(id_flags.where("is_copy OR is_repeated").dropna())
    repeated_ids = materialize(affected_ids.where("NOT is_copy"))

    keyed = docs.select(
        col(id_column).cast("long").alias("id"), struct("*").alias("row")
    )
    keyed = keyed.where(col("id").isNotNull())
    first_per_id = top_per_group(
        skew_join(keyed, repeated_ids, "id", "semi"),
        ["id"],
        [col("row")[text_column]],
        1,
    )
    return (
        skew_join(keyed, affected_ids, "id", "anti")
        .select("row.*")
        .union(first_per_id.select("row.*"))
    )


def _fingerprint(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    if not words:
        return np.zeros(1, np.int64)
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bits = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    counts = (
        np.add.reduceat(bits, np.arange(0, len(bits), _COUNT_BATCH_SIZE))
        .view(np.uint8)
        .sum(axis=0)
    )
    return np.packbits(2 * counts > len(hashes)).view(np.int64)
