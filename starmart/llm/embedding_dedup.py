"""Near-duplicate detection for embeddings, using an inverted multi-index and exact cosine similarity verification.

Identical vectors are deduplicated first. Each distinct vector is then indexed in one cell and probes as many of the
nearest cells as the target recall requires. The shuffle is keyed by *tile*, a range of adjacent cells, so one shuffled
row covers all of a vector's probes in that tile. A vector probes only cells whose id is at least that of its home cell.
Each pair is therefore counted at most once, and a task can return counts and one edge per vector instead of all pairs.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    coalesce,
    col,
    concat,
    count,
    floor,
    lit,
    lpad,
    posexplode,
    shiftrightunsigned,
    size,
    transform,
    unhex,
    when,
    xxhash64,
)

from starmart.llm.linkage import DisjointSets, with_component_ids
from starmart.llm.multi_index import MultiIndex
from starmart.llm.tasks import map_slices
from starmart.llm.vectors import is_valid_vector, group_into_blocks, to_unit_vectors
from starmart.operators.joins import skew_join
from starmart.runtime import materialize

_ROWS_PER_CELL = 16
_CELLS_PER_TILE = 64
_PROBE_BATCH_SIZE = 256
_MATCH_SCHEMA = "digest binary, a long, b long, met long"


def find_embedding_near_duplicates(
    vectors: DataFrame,
    threshold: float,
    group_column: str | None = None,
    target_recall: float = 0.99,
    sample_size: int = 32_768,
    block_rows: int = 8192,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicates and return ``(id_column, n_links, component_id, kept)`` per row. Ids must be integers.

    Two rows are linked if the index yields them as a candidate pair and their double-precision cosine similarity is at
    least ``threshold``. If ``group_column`` is set, they must also match on that column. ``component_id`` is the
    smallest id in the connected component, and the row with that id is flagged ``kept``. The index is fitted on up to
    ``sample_size`` vectors, but every vector is indexed. Each task compares two blocks of about ``block_rows`` vectors.

    A row has no links if its id or group is null, or its vector is null, zero or has a null or non-finite component.
    Vectors of different dimensions are never linked. Duplicate rows are preserved and linked to each other. Other
    columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold < 1 - 1e-12:
        raise ValueError("the threshold must lie between 0 and 1")
    group_key = col(group_column) if group_column else lit(0)
    input_df = vectors.select(
        col(id_column).cast("long"), group_key, vector_column
    ).toDF("id", "group", "vector")
    is_valid = (
        col("id").isNotNull() & col("group").isNotNull() & is_valid_vector("vector")
    )
    by_vector = input_df.where(is_valid).groupBy("group", "vector")
    counts_df = by_vector.agg(F.min("id").alias("id"), count("*").alias("copies"))
    distinct_df = materialize(
        counts_df.withColumns({"digest": _vector_digest(), "width": size("vector")})
    )

    probe_cells = _fit_probe_cells(
        distinct_df, threshold, target_recall, sample_size, seed
    )
    entries_df = _assign_to_tiles(
        materialize(distinct_df.withColumn("cells", probe_cells))
    )
    tiles = group_into_blocks(entries_df, ["group", "width", "tile"], block_rows)
    matches_df = materialize(
        tiles.applyInArrow(
            lambda tile: _verify_candidates(tile, threshold), _MATCH_SCHEMA
        )
    )

    # Each vector's match count includes its exact duplicates and itself, so subtract the self-match.
    degrees_df = matches_df.groupBy("digest").agg(
        F.min("a").alias("node"), (F.sum("met") - 1).alias("n_links")
    )
    joined_df = skew_join(
        input_df.select("id", when(is_valid, _vector_digest()).alias("digest")),
        degrees_df,
        "digest",
        "left",
    )
    nodes_df = joined_df.select(
        "id", "n_links", coalesce("node", "id").alias("node")
    ).fillna({"n_links": 0})
    is_representative = (col("id") == col("component_id")).alias("kept")
    components_df = with_component_ids(nodes_df, matches_df.select("a", "b"))
    return components_df.select(
        col("id").alias(id_column), "n_links", "component_id", is_representative
    )


def _vector_digest() -> Column:
    """Hash the group and vector into a 128-bit join key, so the final join does not shuffle vectors."""
    hex_hashes = (
        lpad(F.hex(xxhash64(lit(salt), "group", "vector")), 16, "0") for salt in (0, 1)
    )
    return unhex(concat(*hex_hashes))


def _fit_probe_cells(
    distinct_df: DataFrame,
    threshold: float,
    target_recall: float,
    sample_size: int,
    seed: int,
) -> Column:
    """Fit a multi-index sized for the largest group and return each vector's probe cells, home cell first."""
    group_sizes_df = distinct_df.groupBy("group", "width").count()
    num_vectors, max_group_size, max_width = group_sizes_df.agg(
        F.sum("count"), F.max("count"), F.max("width")
    ).first()
    if not num_vectors:
        return array().cast("array<long>")
    padded_width = max_width + max_width % 2
    sample_key = shiftrightunsigned(xxhash64(lit(seed), "digest"), 11) / float(1 << 53)
    sample_df = (
        distinct_df.where(sample_key < 2 * (sample_size + 16) / num_vectors)
        .orderBy(sample_key)
        .limit(sample_size)
        .select("vector")
    )
    num_centroids = math.ceil(math.sqrt(max_group_size / _ROWS_PER_CELL))
    index = MultiIndex.fit(
        to_unit_vectors(sample_df.toArrow()["vector"], padded_width),
        num_centroids,
        threshold,
        target_recall,
        seed,
    )

    def find_probe_cells(batch: pa.Array) -> pa.Array:
        row_indices, cells = map(
            np.concatenate, zip(*index.traverse(to_unit_vectors(batch, padded_width)))
        )
        offsets = np.append(0, np.bincount(row_indices).cumsum())
        return pa.ListArray.from_arrays(
            offsets, cells[np.argsort(row_indices, kind="stable")]
        )

    return map_slices(col("vector"), find_probe_cells, "array<long>")


def _assign_to_tiles(indexed_df: DataFrame) -> DataFrame:
    """Explode each vector into an index row for its home tile and a probe row per tile, listing the cells probed there."""

    def get_tile_id(cell: Column) -> Column:
        return floor(cell / _CELLS_PER_TILE)

    home_cell = col("home")
    assigned_df = indexed_df.withColumn("home", col("cells")[0])
    pruned_df = assigned_df.withColumn(
        "cells", F.filter("cells", lambda cell: cell >= home_cell)
    )
    tiles = array_prepend(
        array_distinct(transform("cells", get_tile_id)), get_tile_id(home_cell)
    )
    entries_df = pruned_df.select("*", posexplode(tiles).alias("stop", "tile"))
    tile_cells = F.filter("cells", lambda cell: get_tile_id(cell) == col("tile"))
    return entries_df.withColumns(
        {"seeks": col("stop") > 0, "cells": when(col("stop") > 0, tile_cells)}
    ).drop("stop")


def _verify_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare each cell's probe vectors with its indexed vectors. ``met`` counts a vector's matching rows in ``tile``."""
    unit_vectors = to_unit_vectors(tile["vector"])
    ids, home_cells, copy_counts, is_probe = (
        tile[name].to_numpy() for name in ("id", "home", "copies", "seeks")
    )
    cell_lists = tile["cells"].combine_chunks()
    probe_rows = cell_lists.value_parent_indices().to_numpy()
    probe_cells = cell_lists.flatten().to_numpy()

    match_counts = np.zeros(len(ids), np.int64)
    clusters = DisjointSets(len(ids))
    for cell in np.intersect1d(home_cells[~is_probe], probe_cells):
        indexed_rows = np.flatnonzero(~is_probe & (home_cells == cell))
        cell_probes = probe_rows[probe_cells == cell]
        for probe_batch in np.split(
            cell_probes, range(_PROBE_BATCH_SIZE, len(cell_probes), _PROBE_BATCH_SIZE)
        ):
            is_match = (
                unit_vectors[probe_batch] @ unit_vectors[indexed_rows].T >= threshold
            )
            match_counts[probe_batch] += is_match @ copy_counts[indexed_rows]
            # Vectors in the same cell probe each other, so count only probes from other cells to avoid double counting.
            match_counts[indexed_rows] += (
                copy_counts[probe_batch] * (home_cells[probe_batch] != cell)
            ) @ is_match
            probe_pos, indexed_pos = np.nonzero(is_match)
            clusters.link(probe_batch[probe_pos], indexed_rows[indexed_pos])
    return pa.table(
        {
            "digest": tile["digest"],
            "a": ids,
            "b": clusters.smallest(ids),
            "met": match_counts,
        }
    ).filter(match_counts > 0)
