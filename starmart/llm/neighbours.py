"""Approximate nearest neighbour search by cosine similarity, using LSH forests.

Candidates are hash-partitioned into blocks of bounded size, each indexed by its own forest, and every query block
searches every forest. A task scores the forest's candidates exactly and returns only its top k per query, so vector
pairs are never shuffled, and duplicate vectors are spread across all blocks.

The number of candidates to score is calibrated on the exact neighbours, in the full table, of a few sample queries.
With more blocks, those neighbours are closer relative to a block's other rows, so less of each block is scored.
"""

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, avg, coalesce, col, desc, lit, size, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.llm.prefix_forest import PrefixForest
from starmart.llm.tasks import share
from starmart.llm.vectors import is_valid_vector, group_into_blocks, to_unit_vectors
from starmart.operators.selection import top_per_group

BLOCK_ROWS = 32_768

# Takes a block's query and candidate unit vectors, and yields the candidate row indices to score for each query.
CandidateGenerator = Callable[[np.ndarray, np.ndarray], Iterator[np.ndarray]]

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
)
_TRIAL_MATCH_SCHEMA = pa.schema(
    {"trial": pa.int64(), "score": pa.float64(), "vector": pa.list_(pa.float64())}
)


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    trees: int = 96,
    target_recall: float = 0.98,
    num_trials: int = 128,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours as ``(query_id, rank, id_column, score)``.

    Ids must be integers. ``score`` is the double-precision cosine similarity, with ties broken by the smaller id.
    The exact neighbours of up to ``num_trials`` queries determine how many candidates ``target_recall`` requires: few
    for clustered vectors, many for uniform ones. Only this sample and its neighbours are collected to the driver.

    A query never matches its own id, and matches all candidates if there are fewer than ``k``. A row is skipped if its
    id is null, or its vector is null, zero or has a null or non-finite component. Only vectors of equal dimension are
    compared, and they are deduplicated by id. Other columns are ignored. If either input is empty, so is the result.
    """
    queries, candidates = (
        _select_valid_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    )
    calibration = share(
        queries.sparkSession,
        _sample_calibration_pairs(queries, candidates, k, num_trials, seed),
    )

    def generate_candidates(
        query_vectors: np.ndarray, candidate_vectors: np.ndarray
    ) -> Iterator[np.ndarray]:
        forest = PrefixForest(candidate_vectors, trees, seed)
        pairs = calibration.value.get(candidate_vectors.shape[1])
        # Fall back to brute force for dimensions too rare to appear in the calibration sample.
        min_candidates = (
            max(k + 1, forest.candidates_for_recall(*pairs, target_recall))
            if pairs
            else len(candidate_vectors)
        )
        return (
            forest.candidates(signatures, min_candidates)
            for signatures in forest.strings(query_vectors)
        )

    return _search(queries, candidates, k, generate_candidates, block_rows, id_column)


def measure_recall(
    results: DataFrame,
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> float:
    """Return the recall of ``results`` against a brute-force search, or 1 if ``queries`` have no neighbours."""

    def generate_all_candidates(
        query_vectors: np.ndarray, candidate_vectors: np.ndarray
    ) -> Iterator[np.ndarray]:
        return repeat(np.arange(len(candidate_vectors)), len(query_vectors))

    queries, candidates = (
        _select_valid_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    )
    exact = _search(
        queries, candidates, k, generate_all_candidates, BLOCK_ROWS, id_column
    )
    hits = results.select("query_id", id_column, lit(1).alias("hit"))
    recall = (
        exact.join(hits, ["query_id", id_column], "left")
        .agg(avg(coalesce("hit", lit(0))))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = rows.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    valid_vectors = vectors.where(col("id").isNotNull() & is_valid_vector("vector"))
    return valid_vectors.withColumns(
        {"width": size("vector"), "digest": xxhash64("vector")}
    )


def _sample_calibration_pairs(
    queries: DataFrame, candidates: DataFrame, k: int, num_trials: int, seed: int
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Sample queries and find their exact neighbours in one scan. Return row-aligned unit vectors per dimension."""
    sample = (
        queries.orderBy(xxhash64(lit(seed), "id", "digest")).limit(num_trials).toArrow()
    )
    if not len(sample):
        return {}
    ids = sample["id"].to_numpy()
    dims = sample["width"].to_numpy()
    query_vectors = to_unit_vectors(sample["vector"])

    def find_batch_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, rows in (
            group for batch in batches for group in _group_by_dimension(batch)
        ):
            trial_indices = np.flatnonzero(dims == dim)
            scores = (
                query_vectors[trial_indices, :dim] @ to_unit_vectors(rows["vector"]).T
            )
            scores[ids[trial_indices, None] == rows["id"].to_numpy()] = -np.inf
            top_k = np.argpartition(-scores, min(k, len(rows)) - 1, axis=1)[:, :k]
            top_scores = np.take_along_axis(scores, top_k, axis=1).ravel()
            vectors = rows["vector"].take(top_k.ravel())
            yield pa.record_batch(
                [trial_indices.repeat(top_k.shape[1]), top_scores, vectors],
                _TRIAL_MATCH_SCHEMA,
            )

    matches = candidates.select("id", "vector").mapInArrow(
        find_batch_top_k, from_arrow_schema(_TRIAL_MATCH_SCHEMA)
    )
    non_self_matches = matches.where(col("score") > -np.inf)
    exact = top_per_group(
        non_self_matches, ["trial"], [desc("score"), asc("vector")], k
    ).toArrow()
    return {
        dim: (query_vectors[rows["trial"], :dim], to_unit_vectors(rows["vector"]))
        for dim, rows in _group_by_dimension(exact)
    }


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    dims = pc.list_value_length(rows["vector"])
    return (
        (dim, rows.filter(pc.equal(dims, dim))) for dim in dims.unique().to_pylist()
    )


def _search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shortlists: CandidateGenerator,
    block_rows: int,
    id_column: str,
) -> DataFrame:
    combined = queries.withColumn("seeks", lit(True)).unionByName(
        candidates.withColumn("seeks", lit(False))
    )
    blocks = group_into_blocks(combined, ["width"], block_rows)
    matches = blocks.applyInArrow(
        lambda block: _find_top_k_matches(block, k, shortlists),
        from_arrow_schema(_MATCH_SCHEMA),
    )
    top_k = top_per_group(matches, ["query_id"], [desc("score"), asc("id")], k)
    return top_k.select(
        "query_id", col("position").alias("rank"), col("id").alias(id_column), "score"
    )


def _find_top_k_matches(
    block: pa.Table, k: int, shortlists: CandidateGenerator
) -> pa.Table:
    queries, candidates = (
        _deduplicate_by_id(block.filter(pc.field("seeks") == is_query))
        for is_query in (True, False)
    )
    if not len(queries) or not len(candidates):
        return _MATCH_SCHEMA.empty_table()
    query_vectors = to_unit_vectors(queries["vector"])
    candidate_vectors = to_unit_vectors(candidates["vector"])
    ids = candidates["id"].to_numpy()

    matches = []
    for query_id, query_vector, rows in zip(
        queries["id"].to_numpy(),
        query_vectors,
        shortlists(query_vectors, candidate_vectors),
    ):
        rows = rows[ids[rows] != query_id]
        # Unlike a matrix product, einsum rounds every row the same way, so duplicate vectors get identical scores.
        scores = np.einsum(
            "ij,j->i", candidate_vectors.take(rows, axis=0), query_vector
        )
        top_with_ties = (
            np.flatnonzero(scores >= np.partition(scores, -k)[-k])
            if len(rows) > k
            else np.arange(len(rows))
        )
        top_k = top_with_ties[np.argsort(-scores[top_with_ties], kind="stable")[:k]]
        matches.append((np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k]))
    return pa.table(
        [np.concatenate(column) for column in zip(*matches)], schema=_MATCH_SCHEMA
    )


def _deduplicate_by_id(rows: pa.Table) -> pa.Table:
    """Return one row per id, chosen deterministically and sorted by id."""
    rows = rows.sort_by([("id", "ascending"), ("digest", "ascending")])
    return rows.take(np.unique(rows["id"].to_numpy(), return_index=True)[1])
