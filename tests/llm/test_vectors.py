"""Tests for embedding deduplication and nearest-neighbour search against a brute-force reference."""

from dataclasses import replace

import numpy as np
import pytest

from starmart.llm import corpus, neighbours, queries
from starmart.llm.embedding_dedup import find_embedding_near_duplicates
from starmart.llm.multi_index import MultiIndex
from starmart.llm.neighbours import measure_recall, find_nearest_neighbours
from starmart.llm.prefix_forest import PrefixForest
from tests.llm.support import (
    INVALID_VECTORS,
    VECTOR_SCHEMA,
    pairwise_cosine_similarity,
    reference_connected_components,
)
from tests.support import assert_rows, create_df, sample_dir


def units(rng, count, dim):
    vectors = rng.standard_normal((count, dim))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_at_cosine(rng, anchors, cosine):
    orthogonal = rng.standard_normal(anchors.shape)
    orthogonal -= anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    return cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def get_probed_cells(index, vectors):
    cells = [[] for _ in vectors]
    for rows, cell_ids in index.traverse(vectors):
        for row, cell_id in zip(rows, cell_ids):
            cells[row].append(cell_id)
    return cells


def test_traversal_visits_all_cells_nearest_first():
    vectors = units(np.random.default_rng(1), 200, 8)
    index = replace(MultiIndex.fit(vectors, 6, 0.9, 0.9, seed=0), slack=100)
    centroids = np.array(
        [
            [*first, *second]
            for first in index.codebooks[0]
            for second in index.codebooks[1]
        ]
    )
    assert (
        get_probed_cells(index, vectors)
        == np.argsort(((vectors[:, None] - centroids) ** 2).sum(axis=2)).tolist()
    )


@pytest.mark.parametrize("target", [0.9, 0.99])
def test_index_meets_target_recall_at_threshold_with_few_probes(target):
    rng = np.random.default_rng(2)
    index = MultiIndex.fit(units(rng, 4000, 32), 32, 0.93, target, seed=0)
    anchors = units(rng, 2000, 32)
    anchor_probes = get_probed_cells(index, anchors)
    neighbour_probes = get_probed_cells(
        index, generate_vectors_at_cosine(rng, anchors, 0.93)
    )
    recall = np.mean(
        [
            neighbour_cells[0] in cells
            for cells, neighbour_cells in zip(anchor_probes, neighbour_probes)
        ]
    )
    assert recall == pytest.approx(target, abs=0.02)
    assert np.mean(list(map(len, anchor_probes))) < 32 * 32 / 10


def test_dedup_has_high_recall_and_no_false_positives_when_dense_cluster_is_split(
    spark,
):
    rng = np.random.default_rng(3)
    anchors = units(rng, 900, 32)
    dense_cluster = generate_vectors_at_cosine(
        rng, anchors[:1].repeat(500, axis=0), 0.995
    )
    vectors = [
        *anchors,
        *dense_cluster,
        *3 * generate_vectors_at_cosine(rng, anchors[1:201], 0.94),
        *generate_vectors_at_cosine(rng, anchors[201:301], 0.92),
    ]
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    actual = sorted(
        find_embedding_near_duplicates(
            create_df(spark, VECTOR_SCHEMA, rows), 0.93, block_rows=150
        ).collect()
    )

    adjacency = pairwise_cosine_similarity(vectors) >= 0.93
    degrees = adjacency.sum(axis=1) - 1
    components = reference_connected_components(
        range(len(rows)), zip(*np.nonzero(np.triu(adjacency)))
    )
    assert all(row.n_links <= degrees[row.vec_id] for row in actual)
    assert all(components[row.component_id] == components[row.vec_id] for row in actual)
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)
    assert {row.component_id for row in actual[900:1400]} == {0}
    assert sum(row.n_links for row in actual) >= 0.99 * degrees.sum()
    assert sum(row.n_links for row in actual[1400:1600]) >= 0.95 * 200


def test_dedup_links_exact_duplicates_but_not_invalid_vectors(spark):
    ones = [1.0] * 16
    duplicates = [(1, ones, 0), (2, ones, 0), (2, ones, 0), (3, [1e30] * 16, 0)]
    singletons = [(4, ones, 1), (5, ones, None), (6, ones, None), (7, [1.0] * 15, 0)]
    singletons += [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(INVALID_VECTORS * 2, start=10)
    ]
    rows = [
        (*row, "mine", "mine") for row in [*duplicates, *singletons, (None, ones, 0)]
    ]
    result_df = find_embedding_near_duplicates(
        create_df(spark, f"{VECTOR_SCHEMA}, id string, copies string", rows),
        0.93,
        "label",
    )
    expected = [(row[0], 3, 1, row[0] == 1) for row in duplicates] + [
        (row[0], 0, row[0], True) for row in singletons
    ]
    assert_rows(result_df, [*expected, (None, 0, None, None)])


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, VECTOR_SCHEMA, [])
    one_row_df = create_df(spark, VECTOR_SCHEMA, [(1, [1.0], 0)])
    assert find_embedding_near_duplicates(empty_df, 0.93, "label").collect() == []
    assert (
        find_nearest_neighbours(empty_df, one_row_df, 5).collect()
        == find_nearest_neighbours(one_row_df, empty_df, 5).collect()
        == []
    )


def test_ascend_collects_rows_by_longest_common_prefix():
    rng = np.random.default_rng(4)
    vectors = units(rng, 300, 16)
    forest = PrefixForest(vectors, trees=5, seed=0)
    for query_hashes in forest.strings(np.vstack([vectors[:2], units(rng, 3, 16)])):
        differences = (forest.strings(vectors) ^ query_hashes).tolist()
        suffix_lengths = np.array(
            [[bits.bit_length() for bits in row] for row in differences]
        )
        expected = [
            (suffix_lengths <= length).any(axis=1).tolist()
            for length in np.unique(suffix_lengths)
        ]
        assert [mask.tolist() for mask in forest.ascend(query_hashes)] == expected


@pytest.mark.parametrize("blocks", [1, 10])
def test_clustered_vectors_need_few_candidates_even_when_clusters_span_blocks(blocks):
    rng = np.random.default_rng(5)
    vectors = generate_vectors_at_cosine(
        rng, units(rng, 500, 64).repeat(10, axis=0), 0.95
    )
    query_vectors = vectors[::50]
    pairs = (
        query_vectors.repeat(5, axis=0),
        vectors[np.argsort(query_vectors @ -vectors.T)[:, 1:6].ravel()],
    )
    assert (
        PrefixForest(vectors[::blocks], trees=96, seed=0).candidates_for_recall(
            *pairs, 0.98
        )
        < 50
    )


def test_search_on_clustered_vectors_scores_few_candidates_per_block(
    spark, monkeypatch
):
    class CandidateLimitedForest(PrefixForest):
        def candidates(self, query_hashes, num_candidates):
            rows = super().candidates(query_hashes, num_candidates)
            if len(rows) > 100:
                raise TimeoutError(len(rows))
            return rows

    rng = np.random.default_rng(8)
    vectors = generate_vectors_at_cosine(
        rng, units(rng, 600, 64).repeat(8, axis=0), 0.95
    ).tolist()
    vectors_df = create_df(
        spark,
        VECTOR_SCHEMA,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)],
    )
    monkeypatch.setattr(neighbours, "PrefixForest", CandidateLimitedForest)
    actual = find_nearest_neighbours(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, 5, block_rows=600
    ).collect()
    exact_neighbours = np.argsort(np.array(vectors[::10]) @ -np.transpose(vectors))[
        :, 1:6
    ]
    assert (
        sum(row.vec_id in exact_neighbours[row.query_id // 10] for row in actual)
        >= 0.95 * exact_neighbours.size
    )


def test_multi_block_search_has_exact_scores_and_high_recall(spark):
    vectors = np.random.default_rng(6).standard_normal((1200, 32)).tolist()
    vectors_df = create_df(
        spark,
        VECTOR_SCHEMA,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)],
    )
    queries_df = vectors_df.where("vec_id % 2 = 0")
    result_df = find_nearest_neighbours(
        queries_df, vectors_df, 5, block_rows=500
    ).cache()
    rows = sorted(result_df.collect())
    exact_scores = pairwise_cosine_similarity(vectors)

    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in range(0, 1200, 2) for rank in range(1, 6)
    ]
    assert [row.score for row in rows] == pytest.approx(
        [exact_scores[row.query_id, row.vec_id] for row in rows], abs=1e-14
    )
    exact_neighbours = np.argsort(-exact_scores)[:, 1:6]
    recall = np.mean([row.vec_id in exact_neighbours[row.query_id] for row in rows])
    assert (
        measure_recall(result_df, queries_df, vectors_df, 5) == pytest.approx(recall)
        and recall >= 0.95
    )


def test_search_breaks_ties_by_lowest_id_and_ignores_invalid_vectors(spark):
    vector = np.random.default_rng(7).standard_normal(16).tolist()
    rows = [(vec_id, vector) for vec_id in [*range(40), 1, None]] + list(
        enumerate(INVALID_VECTORS, start=-10)
    )
    rows += [(50, [1.0, 0.0]), (51, [-2.0, 0.0])]
    vectors_df = create_df(
        spark,
        "vec_id long, embedding array<float>, score string",
        [(*row, "mine") for row in rows],
    )
    result_df = find_nearest_neighbours(
        vectors_df.where("vec_id < 0 OR vec_id IN (1, 50)"),
        vectors_df,
        3,
        block_rows=15,
    )
    assert_rows(
        result_df, [(1, 1, 0, 1.0), (1, 2, 2, 1.0), (1, 3, 3, 1.0), (50, 1, 51, -1.0)]
    )


def test_recall_on_sample_data(spark):
    data_dir = sample_dir("sf0.1")
    vectors_df = corpus.read_embeddings(spark, data_dir)
    result_df = queries.embedding_neighbours(spark, data_dir)
    assert (
        measure_recall(result_df, vectors_df.where("vec_id % 50 = 0"), vectors_df, 5)
        >= 0.9
    )
