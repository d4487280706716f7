"""Tests for SimHash fingerprints and the trie self-join against a brute-force reference."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starmart.llm import corpus, hamming_trie, queries
from starmart.llm.hamming_trie import BinaryTrie, find_spanning_edges
from starmart.llm.simhash import drop_near_duplicates, near_duplicate_groups
from starmart.session import temporary_settings
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    reference_connected_components,
)
from tests.support import assert_rows, executed_plan, create_df, sample_dir


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance=3):
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def generate_clustered_keys(rng, centres, steps, bits=range(64)):
    """Generate distinct keys around ``centres`` by repeatedly flipping a few bits of an existing key."""
    keys = list(centres)
    for _ in range(steps):
        keys.append(
            rng.choice(keys)
            ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 5)))
        )
    return sorted(set(keys))


def to_signed_int64(key):
    return key - (key >> 63 << 64)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 6])
def test_trie_finds_exact_pairs_within_prefix_and_total_distance_limits(max_distance):
    rng = Random(5)
    keys = generate_clustered_keys(rng, [0, 2**64 - 1, rng.getrandbits(64)], 600)
    trie = BinaryTrie(np.array(keys, np.uint64))
    pair_batches = trie.close_leaves(
        np.arange(len(keys), 2 * len(keys) - 1), max_distance
    )
    actual = [
        tuple(sorted([keys[a], keys[b]]))
        for left, right in pair_batches
        for a, b in zip(left, right)
    ]
    close_pairs = [
        (a, b) for a, b in combinations(keys, 2) if (a ^ b).bit_count() <= max_distance
    ]
    assert sorted(actual) == [
        (a, b)
        for a, b in close_pairs
        if ((a ^ b) >> 32).bit_count() <= max_distance // 2
    ]


def test_splitting_oversized_nodes_preserves_connected_components(spark, monkeypatch):
    original_link_pair = hamming_trie._link_pair

    def bounded_link_pair(members, max_distance):
        if len(members) > 120:
            raise MemoryError(len(members))
        return original_link_pair(members, max_distance)

    rng = Random(6)
    dense_keys = generate_clustered_keys(
        rng, [2**64 - 1], 500, bits=[*range(52, 60), *range(20, 28)]
    )
    sparse_keys = generate_clustered_keys(
        rng, [rng.getrandbits(64) for _ in range(60)], 400
    )
    fingerprints = dict(enumerate([*dense_keys, *sparse_keys]))
    df = create_df(
        spark,
        "fingerprint long, node long",
        [(to_signed_int64(key), node) for node, key in fingerprints.items()],
    )
    monkeypatch.setattr(hamming_trie, "_link_pair", bounded_link_pair)
    assert reference_connected_components(
        fingerprints, find_spanning_edges(df, 3, task_rows=120).collect()
    ) == reference_components(fingerprints)


def test_handles_edge_case_texts_and_exact_duplicates(spark):
    rng = Random(7)
    original = prose(rng, 3000)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                original + " more",
                original.upper(),
                *[original] * 30,
                prose(rng, 50),
            ]
        )
    )
    rows = [(doc_id, text, "mine", "mine") for doc_id, text in texts.items()]
    docs = create_df(
        spark,
        "doc_id long, text string, fingerprint string, place string",
        [*rows, rows[3]],
    )
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    components = reference_components(fingerprints)
    assert components[len(texts) - 2] == len(EDGE_CASE_TEXTS)

    assert_rows(
        near_duplicate_groups(docs),
        [(n, to_signed_int64(fingerprints[n]), components[n]) for n in [*texts, 3]],
    )
    assert_rows(
        drop_near_duplicates(docs),
        [rows[doc_id] for doc_id in set(components.values())],
    )


def test_texts_are_shuffled_once_when_broadcast_joins_are_disabled(spark):
    rng = Random(8)
    texts = sorted(prose(rng, 40) for _ in range(40))
    rows = [
        (max(0, i - 20), text, None, None) for i, text in enumerate([*texts, texts[-1]])
    ]
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduplicated_df = drop_near_duplicates(create_df(spark, DOCUMENT_SCHEMA, rows))
        assert "ReusedExchange" in executed_plan(deduplicated_df)
        assert_rows(deduplicated_df, [rows[0], *rows[21:40]])


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_df(spark, DOCUMENT_SCHEMA, [])).collect() == []


def test_sample_groups_match_brute_force(spark):
    data_dir = sample_dir("sf0.001")
    fingerprints = {
        row.doc_id: reference_fingerprint(row.text)
        for row in corpus.read_documents(spark, data_dir).collect()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component)
        for doc_id, component in reference_components(fingerprints).items()
    ]
    assert_rows(queries.simhash_groups(spark, data_dir), expected)
