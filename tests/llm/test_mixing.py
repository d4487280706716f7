"""Test source mixing: token targets, block scheduling and block contents."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from starmart.llm.mixing import (
    build_block_schedule,
    compute_capped_targets,
    mix_sources,
)
from starmart.llm.queries import build_standard_mix
from tests.llm.support import EDGE_CASE_TEXTS, prose
from tests.support import assert_rows, create_df, collect_rows

INPUT_SCHEMA = "doc_id long, text string, source string, size string, slot string"


@pytest.fixture(scope="module")
def rows():
    random = Random(2)
    sources = ["hot"] * 6 + ["B", "a", "é", None]
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(random, random.randint(1, 80)) for _ in range(200)),
    ]
    return [
        (doc_id, text, random.choice(sources), "mine", "mine")
        for doc_id, text in enumerate(texts)
    ]


def count_words(text):
    return len((text or "").encode().split())


def test_targets_redistribute_excess_until_no_source_exceeds_epoch_cap():
    sizes = {"tiny": 10, "small": 70, "large": 420, "other": 500, "unwanted": 0}
    weights = {"tiny": 6, "small": 1, "large": 1, "other": 3}
    expected = {"tiny": 20, "small": 140, "large": 210, "other": 630, "unwanted": 0}
    assert compute_capped_targets(sizes, weights, scale=1, max_epochs=2) == expected
    assert compute_capped_targets(sizes, weights, scale=5, max_epochs=1) == sizes


@pytest.mark.parametrize("blocks", [[300, 0, 7, 100, 1, 0], [32, 32], [1]])
def test_schedule_matches_van_der_corput_sequence(spark, blocks):
    block_sources = [i for i, count in enumerate(blocks) for _ in range(count)]
    points = (int(f"{index:010b}"[::-1], 2) for index in range(1024))
    expected, scheduled = [], Counter()
    for slot, source in enumerate(
        block_sources[point] for point in points if point < len(block_sources)
    ):
        expected.append((slot, source, scheduled[source]))
        scheduled[source] += 1
        assert all(
            abs(scheduled[i] - (slot + 1) * count / len(block_sources)) < 4
            for i, count in enumerate(blocks)
        )
    assert_rows(build_block_schedule(spark, blocks), expected)


def test_blocks_are_full_and_contain_each_token_once_per_epoch(
    spark, rows, many_partitions
):
    docs_df = create_df(spark, INPUT_SCHEMA, rows)
    weights = {"hot": 1, "a": 5, None: 1}
    mix = mix_sources(docs_df, weights, scale=0.6, max_epochs=3, block_tokens=64)
    pieces = sorted(mix.pieces.collect())
    block_sizes = Counter()
    tokens_read = Counter()
    slot_sources = defaultdict(set)
    for piece in pieces:
        assert (piece.offset, piece.first_token) == (
            block_sizes[piece.slot],
            tokens_read[piece.id, piece.epoch],
        )
        block_sizes[piece.slot] += piece.tokens
        tokens_read[piece.id, piece.epoch] += piece.tokens
        slot_sources[piece.slot].add(piece.source)
    assert list(block_sizes) == list(range(len(block_sizes)))
    assert all(len(sources) == 1 for sources in slot_sources.values()) and set().union(
        *slot_sources.values()
    ) == set(weights)
    assert sum(size != 64 for size in block_sizes.values()) <= len(weights)
    assert sum(
        count != count_words(rows[doc_id][1])
        for (doc_id, _), count in tokens_read.items()
    ) <= len(weights)

    first_epoch_ids, second_epoch_ids = (
        [
            doc_id
            for doc_id, doc_epoch in tokens_read
            if doc_epoch == epoch and rows[doc_id][2] == "a"
        ]
        for epoch in (0, 1)
    )
    assert first_epoch_ids != second_epoch_ids and sorted(first_epoch_ids) == sorted(
        second_epoch_ids
    )
    expected_docs = [
        rows[doc_id]
        for (doc_id, _), count in tokens_read.items()
        if 2 * count >= count_words(rows[doc_id][1])
    ]
    assert collect_rows(mix.whole_documents(docs_df)) == expected_docs


def test_blocks_contain_planned_tokens_in_stream_order(spark, rows):
    tokenised = [
        (doc_id, list(range(doc_id, doc_id + count_words(text))), source, "mine")
        for doc_id, text, source, *_ in rows
    ]
    tokenised += [tokenised[30], (None, [7, 8], "a", None), (900, None, "a", None)]
    docs_df = create_df(
        spark, "doc_id long, tokens array<int>, source string, cuts string", tokenised
    )
    mix = mix_sources(
        docs_df, [1, 2], scale=2, max_epochs=2, block_tokens=64, tokens=F.size("tokens")
    )

    tokens_by_doc, expected = defaultdict(list), {}
    for doc_id, tokens, *_ in tokenised:
        tokens_by_doc[doc_id] += tokens or []
    for piece in sorted(mix.pieces.collect()):
        _, _, tokens, documents = expected.setdefault(
            piece.slot, (piece.slot, piece.source, [], [])
        )
        documents.append((len(tokens), piece.id, piece.first_token))
        tokens += tokens_by_doc[piece.id][piece.first_token :][: piece.tokens]
    blocks = collect_rows(mix.blocks(docs_df, "tokens"))
    assert blocks == list(expected.values()) and len(blocks) == mix.slots
    assert sorted(token for block in blocks for token in block[2]) == sorted(
        2 * sum(tokens_by_doc.values(), [])
    )


def test_standard_mix_meets_targets_regardless_of_row_order(spark, rows):
    input_rows = [*rows, rows[30], (None, "no id", "a", None, None)]
    usage, reversed_usage = (
        build_standard_mix(create_df(spark, INPUT_SCHEMA, ordering)).usage().collect()
        for ordering in (input_rows, input_rows[::-1])
    )
    assert_rows(usage, reversed_usage)

    source_sizes = Counter()
    sampled_tokens = Counter()
    for _, text, source, *_ in input_rows:
        source_sizes[source] += count_words(text)
    targets = compute_capped_targets(
        source_sizes, {"B": 3, "a": 1, "hot": 2, "é": 3, None: 1}, 1.5, 2
    )
    for row in usage:
        assert row.size == sum(
            count_words(text) for doc_id, text, *_ in input_rows if doc_id == row.id
        )
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            targets[row.source],
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_tokens[row.source] += row.taken
    assert len(usage) == len(rows) + 1
    assert sampled_tokens == {
        source: round(target) for source, target in targets.items()
    }


def test_empty_input_produces_empty_mix(spark):
    assert (
        build_standard_mix(create_df(spark, INPUT_SCHEMA, [])).usage().collect() == []
    )
