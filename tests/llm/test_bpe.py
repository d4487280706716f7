"""Test BPE encoding with chunk reuse against whole-text encoding by the tokenizers library."""

import os
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import corpus, queries
from starmart.llm.byte_bpe import ByteBpe
from starmart.llm.chunk_reuse import Chunker, encode_documents, repair_joins
from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, prose
from tests.support import assert_rows, create_df, sample_dir

FRAGMENTS = [
    *" \n\t'sa1.é漢\x1c\x85",
    "  ",
    "'ll",
    "the",
    "\N{NO-BREAK SPACE}",
    "\N{EM SPACE}",
    "\N{GRINNING FACE}",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), min_size=8, max_size=60
).map("".join)


@pytest.fixture(scope="module")
def library(bpe):
    tokenizer = Tokenizer.from_str(bpe.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(database=None, deadline=None, derandomize=True, max_examples=500)
@given(EDGE_CASE_TEXT_STRATEGY, st.sets(st.integers(1, 80), min_size=2))
def test_repair_joins_matches_reference_for_any_chunk_boundaries(
    bpe, library, text, split_points
):
    bounds = [
        0,
        *sorted(offset for offset in split_points if offset < len(text)),
        len(text),
    ]
    assert repair_joins(
        [bpe.encode(text[start:end]) for start, end in pairwise(bounds)], bpe
    ).tolist() == library(text)


def test_encode_matches_reference_for_unicode_and_long_whitespace(bpe, library):
    chars = [
        chr(codepoint)
        for codepoint in [*range(0x3100), *range(0x3100, 0x20000, 7)]
        if not 0xD800 <= codepoint < 0xE000
    ]
    for text in (
        "".join(f"{char}'s {char} " for char in chars),
        "\n" * 1_100_000 + "x",
    ):
        assert bpe.encode(text).tolist() == library(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_chunking_is_shift_resistant():
    random = Random(9)
    passage = prose(random, 3000, "east")
    texts = [
        (prose(random, num_words) + passage + prose(random, num_words)).encode()
        for num_words in (11, 170)
    ]
    chunks_a, chunks_b = (Chunker().chunks(text) for text in texts)
    assert [
        "".join(chunk.decode() for chunk in chunks).encode()
        for chunks in (chunks_a, chunks_b)
    ] == texts
    assert sum(map(len, set(chunks_a) & set(chunks_b))) > 0.8 * len(passage.encode())


def test_edge_case_and_overlapping_documents_round_trip(spark, bpe, library):
    random = Random(10)
    passage = prose(random, 1500, "south")
    unspaced = prose(random, 2000, "east").replace(" ", "")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        unspaced,
        "x" + unspaced,
        prose(random, 500),
        "<|endoftext|>" * 400,
    ]
    texts += [
        prose(random, num_words) + passage + prose(random, 200)
        for num_words in range(20)
    ]
    rows = [(doc_id, text, "mine", "mine") for doc_id, text in enumerate(texts)]
    rows += [rows[-1], (rows[-1][0], passage, None, None), (None, passage, None, None)]
    encoded_df = encode_documents(
        create_df(spark, "doc_id long, text string, token_ids string, id string", rows),
        bpe,
    )
    expected = [(doc_id, library(text), text or "") for doc_id, text, *_ in rows]
    assert_rows(encoded_df.withColumn("decoded", bpe.decoded("token_ids")), expected)


def test_shared_chunk_is_encoded_once_per_job(spark, bpe, tmp_path):
    log_path = tmp_path / "encoded"

    class LoggingBpe(ByteBpe):
        def encode(self, text):
            with log_path.open("a") as log_file:
                log_file.write(text[:300] + "\n")
            return super().encode(text)

    random = Random(11)
    passage = prose(random, 2000)
    texts = [prose(random, 100) + passage + prose(random, 100) for _ in range(16)]
    docs_df = create_df(
        spark, "doc_id long, text string", enumerate(texts)
    ).repartition(4)
    encode_documents(
        docs_df, LoggingBpe(bpe.pieces, bpe.merged, bpe.special, bpe.definition)
    ).collect()
    chunk_counts = Counter(
        chunk.decode() for text in texts for chunk in Chunker().chunks(text.encode())
    )
    encode_counts = Counter(log_path.read_text().splitlines())
    assert {
        encode_counts[chunk[:300]]
        for chunk, count in chunk_counts.items()
        if count == len(texts)
    } == {1}


def test_saturated_filter_does_not_change_results(spark, bpe, library):
    random = Random(12)
    texts = [*[prose(random, 20_000)] * 2, prose(random, 900), ""]
    encoded_df = encode_documents(
        create_df(spark, "doc_id long, text string", enumerate(texts)),
        bpe,
        max_filter_bytes=8,
    )
    assert_rows(encoded_df, list(enumerate(map(library, texts))))


def test_empty_input_produces_no_tokens(spark, bpe):
    assert encode_documents(create_df(spark, DOCUMENT_SCHEMA, []), bpe).collect() == []


def test_decode_handles_nulls_invalid_ids_and_partial_utf8(spark, bpe):
    partial_emoji_ids = bpe.encode("\N{GRINNING FACE}").tolist()[:1]
    ids_df = create_df(
        spark,
        "ids array<int>",
        [[None], [[]], [[None, -1, 64, 10**6]], [partial_emoji_ids]],
    )
    assert_rows(
        ids_df.select(bpe.decoded("ids")),
        [(None,), ("",), ("a",), ("\N{REPLACEMENT CHARACTER}",)],
    )


def test_digests_match_reference_on_sample_data(spark, library):
    data_dir, expected = sample_dir("sf0.001"), []
    for row in corpus.read_documents(spark, data_dir).collect():
        token_ids = library(row.text)
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), row.text)
        )
        expected.append((row.doc_id, len(token_ids), *digests))
    assert_rows(queries.document_tokens(spark, data_dir), expected)
