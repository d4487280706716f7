"""The stages in a row, on a corpus that is made up for the test."""

from collections import Counter
from hashlib import sha256
from random import Random

import corpus_pipeline
from starmart.runtime import materialize
from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, SYLLABLES, junk, prose
from tests.support import create_df, collect_rows

CORPUS_SCHEMA = f"{DOCUMENT_SCHEMA}, score string, id string, row string"
CLEAN_DOC_IDS = range(200)


def write_corpus(spark, data_dir, rows, labels):
    create_df(spark, CORPUS_SCHEMA, rows).write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, bpe, tmp_path):
    random = Random(13)
    languages = [*SYLLABLES] * 70
    texts = [
        (prose if doc_id in CLEAN_DOC_IDS else junk)(random, 80, lang)
        for doc_id, lang in enumerate(languages)
    ]
    rows = [
        (doc_id, text, languages[doc_id], ["a", "b", "b", None][doc_id // 4 % 4])
        for doc_id, text in enumerate(texts)
    ]
    long_text = prose(random, 30_000)
    rows += [
        (300, texts[0], "north", "a"),
        (301, long_text, "west", "b"),
        (302, long_text + " more", None, "b"),
        rows[1],
    ]
    rows += [
        (doc_id, text, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, start=400)
    ] + [(None,) * 4]
    rows = [(*row, "mine", "mine", None) for row in rows]
    data_dir = write_corpus(
        spark,
        tmp_path,
        rows,
        [(doc_id, int(doc_id in CLEAN_DOC_IDS)) for doc_id in range(len(texts))],
    )

    docs_df = create_df(spark, CORPUS_SCHEMA, rows)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_outputs.append(collect_rows(docs_df))
    quality_filtered, language_filtered, deduplicated, mixed, encoded = stage_outputs
    assert (
        set(rows)
        >= set(quality_filtered)
        >= set(language_filtered)
        >= set(deduplicated)
        >= set(mixed)
    )

    assert {row[0] for row in quality_filtered} & {*range(400)} == {
        *CLEAN_DOC_IDS,
        300,
        301,
        302,
    }
    assert all(any(map(str.isalpha, row[1])) for row in language_filtered)
    assert sorted(row[0] for row in deduplicated if row[0] < 400) == [
        *CLEAN_DOC_IDS,
        301,
    ]
    doc_counts = Counter(row[0] for row in mixed)
    assert {doc_counts[row[0]] for row in deduplicated if row[3] == "a"} == {2} and set(
        doc_counts.values()
    ) == {1, 2}
    decoded = [
        (doc_id, b"".join(bpe.pieces[token] for token in token_ids).decode())
        for doc_id, *_, token_ids in encoded
    ]
    assert sorted(decoded) == sorted(row[:2] for row in mixed)
    assert [row[3] for row in encoded] == [
        sha256(text.encode()).hexdigest() for _, text in decoded
    ]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
