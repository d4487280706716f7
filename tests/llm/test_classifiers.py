"""Test feature hashing, FTRL and both classifiers on held-out text. Languages and low-quality text are synthetic."""

import math
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import corpus, queries
from starmart.llm.ftrl import Ftrl, sample_examples
from starmart.llm.language_id import LanguageModel, codewords, train_language_model
from starmart.llm.ngrams import byte_ngrams, word_ngrams
from starmart.llm.quality import train_quality_model
from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, SYLLABLES, junk, prose
from tests.support import create_df, sample_dir

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.mark.parametrize("featurise", [word_ngrams, byte_ngrams])
def test_features_are_independent_of_other_texts_in_batch(featurise):
    texts = [
        (text or "").encode()
        for text in [*EDGE_CASE_TEXTS, "same", "same", prose(Random(0), 50)]
    ]
    for text, batched_features in zip(texts, featurise(pa.array(texts)), strict=True):
        (single_features,) = featurise(pa.array([text]))
        assert all(map(np.array_equal, single_features, batched_features))


def test_byte_features_are_square_roots_of_ngram_frequencies():
    normalized = b" abab ab "
    counts = Counter(
        normalized[start : start + n]
        for n in range(1, 5)
        for start in range(len(normalized) - n + 1)
    )
    ((_, values),) = byte_ngrams(pa.array([b"ABab, 12 ab"]))
    assert sorted(values[1:]) == pytest.approx(
        sorted(math.sqrt(n / (counts.total() + 1)) for n in counts.values())
    )


def test_ftrl_updates_match_published_algorithm():
    ftrl = Ftrl(alpha=0.5, beta=1, l1=0.2, l2=0.3, steps=20, batch_size=1)
    features = {1: 1.0, 3: -0.5, 4: 0.01}
    z = dict.fromkeys(features, 0.0)
    n = dict.fromkeys(features, 0.0)

    def compute_weight(i):
        return (
            0
            if abs(z[i]) <= 0.2
            else -(z[i] - math.copysign(0.2, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.5 + 0.3)
        )

    for _ in range(20):
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(compute_weight(i) * value for i, value in features.items())
                )
            )
            - 1
        )
        for i, value in features.items():
            gradient = error * value
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.5 * compute_weight(i)
            n[i] += gradient**2
    (weights,) = ftrl.fit(
        [(np.array([*features]), np.array([*features.values()]))], np.ones((1, 1)), 5
    )
    assert weights == pytest.approx(
        [0, compute_weight(1), 0, compute_weight(3), 0], rel=1e-4
    )


def test_sampling_caps_each_class_and_keeps_all_minority_examples(spark):
    examples_df = spark.range(30_000).selectExpr(
        "id", "if(id < 40, 'rare', 'hot') AS label", "unhex('61') AS text"
    )
    sample = sample_examples(
        examples_df.drop("label"),
        examples_df.drop("text"),
        {"hot": 29_960, "rare": 40},
        per_class=3000,
    )
    shard_counts = sample.rows.groupBy("class", "shard").count().collect()
    assert sorted(shard_counts) == [(0, 0, 1500), (0, 1, 1500), (1, 0, 20), (1, 1, 20)]


def test_quality_model_trains_on_edge_cases_and_generalizes_to_unseen_words(spark):
    random = Random(3)
    texts = [
        *((junk if doc_id % 4 == 0 else prose)(random, 60) for doc_id in range(200)),
        *EDGE_CASE_TEXTS,
    ]
    rows = [(doc_id, text, "mine", "mine") for doc_id, text in enumerate(texts)]
    rows += [rows[1], (None, "no id", None, None)]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(201)]
    labels += [(1, 1), (201, None), (202, 7), (999, 0), (None, 0)]
    docs_df = create_df(
        spark, "doc_id long, text string, label string, class string", rows
    )
    model, repartitioned_model = (
        train_quality_model(df, create_df(spark, LABEL_SCHEMA, labels))
        for df in (docs_df, docs_df.repartition(3))
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)

    unseen_texts = [
        generate(random, 60, "south") for generate in (prose, junk) for _ in range(20)
    ]
    spam_suffix_text = prose(random, 300) + " SALE!!" * 20_000
    test_df = create_df(
        spark,
        "text string",
        [[text] for text in [*unseen_texts, spam_suffix_text, *EDGE_CASE_TEXTS]],
    )
    scores = [score for (score,) in test_df.select(model.score("text")).collect()]
    assert min(scores[:20]) > 0.5 > max(scores[20:41])
    assert scores[41] == scores[42] and all(0 <= score <= 1 for score in scores)


def test_quality_score_is_one_half_without_labels(spark):
    docs_df = create_df(spark, DOCUMENT_SCHEMA, [])
    model = train_quality_model(docs_df, create_df(spark, LABEL_SCHEMA, []))
    assert docs_df.select(model.score("text")).collect() == []
    assert create_df(spark, "text string", [["any"]]).select(
        model.score("text")
    ).collect() == [(0.5,)]


def test_held_out_quality_recall_on_sample_data(spark):
    data_dir = sample_dir("sf0.01")
    held_out_df = (
        queries.quality_scores(spark, data_dir)
        .where("held_out")
        .join(corpus.read_labels(spark, data_dir), "doc_id")
    )
    confusion = Counter((row.quality, row.predicted) for row in held_out_df.collect())
    assert confusion[1, 1] >= 50 * confusion[1, 0] and confusion[0, 0] >= max(
        1, 4 * confusion[0, 1]
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 40, 200])
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(languages):
    codebook = codewords(languages)
    distances = (codebook[:, None] != codebook).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert distances.min() >= codebook.shape[1] / 4
    assert (np.abs(codebook.sum(axis=0)) < languages).all()


def test_decoding_corrects_bit_errors_and_weights_bits_by_reliability():
    codebook = codewords(5)
    model = LanguageModel(
        tuple("abcde"), codebook, np.ones(codebook.shape), np.zeros(0)
    )
    margins = 3.0 * codebook
    margins[:, :3] *= -1
    assert model.likelihoods(margins).argmax(axis=1).tolist() == [0, 1, 2, 3, 4]

    flipped_bits = np.flatnonzero(codebook[0] != codebook[1])[:5]
    margins = 3.0 * codebook[:1]
    margins[0, flipped_bits] *= -1
    reliability = np.ones(codebook.shape)
    reliability[0, flipped_bits] = 0.2
    assert [
        m.likelihoods(margins).argmax()
        for m in (model, replace(model, reliability=reliability))
    ] == [1, 0]


def test_language_model_trains_on_edge_cases(spark):
    random = Random(4)
    rows = [
        (doc_id, prose(random, 40, lang), lang, "mine")
        for doc_id, lang in enumerate([*SYLLABLES, "west"] * 30)
    ]
    rows += [
        rows[0],
        (900, None, "west", None),
        (901, prose(random, 40), None, None),
        (None, "no id", "west", None),
    ]
    model = train_language_model(
        create_df(spark, "doc_id long, text string, lang string, label string", rows)
    )
    assert model.languages == tuple(sorted(SYLLABLES)) and model.reliability.min() > 0.9

    mixed_language_text = prose(random, 500, "north") + prose(random, 40_000, "east")
    texts = [
        *(prose(random, 15, lang) for lang in SYLLABLES),
        mixed_language_text,
        *EDGE_CASE_TEXTS,
    ]
    test_df = create_df(spark, "text string", [[text] for text in texts])
    results = test_df.select(
        model.identify("text"), model.identify("text", min_lead=0.9)["ambiguous"]
    ).collect()
    predictions, strictly_ambiguous = (
        dict(zip(texts, column)) for column in zip(*results)
    )
    assert [predictions[text].lang for text in texts[:5]] == [*SYLLABLES, "east"]
    assert (
        not any(strictly_ambiguous[text] for text in texts[:5])
        and strictly_ambiguous["x" * 300_000]
    )
    for text, prediction in predictions.items():
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            prediction.lang in SYLLABLES and 0 < prediction.score <= 1
            if has_letter
            else prediction == ("und", 0, True)
        )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0, True)), ([(1, "a", "one", None)], ("one", 1, False))],
)
def test_language_model_handles_fewer_than_two_languages(spark, rows, expected):
    model = train_language_model(create_df(spark, DOCUMENT_SCHEMA, rows))
    assert create_df(spark, "text string", [["any"]]).select(
        model.identify("text")
    ).collect() == [(expected,)]


def test_held_out_language_accuracy_on_sample_data(spark):
    data_dir = sample_dir("sf0.01")
    held_out_df = queries.document_languages(spark, data_dir).where("held_out")
    rows = held_out_df.join(corpus.read_documents(spark, data_dir), "doc_id").collect()
    assert (
        sum(row.lang_pred == row.lang and not row.ambiguous for row in rows)
        >= 0.98 * len(rows)
        > 0
    )
