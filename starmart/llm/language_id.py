"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and one binary classifier on byte n-grams predicts each bit. The codewords are far apart
in Hamming distance, so decoding tolerates a few wrong bits, and their length is logarithmic in the number of languages.
Decoding is loss-weighted (Escalera, Pujol and Radeva, 2010): a text's distance to a codeword is the sum of the per-bit
losses, weighted by each classifier's accuracy on that language::

    model = train_language_model(labelled_docs)
    docs.withColumn("language", model.identify("text")).where(~F.col("language.ambiguous"))
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart.llm.corpus import utf8
from starmart.llm.ftrl import Ftrl, sample_examples, train_classifiers
from starmart.llm.ngrams import BYTE_FEATURE_BITS, byte_ngrams
from starmart.llm.tasks import map_slices, iter_slices
from starmart.runtime import scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 4096
_NUM_CANDIDATE_CODES = 64


@dataclass(frozen=True)
class LanguageModel:
    """Trained language identification model.

    ``codewords`` (values -1 and 1) and ``reliability`` have one row per language. ``weights`` has one row per bit.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def identify(self, text: Column | str, min_lead: float = 0.1) -> Column:
        """Predict the language of the full, untruncated text as a ``(lang, score, ambiguous)`` struct, without a shuffle.

        ``score`` is the normalised likelihood of the nearest codeword. ``ambiguous`` is true if it exceeds the
        second-best score by less than ``min_lead``. Ties resolve to the first language in code point order. The result
        is ``und``, with score 0 and ``ambiguous`` set, if the text is null or has no letters, or the model has no
        languages.
        """
        labels = pa.array([*self.languages, UNDETERMINED])

        def predict_batch(texts: pa.Array) -> pa.Array:
            scores = np.zeros((len(texts), len(labels) + 1))
            if self.languages:
                has_letters = pc.match_substring_regex(
                    texts.view(pa.string()), r"\p{L}"
                ).to_numpy(zero_copy_only=False)
                scores[:, :-2] = (
                    self.likelihoods(byte_ngrams(texts).dot(self.weights))
                    * has_letters[:, None]
                )
            second_best, best = np.sort(scores, axis=1)[:, -2:].T
            label_indices = np.where(
                best > 0, scores.argmax(axis=1), len(self.languages)
            )
            fields = [
                labels.take(label_indices),
                pa.array(best),
                pa.array((best - second_best < min_lead) | (best == 0)),
            ]
            return pa.StructArray.from_arrays(fields, ["lang", "score", "ambiguous"])

        return map_slices(
            utf8(text),
            predict_batch,
            "struct<lang string, score double, ambiguous boolean>",
        )

    def likelihoods(self, margins: np.ndarray) -> np.ndarray:
        """Compute each language's normalised likelihood from the logistic losses of ``margins`` against its codeword.

        Two codewords differ in about half their bits, so the weights are scaled to sum to 2 to count shared evidence once.
        """
        bit_weights = 2 * self.reliability / self.reliability.sum(axis=1, keepdims=True)
        losses = sum(
            np.logaddexp(0, -bit * margins) @ (bit_weights * (self.codewords == bit)).T
            for bit in (-1, 1)
        )
        odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return odds / odds.sum(axis=1, keepdims=True)


def train_language_model(
    docs: DataFrame,
    examples_per_language: int = 2048,
    optimiser: Ftrl = Ftrl(),
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train a language identification model on the full text of up to ``examples_per_language`` documents per language.

    Rows with a null language are dropped, duplicate rows count once, and a null text is an example with no n-grams.
    The id is used only for sampling, and other columns are ignored. Empty input produces a model with no languages.
    """
    input_df = docs.select(
        id_column, col(language_column).cast("string"), utf8(text_column)
    ).toDF("id", "label", "text")
    labelled_df = input_df.dropna(subset="label")
    class_sizes = dict(
        labelled_df.groupBy("label").count().orderBy("label").take(MAX_LANGUAGES + 1)
    )
    if len(class_sizes) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} has more than {MAX_LANGUAGES} values")
    codebook = codewords(len(class_sizes))
    with scratch_scope():
        sample = sample_examples(
            labelled_df.drop("label"),
            labelled_df.drop("text"),
            class_sizes,
            examples_per_language,
        )
        weights = train_classifiers(
            sample, codebook > 0, byte_ngrams, BYTE_FEATURE_BITS, optimiser
        )
        return LanguageModel(
            tuple(class_sizes),
            codebook,
            _estimate_reliability(sample.rows, codebook, weights),
            weights,
        )


def codewords(num_languages: int) -> np.ndarray:
    """Build a codebook with one row of -1 and 1 per language, where each column is a binary split of the languages.

    There are up to 10 log2(num_languages) columns. All possible splits are used if they fit. Otherwise, the random
    candidate with the largest minimum Hamming distance between rows is chosen (Allwein, Schapire and Singer, 2000).
    """
    if num_languages < 2:
        return np.ones((num_languages, 1), np.int64)
    num_bits = math.ceil(10 * math.log2(num_languages))
    if 2 ** (num_languages - 1) - 1 <= num_bits:
        return 1 - 2 * (
            np.arange(1, 2 ** (num_languages - 1)) >> np.arange(num_languages)[:, None]
            & 1
        )
    rng = np.random.default_rng(0)
    balanced_splits = np.resize([1.0, -1.0], (num_languages, 1)).repeat(
        num_bits, axis=1
    )
    candidates = (
        rng.permuted(balanced_splits, axis=0) for _ in range(_NUM_CANDIDATE_CODES)
    )
    return min(
        candidates,
        key=lambda codebook: np.triu(codebook @ codebook.T + num_bits, 1).max(),
    ).astype(np.int64)


def _estimate_reliability(
    examples_df: DataFrame, codebook: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Estimate the Laplace-smoothed accuracy of each bit classifier on each language's examples."""

    def count_correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        correct, total = np.zeros((2, *codebook.shape), np.int64)
        for batch in batches:
            margins = np.vstack(
                [
                    byte_ngrams(chunk).dot(weights)
                    for chunk in iter_slices(batch["text"])
                ]
            )
            class_ids = batch["class"].to_numpy()
            np.add.at(correct, class_ids, margins * codebook[class_ids] > 0)
            np.add.at(total, class_ids, 1)
        yield pa.record_batch(
            {
                "cell": np.arange(codebook.size),
                "hits": correct.ravel(),
                "seen": total.ravel(),
            }
        )

    counts_df = examples_df.select("class", "text").mapInArrow(
        count_correct, "cell long, hits long, seen long"
    )
    accuracies = (
        counts_df.groupBy("cell")
        .agg(((F.sum("hits") + 1) / (F.sum("seen") + 2)).alias("share"))
        .toArrow()
    )
    reliability = np.full(codebook.size, 0.5)
    reliability[accuracies["cell"].to_numpy()] = accuracies["share"].to_numpy()
    return reliability.reshape(codebook.shape)
