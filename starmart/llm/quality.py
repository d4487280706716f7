"""A quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader updates.

Scoring is a sparse dot product and needs no shuffle::

    model = train_quality_model(docs, labels)
    high_quality_docs = docs.where(model.score("text") >= 0.5)
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from starmart.llm.corpus import utf8
from starmart.llm.ftrl import Ftrl, sample_examples, sigmoid, train_classifiers
from starmart.llm.ngrams import WORD_FEATURE_BITS, word_ngrams
from starmart.llm.tasks import map_slices
from starmart.operators.joins import skew_join
from starmart.runtime import materialize, scratch_scope


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hashed feature, 1 MB in total."""

    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full, untruncated text. Null is scored as an empty string."""
        return map_slices(utf8(text), self._probabilities, "double")

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(word_ngrams(texts).dot(self.weights)[:, 0]))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 6144,
    optimiser: Ftrl = Ftrl(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train on the texts of up to ``examples_per_class`` documents for each of the labels 0 and 1.

    Labels that are null, have another value or match no document are ignored, as are all other columns. Duplicate
    labels count once, and a document with both labels is an example of each class. With no labels, every score is 0.5.
    """
    texts = docs.select(col(id_column).alias("id"), utf8(text_column).alias("text"))
    label = col(label_column).cast("int")
    valid_labels = labels.where(label.isin(0, 1)).select(
        col(id_column).alias("id"), label.cast("string").alias("label")
    )
    with scratch_scope():
        matched_labels = materialize(
            skew_join(valid_labels, texts.select("id"), "id", "semi")
        )
        class_counts = dict(sorted(matched_labels.groupBy("label").count().collect()))
        sample = sample_examples(
            texts, matched_labels, class_counts, examples_per_class
        )
        targets = np.array([int(value) for value in class_counts]).reshape(-1, 1)
        return QualityModel(
            train_classifiers(
                sample, targets, word_ngrams, WORD_FEATURE_BITS, optimiser
            )
        )
