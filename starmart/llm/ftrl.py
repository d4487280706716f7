"""Sparse logistic regression trained with follow-the-regularised-leader (FTRL) updates (McMahan et al., 2013).

A sample of the labelled texts is split into shards. One model is trained per shard within a task, and Spark averages
the resulting weights (Zinkevich et al., 2010), so only the final model is collected to the driver.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from starmart.llm.ngrams import SparseRows
from starmart.llm.tasks import iter_slices
from starmart.runtime import materialize, create_summary_df

SHARD_EXAMPLES = 2048


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser that runs for ``steps`` mini-batches of ``batch_size`` examples.

    The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. The ``l1`` penalty keeps the
    weights of weak features at exactly 0.
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.01
    steps: int = 400
    batch_size: int = 16

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the regularised weights from the adjusted gradient sums ``z`` and squared gradient sums ``n``."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def fit(
        self,
        examples: list[tuple[np.ndarray, np.ndarray]],
        targets: np.ndarray,
        num_features: int,
    ) -> np.ndarray:
        """Fit on sparse ``(indices, values)`` examples and return one row of weights per column of the 0/1 ``targets``."""
        z, n = np.zeros((2, num_features, targets.shape[1]), np.float32)
        rng = np.random.default_rng(0)
        num_samples = self.steps * self.batch_size
        order = np.concatenate(
            [
                rng.permutation(len(examples))
                for _ in range(-(-num_samples // len(examples)))
            ]
        )
        feature_to_column = np.zeros(num_features, np.intp)
        for batch in order[:num_samples].reshape(self.steps, -1):
            is_active = np.zeros(num_features, bool)
            for example_idx in batch:
                is_active[examples[example_idx][0]] = True
            active_features = np.flatnonzero(is_active)
            feature_to_column[active_features] = np.arange(len(active_features))
            inputs = np.zeros((len(batch), len(active_features)), np.float32)
            for row, example_idx in zip(inputs, batch):
                row[feature_to_column[examples[example_idx][0]]] = examples[
                    example_idx
                ][1]

            prev_z = z.take(active_features, axis=0)
            prev_n = n.take(active_features, axis=0)
            weights = self.weights(prev_z, prev_n)
            gradient = inputs.T @ (sigmoid(inputs @ weights) - targets[batch])
            n[active_features] = new_n = prev_n + gradient**2
            z[active_features] = (
                prev_z
                + gradient
                - (np.sqrt(new_n) - np.sqrt(prev_n)) / self.alpha * weights
            )
        return self.weights(z, n).T


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class TrainingSample:
    """Materialized training examples ``(shard, place, class, text)``, with shards stratified by class."""

    rows: DataFrame
    shards: int


def sample_examples(
    texts: DataFrame, labels: DataFrame, class_sizes: Mapping[str, int], per_class: int
) -> TrainingSample:
    """Take a stratified sample of ``texts`` ``(id, text)`` using the classes in ``labels`` ``(id, label)``.

    The ``per_class`` ids with the smallest hashes are selected from each class. Classes are numbered in the order of
    ``class_sizes``. A hash threshold prefilters each class, however large, to about twice its sample size before sorting.
    """
    rates = [
        (label, class_id, 2 * (per_class + 16) / size)
        for class_id, (label, size) in enumerate(class_sizes.items())
    ]
    rates_df = create_summary_df(
        labels.sparkSession, rates, "label string, class int, rate double"
    )
    num_shards = max(
        1,
        -(
            -sum(min(size, per_class) for size in class_sizes.values())
            // SHARD_EXAMPLES
        ),
    )
    sampled_ids_df = (
        labels.join(broadcast(rates_df), "label")
        .select(
            "id",
            "class",
            "rate",
            (shiftrightunsigned(xxhash64("id"), 11) / float(1 << 53)).alias("draw"),
        )
        .where(col("draw") < col("rate"))
        .distinct()
        .select(
            "id",
            "class",
            row_number()
            .over(Window.partitionBy("class").orderBy("draw", "id"))
            .alias("place"),
        )
        .where(col("place") <= per_class)
    )
    # There are at most per_class sampled ids per class, so broadcast them to avoid shuffling unsampled texts.
    shard_id = (col("place") % num_shards).alias("shard")
    examples_df = texts.join(broadcast(sampled_ids_df), "id").select(
        shard_id, "place", "class", "text"
    )
    return TrainingSample(materialize(examples_df), num_shards)


def train_classifiers(
    sample: TrainingSample,
    targets: np.ndarray,
    featurise: Callable[[pa.Array], SparseRows],
    feature_bits: int,
    optimiser: Ftrl,
) -> np.ndarray:
    """Train a binary classifier per column of ``targets``, a 0/1 matrix with one row per class.

    Returns one row of weights per classifier. The weights are independent of the sample's partitioning, and are all 0
    if the sample is empty.
    """

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.group_by(["place", "class"], use_threads=False).aggregate(
            [("text", "min")]
        )
        shard = shard.sort_by([("place", "ascending"), ("class", "ascending")])
        examples = [
            row
            for chunk in iter_slices(shard["text_min"].combine_chunks())
            for row in featurise(chunk)
        ]
        weights = optimiser.fit(
            examples,
            targets[shard["class"].to_numpy()].astype(np.float32),
            1 << feature_bits,
        )
        nonzero_indices = np.flatnonzero(weights)
        return pa.table(
            {"cell": nonzero_indices, "weight": weights.ravel()[nonzero_indices]}
        )

    shards = sample.rows.repartitionById(sample.shards, col("shard")).groupBy("shard")
    shard_weights_df = shards.applyInArrow(train_shard, "cell long, weight float")
    mean_weights = (
        shard_weights_df.groupBy("cell")
        .agg((F.sum("weight") / sample.shards).alias("weight"))
        .toArrow()
    )
    flat_weights = np.zeros(targets.shape[1] << feature_bits, np.float32)
    flat_weights[mean_weights["cell"].to_numpy()] = mean_weights["weight"].to_numpy()
    return flat_weights.reshape(-1, 1 << feature_bits)
