"""The inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook. Two codebooks of k centroids define a grid of k * k cells.
A vector's distance to a cell is the sum of its distances in the two halves, so 2k comparisons cover all cells.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

_LLOYD_ITERATIONS = 6
_CALIBRATION_PAIRS = 8192
_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and a search margin, ``slack``: the extra squared distance to probe beyond the nearest cell."""

    codebooks: tuple[np.ndarray, np.ndarray]
    slack: float = 0.0

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_centroids: int,
        threshold: float,
        target_recall: float,
        seed: int,
    ) -> "MultiIndex":
        """Train the codebooks on unit vectors of even dimension, then calibrate the slack to reach ``target_recall``.

        Recall is measured on worst-case pairs: sampled vectors and synthetic neighbours at a cosine similarity of
        exactly ``threshold``, offset in directions in which the sample varies. Closer pairs have higher recall.
        """
        rng = np.random.default_rng(seed)
        index = cls(
            tuple(_k_means(half, num_centroids, rng) for half in np.hsplit(sample, 2))
        )
        queries, sample_a, sample_b = (
            sample[rng.integers(len(sample), size=_CALIBRATION_PAIRS)] for _ in range(3)
        )
        directions = sample_a - sample_b + 1e-6 * rng.standard_normal(queries.shape)
        directions -= queries * (directions * queries).sum(axis=1, keepdims=True)
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        neighbours = threshold * queries + np.sqrt(1 - threshold**2) * directions
        required_slack = np.concatenate(
            list(
                map(
                    index._slack_to_reach,
                    _split_into_batches(queries),
                    _split_into_batches(neighbours),
                )
            )
        )
        return replace(
            index,
            slack=float(np.quantile(required_slack, target_recall, method="higher")),
        )

    def traverse(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run the multi-sequence algorithm on all vectors at once, yielding ``(row indices, next nearest cells)``.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row, and the next cell is
        on that frontier. The first step yields each vector's nearest cell. A vector is dropped once its next cell
        exceeds the slack.
        """
        excess_distances = self._excesses(vectors)
        first_codes, second_codes = (
            np.argsort(excess, axis=1, kind="stable") for excess in excess_distances
        )
        first_excess, second_excess = (
            np.sort(excess, axis=1) for excess in excess_distances
        )
        second_excess = np.pad(second_excess, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = np.zeros(first_excess.shape, np.intp)
        rows, frontier_width = np.arange(len(vectors)), 1
        while True:
            costs = (
                first_excess[rows, :frontier_width]
                + second_excess[rows[:, None], frontier[rows, :frontier_width]]
            )
            within_slack = costs.min(axis=1) <= self.slack
            rows = rows[within_slack]
            best = costs.argmin(axis=1)[within_slack]
            if not len(rows):
                return
            yield rows, first_codes[rows, best] * second_codes.shape[1] + second_codes[
                rows, frontier[rows, best]
            ]
            frontier[rows, best] += 1
            frontier_width = max(frontier_width, best.max() + 2)

    def _excesses(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each half, return each vector's squared distance to every centroid minus that to its nearest one."""
        distances = map(
            _relative_squared_distances, np.hsplit(vectors, 2), self.codebooks
        )
        return [
            distance - distance.min(axis=1, keepdims=True) for distance in distances
        ]

    def _slack_to_reach(
        self, queries: np.ndarray, neighbours: np.ndarray
    ) -> np.ndarray:
        rows = np.arange(len(queries))
        halves = zip(self._excesses(queries), self._excesses(neighbours))
        return sum(
            query_excess[rows, neighbour_excess.argmin(axis=1)]
            for query_excess, neighbour_excess in halves
        )


def _k_means(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to ``num_centroids`` centroids. k-means++ seeding avoids wasting them on tight clusters of duplicates."""
    points = np.ascontiguousarray(points)
    squared_norms = (points**2).sum(axis=1)
    seed_indices = []
    min_distances = np.full(len(points), 4.0)
    while len(seed_indices) < num_centroids and min_distances.max() > 1e-9:
        seed_indices.append(
            rng.choice(len(points), p=min_distances / min_distances.sum())
        )
        min_distances = np.minimum(
            min_distances,
            np.maximum(
                squared_norms
                + _relative_squared_distances(points, points[seed_indices[-1:]])[:, 0],
                0,
            ),
        )
    codebook = points[seed_indices]
    for _ in range(_LLOYD_ITERATIONS):
        assignments = np.concatenate(
            [
                _relative_squared_distances(batch, codebook).argmin(axis=1)
                for batch in _split_into_batches(points)
            ]
        )
        order = np.argsort(assignments)
        cluster_ids, starts, sizes = np.unique(
            assignments[order], return_index=True, return_counts=True
        )
        codebook[cluster_ids] = np.add.reduceat(points[order], starts) / sizes[:, None]
    return codebook


def _relative_squared_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to each centroid, minus the point's squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_BATCH_SIZE, len(rows), _BATCH_SIZE))
