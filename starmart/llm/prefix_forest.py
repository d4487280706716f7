"""The hash-prefix forest, or LSH Forest (Bawa, Condie and Ganesan, 2005), for cosine similarity.

Each tree hashes a vector to a bit signature recording which side of each random hyperplane it lies on. Closer vectors
tend to share longer signature prefixes. A tree is stored as a sorted array of signatures. A search descends to the
longest prefix matched in any tree and then shortens the prefix in all trees together, so the prefix length adapts to
the density of the query's neighbourhood.
"""

from collections.abc import Iterator

import numpy as np

STRING_BITS = 48

_HASH_BATCH_SIZE = 1024


class PrefixForest:
    """An index of unit vectors. Signatures are prefixed with their tree number, so one sorted array holds all trees."""

    def __init__(self, unit_vectors: np.ndarray, trees: int, seed: int):
        self._size = len(unit_vectors)
        self._trees = np.arange(1, trees + 1, dtype=np.uint64) << STRING_BITS
        self._planes = _sample_hyperplanes(
            unit_vectors.shape[1], trees, np.random.default_rng(seed)
        )
        signatures = np.ascontiguousarray(self.strings(unit_vectors).T)
        order = np.argsort(signatures, axis=1)
        # Sentinels at both ends belong to no tree and let searches skip bounds checks.
        self._sorted = np.pad(np.take_along_axis(signatures, order, axis=1).ravel(), 1)
        self._sorted[-1] = np.iinfo(np.uint64).max
        self._rows = np.pad(order.ravel().astype(np.int32), 1)

    def strings(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute each vector's signature in every tree."""
        packed = np.zeros((len(unit_vectors), len(self._trees), 8), np.uint8)
        for offset in range(0, len(unit_vectors), _HASH_BATCH_SIZE):
            sign_bits = (
                unit_vectors[offset : offset + _HASH_BATCH_SIZE].astype(np.float32)
                @ self._planes
                > 0
            )
            signature_bytes = np.packbits(sign_bits).reshape(
                len(sign_bits), len(self._trees), -1
            )
            packed[offset : offset + len(sign_bits), :, -signature_bytes.shape[2] :] = (
                signature_bytes
            )
        return packed.view(">u8")[:, :, 0] | self._trees

    def ascend(
        self, signatures: np.ndarray, min_prefix_bits: int = 0
    ) -> Iterator[np.ndarray]:
        """Yield a cumulative mask of the rows that share a prefix with ``signatures`` in any tree.

        The prefix shrinks from the longest match to ``min_prefix_bits``, skipping lengths at which no tree gains a row.
        """
        low = high = np.searchsorted(self._sorted, signatures)
        match_mask = np.zeros(self._size, bool)
        while True:
            min_boundary_xor = min(
                (self._sorted[low - 1] ^ signatures).min(),
                (self._sorted[high] ^ signatures).min(),
            )
            suffix_bits = int(min_boundary_xor).bit_length()
            if STRING_BITS - suffix_bits < min_prefix_bits:
                return
            suffix_mask = np.uint64((1 << suffix_bits) - 1)
            new_low = np.searchsorted(self._sorted, signatures & ~suffix_mask)
            new_high = np.searchsorted(self._sorted, signatures | suffix_mask, "right")
            match_mask[
                self._rows[
                    _concat_ranges(np.append(new_low, high), np.append(low, new_high))
                ]
            ] = True
            low, high = new_low, new_high
            yield match_mask

    def candidates(self, signatures: np.ndarray, min_candidates: int) -> np.ndarray:
        """Return the rows matching the longest prefix with at least ``min_candidates`` matches, or else every row."""
        for match_mask in self.ascend(signatures):
            if np.count_nonzero(match_mask) >= min_candidates:
                break
        return np.flatnonzero(match_mask)

    def candidates_for_recall(
        self, queries: np.ndarray, neighbours: np.ndarray, target_recall: float
    ) -> int:
        """Return how many candidates a search needs to reach ``target_recall`` on the given pairs of unit vectors.

        The signatures alone give the prefix length at which a query finds its neighbour, so neither has to be indexed.
        """
        candidate_counts = []
        for query_signatures, neighbour_signatures in zip(
            self.strings(queries), self.strings(neighbours)
        ):
            shared_bits = (
                STRING_BITS
                - int((query_signatures ^ neighbour_signatures).min()).bit_length()
            )
            candidate_counts.append(
                max(
                    map(
                        np.count_nonzero, self.ascend(query_signatures, shared_bits + 1)
                    ),
                    default=0,
                )
            )
        return 1 + int(np.quantile(candidate_counts, target_recall, method="higher"))


def _sample_hyperplanes(dim: int, trees: int, rng: np.random.Generator) -> np.ndarray:
    """Sample random normal vectors, as close to orthogonal as possible within a tree to minimise redundant bits."""
    left, _, right = np.linalg.svd(
        rng.standard_normal((trees, dim, STRING_BITS)), full_matrices=False
    )
    return np.hstack(left @ right).astype(np.float32)


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)``."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + (ends - sizes.cumsum()).repeat(sizes)
