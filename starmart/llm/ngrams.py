"""Hashed n-gram features of full texts, computed for one slice of documents at a time.

Each text becomes a sparse unit vector holding the square roots of its n-gram frequencies. This makes scores comparable
across text lengths and keeps a heavily repeated word from dominating. Feature 0 is the constant intercept term.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD_FEATURE_BITS = 18
BYTE_FEATURE_BITS = 16

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_INTERCEPT = 0.25
_BYTES = [bytes([value]) for value in range(256)]

_SPACE, _LETTER, _SYMBOL = range(3)
_BYTE_CLASS_TABLE = bytes(
    (
        _SPACE
        if byte.isspace()
        else _LETTER if byte.isalnum() or byte > b"\x7f" else _SYMBOL
    )
    for byte in _BYTES
)
_LOWERCASE_LETTERS_TABLE = b"".join(
    byte.lower() if byte.isalpha() or byte > b"\x7f" else b" " for byte in _BYTES
)
_BYTE_SHAPE_TABLE = np.array(
    [
        0 if byte.islower() or byte > b"\x7f" else 1 + byte.isalnum() + byte.isdigit()
        for byte in _BYTES
    ]
)

# Tabulation hashing: a word's hash is the sum of one random code per (position, byte) pair.
_HASH_POSITIONS = 32
_BYTE_CODES = np.random.RandomState(0).randint(
    1 << 32, size=_HASH_POSITIONS * 256, dtype=np.uint32
)


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix with no empty rows.

    Row i consists of the ``features`` and ``values`` from offset ``starts[i]`` up to the next row's start.
    """

    starts: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls,
        occurrences: Iterable[tuple[np.ndarray, np.ndarray]],
        num_rows: int,
        bits: int,
    ) -> "SparseRows":
        """Aggregate ``(row, hash)`` arrays into ``num_rows`` rows of ``2 ** bits`` features."""
        intercepts = np.arange(num_rows, dtype=np.uint32) << bits
        keys = np.concatenate(
            [
                intercepts,
                *(rows << bits | hashes >> 32 - bits for rows, hashes in occurrences),
            ]
        )
        keys.sort()
        run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        counts = np.diff(run_starts, append=len(keys)).astype(np.float32)
        distinct_keys = keys[run_starts]
        starts = np.searchsorted(distinct_keys, intercepts)
        totals = np.diff(run_starts[starts], append=len(keys)).astype(np.float32)
        values = np.sqrt(
            counts / totals.repeat(np.diff(starts, append=len(distinct_keys)))
        )
        values[starts] = _INTERCEPT
        return cls(starts, (distinct_keys & (1 << bits) - 1).astype(np.intp), values)

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return zip(
            np.split(self.features, self.starts[1:]),
            np.split(self.values, self.starts[1:]),
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of every row with every row of the dense matrix ``weights``."""
        terms = (
            model_weights.take(self.features) * self.values for model_weights in weights
        )
        return np.column_stack(
            [np.add.reduceat(term, self.starts) for term in terms]
        ).astype(np.float64)


def word_ngrams(texts: pa.Array) -> SparseRows:
    """Extract lowercase word unigrams and bigrams, treating a run of symbols as a word.

    The same n-grams are also extracted from word shapes, which encode how a word begins and ends and whether it
    repeats the previous word. Shape features help a model generalise to unseen words.
    """
    data, lengths = _pad_and_concat(texts)
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
    starts = np.flatnonzero(np.append(True, byte_classes[1:] != byte_classes[:-1]))
    sizes = np.diff(starts, append=len(data))
    positions = np.arange(len(data)) - starts.repeat(sizes) & _HASH_POSITIONS - 1
    codes = _BYTE_CODES.take(positions << 8 | np.frombuffer(data.lower(), np.uint8))

    word_indices = np.flatnonzero(byte_classes[starts] != _SPACE)
    word_hashes = np.add.reduceat(codes, starts, dtype=np.uint32)[word_indices]
    starts = starts[word_indices]
    sizes = sizes[word_indices]
    rows = _row_numbers(np.diff(np.searchsorted(starts, lengths.cumsum()), prepend=0))

    raw = np.frombuffer(data, np.uint8)
    shapes = (
        64
        + _BYTE_SHAPE_TABLE[raw[starts]]
        + 4 * _BYTE_SHAPE_TABLE[raw[starts + sizes - 1]]
        + 16 * (sizes > 1)
    ).astype(np.uint32)
    shapes[1:][(word_hashes[1:] == word_hashes[:-1]) & (rows[1:] == rows[:-1])] = 32
    return SparseRows.of(
        [*_hash_ngrams(word_hashes, rows, 2), *_hash_ngrams(shapes, rows, 2)],
        len(texts),
        WORD_FEATURE_BITS,
    )


def byte_ngrams(texts: pa.Array) -> SparseRows:
    """Extract UTF-8 byte 1- to 4-grams, after lowercasing A-Z and collapsing runs of ASCII non-letters to a space."""
    data, lengths = _pad_and_concat(texts)
    symbols = np.frombuffer(data.translate(_LOWERCASE_LETTERS_TABLE), np.uint8)
    keep_mask = np.append(True, (symbols[1:] != ord(" ")) | (symbols[:-1] != ord(" ")))
    starts = lengths.cumsum() - lengths
    keep_mask[starts] = True
    rows = _row_numbers(np.add.reduceat(keep_mask, starts, dtype=np.intp))
    return SparseRows.of(
        _hash_ngrams(symbols[keep_mask].astype(np.uint32), rows, 4),
        len(texts),
        BYTE_FEATURE_BITS,
    )


def _pad_and_concat(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    padded = [b" %b " % text for text in texts.to_pylist()]
    return b"".join(padded), np.fromiter(map(len, padded), np.intp)


def _row_numbers(counts: np.ndarray) -> np.ndarray:
    return np.arange(len(counts), dtype=np.uint32).repeat(counts)


def _hash_ngrams(
    symbols: np.ndarray, rows: np.ndarray, max_n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the rows and hashes of all n-grams of up to ``max_n`` symbols that do not cross a row boundary."""
    hashes = symbols * _HASH_MULTIPLIER
    yield rows, hashes
    for offset in range(1, max_n):
        hashes = ((hashes ^ hashes >> 15)[:-1] + symbols[offset:]) * _HASH_MULTIPLIER
        is_same_row = rows[offset:] == rows[:-offset]
        yield rows[offset:][is_same_row], hashes[is_same_row]
