"""Texts and vectors that are made up for the tests, and brute-force helpers."""

from collections.abc import Iterable
from random import Random

import numpy as np

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"

SYLLABLES = {
    "north": ["sk", "or", "ve", "tt", "ø", "nd", "gr", "um"],
    "south": ["la", "mi", "ño", "que", "ba", "ci", "es", "to"],
    "east": ["ка", "ро", "ми", "ст", "ль", "ен", "ов", "да"],
    "west": ["th", "ou", "ing", "wh", "er", "ed", "ly", "ea"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "12 345 !!!",
    "a\N{NO-BREAK SPACE}b \N{LINE SEPARATOR} c\x1cd \x85 e\0f",
    "ÀÉ İi \N{KELVIN SIGN} ß \N{GRINNING FACE} 漢字かな",
    "again " * 3000,
    "x" * 300_000,
]

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 16,
    [None] + [1.0] * 15,
    [np.nan] + [1.0] * 15,
    [-np.inf] + [1.0] * 15,
]


def prose(random: Random, words: int, language: str = "west") -> str:
    """Generate sentences of random words in a synthetic language."""
    random_words = [
        "".join(random.choices(SYLLABLES[language], k=random.randint(1, 4)))
        for _ in range(words)
    ]
    return " ".join(
        " ".join(random_words[start : start + 9]).capitalize() + "."
        for start in range(0, words, 9)
    )


def junk(random: Random, words: int, language: str = "west") -> str:
    """Generate low-quality text: all caps, repeated words or a pipe-separated navigation menu."""
    base_words = prose(random, words, language).split()
    all_caps = " ".join(f"{word.upper()}!!" for word in base_words)
    repetitive = " ".join(f"{word} " * 20 for word in base_words[:5])
    return random.choice([all_caps, repetitive, " | ".join(base_words)])


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parent[high] = low
    return {node: find_root(node) for node in parent}


def pairwise_cosine_similarity(vectors: list[list[float]]) -> np.ndarray:
    """Return the cosine similarity matrix of the vectors after rounding them to single precision."""
    matrix = np.array(vectors, np.float32).astype(np.float64)
    norms = np.linalg.norm(matrix, axis=1)
    return np.array([(matrix * row).sum(axis=1) for row in matrix]) / np.outer(
        norms, norms
    )
