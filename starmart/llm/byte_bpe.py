"""A byte-level BPE tokenizer that loads from a ``tokenizers`` JSON file and is cheap to serialise to executors."""

import json
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from tokenizers import Tokenizer

from starmart.llm.tasks import map_slices

DEFAULT_FILE = "byte_bpe_50k.json"

# Split pattern of the byte-level pre-tokenizer. A token never spans two matches.
_PRE_TOKENIZER_PATTERN = (
    r"(?:'(?:s|t|re|ve|m|ll|d)| ?(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+))|\s+(?!\S)|\s+"
)

# The tokenizer file maps these bytes to their own code points, and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTE_MAP = {
    0x100 + i: byte
    for i, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}

_UTF8_WHITESPACE = tuple(
    chr(code_point).encode()
    for code_point in range(0x3001)
    if chr(code_point).isspace()
)
_WHITESPACE_SUFFIXES = {
    space[start:] for space in _UTF8_WHITESPACE for start in range(len(space))
}


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer.

    ``pieces`` holds the bytes of each token id: first the ``merged`` regular tokens, then the ``special`` tokens, which
    are also recognised in input text.
    """

    pieces: tuple[bytes, ...]
    merged: int
    special: Mapping[str, int]
    definition: str

    @classmethod
    def from_file(cls, path: str | None = None) -> "ByteBpe":
        """Load a tokenizer from a local file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``.

        Encoding uses tiktoken, which is five times as fast as ``tokenizers``. It merges by the rank of the resulting
        token, whereas the file's model merges by pair. The two agree if ids follow the merge order and every token
        encodes to itself, so any other file raises ``ValueError``.
        """
        tokenizer = Tokenizer.from_file(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        config = json.loads(definition)
        if not _is_standard_bpe(config):
            raise ValueError("not a plain byte-level BPE tokenizer")
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        vocabulary = config["model"]["vocab"]
        tokens = sorted(vocabulary.keys() - special.keys(), key=vocabulary.get)
        if (
            tokens[256:] != ["".join(pair) for pair in config["model"]["merges"]]
            or [*map(vocabulary.get, tokens), *special.values()]
            != [*range(len(tokens) + len(special))]
            or any(len(tokenizer.model.tokenize(token)) != 1 for token in tokens)
        ):
            raise ValueError("the token ids don't follow the merges")
        pieces = tuple(
            token.translate(_NON_PRINTABLE_BYTE_MAP).encode("latin-1")
            for token in tokens
        )
        return cls(
            pieces + tuple(text.encode() for text in special),
            len(pieces),
            special,
            definition,
        )

    def with_markers(self, markers: Sequence[str]) -> "ByteBpe":
        """Return a copy with an extra id for each marker. These ids are decode-only; encoding never produces them."""
        return replace(
            self, pieces=self.pieces + tuple(marker.encode() for marker in markers)
        )

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype that can hold every token id."""
        return np.min_scalar_type(len(self.pieces) - 1)

    def encode(self, text: str) -> np.ndarray:
        """Encode text to token ids without adding special tokens."""
        try:
            ids = self._encoding.encode_to_numpy(
                text, allowed_special="all", disallowed_special=()
            )
        except ValueError:
            # Fall back to tokenizers: a million consecutive whitespace characters overflow tiktoken's regex stack.
            ids = np.array(
                Tokenizer.from_str(self.definition)
                .encode(text, add_special_tokens=False)
                .ids
            )
        return ids.astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, replacing invalid UTF-8 with U+FFFD."""
        vocab_bytes, end_offsets, lengths = self._spellings
        sizes = lengths.take(ids)
        byte_indices = np.arange(sizes.sum()) + (
            end_offsets.take(ids) - sizes.cumsum()
        ).repeat(sizes)
        return vocab_bytes.take(byte_indices).tobytes().decode(errors="replace")

    def decoded(self, ids: Column | str) -> Column:
        """Apply :meth:`decode` to a column of id arrays. Null arrays stay null; null or unknown ids are skipped."""

        def decode_batch(batch: pa.Array) -> list[str | None]:
            rows = batch.to_numpy(zero_copy_only=False)
            valid = (
                (
                    row
                    if row is None
                    else row[(row >= 0) & (row < len(self.pieces))].astype(np.intp)
                )
                for row in rows
            )
            return [row if row is None else self.decode(row) for row in valid]

        return map_slices(ids, decode_batch, "string")

    def word_breaks(self, ids: np.ndarray) -> np.ndarray:
        """Return the word boundaries in ``ids``: both ends, and each offset where whitespace follows non-whitespace.

        The pre-tokenizer always splits at these boundaries and never looks across them, so each side can be encoded
        independently.
        """
        starts_with_space, ends_without_space = self._edges
        is_boundary = ends_without_space[ids[:-1]] & starts_with_space[ids[1:]]
        return np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = dict(zip(self.pieces, range(self.merged)))
        return tiktoken.Encoding(
            "bpe",
            pat_str=_PRE_TOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=dict(self.special),
        )

    @cached_property
    def _spellings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.fromiter(map(len, self.pieces), np.intp)
        return np.frombuffer(b"".join(self.pieces), np.uint8), lengths.cumsum(), lengths

    @cached_property
    def _edges(self) -> tuple[np.ndarray, np.ndarray]:
        starts_with_space = [piece[:1].isspace() for piece in self.pieces]
        ends_without_space = [
            not (piece.endswith(_UTF8_WHITESPACE) or piece in _WHITESPACE_SUFFIXES)
            for piece in self.pieces
        ]
        return np.array(starts_with_space), np.array(ends_without_space)


def _is_standard_bpe(config: dict) -> bool:
    """Return whether the config is plain byte-level BPE with the default split pattern and no extra text processing."""
    model = config["model"]
    splitter = config["pre_tokenizer"] or {}
    extras = [config["normalizer"], splitter.get("add_prefix_space")]
    extras += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in config["added_tokens"]:
        extras += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            *map(str.isspace, token["content"]),
        ]
    return (
        model["type"] == "BPE"
        and splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not any(extras)
    )
