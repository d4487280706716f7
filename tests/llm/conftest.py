"""Shared BPE tokenizer fixture."""

import pytest

from starmart.llm.byte_bpe import ByteBpe


@pytest.fixture(scope="session")
def bpe():
    return ByteBpe.from_file()
