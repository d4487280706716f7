"""Tests for executor-side code: bounded batch slices, and unpickling without the library installed."""

import subprocess
import sys

import pyarrow as pa
from pyspark import cloudpickle

from starmart.llm import (
    chunk_reuse,
    embedding_dedup,
    hamming_trie,
    neighbours,
    simhash,
    tasks,
)
from starmart.llm.chat_trees import ChatPacker
from starmart.llm.ftrl import Ftrl
from starmart.llm.language_id import LanguageModel
from starmart.llm.licenses import LicenseScanner
from starmart.llm.multi_index import MultiIndex
from starmart.llm.prefix_forest import PrefixForest
from starmart.llm.quality import QualityModel


def test_slices_preserve_values_and_respect_row_and_byte_limits():
    values = [b""] * 3000 + [b"a" * 1000] * 300 + [None, b"b" * 10**6, b"c"]
    batches = [batch.to_pylist() for batch in tasks.iter_slices(pa.array(values))]
    assert sum(batches, []) == values
    assert max(map(len, batches)) == tasks.SLICE_ROWS
    assert all(
        sum(len(value or b"") for value in batch[:-1]) < tasks.SLICE_LENGTH
        for batch in batches
    )


def test_task_code_unpickles_without_library_installed(bpe):
    classes = [
        ChatPacker(bpe),
        Ftrl,
        LanguageModel,
        LicenseScanner(),
        MultiIndex,
        PrefixForest,
        QualityModel,
    ]
    functions = [
        chunk_reuse.repair_joins,
        embedding_dedup._verify_candidates,
        hamming_trie._link_pair,
        neighbours._find_top_k_matches,
    ]
    payload = cloudpickle.dumps([*classes, *functions, simhash._fingerprint])
    script = "import pickle, sys; sys.modules['starmart'] = None; pickle.load(sys.stdin.buffer)"
    result = subprocess.run(
        [sys.executable, "-c", script], input=payload, capture_output=True, timeout=120
    )
    assert result.returncode == 0, result.stderr.decode()
