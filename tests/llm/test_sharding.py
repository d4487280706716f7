"""Test Hilbert curve indexing and sharding."""

import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, least, length, lit, md5, shiftright

from starmart.llm import corpus, queries
from starmart.llm.hilbert import hilbert_index
from starmart.llm.sharding import (
    HilbertLayout,
    read_rows_in_ranges,
    prune_shards,
    write_shards_with_manifest,
)
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import (
    assert_rows,
    list_data_files,
    create_df,
    initial_plan,
    sample_dir,
)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, axes, bits):
    coords = [
        (shiftright("id", axis * bits) % (1 << bits)).cast("int")
        for axis in range(axes)
    ]
    curve = sorted(
        spark.range(1 << axes * bits)
        .select(hilbert_index(coords, bits), array(*coords))
        .collect()
    )
    assert [index for index, _ in curve] == list(range(1 << axes * bits))
    assert all(
        sum(abs(a - b) for a, b in zip(cell, next_cell)) == 1
        for (_, cell), (_, next_cell) in pairwise(curve)
    )


def test_rejects_hilbert_index_that_overflows_long(spark):
    with pytest.raises(ValueError, match="63 bits"):
        hilbert_index([lit(0)] * 4, 16)


def test_written_shards_are_balanced_and_prunable_on_either_dimension(spark, tmp_path):
    docs_df = spark.range(4000).select(
        col("id").alias("doc_id"), F.hash("id").alias("x"), md5(F.hex("id")).alias("y")
    )
    layout = HilbertLayout.fit(docs_df, ["x", "y"], shards=48)
    manifest_df = layout.manifest(docs_df).cache()
    assert {row.rows for row in manifest_df.collect()} == {83, 84}

    layout.write(docs_df, str(tmp_path / "shards"))
    assert len(list_data_files(tmp_path)) == 48
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted(row.doc_id for row in written_rows) == list(range(4000))
    for column, (low, high) in {"x": (10**8, 2 * 10**8), "y": ("a1", "a5")}.items():
        candidate_shards = {
            row.shard
            for row in prune_shards(manifest_df, {column: (low, high)}).collect()
        }
        assert {
            row.shard for row in written_rows if low <= row[column] <= high
        } <= candidate_shards
        assert 0 < len(candidate_shards) <= 12


def test_assign_slots_handles_nulls_ties_duplicates_and_column_name_collisions(
    spark, many_partitions
):
    random = Random(1)
    texts = [*EDGE_CASE_TEXTS, *["text"] * 190]
    sources = ["hot"] * 4 + ["a", "b", None]
    rows = [
        (doc_id, text, random.choice(sources), "old", "mine")
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[20], (None, None, None, None, "mine")]
    docs_df = create_df(
        spark,
        "doc_id long, text string, weight string, slot string, _slice string",
        rows,
    )
    sharded_rows = (
        HilbertLayout.fit(docs_df, ["weight"], 5, least(length("text"), lit(9)))
        .assign_slots(docs_df)
        .collect()
    )

    assert_rows(
        [(*row[:3], row["_slice"]) for row in sharded_rows],
        [(*row[:3], "mine") for row in rows],
    )
    shard_counts = Counter(row.shard for row in sharded_rows)
    assert sorted((row.shard, row.slot) for row in sharded_rows) == [
        (shard, slot) for shard in range(5) for slot in range(shard_counts[shard])
    ]
    assert len({row.shard for row in sharded_rows if row.weight == "hot"}) >= 3
    assert len({row.shard for row in sharded_rows if row.doc_id == 20}) == 1


def test_empty_input_produces_no_shards(spark, tmp_path):
    docs_df = create_df(spark, "doc_id long, source string", [])
    layout = HilbertLayout.fit(docs_df, ["source"], 4)
    assert layout.assign_slots(docs_df).collect() == []
    write_shards_with_manifest(docs_df, layout, str(tmp_path))
    assert (
        read_rows_in_ranges(spark, str(tmp_path), {"source": ("a", "z")}).collect()
        == []
    )


def test_sample_data_shards_are_contiguous_and_byte_balanced_without_python_udfs(spark):
    data_dir = sample_dir("sf0.01")
    result_df = queries.hilbert_shards(spark, data_dir)
    assert not re.search("Python|Arrow|from_json", initial_plan(result_df))
    sharded_rows = sorted(
        result_df.collect(), key=lambda row: (row.curve_index, row.doc_id)
    )
    texts = {
        row.doc_id: row.text.encode()
        for row in corpus.read_documents(spark, data_dir).collect()
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_rows([row[:3] for row in sharded_rows], expected)
    assert all(
        prev_row[4:6] < next_row[4:6] for prev_row, next_row in pairwise(sharded_rows)
    )

    shard_bytes = defaultdict(int)
    for row in sharded_rows:
        shard_bytes[row.shard] += row.size
    mean_shard_bytes = sum(shard_bytes.values()) / 40
    max_row_bytes = max(row.size for row in sharded_rows)
    assert all(
        abs(shard_bytes[shard] - mean_shard_bytes) <= max_row_bytes
        for shard in range(40)
    )
