"""The subcommands, from files to files. All texts, vectors and chat turns are made up for the test."""

from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.llm import cli
from starmart.llm.sharding import read_rows_in_ranges
from tests.llm.support import junk, prose

CLEAN_DOC_IDS = range(90)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a command and returns its output rows; ``@name`` expands to ``tmp_path/name``."""

    def run_command(command_line, expected_status=0):
        args = cli.build_parser().parse_args(
            [arg.replace("@", f"{tmp_path}/") for arg in command_line.split()]
        )
        assert (args.run(spark, args) or 0) == expected_status
        return (
            None if args.command == "shard" else pq.read_table(args.output).to_pylist()
        )

    return run_command


@pytest.fixture
def store(tmp_path):
    return lambda name, rows: pq.write_table(
        pa.Table.from_pylist(rows), tmp_path / name
    )


@pytest.fixture
def docs(store):
    random, rows = Random(21), []
    for doc_id, lang in enumerate(["north", "south", "west"] * 40):
        text = (prose if doc_id in CLEAN_DOC_IDS else junk)(random, 50, lang)
        rows.append(
            {
                "doc_id": doc_id,
                "text": text,
                "lang": lang,
                "source": ["books", "web", None, "web"][doc_id % 4],
            }
        )
    store("docs", rows)
    return rows


def ids(rows):
    return sorted(row["doc_id"] for row in rows)


def test_saved_models_filter_documents_in_later_runs(run, store, docs):
    store(
        "labels",
        [
            {"doc_id": doc_id, "quality": int(doc_id in CLEAN_DOC_IDS)}
            for doc_id in ids(docs)
        ],
    )
    run("train-quality @docs @quality --labels @labels")
    run("train-language @docs @languages")
    assert ids(run("filter-quality @docs @good --model @quality")) == list(
        CLEAN_DOC_IDS
    )
    south_rows = run("filter-language @good @southern --model @languages --keep south")
    assert ids(south_rows) == list(CLEAN_DOC_IDS[1::3])
    assert all(
        row["quality_score"] >= 0.5 and row["language"]["lang"] == "south"
        for row in south_rows
    )

    with pytest.raises(ValueError, match="no model of this kind"):
        run("filter-quality @docs @unused --model @languages")
    with pytest.raises(ValueError, match="doesn't know"):
        run("filter-language @docs @unused --model @languages --keep east")


def test_encoded_documents_decode_and_mix_into_blocks_by_weight(run, docs):
    encoded = run("encode @docs @tokens")
    decoded = sorted(run("decode @tokens @texts"), key=lambda row: row["doc_id"])
    assert decoded == [
        {column: row[column] for column in ("doc_id", "source", "text")} for row in docs
    ]

    blocks = run(
        "mix @tokens @blocks --weight books=1 --weight web=3 --scale 0.5 --block-tokens 128"
    )
    assert [block["slot"] for block in blocks] == list(range(len(blocks)))
    assert sum(len(block["token_ids"]) != 128 for block in blocks) <= 2
    tokens_by_source = Counter(
        block["source"] for block in blocks for _ in block["token_ids"]
    )
    total_tokens = sum(len(row["token_ids"]) for row in encoded)
    assert tokens_by_source == {
        "books": round(total_tokens / 8),
        "web": round(3 * total_tokens / 8),
    }


def test_range_read_prunes_shards_using_manifest(spark, run, docs, tmp_path):
    run("shard @docs @sharded --shards 9 --by lang source")
    result_df = read_rows_in_ranges(
        spark,
        str(tmp_path / "sharded"),
        {"lang": ("south", "south"), "source": ("a", "c")},
    )
    assert ids(result_df.collect()) == ids(
        row for row in docs if (row["lang"], row["source"]) == ("south", "books")
    )
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() <= 4


def test_deduplicates_texts_and_detects_licenses(run, store):
    texts = [
        "Released under the MIT License.",
        "RELEASED under the MIT license.",
        "Nothing to declare here.",
    ]
    store(
        "docs", [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    )
    run("dedup-texts @docs @unique")
    assert {
        row["doc_id"]: row["licenses"] for row in run("find-licenses @unique @scanned")
    } == {0: ["mit"], 2: []}


def test_groups_near_duplicate_vectors_and_finds_nearest_neighbours(run, store):
    vectors = [[1.0, 0.0], [1.0, 0.1], [0.1, 1.0]]
    store(
        "vectors",
        [
            {"vec_id": vec_id, "embedding": vector}
            for vec_id, vector in enumerate(vectors)
        ],
    )
    groups = run("dedup-vectors @vectors @groups --min-cosine 0.9")
    assert {row["vec_id"]: row["component_id"] for row in groups} == {0: 0, 1: 0, 2: 2}
    neighbours = run(
        "search @vectors @found --queries @vectors --neighbours 1 --min-recall 1"
    )
    assert {row["query_id"]: row["vec_id"] for row in neighbours} == {0: 1, 1: 0, 2: 1}


def test_pack_chats_deduplicates_shared_prefix(run, store):
    turns = [
        (1, 0, "user", "Hello"),
        (2, 0, "user", "Hello"),
        (1, 1, "assistant", "Hi"),
        (2, 1, "assistant", "Yes"),
    ]
    store(
        "turns",
        [dict(zip(["conv_id", "turn", "role", "text"], turn)) for turn in turns],
    )
    (pack,) = run("pack-chats @turns @packs")
    assert [node["parent"] for node in pack["nodes"]] == [None, 0, 0]
