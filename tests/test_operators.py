"""Test relational operators against brute-force results on data with a hot key, null keys and ties."""

import math
import statistics
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, last, lead, rank, when

from starmart.operators.cooccurrence import find_frequent_pairs
from starmart.operators.graph import connected_components, weighted_pagerank
from starmart.operators.joins import skew_join
from starmart.operators.ordered import (
    GroupSum,
    NextValue,
    OrderedGroups,
    PreviousValue,
    RunningSum,
)
from starmart.operators.ranking import (
    exact_median,
    compute_quantile_boundaries,
    top_k_with_rank,
)
from starmart.operators.sampling import stratified_sample
from starmart.operators.selection import latest_per_key, deduplicate_by_key
from starmart.operators.sketches import heavy_hitters
from starmart.operators.temporal import as_of_join, build_version_history
from tests.support import assert_rows, create_df, initial_plan, collect_rows

INPUT_SCHEMA = "key string, at int, value int"


@pytest.fixture(scope="module")
def records():
    rng = Random(1)
    keys = ["hot"] * 20 + [None] * 8 + [f"k{i}" for i in range(12)]
    return [
        (rng.choice(keys), at, rng.choice([None, None, 1, 2, rng.randrange(200)]))
        for at in range(600)
    ]


def group_values_by_key(records):
    groups = defaultdict(list)
    for key, _, value in records:
        if value is not None:
            groups[key].append(value)
    return {key: sorted(values) for key, values in groups.items()}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, records, how):
    left = create_df(spark, INPUT_SCHEMA, records)
    right = create_df(
        spark,
        "key string, label string",
        [("hot", "a"), ("hot", "b"), ("k1", "c"), (None, "d")],
    )
    assert_rows(
        skew_join(left, right, "key", how), collect_rows(left.join(right, "key", how))
    )


@pytest.mark.parametrize(
    ("left_type", "right_type", "how"),
    [
        *(
            ("int", "bigint", how)
            for how in ("inner", "left", "left_semi", "left_anti")
        ),
        ("decimal(9,2)", "int", "inner"),
        ("bigint", "float", "inner"),
        ("string", "int", "inner"),
    ],
)
def test_skew_join_matches_regular_join_with_mixed_key_types(
    spark, left_type, right_type, how
):
    left, right = (
        create_df(spark, "key string", [[key] for key in keys]).select(
            col("key").cast(key_type)
        )
        for keys, key_type in (
            (["01", "2", "2", "3", None], left_type),
            (["1", "2", "4", None], right_type),
        )
    )
    joined_df = skew_join(left, right, "key", how)
    assert_rows(joined_df, collect_rows(left.join(right, "key", how)))
    assert "CASE" not in initial_plan(joined_df)


def test_null_safe_join_matches_null_keys(spark, records):
    matched_df = skew_join(
        create_df(spark, INPUT_SCHEMA, records),
        create_df(spark, "key string", [[None]]),
        "key",
        null_safe=True,
    )
    assert_rows(matched_df, [record for record in records if record[0] is None])


def test_deduplication_keeps_one_whole_row_per_key(spark):
    df = create_df(
        spark,
        INPUT_SCHEMA,
        [("a", 1, 9), ("a", 2, None), ("a", None, 5), (None, 3, 3), (None, 4, 1)],
    )
    assert_rows(deduplicate_by_key(df, "key"), [("a", None, 5), (None, 3, 3)])
    assert_rows(latest_per_key(df, ["key"], ["at"]), [("a", 2, None), (None, 4, 1)])


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_groups_match_window_functions(spark, records, many_partitions, keys):
    df = create_df(spark, INPUT_SCHEMA, records)
    value = col("value")
    at = col("at")
    sparse_col = when(at % 250 == 3, at)
    groups = OrderedGroups.of(df, keys, ["at"])
    assert groups.cut_groups
    result = groups.with_columns(
        so_far=RunningSum(at),
        total=GroupSum(at),
        before=PreviousValue(sparse_col),
        after=NextValue(value),
    )

    window = Window.partitionBy(*keys).orderBy("at")
    expected_df = df.select(
        "*",
        F.sum(at).over(window),
        F.sum(at).over(Window.partitionBy(*keys)),
        last(sparse_col, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lead(value).over(window),
    )
    assert_rows(result.rows, collect_rows(expected_df))


def test_top_k_with_rank_ranks_before_filtering(spark, records):
    df = create_df(spark, INPUT_SCHEMA, records)
    is_eligible = col("key").isin("k1", "k2")
    ranked_df = df.withColumn(
        "rank", rank().over(Window.orderBy(desc_nulls_last("value")))
    )
    expected = collect_rows(
        ranked_df.where(is_eligible).orderBy("rank", "at").limit(25)
    )
    assert_rows(
        top_k_with_rank(df, col("value"), "at", is_eligible, 25), expected, ordered=True
    )


def test_exact_median(spark, records, many_partitions):
    expected = [
        (key, float(statistics.median(values)))
        for key, values in group_values_by_key(records).items()
    ]
    assert_rows(
        exact_median(create_df(spark, INPUT_SCHEMA, records), ["key"], "value"),
        expected,
    )


def test_compute_quantile_boundaries(spark, records, many_partitions):
    expected = [
        (
            key,
            [
                values[math.ceil(len(values) * quintile / 5) - 1]
                for quintile in range(1, 5)
            ],
        )
        for key, values in group_values_by_key(records).items()
    ]
    assert_rows(
        compute_quantile_boundaries(
            create_df(spark, INPUT_SCHEMA, records), ["key"], "value", 5
        ),
        expected,
    )


def test_stratified_sample_is_exact_and_deterministic(spark, records, many_partitions):
    def draw_sample(rows, seed):
        return set(
            collect_rows(
                stratified_sample(
                    create_df(spark, INPUT_SCHEMA, rows), "key", "at", 10, seed
                )
            )
        )

    sample = draw_sample(records, 0)
    stratum_sizes = Counter(key for key, _, _ in records)
    assert Counter(row[0] for row in sample) == {
        key: math.ceil(size / 10) for key, size in stratum_sizes.items()
    }
    assert all(row[:3] in records and row[3] == stratum_sizes[row[0]] for row in sample)
    assert draw_sample(records[::-1], 0) == sample != draw_sample(records, 1)


def test_version_history_drops_consecutive_duplicates(spark, records, many_partitions):
    versions = defaultdict(list)
    for key, at, value in records:
        if not versions[key] or versions[key][-1][1] != value:
            versions[key].append((at, value))
    expected = [
        (key, value, version, valid_from, valid_to, valid_to is None)
        for key, states in versions.items()
        for version, ((valid_from, value), (valid_to, _)) in enumerate(
            zip(states, [*states[1:], (None, None)]), start=1
        )
    ]
    assert_rows(
        build_version_history(
            create_df(spark, INPUT_SCHEMA, records), "key", "at", ["value"]
        ),
        expected,
    )


def test_as_of_join_selects_version_valid_at_event_time(
    spark, records, many_partitions
):
    change_time = [at for key, at, _ in records if key == "hot"][200]
    versions = [
        ("hot", None, "first"),
        ("hot", change_time, None),
        ("k1", 300, "late"),
        (None, None, "nobody"),
    ]
    expected = []
    for key, at, value in records * 2:
        candidate_labels = [
            label
            for version_key, since, label in versions
            if key and version_key == key and (since or 0) <= at
        ]
        expected += [(key, at, value, label) for label in candidate_labels[-1:]]
    events_df = create_df(spark, INPUT_SCHEMA, records * 2)
    versions_df = create_df(spark, "key string, since int, label string", versions)
    assert_rows(as_of_join(events_df, versions_df, "key", "at", "since"), expected)


def test_heavy_hitters_detects_key_at_end_of_input(spark):
    row_id = col("id")
    key = (
        when(row_id >= 99_000, "late")
        .when(row_id % 250 == 0, "light")
        .when(row_id % 3 > 0, F.hex(row_id))
    )
    hot_keys = heavy_hitters(
        spark.range(100_000, numPartitions=2).select(key.alias("key")), ["key"], 0.01
    ).collect()
    assert [(row.key_value, row.total_rows) for row in hot_keys] == [("late", 100_000)]
    assert hot_keys[0].approx_rows == pytest.approx(1000, abs=100)


@pytest.mark.parametrize("block_size", [3, 1024])
def test_find_frequent_pairs_matches_brute_force(spark, block_size):
    rng = Random(2)
    baskets = [
        rng.sample(range(40), size)
        for size in [40, 25, 25, *(rng.randint(1, 4) for _ in range(60))]
    ]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    item_counts = Counter(item for _, item in rows)
    expected = [
        (a, b, count, item_counts[a], item_counts[b], len(baskets))
        for (a, b), count in pair_counts.items()
        if count > 1
    ]
    df = create_df(
        spark, "cart int, thing int", [*rows, *rows[:50], (None, 1), (99, None)]
    )
    assert_rows(find_frequent_pairs(df, "cart", "thing", block_size), expected)


def test_connected_components_on_long_chain_star_and_ring(spark):
    chain = [(node, node + 1) for node in range(299)]
    star = [(1000, node) for node in range(1001, 1300)]
    ring = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (2000, 2000)]
    nodes_by_component = defaultdict(list)
    edges_df = create_df(spark, "a int, b int", [*chain, *star, *ring, (5, None)])
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [*range(300)],
        [*range(1000, 1300)],
        [2000, 2001, 2002],
    ]


def test_weighted_pagerank(spark):
    edges = [(0, 1, 2), (0, 2, 5), (1, 2, 3), (2, 3, 9), (4, 5, 2)]
    adjacency = defaultdict(dict)
    for a, b, weight in edges:
        adjacency[a][b] = adjacency[b][a] = weight
    scores = dict.fromkeys(adjacency, 1 / 6)
    for _ in range(7):
        score_per_weight = {
            node: score / sum(adjacency[node].values())
            for node, score in scores.items()
        }
        scores = {
            node: 0.15 / 6
            + 0.85
            * sum(
                score_per_weight[neighbour] * weight
                for neighbour, weight in neighbours.items()
            )
            for node, neighbours in adjacency.items()
        }
    expected = [(node, len(adjacency[node]), score) for node, score in scores.items()]
    assert_rows(
        weighted_pagerank(
            create_df(spark, "a int, b int, weight int", edges), iterations=7
        ),
        expected,
    )
