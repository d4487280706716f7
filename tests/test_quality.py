"""Test that each data quality check detects an injected, synthetic defect."""

from starmart.model.star import StarModel
from starmart.quality import audit, diagnostics, queries
from starmart.quality.contents import compare_contents
from starmart.quality.integrity import find_key_conflicts, count_key_violations
from starmart.schemas import FACT, STAR_SCHEMAS
from tests.support import (
    assert_rows,
    create_df,
    collect_rows,
    select,
    table,
    write_sources,
)


def test_counts_null_duplicate_and_orphan_keys(spark):
    customer_ids = {
        "dim_customer": ["a", "a", "a", None, None],
        FACT: ["a", "ghost", "ghost", None],
    }
    star = {
        name: table(
            spark,
            schema,
            [{"customer_id": value} for value in customer_ids.get(name, [])],
        )
        for name, schema in STAR_SCHEMAS.items()
    }
    results = collect_rows(count_key_violations(star))
    expected = [
        ("dim_customer", "null_key", 2),
        ("dim_customer", "repeated_key", 1),
        (FACT, "orphan_customer_id", 2),
    ]
    assert len(results) == 12
    assert_rows([result for result in results if result[2]], expected)


def test_key_conflicts_ignore_exact_duplicates_but_flag_null_mismatches(spark):
    rows = [("copy", "x", "y")] * 2 + [
        ("torn", "x", "y"),
        ("torn", "x", "y"),
        ("torn", "x", None),
    ]
    assert_rows(
        find_key_conflicts(
            create_df(spark, "id string, a string, b string", rows), "id"
        ),
        [("torn", 3, 2, "b")],
    )


def test_join_coverage_counts_fan_out_from_duplicate_keys(spark):
    fact_df, dim_df = (
        create_df(spark, "key string", [[key] for key in keys])
        for keys in (["a", "a", "b", None], "aaa")
    )
    assert_rows(diagnostics.join_coverage(fact_df, dim_df, "key"), [(6,)])


def test_reconcile_counts_flags_table_missing_on_either_side(spark):
    actual_df = create_df(
        spark, "table_name string, row_count bigint", [("a", 2), ("b", 1)]
    )
    expected_df = create_df(
        spark, "table_name string, row_count bigint", [("a", 2), ("c", 4)]
    )
    expected_results = [
        ("a", 2, 2, 0, True),
        ("b", 0, 1, 1, False),
        ("c", 4, 0, -4, False),
    ]
    assert_rows(diagnostics.reconcile_counts(actual_df, expected_df), expected_results)


def test_compare_contents_ignores_row_order_but_detects_changed_values(spark):
    schema = "same string, changed double, doubled int"
    expected_df = create_df(
        spark, schema, [("a", 1.0, 1), ("b", 2.0, 1), (None, None, 2), ("c", 3.0, 2)]
    )
    actual_df = create_df(
        spark,
        schema,
        [("c", 3.0, 2), (None, None, 2), ("b", 2.0000001, 2), ("a", 1.0, 2)],
    )
    expected_results = [
        ("t", "same", 3, 3, True),
        ("t", "changed", 3, 3, False),
        ("t", "doubled", 4, 4, False),
    ]
    assert_rows(
        compare_contents({"t": expected_df}, {"t": actual_df}), expected_results
    )


def test_compare_contents_detects_values_swapped_between_rows(spark):
    schema = "order_id string, order_item_id int, price double"
    expected_df, actual_df = (
        create_df(spark, schema, [("o", 1, price1), ("o", 2, price2)])
        for price1, price2 in ((1, 2), (2, 1))
    )
    comparison_df = compare_contents({FACT: expected_df}, {FACT: actual_df}).select(
        "column_name", "intact"
    )
    assert_rows(
        comparison_df, [("order_id", True), ("order_item_id", True), ("price", False)]
    )


def test_dropped_rows_are_quarantined_unchanged(spark, tmp_path):
    items = [("o", "1"), ("o", "free"), ("ghost", " 2 "), (None, "3")]
    data_dir = write_sources(
        tmp_path / "data",
        raw_orders=[{"order_id": "o", "order_purchase_timestamp": "2023-01-01"}] * 2,
        raw_order_items=[
            {"order_id": order_id, "price": price} for order_id, price in items
        ],
    )
    counts_df = audit.audit_dropped_rows(
        StarModel.open(spark, data_dir), str(tmp_path / "lost")
    )
    item_outcomes = [
        ("raw_order_items", "used", 1),
        ("raw_order_items", "bad_price", 1),
        ("raw_order_items", "no_order", 2),
    ]
    assert_rows(counts_df, [("raw_orders", "used", 2), *item_outcomes])
    quarantined_df = spark.read.parquet(
        str(tmp_path / "lost" / "raw_order_items")
    ).select("order_id", "price", "outcome")
    assert_rows(
        quarantined_df,
        [
            ("o", "free", "bad_price"),
            ("ghost", " 2 ", "no_order"),
            (None, "3", "no_order"),
        ],
    )
