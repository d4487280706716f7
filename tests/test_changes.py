"""Tests for merging change feeds into target tables."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit, raise_error

from starmart.changes import customers, orders
from starmart.model.cleaning import clean_orders
from starmart.operators.merge import replace_by_key
from starmart.schemas import (
    INT,
    MONTH_COLUMNS,
    SOURCE_SCHEMAS,
    STAR_SCHEMAS,
    TEXT,
    struct_of,
)
from starmart.sources import storage
from starmart.sources.catalog import Warehouse
from starmart.sources.managed import ManagedTable, replace_table_data
from starmart.sources.parquet import ParquetTable, monthly_table, star_table
from tests.support import assert_rows, list_data_files, create_df, table


def order(order_id, purchase_date, status="new"):
    return {
        "order_id": order_id,
        "order_purchase_timestamp": purchase_date,
        "order_status": status,
    }


def message(update_id, hour, **values):
    return {
        "update_id": update_id,
        "changed_at": datetime(2024, 9, 1, hour),
        "is_deleted": False,
        **values,
    }


@pytest.fixture
def stored_orders(spark, tmp_path):
    rows = [
        order("kept", "2023-01-01"),
        order(None, "2023-02-02"),
        order("deleted", "2023-03-01"),
    ]
    rows += [order("moved", "2023-02-01")] * 2
    target = orders.orders_table(spark, str(tmp_path / "orders"))
    orders.overwrite_orders(
        target, clean_orders(table(spark, SOURCE_SCHEMAS["raw_orders"], rows))
    )
    return target


def test_order_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path, stored_orders
):
    messages = [
        message(2, 5, **order("moved", "2023-04-01", "latest")),
        message(1, 5, **order("moved", "2023-05-01", "same moment, sent earlier")),
        message(3, 4, **order("moved", "2023-06-01", "sent late")),
        message(4, 9, **order("kept", "someday")),
        message(5, 1, order_id="deleted", is_deleted=True),
        message(6, 1, order_id="never stored", is_deleted=True),
    ]
    feed_df = table(spark, SOURCE_SCHEMAS["order_updates"], messages * 2)
    quarantine_path = str(tmp_path / "quarantine")
    january_files = list_data_files(tmp_path / "orders" / "year=2023" / "month=1")

    for expected_months in ([2, 3, 4], [4]):
        rewritten_partitions = orders.merge_order_feed(
            stored_orders, feed_df, quarantine_path
        )
        assert rewritten_partitions == [
            f"year=2023/month={month}" for month in expected_months
        ]
        merged_df = stored_orders.read().select(
            "order_id", "order_status", "update_id", "month"
        )
        assert_rows(
            merged_df,
            [
                ("kept", "new", None, 1),
                (None, "new", None, 2),
                ("moved", "latest", 2, 4),
            ],
        )
        assert_rows(spark.read.parquet(quarantine_path).select("update_id"), [(4,)])
    assert january_files and january_files <= list_data_files(tmp_path / "orders")


def test_replace_by_key_prunes_partitions_when_key_includes_partition_columns(
    spark, tmp_path
):
    schema = "name string, value int, year int, month int"
    target = monthly_table(spark, str(tmp_path), struct_of(name=TEXT, value=INT))
    target.overwrite(
        create_df(
            spark, schema, [("a", 1, 2023, 1), (None, 2, 2023, 2), ("b", 3, 2023, 2)]
        )
    )
    # Corrupt the January partition so that any attempt to read it fails.
    for file in list_data_files(tmp_path / "year=2023" / "month=1"):
        file.write_text("not Parquet")
    replace_by_key(
        target,
        ["year", "month", "name"],
        create_df(spark, schema, [(None, 9, 2023, 2)]),
    )
    assert_rows(
        target.read().where("month = 2"), [(None, 9, 2023, 2), ("b", 3, 2023, 2)]
    )


def test_customer_merge_upserts_full_rows_and_is_idempotent(spark, tmp_path):
    target = star_table(spark, str(tmp_path), "dim_customer")
    rows = [
        {"customer_id": key, "customer_state": "AA"}
        for key in ("same", "nulled", "quiet", None)
    ]
    target.overwrite(table(spark, STAR_SCHEMAS["dim_customer"], rows))
    messages = [
        message(1, 1, **rows[0]),
        message(2, 1, customer_id="nulled"),
        message(3, 1, customer_id="new"),
    ]
    feed_df = table(spark, SOURCE_SCHEMAS["customer_updates"], messages)

    unchanged_rows = [(key, "AA", "unchanged") for key in ("same", "quiet", None)]
    for nulled_change, new_change in (
        ("updated", "inserted"),
        ("unchanged", "unchanged"),
    ):
        merged_df = customers.merge_customer_feed(target, feed_df).select(
            "customer_id", "customer_state", "change"
        )
        assert_rows(
            merged_df,
            [
                *unchanged_rows,
                ("nulled", None, nulled_change),
                ("new", None, new_change),
            ],
        )


def test_merge_rejects_target_with_incomplete_write(spark, tmp_path):
    target = star_table(spark, str(tmp_path), "dim_customer")
    (tmp_path / "dim_customer" / "_temporary").mkdir(parents=True)
    feed_df = table(
        spark, SOURCE_SCHEMAS["customer_updates"], [message(1, 1, customer_id="new")]
    )
    with pytest.raises(FileNotFoundError, match="no finished write"):
        customers.merge_customer_feed(target, feed_df)


@pytest.mark.parametrize("step", [1, -1])
def test_merge_result_is_independent_of_batch_order(
    spark, tmp_path, stored_orders, step
):
    older = [
        message(3, 1, **order("moved", "2023-02-01", "shipped")),
        message(4, 1, **order("deleted", "2023-03-01")),
    ]
    newer = [message(1, 2, **order("moved", "2023-02-01", "delivered"))]
    newer += [message(2, 2, order_id="deleted", is_deleted=True)]
    for batch in [older, newer][::step]:
        feed_df = table(spark, SOURCE_SCHEMAS["order_updates"], batch)
        orders.merge_order_feed(stored_orders, feed_df, str(tmp_path / "quarantine"))
    expected = [("kept", "new"), (None, "new"), ("moved", "delivered")]
    assert_rows(stored_orders.read().select("order_id", "order_status"), expected)


def test_stale_customer_update_rewrites_no_files(spark, tmp_path):
    target = star_table(spark, str(tmp_path), "dim_customer")
    target.overwrite(table(spark, target.schema, []))
    file_listings = []
    for update in (
        message(1, 9, customer_id="c", customer_state="now"),
        message(2, 1, customer_id="c"),
    ):
        customers.merge_customer_feed(
            target, table(spark, SOURCE_SCHEMAS["customer_updates"], [update])
        )
        file_listings.append(list_data_files(target.path))
    assert file_listings[0] == file_listings[1]
    assert_rows(target.read().select("customer_id", "customer_state"), [("c", "now")])


def test_failed_rewrite_preserves_existing_rows(spark, tmp_path):
    target = ParquetTable(spark, str(tmp_path / "odd name 100%"), struct_of(name=TEXT))
    target.overwrite(create_df(spark, "name string", [["a"], ["b"]]))
    with pytest.raises(Exception, match="made up"):
        replace_table_data(
            target,
            target.read().withColumn(
                "name", raise_error(lit("made up for the test")).cast("string")
            ),
        )
    for predicate, expected in (("name = 'a'", [("a",)]), ("name = 'c'", [])):
        replace_table_data(target, target.read().where(predicate))
        assert_rows(spark.read.parquet(target.path), expected)
    assert [path.name for path in tmp_path.iterdir()] == ["odd name 100%"]


def test_replace_by_key_drops_empty_partition_of_managed_table(spark):
    df = create_df(
        spark, "name string, year int, month int", [("a", 2023, 1), ("b", 2023, 2)]
    )
    target = ManagedTable.declare(
        Warehouse.scratch(spark), "things", df.schema, MONTH_COLUMNS
    )
    target.overwrite(df)
    replace_by_key(target, ["name"], df.where("name = 'b'").withColumn("month", lit(3)))
    assert storage.list_folders(spark, storage.join(target.path, "year=2023")) == [
        "month=1",
        "month=3",
    ]
    assert_rows(target.warehouse.read("things"), [("a", 2023, 1), ("b", 2023, 3)])
