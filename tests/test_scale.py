"""Test query plan properties that only matter at scale, using small data and lowered Spark thresholds."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, md5, when

from starmart.loading import screening
from starmart.model.star import StarModel
from starmart.operators.cooccurrence import find_frequent_pairs
from starmart.operators.joins import skew_join
from starmart.operators.ordered import OrderedGroups
from starmart.operators.packing import rebalance_packed
from starmart.reports import business
from starmart.runtime import materialize
from starmart.schemas import FACT, RAW_SCHEMAS, STAR_SCHEMAS
from starmart.session import (
    SKEWED_BLOCK_SETTING,
    temporary_settings,
    warn_if_skew_undetectable,
)
from starmart.sources.parquet import read_star
from starmart.workbench import stored_star
from tests.support import executed_plan, initial_plan, collect_plan_metrics, write_files

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


def create_skewed_model(spark, hot_table, hot_column):
    """Build a model with 60,000 rows per extract, where a third of `hot_table` shares one `hot_column` value."""

    def generate_extract(name):
        columns = {column: md5(F.hex("id")) for column in RAW_SCHEMAS[name].names}
        columns |= {
            "order_purchase_timestamp": lit("2023-01-01"),
            "order_status": lit("delivered"),
        }
        columns |= dict.fromkeys(
            ["price", "payment_value", "payment_installments"],
            F.abs(F.hash("id")).cast("string"),
        )
        columns["review_score"] = lit("5")
        if name == hot_table:
            columns[hot_column] = when(col("id") % 3 == 0, md5(lit("0"))).otherwise(
                columns[hot_column]
            )
        return materialize(
            spark.range(60_000).withColumns(columns).select(*RAW_SCHEMAS[name].names)
        )

    return StarModel(generate_extract)


@pytest.fixture(scope="module")
def star(spark, odd_dir):
    return read_star(spark, stored_star(spark, odd_dir))


@pytest.mark.parametrize(
    ("hot_table", "split_joins"), [("raw_order_items", 1), ("raw_orders", 2)]
)
def test_fact_build_splits_skewed_order_key_in_every_affected_join(
    spark, hot_table, split_joins
):
    with temporary_settings(spark, LARGE_TABLE_SETTINGS):
        plan = executed_plan(
            create_skewed_model(spark, hot_table, "order_id").fact_orders
        )
    assert plan.count("skew=true") == split_joins


def test_fact_build_without_skew_shuffles_each_join_input_once(spark):
    with temporary_settings(spark, LARGE_TABLE_SETTINGS):
        assert (
            len(
                collect_plan_metrics(
                    create_skewed_model(spark, None, None).fact_orders,
                    "shuffleBytesWritten",
                )
            )
            == 3
        )


def test_rebalance_packed_reduces_shuffle_size_and_splits_skewed_partition(spark):
    df = spark.range(60_000).selectExpr(
        "md5(hex(id)) AS name", "greatest(id % 20, 10) AS month", "id / 4 AS price"
    )
    with temporary_settings(spark, LARGE_TABLE_SETTINGS):
        packed_df = rebalance_packed(df, ["month"])
        shuffle_bytes = [
            sum(collect_plan_metrics(variant_df, "shuffleBytesWritten"))
            for variant_df in (packed_df, df.hint("rebalance", "month"))
        ]
        assert "skewed" in executed_plan(packed_df)
    assert shuffle_bytes[0] < 0.7 * shuffle_bytes[1]


@pytest.mark.parametrize("chunk_bytes", [1, 10**6])
def test_rebalance_packed_preserves_values(spark, chunk_bytes):
    # The invalid UTF-8 is synthetic test data.
    df = spark.range(120, numPartitions=2).selectExpr(
        "nullif(id % 5, 0) AS month",
        "array('', NULL, 'é', string(X'FF00'))[id % 4] AS name",
        "array(0d, double('-0.0'), double('NaN'))[id % 3] AS price",
        "array(TIMESTAMP_NTZ '0001-01-01 00:00:00', TIMESTAMP_NTZ '2024-03-10 02:30:00.000001')[id % 2] AS time",
    )
    packed_df = rebalance_packed(df, ["month"], chunk_bytes)
    string_exprs = ["string(month)", "hex(name)", "string(price)", "string(time)"]
    actual, expected = (
        sorted(map(str, variant_df.selectExpr(*string_exprs).collect()))
        for variant_df in (packed_df, df)
    )
    assert actual == expected


@pytest.mark.parametrize("on_orders", [False, True])
def test_skewed_customer_key_is_split_after_dimension_deduplication(spark, on_orders):
    with temporary_settings(spark, LARGE_TABLE_SETTINGS):
        model = create_skewed_model(spark, "raw_orders", "customer_id")
        sales_df = (
            model.located_sales(reviewed=True) if on_orders else model.reviewed_sales
        )
        plan = executed_plan(business.revenue_by_state(sales_df, model.dim_customer))
    assert re.search(r"skew=true\) \[customer_id", plan)


def test_skew_is_detected_with_thousands_of_shuffle_partitions(spark):
    with temporary_settings(
        spark, LARGE_TABLE_SETTINGS | {"spark.sql.shuffle.partitions": 2500}
    ):
        assert "skew=true" in executed_plan(
            create_skewed_model(spark, "raw_order_items", "order_id").sales
        )


def test_warns_when_partition_count_prevents_skew_detection():
    with pytest.warns(UserWarning, match=SKEWED_BLOCK_SETTING):
        warn_if_skew_undetectable(
            SimpleNamespace(conf={"spark.sql.shuffle.partitions": "2001"})
        )


def test_skewed_group_is_split_into_balanced_slices(spark, many_partitions):
    df = spark.range(40_000).withColumn("key", greatest(col("id") - 30_000, lit(0)))
    slice_counts = (
        OrderedGroups.of(df, ["key"], ["id"]).sliced.groupBy("_slice").count().collect()
    )
    assert max(size for _, size in slice_counts) < 8_000


def test_find_frequent_pairs_avoids_pair_explosion_for_large_basket(spark):
    """Enumerating all pairs in a 200,000-item basket would produce twenty billion rows."""
    large_basket_df = spark.range(200_000).select(
        lit(-1).alias("basket"), col("id").alias("item")
    )
    small_baskets_df = spark.range(1000).select(
        floor(col("id") / 2).alias("basket"), col("id").alias("item")
    )
    assert (
        find_frequent_pairs(
            large_basket_df.union(small_baskets_df), "basket", "item"
        ).count()
        == 500
    )


def test_materialized_intermediates_have_accurate_size_estimates(spark):
    df = spark.range(10)
    for _ in range(4):
        df = materialize(skew_join(df, df, "id"))
    assert (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        < 100_000
    )


@pytest.mark.parametrize("name", business.REPORTS)
def test_reports_avoid_python_udfs_and_cross_joins(star, name):
    assert not re.search(
        "Python|Cartesian|NestedLoop", initial_plan(business.run_report(name, star))
    )


def test_report_prunes_columns_and_pushes_down_status_filter(star):
    plan = initial_plan(business.monthly_growth(star[FACT]))
    assert "EqualTo(order_status,delivered)" in plan
    assert "ReadSchema: struct<order_status:string,total_value:double>" in plan


def test_translation_table_is_broadcast_only_below_threshold(spark, odd_dir):
    assert "BroadcastHashJoin" in executed_plan(
        StarModel.open(spark, odd_dir).dim_product
    )
    with temporary_settings(spark, LARGE_TABLE_SETTINGS):
        assert "Broadcast" not in executed_plan(
            StarModel.open(spark, odd_dir).dim_product
        )


def test_fact_parsing_codegen_stays_below_jit_method_size_limit(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_codegen(validated_df):
        validated_df.explain("codegen")
        return validated_df

    monkeypatch.setattr(screening, "store_without_first_lines", explain_codegen)
    screening.validate_files(
        spark, write_files(tmp_path, {"fact.csv": "header\n"}), STAR_SCHEMAS[FACT]
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
