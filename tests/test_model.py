"""The rules of the star schema, on rows small enough to check by hand. Their bad values are made up for the tests."""

from datetime import date

import pytest

from starmart.model.star import StarModel
from starmart.schemas import RAW_SCHEMAS, STAR_SCHEMAS
from tests.support import assert_rows, table

ORDER = {"order_id": "o", "order_purchase_timestamp": "2023-01-01 23:59:00"}
ITEM = {"order_id": "o", "price": "10", "freight_value": "2.5"}


def create_model(spark, **tables):
    return StarModel(lambda name: table(spark, RAW_SCHEMAS[name], tables.get(name, [])))


def payment(payment_type, installments, value):
    return {
        "order_id": "o",
        "payment_type": payment_type,
        "payment_installments": installments,
        "payment_value": value,
    }


def test_tables_match_declared_schemas(spark):
    for name, df in create_model(spark).tables().items():
        assert df.schema.simpleString() == STAR_SCHEMAS[name].simpleString()


def test_table_lookup_rejects_non_star_tables(spark):
    with pytest.raises(ValueError, match="orders"):
        create_model(spark).table("orders")


def test_payment_and_review_aggregates_join_to_items_without_fan_out(spark):
    model = create_model(
        spark,
        raw_orders=[ORDER],
        raw_order_items=[ITEM, ITEM],
        raw_payments=[
            payment("cash", "1", "5"),
            payment("card", "3", "20"),
            payment("voucher", "2", "1.2.3"),
            payment("refund", "9", "-4"),
        ],
        raw_reviews=[
            {"order_id": "o", "review_score": score}
            for score in ("4", "5", "1.0", "1\n")
        ],
    )
    result_df = model.fact_orders.select(
        "payment_type", "total_payment_value", "total_installments", "review_score"
    )
    assert_rows(result_df, [("card", 25.0, 6, 4.5)] * 2)


def test_duplicate_orders_fan_out_items_and_unmatched_rows_are_dropped(spark):
    orders = [ORDER, ORDER, ORDER | {"order_id": None}, {"order_id": "undated"}]
    items = [
        ITEM,
        ITEM | {"price": "0"},
        ITEM | {"order_id": None},
        ITEM | {"order_id": "undated"},
    ]
    fact_df = create_model(spark, raw_orders=orders, raw_order_items=items).fact_orders
    assert_rows(fact_df.select("order_id", "total_value"), [("o", 12.5)] * 2)


def test_row_with_invalid_freight_is_retained_and_delivery_uses_calendar_days(spark):
    order = ORDER | {"order_delivered_customer_date": "2023-01-02 00:01:00"}
    fact_df = create_model(
        spark, raw_orders=[order], raw_order_items=[ITEM | {"freight_value": "free"}]
    ).fact_orders
    assert_rows(
        fact_df.select("total_value", "delivery_days", "date_id", "year", "month"),
        [(None, 1, 20230101, 2023, 1)],
    )


def test_new_year_sunday_is_weekday_one_of_iso_week_52(spark):
    dim_date_df = create_model(spark, raw_orders=[ORDER, ORDER]).dim_date
    assert_rows(dim_date_df, [(20230101, date(2023, 1, 1), 2023, 1, 1, 1, 1, 52)])


def test_dim_product_deduplicates_by_min_translation_and_min_numeric_measure(spark):
    products = [
        {
            "product_id": "p",
            "product_category_name": "local",
            "product_weight_g": "10",
            "product_photos_qty": "1",
        },
        {
            "product_id": "p",
            "product_category_name": "local",
            "product_weight_g": "9",
            "product_photos_qty": "2.7",
        },
        {"product_id": "q", "product_category_name": "Local"},
    ]
    translations = [
        {"product_category_name": "local", "product_category_name_english": name}
        for name in ("b", "a")
    ]
    dim_product_df = create_model(
        spark, raw_products=products, raw_category_translation=translations
    ).dim_product
    result_df = dim_product_df.select(
        "product_id", "product_category_en", "product_weight_g", "product_photos_qty"
    )
    assert_rows(result_df, [("p", "a", 9.0, 2), ("q", None, None, None)])
