"""Test business report logic on fact tables small enough to verify by hand."""

from datetime import datetime

from starmart.reports import business
from starmart.schemas import FACT, STAR_SCHEMAS
from tests.support import assert_rows, create_df, table


def create_fact_df(spark, columns, rows):
    records = [
        {"order_status": "delivered", **dict(zip(columns.split(), row, strict=True))}
        for row in rows
    ]
    return table(spark, STAR_SCHEMAS[FACT], records)


def create_customers_df(spark, **state_by_customer):
    return create_df(
        spark, "customer_id string, customer_state string", state_by_customer.items()
    )


def test_revenue_by_state_averages_per_item_and_counts_rows_with_null_values(spark):
    rows = [
        ("o1", "a", 10.0, 5.0),
        ("o1", "a", 20.0, 5.0),
        ("o2", "a", 60.0, 2.0),
        ("o3", "b", None, None),
    ]
    fact_df = create_fact_df(
        spark,
        "order_id customer_id total_value review_score",
        [*rows, ("o4", "unknown", 99.0, 1.0)],
    )
    assert_rows(
        business.revenue_by_state(fact_df, create_customers_df(spark, a="AA", b="AA")),
        [("AA", 90.0, 3, 2, 30.0, 4.0)],
    )


def test_revenue_by_state_breaks_ties_by_name_with_nulls_last(spark):
    fact_df = create_fact_df(
        spark,
        "customer_id total_value",
        [("a", 0.3), ("b", 0.1), ("b", 0.2), ("c", 0.3), ("d", None)],
    )
    top_states_df = business.revenue_by_state(
        fact_df, create_customers_df(spark, a="BB", b="CC", c=None, d="AA"), top=3
    )
    assert [row.customer_state for row in top_states_df.collect()] == ["BB", "CC", None]


def test_top_category_per_state_excludes_untranslated_categories(spark):
    fact_df = create_fact_df(
        spark,
        "customer_id product_id total_value",
        [("a", "p", 5.0), ("a", "q", 5.0), ("a", "r", 99.0)],
    )
    categories = [("p", "toys"), ("q", "beds"), ("r", None)]
    products_df = create_df(
        spark, "product_id string, product_category_en string", categories
    )
    assert_rows(
        business.top_category_per_state(
            fact_df, create_customers_df(spark, a="AA"), products_df
        ),
        [("AA", "beds", 5.0)],
    )


def test_monthly_growth_compares_to_previous_month_with_sales(spark):
    sales = [(2022, 10, 800.0), (2023, 1, 801.0), (2023, 2, 0.0), (2023, 3, 5.0)]
    fact_df = create_fact_df(spark, "year month total_value", sales)
    expected = [
        (2022, 10, 800.0, None, None),
        (2023, 1, 801.0, 800.0, 0.13),
        (2023, 2, 0.0, 801.0, -100.0),
        (2023, 3, 5.0, 0.0, None),
    ]
    assert_rows(business.monthly_growth(fact_df), expected, ordered=True)


def test_status_filter_can_be_overridden_or_disabled(spark):
    fact_df = create_fact_df(
        spark,
        "order_status total_value",
        [("delivered", 1.0), ("Delivered", 2.0), (None, 4.0)],
    )
    revenues = [
        business.monthly_growth(fact_df, status).first().monthly_revenue
        for status in ("Delivered", None)
    ]
    assert revenues == [2.0, 7.0]


def test_segment_thresholds_are_exclusive_and_null_spend_is_casual(spark):
    rows = [("exact", "o1", 0.1)] * 20_000 + [
        ("above", "o2", 2000.0),
        ("above", "o3", 0.01),
        (None, "o4", None),
    ]
    segments_df = business.customer_segments(
        create_fact_df(spark, "customer_id order_id total_value", rows)
    )
    expected = [
        ("VIP", 1, 2000.01, 2000.01, 2.0),
        ("Premium", 1, 2000.0, 2000.0, 1.0),
        ("Casual", 1, None, None, 1.0),
    ]
    assert_rows(segments_df, expected, ordered=True)


def test_seller_scorecard_ranks_before_min_orders_filter_and_excludes_unreviewed_items(
    spark,
):
    rows = [("small", "o1", 99.0, 5.0, 1), ("a", "o9", 500.0, None, 1)]
    for seller in ("a", "b"):
        rows += [(seller, "o2", 5.0, 4.0, 2), (seller, "o3", 5.0, 4.25, 3)]
    fact_df = create_fact_df(
        spark, "seller_id order_id total_value review_score delivery_days", rows
    )
    sellers_df = create_df(
        spark,
        "seller_id string, seller_state string",
        [("small", "AA"), ("a", "AA"), ("b", None)],
    )
    expected = [("a", "AA", 10.0, 2, 4.13, 2.5, 2), ("b", None, 10.0, 2, 4.13, 2.5, 2)]
    assert_rows(
        business.seller_scorecard(fact_df, sellers_df, min_orders=2),
        expected,
        ordered=True,
    )


def test_cohort_retention_uses_calendar_months(spark):
    rows = [(customer, datetime(2023, 1, 31)) for customer in ("a", "b", "c", None)] + [
        ("a", datetime(2023, 2, 1))
    ] * 2
    retention_df = business.cohort_retention(
        create_fact_df(spark, "customer_id order_purchase_timestamp", rows)
    )
    assert_rows(
        retention_df,
        [
            (datetime(2023, 1, 1), 3, 0, 3, 100.0),
            (datetime(2023, 1, 1), 3, 1, 1, 33.33),
        ],
        ordered=True,
    )
