"""Boundary-case tests for the analytics queries, checked against hand-computed results."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, grouping_id

from starmart.analytics import baskets, buyers, logistics, sales
from starmart.quality import audit
from starmart.quality.profile import column_profile
from starmart.schemas import CLEAN_ORDER_SCHEMA, FACT, STAR_SCHEMAS
from starmart.session import temporary_settings
from tests.support import assert_rows, create_df, collect_plan_metrics, table


def create_star_df(spark, table_name, columns, rows):
    return table(
        spark,
        STAR_SCHEMAS[table_name],
        [dict(zip(columns.split(), row)) for row in rows],
    )


def test_30_day_window_excludes_orders_exactly_720_hours_old(spark):
    start = datetime(2024, 2, 20, 2, 30)
    window_end = start + timedelta(hours=720)
    purchase_times = {
        "a": start,
        "b": window_end - timedelta(seconds=1),
        "c": window_end,
        "d": window_end,
    }
    rows = [
        ("s", order_id, purchased_at, 10.0)
        for order_id, purchased_at in purchase_times.items()
    ]
    fact = create_star_df(
        spark, FACT, "seller_id order_id order_purchase_timestamp total_value", rows
    )
    running_totals = sales.seller_running_revenue(fact).select(
        "order_id", "running_revenue", "orders_30d"
    )
    assert_rows(
        running_totals, [("a", 10.0, 1), ("b", 20.0, 2), ("c", 40.0, 3), ("d", 40.0, 3)]
    )


def test_pareto_class_changes_when_preceding_share_equals_threshold(spark):
    rows = [
        ("a", 40.0),
        ("b", 40.0),
        ("c", 15.0),
        ("d", 5.0),
        (None, 9.0),
        ("free", 0.0),
    ]
    expected = [
        ("a", 40.0, 1, 0.4, "A"),
        ("b", 40.0, 2, 0.8, "A"),
        ("c", 15.0, 3, 0.95, "B"),
        ("d", 5.0, 4, 1.0, "C"),
    ]
    assert_rows(
        sales.product_pareto(
            create_star_df(spark, FACT, "product_id total_value", rows)
        ),
        expected,
    )


def test_cube_distinguishes_null_state_from_grand_total(spark):
    rows = [
        ("o1", "known", 2023, 1.0),
        ("o1", "known", 2023, 2.0),
        ("o2", "unknown", 2023, 4.0),
    ]
    fact = create_star_df(spark, FACT, "order_id customer_id year total_value", rows)
    customers = create_star_df(
        spark, "dim_customer", "customer_id customer_state", [("known", "AA")]
    )
    cube = sales.revenue_cube(
        fact, customers, create_star_df(spark, "dim_product", "", [])
    )
    by_state = cube.where("level IN (5, 7)").drop("year", "product_category_en")
    assert_rows(
        by_state, [(5, "AA", 2, 1, 3.0), (5, None, 1, 1, 4.0), (7, None, 3, 2, 7.0)]
    )


def test_cube_counts_each_order_once_per_subtotal(spark):
    cells = [
        (customer, product, year, 1.0)
        for customer in "ab?"
        for product in "pq?"
        for year in (2022, 2023, None)
    ]
    rows = [
        (order, *cell)
        for step, order in enumerate(["o1", "o2", None, "o3"], start=1)
        for cell in cells[::step]
    ]
    fact = create_star_df(
        spark, FACT, "order_id customer_id product_id year total_value", rows
    )
    customers = create_star_df(
        spark, "dim_customer", "customer_id customer_state", [("a", "AA"), ("b", "BB")]
    )
    products = create_star_df(
        spark,
        "dim_product",
        "product_id product_category_en",
        [("p", "toys"), ("q", "tools")],
    )
    joined_df = fact.join(customers, "customer_id", "left").join(
        products, "product_id", "left"
    )
    aggs = [grouping_id(), count("*"), count_distinct("order_id"), F.sum("total_value")]
    expected = [
        (row[3], *row[:3], *row[4:])
        for row in joined_df.cube(*sales.CUBE_DIMENSIONS).agg(*aggs).collect()
    ]
    assert_rows(sales.revenue_cube(fact, customers, products), expected)


def test_cube_peak_memory_per_order_is_bounded(spark):
    num_orders = 400_000
    columns = [
        "hex(id) AS order_id",
        "'c' AS customer_id",
        "'p' AS product_id",
        "int(id % 3) AS year",
    ]
    fact = spark.range(num_orders, numPartitions=1).selectExpr(
        *columns, "1d AS total_value"
    )
    customers = create_star_df(
        spark, "dim_customer", "customer_id customer_state", [("c", "AA")]
    )
    products = create_star_df(
        spark, "dim_product", "product_id product_category_en", [("p", "toys")]
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        assert (
            max(
                collect_plan_metrics(
                    sales.revenue_cube(fact, customers, products), "peakMemory"
                )
            )
            < 400 * num_orders
        )


def test_daily_trend_includes_empty_days_in_average_and_resets_ytd(spark):
    rows = [("a", datetime(2023, 12, 30, 23), 12.0), ("b", datetime(2024, 1, 6), 14.0)]
    fact = create_star_df(
        spark, FACT, "order_id order_purchase_timestamp total_value", rows
    )
    trend = sorted(sales.daily_trend(fact).collect())
    assert [day.avg_revenue_7d for day in trend[:4]] == [12.0, 6.0, 4.0, 3.0]
    assert_rows(
        trend[1::6],
        [
            (date(2023, 12, 31), 0, 0.0, 6.0, 12.0),
            (date(2024, 1, 6), 1, 14.0, 2.0, 14.0),
        ],
    )


def test_tied_buyers_share_lower_rfm_score(spark):
    rows = zip("abcde", [40, 30, 20, 10, 0], [1] * 5, [1.0, 5.0, 5.0, 5.0, 9.0])
    metrics = create_df(
        spark,
        "customer_unique_id string, recency_days int, order_count bigint, spend double",
        rows,
    )
    scores = buyers.add_rfm_scores(metrics).select(
        "customer_unique_id", "recency_score", "frequency_score", "spend_score"
    )
    assert_rows(
        scores,
        [
            ("a", 1, 1, 1),
            ("b", 2, 1, 2),
            ("c", 3, 1, 2),
            ("d", 4, 1, 2),
            ("e", 5, 1, 5),
        ],
    )


def test_p90_is_discrete_and_delivery_on_estimated_date_is_on_time(spark):
    estimated_date = datetime(2023, 1, 9)
    rows = [
        (
            customer_id,
            "s",
            days,
            estimated_date,
            datetime(2023, 1, days, 23),
            1.0 if days > 9 else 5.0,
        )
        for customer_id, num_items in (("ten", 10), ("eleven", 11))
        for days in range(1, num_items + 1)
    ]
    columns = """customer_id seller_id delivery_days order_estimated_delivery_date order_delivered_customer_date
                 review_score"""
    customers = create_star_df(
        spark,
        "dim_customer",
        "customer_id customer_state",
        [("ten", "AA"), ("eleven", "BB")],
    )
    sellers = create_star_df(
        spark, "dim_seller", "seller_id seller_state", [("s", None)]
    )
    lanes = logistics.delivery_by_lane(
        create_star_df(spark, FACT, columns, rows), customers, sellers
    )
    assert_rows(
        lanes,
        [
            (None, "AA", 10, 5.5, 9, 0.1, 1.0, 5.0),
            (None, "BB", 11, 6.0, 10, 2 / 11, 1.0, 5.0),
        ],
    )


def test_copurchase_counts_ignore_item_quantity(spark):
    products_by_order = {"1": "aab", "2": "ab", "3": "accc", "4": "d"}
    rows = [
        (order, product)
        for order, products in products_by_order.items()
        for product in products
    ]
    pairs = baskets.compute_copurchase_pairs(
        create_star_df(spark, FACT, "order_id product_id", rows)
    )
    assert_rows(pairs, [("a", "b", 2, 3, 2, 4 / 3)])


def test_payments_are_reconciled_to_the_cent(spark):
    item_rows = [
        ("exact", 0.1, 0.2),
        ("short", 5.0, None),
        ("over", 1.0, 1.0),
        ("unpaid", 3.0, 0.0),
        (None, 1.0, 0.0),
    ]
    paid_amounts = {"exact": 0.3, "short": 4.99, "over": 2.01, "stray": 7.0}
    payment_rows = [
        (order_id, "card", 1, amount) for order_id, amount in paid_amounts.items()
    ]
    items = create_df(
        spark, "order_id string, price double, freight_value double", item_rows
    )
    payment_schema = "order_id string, payment_type string, payment_installments int, payment_value double"
    payments = create_df(spark, payment_schema, payment_rows)
    mismatches = audit.find_payment_mismatches(items, payments).select(
        "order_id", "difference", "issue"
    )
    expected = [("short", -0.01, "underpaid"), ("over", 0.01, "overpaid")]
    expected += [("unpaid", None, "unpaid"), ("stray", None, "no_items")]
    assert_rows(mismatches, expected)


def test_duplicate_orders_and_items_cause_join_fan_out(spark):
    orders = table(
        spark,
        CLEAN_ORDER_SCHEMA,
        [{"order_id": "o", "order_purchase_timestamp": datetime(2023, 1, 1)}] * 2,
    )
    rows = [("o", 9.0, 1.0)] * 3 + [("o", 1.0, 0.0)]
    items = create_df(
        spark, "order_id string, price double, freight_value double", rows
    )
    assert_rows(
        audit.measure_duplicate_impact(items, orders), [(2023, 1, 8, 6, 62.0, 51.0)]
    )


def test_column_profile_distinguishes_null_from_empty_and_counts_code_points(spark):
    texts = [None, "", "x", "x", "X", "\N{GRINNING FACE}" * 2]
    df = create_df(spark, "a string, b string", [(text, None) for text in texts])
    assert_rows(
        column_profile({"t": df}), [("t", "a", 6, 1, 4, 2), ("t", "b", 6, 6, 0, None)]
    )
