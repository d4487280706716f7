"""Tests for the ML models: quality against simple baselines on held-out purchases, and invariants on edge cases."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when

from starmart.learning import queries, recommendations
from starmart.learning.forecast import forecast_category_demand
from starmart.learning.order_models import predict_delivery_days, predict_low_reviews
from starmart.learning.recommendations import (
    BEST_SELLER_BONUS,
    SHRINKAGE,
    neighbours,
    recommend,
)
from starmart.learning.segments import cluster_buyers
from starmart.model.star import StarModel
from tests.support import (
    assert_rows,
    create_df,
    collect_plan_metrics,
    sample_dir,
    select,
)

CUTOFF = queries.TRAINING_CUTOFF
PURCHASE_SCHEMA = (
    "customer_id string, product_id string, order_purchase_timestamp timestamp_ntz"
)


@pytest.fixture(scope="module")
def sample():
    return sample_dir("sf0.1")


def products_by_customer(data_dir, period_filter):
    statement = f"""SELECT customer_id, list(product_id) FROM delivered_items
                    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND {period_filter} GROUP BY 1"""
    return {
        customer: set(products) for customer, products in select(data_dir, statement)
    }


def validate_recommendations(result_df, purchased):
    """Check that each customer gets up to ten unpurchased products ranked by score, and return them by customer."""
    catalogue = set().union(*purchased.values())
    customer_rows = defaultdict(list)
    for row in sorted(result_df.collect()):
        customer_rows[row.customer_id].append(row)
    assert customer_rows.keys() <= purchased.keys()
    recommended = {
        customer: {row.product_id for row in customer_rows[customer]}
        for customer in purchased
    }
    for customer, products in purchased.items():
        expected_count = min(10, len(catalogue) - len(products))
        scores = [row.score for row in customer_rows[customer]]
        assert [row.position for row in customer_rows[customer]] == list(
            range(1, expected_count + 1)
        )
        assert (
            len(recommended[customer] - products) == expected_count
            and recommended[customer] <= catalogue
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
    return recommended


def update_scored_orders(fact_df, column, value):
    is_scored = F.min("year").over(Window.partitionBy("order_id")) >= CUTOFF.year
    return fact_df.withColumn(column, when(is_scored, value).otherwise(col(column)))


def test_delivery_predictions_have_no_target_leakage(spark, odd_dir):
    model = StarModel.open(spark, odd_dir)
    perturbed_df = update_scored_orders(
        model.delivered_sales, "delivery_days", col("delivery_days") * 3
    )
    baseline_predictions, perturbed_predictions = (
        dict(
            predict_delivery_days(fact_df, model.dim_customer, model.dim_seller, CUTOFF)
            .drop("actual_days")
            .collect()
        )
        for fact_df in (model.delivered_sales, perturbed_df)
    )
    assert baseline_predictions and all(
        0 <= days < math.inf for days in baseline_predictions.values()
    )
    assert perturbed_predictions == pytest.approx(baseline_predictions)


def test_predicts_delivery_times_longer_than_one_year(spark, odd_dir):
    model = StarModel.open(spark, odd_dir)
    delayed_df = model.delivered_sales.withColumn(
        "delivery_days", 399 + pmod(F.hash("order_id"), 3)
    )
    scored = predict_delivery_days(
        delayed_df, model.dim_customer, model.dim_seller, CUTOFF
    ).collect()
    assert scored and all(390 < row.predicted_days < 410 for row in scored)


def test_low_review_model_meets_auc_threshold(spark, sample):
    scored = pd.DataFrame(
        queries.low_review_model(spark, sample).collect(),
        columns=["order", "is_low", "chance"],
    )
    num_pos = scored.is_low.sum()
    num_neg = (~scored.is_low).sum()
    auc = (scored.chance.rank()[scored.is_low].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )
    assert auc >= 0.75


def test_low_review_predictions_are_empty_for_single_class_training_data(
    spark, odd_dir
):
    fact_df = StarModel.open(spark, odd_dir).reviewed_sales.where(
        "review_score > 2 OR year >= 2024"
    )
    assert predict_low_reviews(fact_df, CUTOFF).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_clusters_are_compact_and_converged(spark, scale):
    buyers = queries.customer_clusters(spark, sample_dir(scale)).collect()
    points = np.array([row[1:4] for row in buyers])
    labels = np.array([row.cluster for row in buyers])
    assert set(labels) == {0, 1, 2, 3}
    assert np.allclose(points.mean(axis=0), 0) and np.allclose(points.std(axis=0), 1)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(points)), labels].sum()
        <= 0.5 * (points**2).sum()
    )


def test_buyers_with_identical_features_share_a_cluster(spark):
    schema = (
        "customer_unique_id string, recency_days int, order_count bigint, spend double"
    )
    rfm_df = create_df(
        spark, schema, [("a", 3, 1, -5.0), ("b", 3, 1, 0.0), ("c", 3, 1, 9.0)]
    )
    a, b, c = sorted(cluster_buyers(rfm_df).collect())
    assert a[1:] == b[1:] and a.cluster != c.cluster
    assert c[1:4] == (0, 0, pytest.approx(math.sqrt(2)))


def test_recommends_remaining_products_when_most_are_already_purchased(spark):
    products = [f"p{i:03}" for i in range(200)]
    purchased = {
        "reseller": set(products[:197]),
        "everything": set(products),
        "newcomer": {"p000"},
    }
    rows = [
        (customer, product, datetime(2023, 1, 1))
        for customer, basket in purchased.items()
        for product in basket
    ]
    assert validate_recommendations(
        recommend(create_df(spark, PURCHASE_SCHEMA, rows)), purchased
    )["reseller"] == set(products[197:])


def test_neighbours_are_exact_for_long_purchase_history(spark, many_partitions):
    history = Random(1).sample(range(12_000), 12_000)
    rows = [("reseller", rank, 1, position) for position, rank in enumerate(history)]
    pairs_df = neighbours(
        create_df(spark, "customer_id string, rank long, buyers long, since int", rows),
        context=3,
    )
    expected = [
        pair
        for offset in (1, 2, 3)
        for a, b in zip(history, history[offset:])
        for pair in ((a, b), (b, a))
    ]
    assert sorted(pairs_df.select("rank", "next").collect()) == sorted(expected)


def test_recommendations_match_brute_force_scoring(spark):
    rng = Random(2)
    baskets = [
        [0, *rng.sample(range(1, 80), rng.choice([1, 2, 3, 30]))] for _ in range(120)
    ]
    buyer_counts = Counter(product for basket in baskets for product in basket)
    rank = {
        product: pos
        for pos, product in enumerate(
            sorted(buyer_counts, key=lambda p: (-buyer_counts[p], p)), start=1
        )
    }
    cooccurrences = Counter(
        (a, b)
        for basket in baskets
        for i, a in enumerate(basket)
        for b in basket[max(0, i - 2) : i + 3]
        if a != b
    )
    expected = []
    for customer, basket in enumerate(baskets):
        affinities = {
            item: max(
                cooccurrences[p, item] / (buyer_counts[p] + SHRINKAGE) for p in basket
            )
            for item in buyer_counts.keys() - basket
        }
        scores = {
            item: affinity + BEST_SELLER_BONUS / rank[item]
            for item, affinity in affinities.items()
        }
        top_items = sorted(scores, key=lambda item: (-scores[item], rank[item]))[:3]
        expected += [
            (str(customer), pos, f"{item:02}", scores[item])
            for pos, item in enumerate(top_items, start=1)
        ]
    days = [datetime(2023, 1, day) for day in range(1, 32)]
    rows = [
        (str(n), f"{product:02}", day)
        for n, basket in enumerate(baskets)
        for product, day in zip(basket, days)
    ]
    assert_rows(
        recommend(create_df(spark, PURCHASE_SCHEMA, rows), n=3, context=2), expected
    )


def generate_purchases(spark, customers, each, products):
    rng = Random(3)
    baskets = (
        enumerate(rng.sample(range(products), each), start=1) for _ in range(customers)
    )
    rows = [
        (str(n), str(product), datetime(2023, 1, day))
        for n, basket in enumerate(baskets)
        for day, product in basket
    ]
    return create_df(spark, PURCHASE_SCHEMA, rows)


def test_recommend_does_not_shuffle_one_record_per_candidate(spark):
    recommendations_df = recommend(
        generate_purchases(spark, customers=1000, each=12, products=100), n=3, context=1
    )
    assert (
        max(collect_plan_metrics(recommendations_df, "shuffleRecordsWritten"))
        <= 2 * 1000 * 12
    )


def test_recommendations_are_independent_of_bucket_and_chunk_sizes(spark, monkeypatch):
    purchases_df = generate_purchases(spark, customers=40, each=20, products=70)
    expected = [tuple(row) for row in recommend(purchases_df, n=3).collect()]
    monkeypatch.setattr(recommendations, "VOTES_PER_LANE", 50)
    monkeypatch.setattr(recommendations, "RUN_LENGTH", 2)
    assert_rows(recommend(purchases_df, n=3), expected)


@pytest.mark.parametrize("weeks_known", [1, 5])
def test_constant_demand_forecast_ignores_data_after_cutoff(spark, weeks_known):
    sunday = datetime(2024, 6, 30, 23, 59)
    rows = [("c", "p", sunday - timedelta(weeks=lag)) for lag in range(weeks_known)] * 3
    rows += [("c", product, datetime(2024, 7, 1)) for product in ["p"] * 50 + ["new"]]
    products_df = create_df(
        spark,
        "product_id string, product_category_en string",
        [("p", "toys"), ("new", "beds")],
    )
    forecast_df = forecast_category_demand(
        create_df(spark, PURCHASE_SCHEMA, rows), products_df, date(2024, 7, 1), weeks=2
    )
    assert_rows(
        forecast_df,
        [("toys", date(2024, 7, 1), 50, 3.0), ("toys", date(2024, 7, 8), 0, 3.0)],
    )
