"""Buyer-level analytics. A buyer is identified by ``customer_unique_id`` and may have multiple accounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, count_if, datediff, lit

from starmart.functions.dates import day_of
from starmart.functions.money import (
    round_for_comparison,
    from_ticks,
    money_total,
    to_ticks,
)
from starmart.model.fact import with_customer_unique_id
from starmart.operators.graph import connected_components
from starmart.operators.joins import skew_join
from starmart.operators.ranking import compute_quantile_boundaries
from starmart.reports.business import compute_cohort_metrics
from starmart.runtime import materialize

RFM_LEVELS = 5


def cohort_retention(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly cohort retention by buyer, with cumulative revenue per cohort member."""
    metrics = compute_cohort_metrics(
        with_customer_unique_id(fact, customers), "customer_unique_id"
    )
    cumulative_ticks = F.sum(to_ticks("revenue")).over(
        Window.partitionBy("cohort_month").orderBy("months_since_first_order")
    )
    per_buyer = from_ticks(coalesce(cumulative_ticks, lit(0.0))) / col("cohort_size")
    return (
        metrics.withColumn("revenue_per_buyer", per_buyer)
        .drop("revenue")
        .withColumnRenamed("members", "buyer_count")
    )


def compute_rfm_measures(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each buyer's recency (in days, as of the latest purchase by any buyer), distinct orders and spend."""
    buyers = materialize(
        with_customer_unique_id(fact, customers)
        .groupBy("customer_unique_id")
        .agg(
            F.max(day_of("order_purchase_timestamp")).alias("last_day"),
            count_distinct("order_id").alias("order_count"),
            money_total("total_value").alias("spend"),
        )
    )
    recency = datediff(buyers.agg(F.max("last_day")).scalar(), "last_day")
    return buyers.select(
        "customer_unique_id", recency.alias("recency_days"), "order_count", "spend"
    )


def add_rfm_scores(measures: DataFrame) -> DataFrame:
    """Add a score from 1 to 5 for each RFM measure, based on the fraction of buyers who rank strictly lower.

    The score increases strictly above each quintile boundary, so only twelve boundaries are collected and no
    per-buyer ranking is needed.
    """
    metrics = {
        "recency_score": -col("recency_days").cast("double"),
        "frequency_score": col("order_count").cast("double"),
        "spend_score": round_for_comparison("spend"),
    }
    unpivoted = measures.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    boundaries = dict(
        compute_quantile_boundaries(unpivoted, ["score"], "merit", RFM_LEVELS).collect()
    )
    return measures.withColumns(
        {
            name: _quantile_score(metric, boundaries.get(name, []))
            for name, metric in metrics.items()
        }
    )


def resolve_identities(registrations: DataFrame) -> DataFrame:
    """Group accounts transitively linked by shared buyer ids, using the lowest account id as the group id.

    ``registrations`` contains every ``(customer_id, customer_unique_id)`` pair ever seen. Only accounts with multiple
    buyer ids link those ids, so connected components runs on that small subset of the data.
    """
    valid_registrations = registrations.where(col("customer_id").isNotNull())
    links = valid_registrations.select(
        "customer_id", col("customer_unique_id").alias("buyer")
    )
    anchors = links.groupBy("customer_id").agg(F.min("buyer").alias("node"))
    edges = materialize(skew_join(links.distinct(), anchors, "customer_id"))
    components = connected_components(
        edges.select(col("node").alias("a"), col("buyer").alias("b"))
    )

    person_id = coalesce("component", "node").alias("person")
    is_anchor = col("buyer").eqNullSafe(col("node")).alias("is_anchor")
    members = materialize(
        skew_join(edges, components, "node", "left").select(
            "customer_id", "buyer", person_id, is_anchor
        )
    )
    groups = members.groupBy("person").agg(
        F.min("customer_id").alias("group_id"),
        count_if("is_anchor").alias("accounts"),
        count_distinct("buyer").alias("buyer_ids"),
    )
    return skew_join(members.where("is_anchor"), groups, "person", "left").select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("accounts", lit(1)).alias("account_count"),
        coalesce("buyer_ids", lit(0)).alias("buyer_id_count"),
    )


def _quantile_score(metric: Column, boundaries: list[float]) -> Column:
    return sum(((metric > boundary).cast("int") for boundary in boundaries), lit(1))
