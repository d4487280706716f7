"""Market basket analysis. Each order is one basket; quantities and duplicate rows are ignored."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, size, sort_array, try_divide

from starmart.model.fact import with_category
from starmart.operators.cooccurrence import find_frequent_pairs
from starmart.operators.graph import weighted_pagerank
from starmart.runtime import materialize


def compute_copurchase_pairs(fact: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two orders. ``lift`` is observed over expected co-occurrence."""
    lift_denominator = col("baskets_a").cast("double") * col("baskets_b")
    return find_frequent_pairs(fact, "order_id", "product_id").select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("shared").alias("pair_orders"),
        col("baskets_a").alias("orders_a"),
        col("baskets_b").alias("orders_b"),
        (col("shared").cast("double") * col("all_baskets") / lift_denominator).alias(
            "lift"
        ),
    )


def compute_copurchase_pagerank(pairs: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each product's PageRank in the :func:`compute_copurchase_pairs` graph, weighted by shared orders."""
    edges = pairs.select("product_a", "product_b", "pair_orders").toDF(
        "a", "b", "weight"
    )
    return weighted_pagerank(edges, iterations).toDF(
        "product_id", "neighbour_count", "score"
    )


def find_frequent_category_sets(
    fact: DataFrame,
    products: DataFrame,
    min_orders: int = 3,
    support_denominator: int = 2000,
) -> DataFrame:
    """Find category itemsets in at least ``min_orders`` baskets with support of at least ``1 / support_denominator``.

    Categories are deduplicated per basket, so basket size is bounded by the number of categories, even for large orders.
    """
    categories = collect_set("product_category_en").alias("items")
    order_categories = with_category(fact, products).groupBy("order_id").agg(categories)
    baskets = materialize(order_categories.select("items"))
    basket_count = baskets.count()
    min_count = max(min_orders, -(-basket_count // support_denominator))
    # FPGrowth rounds minSupport * basket_count up. Subtract 0.5 so floating-point error cannot raise the threshold.
    min_support = min(1.0, (min_count - 0.5) / max(basket_count, 1))
    itemsets = (
        FPGrowth(itemsCol="items", minSupport=min_support).fit(baskets).freqItemsets
    )
    return itemsets.where(col("freq") >= min_count).select(
        sort_array("items").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("order_count"),
        try_divide("freq", lit(basket_count)).alias("support"),
    )
