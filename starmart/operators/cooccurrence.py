"""Exact frequent item pair mining that avoids generating every pair in each basket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starmart.operators.joins import skew_join
from starmart.runtime import materialize

BLOCK_SIZE = 1024


def find_frequent_pairs(
    df: DataFrame, basket_col: str, item_col: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return every pair of items that co-occur in at least two baskets.

    Returns ``item_a`` < ``item_b``, the ``shared`` basket count, ``baskets_a``, ``baskets_b`` and ``all_baskets``.

    Candidates come from a prefix filter (Chaudhuri, Ganti and Kaushik, 2006) that removes each item from its
    largest basket. A pair with two common baskets still co-occurs in the smaller one, so no pair is missed, while a
    basket that is the largest for all its items yields no candidates. Of the two baskets excluded for a pair, only
    the smaller can contain both items, so a single lookup completes the count.
    """
    basket_items = materialize(
        df.select(col(basket_col).alias("basket"), col(item_col).alias("item"))
        .dropna()
        .distinct()
    )
    basket_sizes = materialize(
        basket_items.groupBy("basket").agg(count("*").alias("size"))
    )
    with_sizes = skew_join(basket_items, basket_sizes, "basket")
    item_stats = with_sizes.groupBy("item").agg(
        count("*").alias("baskets"), F.max(struct("size", "basket")).alias("largest")
    )
    prefix_df = skew_join(with_sizes.where(col("size") > 1), item_stats, "item").where(
        "basket <> largest.basket"
    )

    candidates = _generate_item_pairs(prefix_df, block_size).groupBy("a", "b").count()
    a_is_smaller = col("a.largest") < col("b.largest")
    probes = candidates.withColumns(
        {
            "basket": least("a.largest", "b.largest")["basket"],
            "item": when(a_is_smaller, col("b.item")).otherwise(col("a.item")),
        }
    )
    joined = skew_join(
        probes, basket_items.withColumn("found", lit(1)), ["basket", "item"], "left"
    )
    return joined.select(
        col("a.item").alias("item_a"),
        col("b.item").alias("item_b"),
        (col("count") + coalesce("found", lit(0))).alias("shared"),
        col("a.baskets").alias("baskets_a"),
        col("b.baskets").alias("baskets_b"),
        lit(basket_sizes.count()).cast("bigint").alias("all_baskets"),
    ).where(col("shared") >= 2)


def _generate_item_pairs(prefix_df: DataFrame, block_size: int) -> DataFrame:
    """Return one ``(a, b)`` row for each co-occurrence of two prefix-filtered items in a basket.

    Each basket is hashed into blocks of about ``block_size`` items and grouped by block pair. This limits each
    group to two blocks and distributes the remaining items of a large basket across the cluster.
    """
    num_blocks = ceil(col("size") / block_size)
    replicated = prefix_df.select(
        "basket",
        struct("item", "baskets", "largest").alias("member"),
        pmod(xxhash64("item"), num_blocks).alias("block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("partner"),
    )
    block_pairs = replicated.groupBy(
        "basket",
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
    ).agg(collect_list(struct("member", "block")).alias("members"))
    return (
        block_pairs.withColumn("first", explode("members"))
        .select("low", "high", "first", explode("members").alias("second"))
        .where(
            "first.member.item < second.member.item AND (low = high OR first.block <> second.block)"
        )
        .select(col("first.member").alias("a"), col("second.member").alias("b"))
    )
