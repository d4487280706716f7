"""Product recommendations from an item-to-item nearest-neighbour model (Deshpande and Karypis, 2004).

Two products co-occur when they are close together in a customer's purchase history. Cost scales with the number of
purchases: there is no all-pairs join of a customer's products, and no customer is scored against the whole catalogue.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    asc,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    explode_outer,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lag,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from starmart.operators.joins import skew_join
from starmart.operators.ordered import OrderedGroups, RunningSum
from starmart.operators.selection import top_per_group, union_all
from starmart.runtime import materialize

# Added to a product's buyer count in the affinity denominator to down-weight rarely purchased products.
SHRINKAGE = 10
# Score bonus for the best-selling product; the product at popularity rank r gets 1/r of it.
BEST_SELLER_BONUS = 0.05
# Long purchase histories and neighbour lists are processed in blocks of this many entries.
RUN_LENGTH = 1024
# Customers who may have more candidates than this are salted across several buckets (the "lane" column).
VOTES_PER_LANE = 65_536


def recommend(history: DataFrame, n: int = 10, context: int = 3) -> DataFrame:
    """Return each customer's top ``n`` unpurchased products as ``(customer_id, position, product_id, score)``.

    ``history`` holds sales fact rows. Products co-occur if a customer's first purchases of them are at most ``context``
    positions apart. A product's score is its highest affinity with any of the customer's purchases, plus a bonus that
    decays with popularity rank. The result is the exact top ``n`` over the whole catalogue, so a customer gets fewer
    rows only if there are too few unpurchased products.
    """
    purchases = materialize(
        history.dropna(subset=["customer_id", "product_id"])
        .groupBy("customer_id", "product_id")
        .agg(F.min("order_purchase_timestamp").alias("since"))
    )
    customers = materialize(
        purchases.groupBy("customer_id").agg(count("*").alias("products"))
    )
    catalogue = _rank_by_popularity(purchases)
    enriched = skew_join(
        skew_join(purchases, catalogue, "product_id"), customers, "customer_id"
    )
    purchases = materialize(enriched.drop("product_id"))

    # A customer's n most popular unpurchased products are each in the top n or within n ranks after a purchased one.
    popular_purchases = purchases.where(col("rank") < col("products") + n)
    top_neighbours = _select_top_neighbours(
        purchases, neighbours(purchases, context), n
    )
    candidates = union_all(
        [
            top_neighbours.select("customer_id", "products", "votes"),
            customers.select(
                "customer_id",
                "products",
                _popularity_candidates_after(lit(0).cast("bigint"), n),
            ),
            popular_purchases.select(
                "customer_id", "products", _popularity_candidates_after(col("rank"), n)
            ),
            purchases.select("customer_id", "products", col("rank").alias("own")),
        ]
    )
    top_n = top_per_group(
        _select_top_candidates(candidates, n),
        ["customer_id"],
        [desc("score"), asc("rank")],
        n,
    )
    return skew_join(top_n, catalogue, "rank").select(
        "customer_id", "position", "product_id", "score"
    )


def neighbours(history: DataFrame, context: int) -> DataFrame:
    """Return ``(rank, next, affinity)`` for product pairs that any customer bought at most ``context`` positions apart.

    ``history`` has columns ``(customer_id, rank, buyers, since)``. Row numbers are computed in slices, so a customer's
    history can be of any length.
    """
    purchases = history.select("customer_id", "rank", "buyers", "since")
    ordered = OrderedGroups.of(
        purchases, ["customer_id"], ["since", "rank"]
    ).with_columns(place=RunningSum(lit(1)))
    # Blocks overlap: the last purchases of each are copied into the next, where they are used only as lag values.
    position = col("place")
    block_ids = sequence(
        floor(position / RUN_LENGTH), floor((position + context) / RUN_LENGTH)
    )
    window = Window.partitionBy("customer_id", "run").orderBy(position)
    preceding = array(
        *(
            lag(struct("rank", "buyers"), offset).over(window)
            for offset in range(1, context + 1)
        )
    )
    pairs = (
        ordered.rows.withColumn("run", explode(block_ids))
        .withColumn(
            "earlier", preceding.cast("array<struct<rank: bigint, buyers: bigint>>")
        )
        .where(col("run") == floor(position / RUN_LENGTH))
        .select("rank", "buyers", explode("earlier").alias("partner"))
        .where(col("partner").isNotNull())
    )
    forward = struct("partner.rank", "partner.buyers", col("rank").alias("next"))
    backward = struct("rank", "buyers", col("partner.rank").alias("next"))
    counts = (
        pairs.select(inline(array(forward, backward)))
        .groupBy("rank", "buyers", "next")
        .count()
    )
    return counts.select(
        "rank", "next", (col("count") / (col("buyers") + SHRINKAGE)).alias("affinity")
    )


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's ``buyers`` count and popularity ``rank``, which also serves as a compact id."""
    counts = (
        purchases.groupBy("product_id")
        .agg(count("*").alias("buyers"))
        .withColumn("falling", -col("buyers"))
    )
    ranked = OrderedGroups.of(counts, [], ["falling", "product_id"]).with_columns(
        rank=RunningSum(lit(1))
    )
    return materialize(ranked.rows.select("product_id", "buyers", "rank"))


def _select_top_neighbours(
    purchases: DataFrame, affinities: DataFrame, n: int
) -> DataFrame:
    """Attach each purchased product's top ``n + products`` neighbours by score as ``votes``.

    The pruning is lossless: at least ``n`` of those are unpurchased, and they outrank any score that a later neighbour
    gets from this product. The join key includes the bit length of the neighbour's position, which avoids joining all
    of a popular product's neighbours to all of its buyers. The top positions, which every customer needs, are
    collected into a single array.
    """
    scored = affinities.select(
        "rank", "next", (-_score(col("affinity"), col("next"))).alias("falling")
    )
    ranked = (
        OrderedGroups.of(scored, ["rank"], ["falling", "next"])
        .with_columns(place=RunningSum(lit(1)))
        .rows
    )
    limit = col("products") + n
    min_bits = lit((2 * n).bit_length())

    def get_bucket(position: Column) -> Column:
        return greatest(length(F.bin(position)), min_bits)

    pos = col("place")
    exploded_purchases = purchases.withColumn(
        "digits", explode(sequence(min_bits, get_bucket(limit)))
    )
    buckets = ranked.groupBy(
        "rank", get_bucket(pos).alias("digits"), floor(pos / RUN_LENGTH).alias("run")
    ).agg(
        F.min(pos).alias("first"),
        sort_array(collect_list(_candidate_struct(col("falling"), col("next")))).alias(
            "votes"
        ),
    )
    within_limit = skew_join(exploded_purchases, buckets, ["rank", "digits"]).where(
        col("first") <= limit
    )
    return within_limit.withColumn(
        "votes", F.slice("votes", 1, (limit - col("first") + 1).cast("int"))
    )


def _select_top_candidates(candidates: DataFrame, n: int) -> DataFrame:
    """Return ``(customer_id, rank, score)`` for the top ``n`` unpurchased products per customer and salt bucket.

    Each input row has the customer's product count (``products``) and either a candidate array (``votes``) or the rank
    of a purchased product (``own``). The salt is derived from the rank, so all of a customer's entries for a product
    go to the same bucket. Most customers need only one bucket.
    """
    num_buckets = ceil(col("products") * (col("products") + n) / VOTES_PER_LANE)
    batches = when(num_buckets == 1, array("votes")).otherwise(
        transform("votes", lambda x: array(x))
    )
    grouped = (
        candidates.select(
            "customer_id", "products", "own", explode_outer(batches).alias("votes")
        )
        .groupBy(
            "customer_id",
            pmod(coalesce("own", get("votes", 0)["rank"]), num_buckets).alias("lane"),
        )
        .agg(
            sort_array(flatten(collect_list("votes"))).alias("votes"),
            collect_list("own").alias("own"),
        )
        .select(
            "customer_id",
            "own",
            col("votes.rank").alias("ranks"),
            col("votes.falling").alias("falling"),
        )
    )

    def with_best_score(rank: Column) -> Column:
        score = -element_at("falling", array_position("ranks", rank).cast("int"))
        return struct(rank.alias("rank"), score.alias("score"))

    top_ranks = F.slice(array_except("ranks", "own"), 1, n)
    return grouped.select("customer_id", inline(transform(top_ranks, with_best_score)))


def _score(affinity: Column, rank: Column) -> Column:
    return affinity + BEST_SELLER_BONUS / rank


def _candidate_struct(negated_score: Column, rank: Column) -> Column:
    """Build a candidate struct with the negated score first, so an ascending sort puts the best candidate first."""
    return struct(negated_score.alias("falling"), rank.alias("rank"))


def _popularity_candidates_after(rank: Column, n: int) -> Column:
    next_ranks = sequence(rank + 1, rank + n)
    return transform(
        next_ranks, lambda r: _candidate_struct(-_score(lit(0.0), r), r)
    ).alias("votes")
