"""Revenue by order, day, product and seller. Callers filter the fact table to the rows they want included."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    expr,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    year,
)

from starmart.functions.dates import day_of, month_columns
from starmart.functions.money import (
    round_for_comparison,
    from_ticks,
    money_sum,
    money_total,
    tick_sum,
    to_ticks,
)
from starmart.model.fact import with_category, with_customer_state
from starmart.operators.joins import skew_join
from starmart.operators.ordered import GroupSum, OrderedGroups, RunningSum
from starmart.operators.selection import top_per_group
from starmart.runtime import materialize
from starmart.schemas import DELIVERED, MONTH_COLUMNS
from starmart.session import SHUFFLE_PARTITIONS_SETTING

# Maps each cube dimension to the bit set in the ``level`` grouping id when that dimension is rolled up.
CUBE_DIMENSIONS = {"year": 4, "customer_state": 2, "product_category_en": 1}


def order_summary(fact: DataFrame) -> DataFrame:
    """Aggregate to one row per order, so payment and score (repeated per item) can be summed without double counting."""
    return fact.groupBy("order_id").agg(
        F.min("order_purchase_timestamp").alias("purchased_at"),
        bool_or(col("order_status").eqNullSafe(DELIVERED)).alias("is_delivered"),
        count("*").alias("item_count"),
        count_distinct("product_id").alias("product_count"),
        count_distinct("seller_id").alias("seller_count"),
        money_sum("total_value").alias("order_value"),
        F.max("delivery_days").alias("delivery_days"),
        F.max("total_payment_value").alias("total_payment_value"),
        F.max("review_score").alias("review_score"),
    )


def customer_activity(fact: DataFrame) -> DataFrame:
    """Compute each customer's row count, order count, spend, and first and last active month as ``yyyyMM``.

    Grouping a bucketed table by its bucket key would run one task per bucket, regardless of size. Pre-aggregating
    orders on a composite key gives one task per file split instead, and spreads hot customer keys across tasks.
    """
    year_month = col("year") * 100 + col("month")
    orders = fact.groupBy(struct("customer_id", "order_id").alias("order")).agg(
        count("*").alias("rows"),
        money_sum("total_value").alias("value"),
        F.min(year_month).alias("first"),
        F.max(year_month).alias("last"),
    )
    return orders.groupBy(col("order.customer_id").alias("customer_id")).agg(
        F.sum("rows").alias("row_count"),
        count("order.order_id").alias("order_count"),
        money_sum("value").alias("total_spend"),
        F.min("first").alias("first_month"),
        F.max("last").alias("last_month"),
    )


def payment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate payments for ``orders`` by purchase month and payment type. Duplicate orders cause no join fan-out."""
    purchases = orders.groupBy("order_id").agg(
        F.min("order_purchase_timestamp").alias("purchased_at")
    )
    monthly_payments = (
        skew_join(payments, purchases, "order_id")
        .withColumns(month_columns("purchased_at"))
        .groupBy(*MONTH_COLUMNS, "payment_type")
        .agg(
            count("*").alias("payment_count"),
            money_total("payment_value").alias("amount"),
            avg("payment_installments").alias("avg_installments"),
        )
    )
    amount = to_ticks("amount")
    share = try_divide(amount, F.sum(amount).over(Window.partitionBy(*MONTH_COLUMNS)))
    return monthly_payments.select(
        *MONTH_COLUMNS,
        "payment_type",
        "payment_count",
        "amount",
        share.alias("amount_share"),
        "avg_installments"
    )


def revenue_cube(
    fact: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute item count, distinct order count and revenue for every grouping set of :data:`CUBE_DIMENSIONS`.

    A plain cube with a distinct count shuffles every order eight times. Instead, each order's few cells are colocated
    by one repartition and sorted, and the order is counted only on its first cell in each subtotal. Tasks then
    aggregate directly into the output cells, keeping no state per order and level.
    """
    line_items = with_category(
        with_customer_state(fact, customers, "left"), products, "left"
    )
    order_cells = line_items.groupBy("order_id", *CUBE_DIMENSIONS).agg(
        count("*").alias("items"), tick_sum(to_ticks("total_value")).alias("ticks")
    )
    grouping_cols = [
        when(col("level").bitwiseAND(bit) == 0, col(name)).alias(name)
        for name, bit in CUBE_DIMENSIONS.items()
    ]
    # An explicit count stops AQE from coalescing partitions by compressed size, as the three sorts need far more space.
    num_partitions = int(fact.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
    return (
        order_cells.repartition(num_partitions, "order_id")
        .withColumn(
            "is_first",
            array(
                *map(
                    _is_first_in_grouping_set, range(sum(CUBE_DIMENSIONS.values()) + 1)
                )
            ),
        )
        .select(
            "order_id",
            *CUBE_DIMENSIONS,
            "items",
            "ticks",
            posexplode("is_first").alias("level", "is_first")
        )
        .select("order_id", "level", *grouping_cols, "items", "ticks", "is_first")
        .groupBy("level", *CUBE_DIMENSIONS)
        .agg(
            F.sum("items").alias("item_count"),
            count(when(col("is_first"), col("order_id"))).alias("order_count"),
            from_ticks(tick_sum("ticks")).alias("revenue"),
        )
    )


def _is_first_in_grouping_set(level: int) -> Column:
    """Flag an order's first cell in each group of the grouping set identified by ``level``.

    Every subset of three dimensions is a prefix of one of their rotations, so three sorts cover all eight levels.
    """
    dimensions = list(CUBE_DIMENSIONS)
    keys = [name for name, bit in CUBE_DIMENSIONS.items() if not level & bit]
    rotations = (
        dimensions[start:] + dimensions[:start] for start in range(len(dimensions))
    )
    window = Window.partitionBy("order_id").orderBy(
        *next(cols for cols in rotations if set(cols[: len(keys)]) == set(keys))
    )
    is_first = row_number().over(window) == 1
    for name in keys:
        is_first |= ~lag(name).over(window).eqNullSafe(col(name))
    return is_first


def daily_trend(fact: DataFrame) -> DataFrame:
    """Compute daily orders and revenue, with a 7-day moving average and year-to-date total.

    Days without sales between the first and last sale are filled with zeros.
    """
    daily_sales = fact.groupBy(day_of("order_purchase_timestamp").alias("day")).agg(
        count_distinct("order_id").alias("orders"),
        tick_sum(to_ticks("total_value")).alias("ticks"),
    )
    # The windows below process one row per calendar day, regardless of the fact table's size.
    gap_end = coalesce(date_sub(lead("day").over(Window.orderBy("day")), 1), "day")
    date_ranges = daily_sales.withColumn("gap_end", gap_end)
    date_spine = date_ranges.withColumn(
        "full_date", explode(sequence("day", "gap_end"))
    )
    ytd_window = Window.partitionBy(year("full_date")).orderBy("full_date")
    has_sales = col("full_date") == col("day")
    ticks = coalesce(when(has_sales, col("ticks")), lit(0.0))
    return date_spine.select(
        "full_date",
        when(has_sales, col("orders")).otherwise(0).alias("order_count"),
        from_ticks(ticks).alias("revenue"),
        from_ticks(
            avg(ticks).over(Window.orderBy("full_date").rowsBetween(-6, 0))
        ).alias("avg_revenue_7d"),
        from_ticks(F.sum(ticks).over(ytd_window)).alias("revenue_ytd"),
    )


def top_products(fact: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by revenue per year and category, with their share of category revenue."""
    yearly_sales = (
        fact.where(col("total_value").isNotNull())
        .groupBy("product_id", "year")
        .agg(count("*").alias("units"), money_sum("total_value").alias("revenue"))
    )
    group_keys = ["year", "product_category_en"]
    categorised = materialize(with_category(yearly_sales, products))
    top_n = top_per_group(
        categorised,
        group_keys,
        [round_for_comparison("revenue").desc(), asc("product_id")],
        n,
    )
    totals = categorised.groupBy(*group_keys).agg(
        money_sum("revenue").alias("category_revenue")
    )
    share = try_divide("revenue", "category_revenue").alias("revenue_share")
    return top_n.join(totals, group_keys).select(
        *group_keys, "position", "product_id", "units", "revenue", share
    )


def product_pareto(
    fact: DataFrame, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Rank products by descending revenue and assign ABC classes by the revenue share of all higher-ranked products."""
    products = (
        fact.where(col("product_id").isNotNull() & (col("total_value") > 0))
        .groupBy("product_id")
        .agg(money_sum("total_value").alias("revenue"))
        .withColumn("falling_revenue", -round_for_comparison("revenue"))
    )
    revenue_ticks = to_ticks("revenue")
    ranked = OrderedGroups.of(
        products, [], ["falling_revenue", "product_id"]
    ).with_columns(
        position=RunningSum(lit(1)),
        so_far=RunningSum(revenue_ticks),
        overall=GroupSum(revenue_ticks),
    )
    prior_share = try_divide(col("so_far") - revenue_ticks, "overall")
    return ranked.rows.select(
        "product_id",
        "revenue",
        "position",
        try_divide("so_far", "overall").alias("cumulative_share"),
        when(prior_share >= b_share, "C")
        .when(prior_share >= a_share, "B")
        .otherwise("A")
        .alias("abc_class"),
    )


def seller_running_revenue(fact: DataFrame) -> DataFrame:
    """Compute each seller's cumulative revenue and rolling 30-day order count as of each order.

    Each sale emits an add event at purchase time and an expire event that removes it from the count 720 hours later,
    so both metrics are running sums over one timeline per seller. Its read event sorts after all other event types
    at the same timestamp, so tied orders get the same values.
    """
    sales = (
        fact.where(col("seller_id").isNotNull())
        .groupBy("seller_id", "order_id")
        .agg(
            F.min("order_purchase_timestamp").alias("purchased_at"),
            money_total("total_value").alias("order_revenue"),
        )
    )
    add, expire, read = range(3)
    step = col("step")
    purchased_at = col("purchased_at")
    events = sales.withColumn("step", explode(lit([add, expire, read]))).withColumn(
        "purchased_at",
        when(step == expire, purchased_at + expr("INTERVAL 720 HOURS")).otherwise(
            purchased_at
        ),
    )
    running_totals = OrderedGroups.of(
        events, ["seller_id"], ["purchased_at", "step", "order_id"]
    ).with_columns(
        ticks=RunningSum(when(step == add, to_ticks("order_revenue")).otherwise(0.0)),
        orders_30d=RunningSum(
            when(step == add, 1).when(step == expire, -1).otherwise(0)
        ),
    )
    return running_totals.rows.where(step == read).select(
        *sales.columns, from_ticks("ticks").alias("running_revenue"), "orders_30d"
    )
