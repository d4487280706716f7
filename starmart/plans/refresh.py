"""Incrementally refresh a stored star schema from the change feeds between full builds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, date_format, lit, when

from starmart.changes import customers, orders
from starmart.functions.money import money_sum, money_total
from starmart.model.dimensions import dim_date
from starmart.model.star import StarModel
from starmart.operators.merge import replace_by_key
from starmart.operators.selection import union_all
from starmart.runtime import (
    run_concurrently,
    materialize,
    scratch_scope,
    create_summary_df,
)
from starmart.schemas import DELIVERED, DIMENSION_KEYS, FACT
from starmart.sources import storage
from starmart.sources.parquet import ParquetTable, star_table

QUARANTINE = "_quarantine/order_updates"


def refresh_star(
    spark: SparkSession,
    star_root: str,
    model: StarModel,
    order_feed: DataFrame,
    customer_feed: DataFrame,
) -> DataFrame:
    """Apply one batch of both change feeds to the star schema under ``star_root``.

    ``model`` holds the extracts the star schema was built from. After the refresh, every fact row has a matching date
    and customer; an unknown customer becomes an inferred member with only its ID. Order messages without a valid
    purchase time go to ``_quarantine/order_updates``. Batches may be split, reordered or replayed, and a failed run
    is safe to retry.

    Returns the rewritten fact partitions as ``rewritten_folder``.
    """
    customer_dim, date_dim, fact = (
        star_table(spark, star_root, name)
        for name in ("dim_customer", "dim_date", FACT)
    )
    with scratch_scope():
        pre_refresh_steps = (
            lambda: customers.merge_customer_feed(customer_dim, customer_feed),
            lambda: date_dim.append(
                dim_date(orders.get_upserted_orders(order_feed)).join(
                    date_dim.read(), "date_id", "left_anti"
                )
            ),
            lambda: orders.quarantine_invalid_messages(
                order_feed, storage.join(star_root, QUARANTINE)
            ),
        )
        run_concurrently(spark, lambda step: step(), pre_refresh_steps)
        rewritten_partitions = orders.refresh_fact(fact, order_feed, model)
        post_refresh_steps = (
            lambda: _sync_inferred_customers(customer_dim, fact, model),
            lambda: _delete_unreferenced_dates(date_dim, fact, model),
        )
        run_concurrently(spark, lambda step: step(), post_refresh_steps)
    return create_summary_df(
        spark,
        ([partition] for partition in rewritten_partitions),
        "rewritten_folder string",
    )


def compute_segment_metrics(star: dict[str, DataFrame]) -> DataFrame:
    """Compute row count, fact row count and delivered revenue per order status, per customer state and per month."""
    revenue = when(col("order_status") == DELIVERED, col("total_value"))
    metrics = [count("*").alias("fact_rows"), money_sum(revenue).alias("revenue")]
    status_metrics = (
        star[FACT].groupBy(col("order_status").alias("segment")).agg(*metrics)
    )
    segment_dfs = [
        status_metrics.withColumns(
            {"table_name": lit(FACT), "row_count": col("fact_rows")}
        )
    ]
    segment_exprs = {
        "dim_customer": col("customer_state"),
        "dim_date": date_format("full_date", "yyyy-MM"),
    }
    for name, segment in segment_exprs.items():
        key = DIMENSION_KEYS[name]
        dim_metrics = star[name].join(
            star[FACT].groupBy(key).agg(*metrics), key, "left"
        )
        segment_dfs.append(
            dim_metrics.withColumns(
                {"table_name": lit(name), "segment": segment, "row_count": lit(1)}
            )
        )
    by_segment = (
        union_all(segment_dfs).fillna(0, ["fact_rows"]).groupBy("table_name", "segment")
    )
    count_exprs = (F.sum(name).alias(name) for name in ("row_count", "fact_rows"))
    return by_segment.agg(*count_exprs, money_total("revenue").alias("revenue"))


def _sync_inferred_customers(
    customer_dim: ParquetTable, fact: ParquetTable, model: StarModel
) -> None:
    """Insert inferred members for customers found only in the fact table, and delete those no longer referenced."""
    key = customers.KEY
    key_sources = [
        model.raw("raw_customers"),
        customers.get_customer_journal(customer_dim).latest(),
        fact.read().dropna(subset=key),
    ]
    has_attributes = coalesce(*customers.ATTRIBUTES).isNotNull()
    existing_keys = customer_dim.read().select(
        key, has_attributes.alias("is_wanted"), lit(True).alias("is_stored")
    )
    all_keys = union_all(
        [
            existing_keys,
            *(df.select(key, lit(True).alias("is_wanted")) for df in key_sources),
        ]
    )
    flags = [(count_if(name) > 0).alias(name) for name in ("is_wanted", "is_stored")]
    keys_to_sync = materialize(
        all_keys.groupBy(key).agg(*flags).where(col("is_wanted") != col("is_stored"))
    )
    inferred_members = keys_to_sync.where("is_wanted").withColumns(
        dict.fromkeys(customers.ATTRIBUTES, lit(None).cast("string"))
    )
    replace_by_key(customer_dim, [key], inferred_members, retired=keys_to_sync)


def _delete_unreferenced_dates(
    date_dim: ParquetTable, fact: ParquetTable, model: StarModel
) -> None:
    """Delete the dates whose orders have all been deleted or moved to another date."""
    referenced_dates = dim_date(orders.get_current_orders(fact, model.orders)).select(
        "date_id"
    )
    referenced_dates = referenced_dates.union(fact.read().select("date_id").distinct())
    unreferenced_dates = materialize(
        date_dim.read().join(referenced_dates, "date_id", "left_anti")
    )
    replace_by_key(
        date_dim, ["date_id"], unreferenced_dates.limit(0), retired=unreferenced_dates
    )
