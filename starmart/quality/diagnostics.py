"""Count-based diagnostics for debugging empty or unexpected report output."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    regexp_extract,
    struct,
    when,
)

from starmart.functions import ColumnLike
from starmart.functions.money import money_sum
from starmart.operators.selection import union_all
from starmart.runtime import materialize
from starmart.schemas import DIMENSION_KEYS, FACT, MONTH_COLUMNS
from starmart.sources.parquet import ParquetTable

FOREIGN_KEYS = tuple(DIMENSION_KEYS.values())


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, row_count)`` for each table."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the occurrences of each value in a column, including null, most frequent first."""
    return df.groupBy(column).count().orderBy(desc("count"), asc_nulls_last(column))


def key_cardinality(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return ``(table_name, key_count)`` with the distinct count of ``key`` per table. Null counts as one value."""
    distinct_keys = {name: df.select(key).distinct() for name, df in tables.items()}
    return row_counts(distinct_keys).withColumnRenamed("row_count", "key_count")


def count_rows_and_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each table's ``row_count`` and ``key_count`` in a single pass.

    ``key_count`` is the distinct count of the first column, with null counted as one value.
    """
    return union_all(
        df.groupBy(df.columns[0])
        .count()
        .agg(
            lit(name).alias("table_name"),
            _sum_or_zero("count").alias("row_count"),
            count("*").alias("key_count"),
        )
        for name, df in tables.items()
    )


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with the ``total`` row count and each column's non-null count as ``with_<column>``."""
    return df.agg(
        count("*").alias("total"),
        *(count(name).alias(f"with_{name}") for name in columns),
    )


def join_coverage(fact: DataFrame, dimension: DataFrame, join_key: str) -> DataFrame:
    """Return an inner join's row count as ``joined_records``, using per-key counts instead of joining every row."""
    fact_counts = fact.groupBy(join_key).agg(count("*").alias("in_fact"))
    dimension_counts = dimension.groupBy(join_key).agg(count("*").alias("in_dimension"))
    joined_count = _sum_or_zero(col("in_fact") * col("in_dimension"))
    return fact_counts.join(dimension_counts, join_key).agg(
        joined_count.alias("joined_records")
    )


def labelled_sample(
    df: DataFrame, table: str, n: int = 3, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n`` arbitrary rows, or the first ``n`` by ``order_by``, with a label in the ``info`` column."""
    sample_df = (df.orderBy(*order_by) if order_by else df).limit(n)
    return sample_df.select(lit(f"{table} sample:").alias("info"), "*")


def diagnose(star: Mapping[str, DataFrame]) -> DataFrame:
    """Run all count-based checks on a star schema and return ``(check_name, subject, n)``.

    The checks cover row counts, order statuses, distinct customers in the fact and dimension tables, non-null foreign
    keys and customer join coverage. The fact table is scanned once and pre-aggregated by customer and status, and
    all fact metrics are derived from those counts.
    """
    count_exprs = [
        count("*").alias("rows"),
        *(count(key).alias(f"with_{key}") for key in FOREIGN_KEYS),
    ]
    fact_counts = materialize(
        star[FACT].groupBy("customer_id", "order_status").agg(*count_exprs)
    )
    customer_keys = star["dim_customer"].select("customer_id", lit(1).alias("accounts"))
    combined_df = union_all([fact_counts.drop("order_status"), customer_keys])
    customer_counts = combined_df.groupBy("customer_id").agg(
        *(F.sum(name).alias(name) for name in combined_df.columns[1:])
    )

    joined_count = when(col("customer_id").isNotNull(), col("rows") * col("accounts"))
    metrics = [
        ("row_count", FACT, _sum_or_zero("rows")),
        ("row_count", "dim_customer", _sum_or_zero("accounts")),
        ("distinct_customers", FACT, count("rows")),
        ("distinct_customers", "dim_customer", count("accounts")),
        *(("filled", key, _sum_or_zero(f"with_{key}")) for key in FOREIGN_KEYS),
        ("joined", "dim_customer", _sum_or_zero(joined_count)),
    ]
    check_results = array(
        *(
            struct(*_check_result_columns(check, lit(subject), n))
            for check, subject, n in metrics
        )
    )
    other_dim_counts = row_counts(
        {name: star[name] for name in DIMENSION_KEYS if name != "dim_customer"}
    )
    status_counts = fact_counts.groupBy("order_status").agg(F.sum("rows").alias("rows"))
    return union_all(
        [
            other_dim_counts.select(
                *_check_result_columns("row_count", col("table_name"), col("row_count"))
            ),
            customer_counts.agg(check_results.alias("findings")).select(
                inline("findings")
            ),
            status_counts.select(
                *_check_result_columns("status", col("order_status"), col("rows"))
            ),
        ]
    )


def reconcile_counts(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare two ``(table_name, row_count)`` DataFrames. A table missing from one side counts as 0 on that side."""
    combined_df = union_all(
        [expected.toDF("table_name", "expected"), actual.toDF("table_name", "actual")]
    )
    comparison = combined_df.groupBy("table_name").agg(
        *(_sum_or_zero(side).alias(side) for side in ("expected", "actual"))
    )
    difference = col("actual") - col("expected")
    return comparison.withColumns({"difference": difference, "ok": difference == 0})


def partition_totals(fact: ParquetTable) -> DataFrame:
    """Return the row count, distinct order count and total value per monthly fact partition, to verify a write."""
    partition_path = regexp_extract(
        "_metadata.file_path", r"/(year=[^/]+/month=[^/]+)/[^/]+\z", 1
    )
    return (
        fact.read()
        .groupBy(*MONTH_COLUMNS, partition_path.alias("folder"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("order_id").alias("order_count"),
            money_sum("total_value").alias("total_value"),
        )
    )


def _sum_or_zero(column: ColumnLike) -> Column:
    return coalesce(F.sum(column), lit(0))


def _check_result_columns(check: str, subject: Column, n: Column) -> list[Column]:
    return [lit(check).alias("check_name"), subject.alias("subject"), n.alias("n")]
