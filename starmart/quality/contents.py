"""Compare two copies of a table by checksum, since equal row counts do not imply equal values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    struct,
    xxhash64,
)

from starmart.functions import quoted
from starmart.operators.selection import union_all
from starmart.schemas import FACT

# Key columns for tables whose rows are not identified by the first column alone.
ROW_KEYS = {FACT: ("order_id", "order_item_id")}


def compare_contents(
    expected: Mapping[str, DataFrame], actual: Mapping[str, DataFrame]
) -> DataFrame:
    """Return non-null counts (``expected_values``, ``actual_values``) and an ``intact`` flag per table and column.

    Each side is scanned once to compute an order-independent checksum per column, so no data rows are shuffled or
    joined. Each value is hashed with its row key, so values swapped between rows are detected, and a changed key
    causes a mismatch in every column.
    """
    sides = {"expected": expected, "actual": actual}
    checksums = union_all(
        _compute_column_checksums(
            tables[name],
            expected_df.columns,
            ROW_KEYS.get(name, expected_df.columns[:1]),
        )
        .toDF("column_name", side)
        .withColumn("table_name", lit(name))
        for side, tables in sides.items()
        for name, expected_df in expected.items()
    )
    comparison = checksums.groupBy("table_name", "column_name").agg(
        *(F.max(side).alias(side) for side in sides)
    )
    return comparison.select(
        "table_name",
        "column_name",
        *(col(side)["filled"].alias(f"{side}_values") for side in sides),
        (col("expected") == col("actual")).alias("intact"),
    )


def _compute_column_checksums(
    df: DataFrame, columns: Sequence[str], key_columns: Sequence[str]
) -> DataFrame:
    """Return one row per column, with its name and a struct of its non-null count and checksum."""
    checksum_exprs = [
        struct(
            count(name).alias("filled"),
            F.sum(
                xxhash64(*map(quoted, key_columns), name).cast("decimal(20,0)")
            ).alias("checksum"),
        )
        for name in map(quoted, columns)
    ]
    checksum_map = map_from_arrays(lit(list(columns)), array(*checksum_exprs))
    return df.agg(checksum_map.alias("by_name")).select(explode("by_name"))
