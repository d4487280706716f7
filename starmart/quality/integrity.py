"""Check the unenforced primary and foreign key constraints of extracts and warehouse tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from starmart.functions import quoted
from starmart.operators.selection import union_all
from starmart.schemas import DIMENSION_KEYS, FACT


def count_key_violations(star: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, check_name, violations)`` for null and duplicate dimension keys and orphan fact rows.

    The keys of all tables are counted in a single aggregation: each table is scanned once, there are no joins, and
    partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    key_structs = [
        struct(lit(table).alias("dimension"), col(key).cast("string").alias("key"))
        for table, key in DIMENSION_KEYS.items()
    ]
    foreign_keys = star[FACT].select(
        inline(array(*key_structs)), lit(True).alias("in_fact")
    )
    primary_keys = [
        star[table]
        .select(key_struct.alias("row"))
        .select("row.*", lit(False).alias("in_fact"))
        for table, key_struct in zip(DIMENSION_KEYS, key_structs)
    ]
    key_counts = (
        union_all([foreign_keys, *primary_keys])
        .groupBy("dimension", "key")
        .agg(
            count_if("in_fact").alias("uses"),
            count_if(~col("in_fact")).alias("definitions"),
        )
    )

    is_null = col("key").isNull()
    dim_row_count = col("definitions")
    null_rows = when(is_null, dim_row_count)
    duplicate_keys = when(~is_null & (dim_row_count > 1), 1)
    orphan_rows = when(~is_null & (dim_row_count == 0), col("uses"))
    check_results = [
        struct(
            lit(table).alias("table_name"),
            lit(check).alias("check_name"),
            coalesce(
                F.sum(when(col("dimension") == dimension, violations)), lit(0)
            ).alias("violations"),
        )
        for dimension, key in DIMENSION_KEYS.items()
        for table, check, violations in (
            (dimension, "null_key", null_rows),
            (dimension, "repeated_key", duplicate_keys),
            (FACT, f"orphan_{key}", orphan_rows),
        )
    ]
    return key_counts.agg(array(*check_results).alias("findings")).select(
        inline("findings")
    )


def find_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Find non-null keys with conflicting rows, where deduplicating by key would lose information.

    Returns ``key_value``, its ``row_count``, the number of distinct rows (``version_count``) and a comma-separated
    list of ``differing_columns``.
    """
    non_key_columns = [name for name in df.columns if name != key]
    versions = (
        df.where(col(key).isNotNull())
        .groupBy(*map(quoted, df.columns))
        .agg(count("*").alias("_copies"))
    )
    # Wrap each value in a struct so that min and max do not ignore nulls.
    differing_columns = [
        when(F.min(struct(quoted(name))) != F.max(struct(quoted(name))), name)
        for name in non_key_columns
    ]
    key_stats = versions.groupBy(col(key).alias("key_value")).agg(
        F.sum("_copies").alias("row_count"),
        count("*").alias("version_count"),
        concat_ws(",", *differing_columns).alias("differing_columns"),
    )
    return key_stats.where(col("version_count") > 1)
