"""Column profiling for raw and loaded tables, computed on the full data without sampling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    count,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from starmart.functions import quoted
from starmart.operators.selection import union_all
from starmart.runtime import create_summary_df
from starmart.schemas import STAR_TABLES
from starmart.sources.catalog import Warehouse


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts and the maximum length of each string column, in one scan per table.

    Values are keyed by column index, since table and column names would be larger than most values in the shuffle.
    """
    columns, unpivoted_dfs = [], []
    for table, df in tables.items():
        exploded = df.select(
            posexplode(array(*map(quoted, df.columns))).alias("place", "value")
        )
        unpivoted_dfs.append(
            exploded.select((F.col("place") + len(columns)).alias("column_no"), "value")
        )
        columns += [(table, name) for name in df.columns]

    value_counts = union_all(unpivoted_dfs).groupBy("column_no", "value").count()
    column_stats = value_counts.groupBy("column_no").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(F.col("value").isNull(), F.col("count"))).alias("null_count"),
        count("value").alias("distinct_count"),
        F.max(F.length("value")).alias("max_length"),
    )
    indexed = ((index, *column) for index, column in enumerate(columns))
    lookup = create_summary_df(
        value_counts.sparkSession,
        indexed,
        "column_no int, table_name string, column_name string",
    )
    profiles = lookup.join(column_stats, "column_no", "left").drop("column_no")
    return profiles.fillna(0, ["row_count", "null_count", "distinct_count"])


def completeness_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, non-null and distinct counts for each column of typed tables. Doubles get no distinct count."""

    def cast_to_strings(df: DataFrame) -> DataFrame:
        columns = ((F.col(quoted(name)), dtype) for name, dtype in df.dtypes)
        casts = (
            when(col.isNotNull(), "") if dtype == "double" else col.cast("string")
            for col, dtype in columns
        )
        return df.select(*casts).toDF(*df.columns)

    double_cols = [
        f"{table}.{name}"
        for table, df in tables.items()
        for name, dtype in df.dtypes
        if dtype == "double"
    ]
    is_double = concat_ws(".", "table_name", "column_name").isin(double_cols)
    return column_profile(
        {table: cast_to_strings(df) for table, df in tables.items()}
    ).select(
        "table_name",
        "column_name",
        "row_count",
        (F.col("row_count") - F.col("null_count")).alias("filled"),
        when(~is_double, F.col("distinct_count")).alias("distinct_count"),
    )


def text_length_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's non-null count and, for strings, the total length, which reveals unexpected characters."""

    def profile_table(table: str, df: DataFrame) -> DataFrame:
        column_stats = []
        for name, dtype in df.dtypes:
            length = (
                coalesce(F.sum(F.length(quoted(name))), lit(0))
                if dtype == "string"
                else lit(None)
            )
            metrics = [
                count(quoted(name)).alias("filled"),
                length.cast("bigint").alias("text_length"),
            ]
            column_stats.append(struct(lit(name).alias("column_name"), *metrics))
        summary = df.agg(array(*column_stats).alias("entries"))
        return summary.select(lit(table).alias("table_name"), inline("entries"))

    return union_all(profile_table(table, df) for table, df in tables.items())


def data_dictionary(
    warehouse: Warehouse, tables: Sequence[str] = STAR_TABLES
) -> DataFrame:
    """List each column with its catalog data type, its table's ``row_count`` and its non-null count (``filled``)."""

    def describe_table(table: str) -> DataFrame:
        df = warehouse.read(table)
        metadata = warehouse.details(table)
        column_stats = [
            struct(
                lit(position).alias("position"),
                lit(name).alias("column_name"),
                lit(metadata[name]).alias("data_type"),
                count("*").alias("row_count"),
                count(quoted(name)).alias("filled"),
            )
            for position, name in enumerate(df.columns, start=1)
        ]
        summary = df.agg(array(*column_stats).alias("entries"))
        return summary.select(lit(table).alias("table_name"), inline("entries"))

    return union_all(map(describe_table, tables))
