"""Publish all six business reports from one star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starmart.functions.money import money_sum
from starmart.operators.selection import union_all
from starmart.reports.business import REPORTS, run_report
from starmart.runtime import run_concurrently
from starmart.schemas import FACT
from starmart.sources import storage
from starmart.sources.parquet import read_star

# The column summed into each report's control total, which consumers use to verify the output.
CONTROL_COLUMNS = {
    "revenue_by_state": "total_revenue",
    "top_category_per_state": "category_revenue",
    "monthly_growth": "monthly_revenue",
    "customer_segments": "segment_revenue",
    "seller_scorecard": "total_revenue",
    "cohort_retention": "customer_count",
}


def publish_stored_star(
    spark: SparkSession, star_root: str, output_root: str
) -> DataFrame:
    """Run :func:`publish_reports` on the star schema stored under ``star_root``."""
    return publish_reports(read_star(spark, star_root), output_root)


def publish_reports(star: Mapping[str, DataFrame], output_root: str) -> DataFrame:
    """Write each report as Parquet to a folder named after it, preserving row order across the sorted part files.

    Returns ``(report_name, row_count, control_total)``, computed from the written files.
    """
    spark = star[FACT].sparkSession

    def publish_report(name: str) -> DataFrame:
        path = storage.join(output_root, name)
        report = run_report(name, star)
        report.write.mode("overwrite").parquet(path)
        written_df = spark.read.schema(report.schema).parquet(storage.escape_glob(path))
        return written_df.agg(
            lit(name).alias("report_name"),
            count("*").alias("row_count"),
            money_sum(CONTROL_COLUMNS[name]).alias("control_total"),
        )

    return union_all(run_concurrently(spark, publish_report, REPORTS))
