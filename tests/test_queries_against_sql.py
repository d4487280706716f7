"""Compare each query that can be expressed in SQL with its reference SQL run in DuckDB."""

import pytest

from starmart.queries import named_queries
from starmart.reports.business import REPORTS
from starmart.sql_definitions import definition
from tests.odd_rows import generate_edge_case_tables
from tests.support import assert_matches_sql, write_sources

QUERIES = named_queries()

# Queries whose SQL definition is named after the result rather than the job.
SQL_DEFINITION_NAMES = {
    "catalog_create": "data_dictionary",
    "clustered_layout": "customer_activity",
    "csv_export": "exported_fact",
    "parquet_load": "fact_orders",
    "parquet_overwrite": "dim_product",
    "parquet_scan_pruned": "holiday_season_fact",
    "warehouse_build": "table_row_counts",
    "warehouse_build_restart": "star_key_counts",
}

# Approximations, samples, ML models and file sizes are tested separately.
NONDETERMINISTIC_QUERIES = {
    "approx_delivery_quantiles",
    "approx_hot_keys",
    "approx_rolling_customers",
    "approx_state_customers",
    "category_demand_forecast",
    "customer_clusters",
    "delivery_days_model",
    "fact_compaction",
    "low_review_model",
    "order_sample_by_state",
    "product_recommendations",
    "table_sample",
}

# Queries that read the sources from CSV, where empty strings are parsed as null.
CSV_BACKED_QUERIES = {
    "raw_to_revenue_check",
    "warehouse_build",
    "warehouse_build_restart",
}

# One query per eager execution pattern, where a job depends on counts, listings or materialized data.
EAGER_QUERIES = [
    "build_drop_audit",
    "buyer_identity_groups",
    "buyer_rfm",
    "category_basket_sets",
    "clustered_layout",
    "csv_load_mapped",
    "dim_customer_history",
    "fact_incremental_refresh",
    "key_integrity",
    "load_diagnostics",
    "orders_upsert",
    "product_copurchase_rank",
    "raw_column_profile",
    "raw_to_revenue_check",
    "report_pack",
    "row_count_reconcile",
    "schema_discovery",
    "star_refresh",
    "star_retention",
    "warehouse_load_parquet",
]


@pytest.fixture(scope="module")
def odd_dir_without_empty_strings(tmp_path_factory):
    tables = {
        name: [
            {column: value for column, value in row.items() if value != ""}
            for row in rows
        ]
        for name, rows in generate_edge_case_tables().items()
    }
    return write_sources(tmp_path_factory.mktemp("odd"), **tables)


def check(spark, name, data_dir, sql_dir=None):
    reference_sql = definition(SQL_DEFINITION_NAMES.get(name, name))
    assert_matches_sql(
        QUERIES[name](spark, data_dir),
        sql_dir or data_dir,
        reference_sql,
        ordered=name in REPORTS,
    )


@pytest.mark.parametrize("name", sorted(NONDETERMINISTIC_QUERIES))
def test_nondeterministic_queries_return_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
