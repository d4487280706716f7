"""Whole jobs from files to files. The extracts and the damage done to files are made up for the tests."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from starmart.plans import build, end_to_end
from starmart.plans.build import build_warehouse
from starmart.plans.discovery import discover_sources
from starmart.plans.export import export_all
from starmart.plans.extracts import ExtractLayout, open_extracts, read_order_extracts
from starmart.plans.onboarding import onboard_folder
from starmart.plans.refresh import refresh_star
from starmart.quality.integrity import count_key_violations
from starmart.reports.business import REPORTS
from starmart.runtime import materialize
from starmart.schemas import FACT, SOURCE_SCHEMAS
from starmart.sources.catalog import Warehouse
from starmart.sources.parquet import read_star
from starmart.sql_definitions import definition
from tests.small_extracts import STAR_ROW_COUNTS, extract_files
from tests.support import assert_rows, list_data_files, create_df, table, write_files


@pytest.fixture
def raw(tmp_path):
    write_files(tmp_path / "raw", extract_files())
    return str(tmp_path / "raw")


@pytest.fixture
def star(tmp_path):
    return tmp_path / "star"


def test_resume_skips_completed_tables_only_if_input_is_unchanged(
    spark, tmp_path, raw, star
):
    build_warehouse(spark, raw, str(star), tables=["dim_seller"])
    original_files = list_data_files(star / "dim_seller")
    write_files(star, {f"{FACT}/year=1999/month=1/part-0.parquet": "half written"})
    assert (
        dict(build_warehouse(spark, raw, str(star), resume=True).collect())
        == STAR_ROW_COUNTS
    )
    assert list_data_files(star / "dim_seller") == original_files
    assert read_star(spark, str(star))[FACT].count() == STAR_ROW_COUNTS[FACT]

    write_files(
        tmp_path,
        {
            "raw/raw_sellers/more.csv": extract_files()["raw_sellers/all.csv"].replace(
                "s1", "s2"
            )
        },
    )
    assert_rows(
        build_warehouse(spark, raw, str(star), ["dim_seller"], resume=True),
        [("dim_seller", 2)],
    )


def test_build_accepts_single_file_extract_with_custom_name_and_extra_columns(
    spark, tmp_path, raw, star
):
    header = "note,seller_state,seller_city,seller_zip_code_prefix,seller_id\n"
    write_files(tmp_path, {"raw/vendors.csv": header + "x,AA,town,01310,s9\n"})
    layout = ExtractLayout({"raw_sellers": "vendors.csv"}, single_line=["raw_sellers"])
    build_warehouse(spark, raw, str(star), ["dim_seller"], layout=layout)
    assert_rows(
        spark.read.parquet(str(star / "dim_seller")), [("s9", "01310", "town", "AA")]
    )


def test_missing_extract_fails_before_writing_output(spark, raw, star):
    with pytest.raises(AnalysisException):
        build_warehouse(
            spark, raw, str(star), layout=ExtractLayout({"raw_reviews": "absent.csv"})
        )
    assert not star.exists()


def test_layout_rejects_unknown_extract_name():
    with pytest.raises(ValueError, match="raw_order"):
        ExtractLayout({"raw_order": "orders.csv"})


def test_discovered_tables_are_queryable_with_inferred_types(spark, tmp_path):
    files = {
        "odd-things/1.csv": 'n,x,at,note,empty\n007,1,2023-03-12 02:30:00,"two\nlines",\n',
        "odd-things/2.csv": "n,x,at,note,empty\n -8 ,99999999999999999999,2023-01-01,3,\n",
    }
    write_files(tmp_path, files)
    (tmp_path / "nothing_yet").mkdir()
    warehouse = Warehouse.scratch(spark)
    inferred_types = [
        row.data_type for row in discover_sources(warehouse, str(tmp_path)).collect()
    ]
    assert inferred_types == ["bigint", "double", "timestamp", "string", "string"]
    expected = [
        (7, 1.0, datetime(2023, 3, 12, 2, 30), "two\nlines", None),
        (-8, 1e20, datetime(2023, 1, 1), "3", None),
    ]
    assert_rows(warehouse.read("odd_things"), expected)
    discover_sources(warehouse, str(tmp_path))
    assert {name: (tmp_path / name).read_text() for name in files} == files


def test_discovery_merges_top_level_file_schemas_and_preserves_values(spark, tmp_path):
    files = {"a,b.csv": 'n,note\n" 5 ", padded \n', "a,b_2.csv": "extra,n\nx, 6\n"}
    files |= {"other.csv": "y\n1.5\n", "notes.txt": "z\n"}
    write_files(tmp_path, files)
    warehouse = Warehouse.scratch(spark)
    discovered_df = discover_sources(warehouse, str(tmp_path))
    columns = [(1, "n", "bigint"), (2, "note", "string"), (3, "extra", "string")]
    assert_rows(
        discovered_df,
        [*(("a_b", *column) for column in columns), ("other", 1, "y", "double")],
    )
    assert_rows(warehouse.read("a_b"), [(5, " padded ", None), (6, None, "x")])


def test_discovery_uses_positional_names_for_blank_or_duplicate_headers(
    spark, tmp_path
):
    write_files(tmp_path, {"indexed.csv": ",a,A\n0,x,y\n"})
    warehouse = Warehouse.scratch(spark)
    assert [
        row.column_name for row in discover_sources(warehouse, str(tmp_path)).collect()
    ] == ["_c0", "a", "_c2"]
    assert_rows(warehouse.read("indexed"), [(0, "x", "y")])


def test_build_handles_flat_folder_with_schema_drift(spark, tmp_path, star):
    files = {name.replace("/all", ""): text for name, text in extract_files().items()}
    write_files(
        tmp_path / "flat",
        files
        | {"raw_sellers_2.csv": "note,seller_zip_code_prefix,seller_id\nx,007,s2\n"},
    )
    assert dict(
        build_warehouse(spark, str(tmp_path / "flat"), str(star)).collect()
    ) == STAR_ROW_COUNTS | {"dim_seller": 2}
    assert_rows(
        read_star(spark, str(star))["dim_seller"],
        [("s1", "01000", "town", "AA"), ("s2", "007", None, None)],
    )


def test_onboarding_compresses_parsed_orders_and_star_with_zstd(
    spark, raw, star, monkeypatch
):
    footers = []

    def materialize_spy(*args):
        materialized_df = materialize(*args)
        footers.extend(
            pq.read_metadata(file.removeprefix("file://"))
            for file in materialized_df.inputFiles()
        )
        return materialized_df

    monkeypatch.setattr(build, "materialize", materialize_spy)
    onboard_folder(spark, raw, Warehouse.scratch(spark).database, str(star))
    assert footers
    footers += map(pq.read_metadata, list_data_files(star))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_order_extracts_with_mixed_schemas_are_merged_and_cleaned(spark, tmp_path):
    old_csv = "order_id,order_purchase_timestamp\no1,2021-01-01\no2,never\n"
    write_files(
        tmp_path,
        {
            "old.csv": old_csv,
            "new.csv": "channel,order_purchase_timestamp,order_id\nweb,2023-01-01,o3\n",
        },
    )
    orders_df = read_order_extracts(spark, str(tmp_path), ["channel"])
    assert_rows(
        orders_df.select("order_id", "order_status", "channel"),
        [("o1", None, None), ("o3", None, "web")],
    )


def test_export_reports_failed_table_and_overwrites_stale_files(spark, tmp_path, star):
    create_df(
        spark, "a string, year int", [("x", 2023), ("y", 2024)]
    ).write.partitionBy("year").parquet(str(star / "good"))
    write_files(
        tmp_path,
        {
            "star/bad/data.parquet": "not Parquet",
            "csv/good/part-stale.csv": "a,year\nold,1999\n",
        },
    )
    failed, exported = export_all(
        spark, str(star), str(tmp_path / "csv"), single_file=True
    ).collect()
    assert (
        failed[:4] == ("bad", "failed", None, None)
        and "not a Parquet file" in failed.error
    )
    assert exported == ("good", "exported", 2, 2, None)
    (file,) = list_data_files(tmp_path / "csv")
    assert sorted(file.read_text().splitlines()) == ["a,year", "x,2023", "y,2024"]


def test_export_rejects_source_as_destination(spark, star):
    with pytest.raises(ValueError, match="own source"):
        export_all(spark, str(star), f"file://{star}/")


def test_staged_files_and_loaded_tables_are_compressed(spark, tmp_path, raw, star):
    warehouse = Warehouse.scratch(spark)
    end_to_end.build_and_load(warehouse, raw, str(star), str(tmp_path / "stage"))
    assert {
        name: df.count() for name, df in warehouse.read_star().items()
    } == STAR_ROW_COUNTS
    assert {"".join(file.suffixes) for file in list_data_files(tmp_path / "stage")} == {
        ".csv.gz"
    }
    footers = [
        pq.read_metadata(file) for file in list_data_files(warehouse.folder(FACT))
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_unexpected_staged_file_fails_load_validation(spark, tmp_path, raw, star):
    write_files(tmp_path, {"stage/dim_seller_old.csv": "a,b,c,d\ns7,1,town,AA\n"})
    with pytest.raises(end_to_end.IncompleteLoadError, match="'dim_seller': 2"):
        end_to_end.build_and_load(
            Warehouse.scratch(spark), raw, str(star), str(tmp_path / "stage")
        )


def test_refresh_preserves_referential_integrity(spark, raw, star):
    build_warehouse(spark, raw, str(star))
    base_update = {
        "update_id": 1,
        "changed_at": datetime(2024, 1, 1),
        "is_deleted": False,
        "customer_id": "new",
    }
    update = base_update | {"order_id": "o1", "order_purchase_timestamp": "2024-01-01"}
    change_feeds = [
        table(spark, SOURCE_SCHEMAS[name], [update])
        for name in ("order_updates", "customer_updates")
    ]
    for _ in range(2):
        refresh_star(spark, str(star), open_extracts(spark, raw), *change_feeds)
    refreshed_star = read_star(spark, str(star))
    assert_rows(
        refreshed_star[FACT].select("customer_id", "date_id"),
        [("new", 20240101)] * 2 + [("c2", 20230201)],
    )
    assert count_key_violations(refreshed_star).where("violations > 0").collect() == []


def test_refresh_removes_unreferenced_dates_and_placeholder_customers(spark, raw, star):
    build_warehouse(spark, raw, str(star))
    update_event = {
        "update_id": 1,
        "changed_at": datetime(2024, 1, 1),
        "is_deleted": False,
        "order_id": "o1",
    }
    update_event |= {
        "customer_id": "stranger",
        "order_purchase_timestamp": "2024-01-01",
    }
    delete_event = update_event | {"update_id": 2, "is_deleted": True}
    for event, extra_customers, extra_dates in (
        (update_event, [("stranger",)], [(20240101,)]),
        (delete_event, [], []),
    ):
        batch = {"order_updates": [event], "customer_updates": []}
        change_feeds = [
            table(spark, SOURCE_SCHEMAS[name], rows) for name, rows in batch.items()
        ]
        refresh_star(spark, str(star), open_extracts(spark, raw), *change_feeds)
        refreshed_star = read_star(spark, str(star))
        assert_rows(
            refreshed_star["dim_customer"].select("customer_id"),
            [("c1",), ("c2",), *extra_customers],
        )
        assert_rows(
            refreshed_star["dim_date"].select("date_id"), [(20230201,), *extra_dates]
        )
