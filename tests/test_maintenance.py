"""Releases, retention and compaction, with crashes that are made up for the tests."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from starmart.model.star import StarModel
from starmart.plans import retention as retention_module
from starmart.plans.compaction import compact
from starmart.plans.extracts import open_extracts
from starmart.plans.releases import PublishedStar
from starmart.plans.retention import RetentionPolicy
from starmart.schemas import FACT, TEXT, struct_of
from starmart.sources import storage
from starmart.sources.parquet import monthly_table, write_star
from tests.small_extracts import extract_files
from tests.support import assert_rows, list_data_files, collect_rows, write_files


@pytest.fixture
def model(spark, tmp_path):
    write_files(tmp_path / "raw", extract_files())
    return open_extracts(spark, str(tmp_path / "raw"))


def crash(*_, **__):
    raise ZeroDivisionError


def test_release_is_published_only_when_validated_and_committed(
    spark, tmp_path, model, monkeypatch
):
    def read_with_missing_customer(name):
        return (
            model.raw(name).where("customer_id = 'c1'")
            if name == "raw_customers"
            else model.raw(name)
        )

    star = PublishedStar(spark, str(tmp_path / "published"))
    star.deliver(StarModel(read_with_missing_customer))
    assert star.read()[FACT].count() == 0
    star.deliver(StarModel(read_with_missing_customer), max_orphan_share=1 / 3)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(storage, "touch", crash)
        star.deliver(model)
    assert star.read()["dim_customer"].count() == 1
    checks_df = star.checks().where("table_name = 'dim_customer'").drop("table_name")
    assert_rows(
        checks_df,
        [(1, 1, 1, False, False), (2, 1, 1, True, True), (3, 2, 0, True, False)],
    )


def test_retention_recovers_from_interrupted_delete_without_loss_or_duplicates(
    spark, tmp_path, model, monkeypatch
):
    star_dir = tmp_path / "star"
    archive_dir = tmp_path / "archive"
    write_star(spark, str(star_dir), model.tables())
    february_files = list_data_files(star_dir / FACT / "year=2023" / "month=2")
    retention = RetentionPolicy(
        spark, str(star_dir), str(archive_dir), date(2023, 2, 1)
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(retention_module, "replace_by_key", crash)
        retention.run()
    with pytest.raises(RuntimeError, match="20230201"):
        RetentionPolicy(spark, str(star_dir), str(archive_dir), date(2023, 3, 1)).run()

    retention.run()
    files_after_recovery = list_data_files(tmp_path)
    retention.run()
    assert february_files < files_after_recovery == list_data_files(tmp_path)
    dimensions = [
        (store, name, 1, 1, None)
        for store in ("live", "archive")
        for name in ("dim_date", "dim_customer")
    ]
    assert_rows(
        retention.census(),
        [("live", FACT, 1, 1, 40.0), ("archive", FACT, 2, 1, 23.0), *dimensions],
    )


def test_compaction_rewrites_only_fragmented_partitions_into_evenly_sized_files(
    spark, tmp_path
):
    table = monthly_table(spark, str(tmp_path), struct_of(name=TEXT))
    df = spark.range(9000, numPartitions=9).selectExpr(
        "md5(hex(id % 8000)) AS name", "2023 AS year"
    )
    table.overwrite_partitions(df.withColumn("month", lit(1)), rebalance=False)
    table.append(df.limit(5).withColumn("month", lit(2)))
    january_dir, february_dir = (
        tmp_path / "year=2023" / f"month={month}" for month in (1, 2)
    )
    original_rows = collect_rows(table.read())
    february_files = list_data_files(february_dir)
    january_bytes = sum(file.stat().st_size for file in list_data_files(january_dir))

    assert_rows(
        compact(table, january_bytes // 3 + 1).drop("bytes_before"),
        [(2023, 1, 9, 3), (2023, 2, 1, 1)],
    )
    file_sizes = [file.stat().st_size for file in list_data_files(january_dir)]
    assert (
        max(file_sizes) < 1.2 * min(file_sizes)
        and list_data_files(february_dir) == february_files
    )
    assert_rows(table.read(), original_rows)
