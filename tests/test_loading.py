"""Bulk loads. The bad lines are made up for the tests."""

import json
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from starmart.loading.append import LOAD_LOG, LoadResult
from starmart.loading.csv_load import load_csv, reload_table
from starmart.loading.parquet_load import load_parquet
from starmart.loading.repair import repair_rejects
from starmart.loading.screening import EXPORT_FORMAT, FileFormat, validate_files
from starmart.loading.star_load import (
    create_star_tables,
    load_star_from_csv,
    load_star_from_parquet,
    replace_warehouse,
)
from starmart.runtime import unique_name
from starmart.schemas import DATE, FACT, INT, STAR_TABLES, TEXT, struct_of, text_struct
from starmart.session import temporary_settings
from starmart.sources import storage
from starmart.sources.catalog import TableLayout, Warehouse
from tests.support import assert_rows, create_df, write_files

SCHEMA = struct_of(name=TEXT, amount=INT, day=DATE)
HEADER = "name,amount,day\n"


def test_rejected_lines_report_reason_and_first_invalid_column(spark, tmp_path):
    lines = [
        '"a,""b""", 1 ,2020-02-29',
        'Null,"NULL",',
        "",
        "  ",
        "c,6.0,never",
        "d,1,2019-02-29",
        "e,1",
        'f"g,1,',
    ]
    result = validate_files(
        spark, write_files(tmp_path, {"t.csv": HEADER + "\n".join(lines)}), SCHEMA
    )
    assert_rows(
        result.accepted,
        [("t.csv", 'a,"b"', 1, date(2020, 2, 29)), ("t.csv", "Null", None, None)],
    )
    expected = [
        ("bad_value", "amount"),
        ("bad_value", "day"),
        ("malformed", None),
        ("malformed", None),
    ]
    assert_rows(
        result.rejected,
        [("t.csv", *error, line) for error, line in zip(expected, lines[4:])],
    )


@pytest.mark.parametrize("by_header", [False, True])
def test_header_is_skipped_once_when_file_is_split_across_tasks(
    spark, tmp_path, by_header
):
    paths = write_files(tmp_path, {"big.csv": "a,b\n" * 2000, "small.csv": "a,b\n" * 3})
    with temporary_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 1001,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        accepted_df = validate_files(
            spark, paths, text_struct("a", "b"), FileFormat(by_header=by_header)
        ).accepted
    assert_rows(
        accepted_df.groupBy("file_name").count(), [("big.csv", 1999), ("small.csv", 2)]
    )


def test_line_endings_null_tokens_and_header_names_are_configurable(spark, tmp_path):
    file_format = FileFormat(
        null_tokens=("-1",), line_end="\r\n", by_header=True, renames={"Label": "name"}
    )
    paths = write_files(tmp_path, {"t.csv": "amount,Label\r\n-1,NULL\r\n"})
    assert_rows(
        validate_files(spark, paths, SCHEMA, file_format).accepted,
        [("t.csv", "NULL", None, None)],
    )


@pytest.mark.parametrize("by_header", [False, True])
def test_crlf_and_lf_files_load_together(spark, tmp_path, by_header):
    text = 'a,b\n1,SP\n\n2,\n3,"x,y"\n'
    paths = write_files(
        tmp_path / "a stage+100%",
        {"unix.csv": text, "windows [é].csv": text.replace("\n", "\r\n")},
    )
    result = validate_files(
        spark, paths, text_struct("a", "b"), FileFormat(by_header=by_header)
    )
    assert_rows(
        result.accepted.drop("file_name"), [("1", "SP"), ("2", None), ("3", "x,y")] * 2
    )
    assert result.rejected.isEmpty()


def test_multiline_record_loads_as_single_row(spark, tmp_path):
    paths = write_files(
        tmp_path, {"t.csv": HEADER + '"two\nlines",1,NULL\n\n  \nshort,1\nc,x,\n'}
    )
    result = validate_files(spark, paths, SCHEMA, EXPORT_FORMAT)
    assert_rows(result.accepted, [("t.csv", "two\nlines", 1, None)])
    assert_rows(
        result.rejected,
        [
            ("t.csv", "malformed", None, "short,1"),
            ("t.csv", "bad_value", "amount", "c,x,"),
        ],
    )


@pytest.mark.parametrize(
    "options", [{"multiline": True, "by_header": True}, {"renames": {"a": "b"}}]
)
def test_file_format_rejects_conflicting_options(options):
    with pytest.raises(ValueError, match="by header"):
        FileFormat(**options)


def test_aborted_load_leaves_target_table_unchanged(spark, tmp_path):
    valid_file, invalid_file = write_files(
        tmp_path, {"good.csv": HEADER + "a,1,\n", "bad.csv": HEADER + "b,2,\nc,x,\n"}
    )
    warehouse = Warehouse.scratch(spark)
    for name in ("first", "second"):
        warehouse.declare(name, SCHEMA)
    load_csv(warehouse, {"first": [valid_file]})
    results = load_csv(
        warehouse,
        {"first": [valid_file, invalid_file], "second": [valid_file]},
        on_error="abort",
    )
    assert results == {
        "first": LoadResult(1, aborted=True),
        "second": LoadResult(0, aborted=False),
    }
    for name in results:
        assert_rows(warehouse.read(name), [("a", 1, None)])
    assert_rows(
        warehouse.read(LOAD_LOG), [("first", "bad.csv", "bad_value", "amount", "c,x,")]
    )


def test_fact_table_is_loaded_last(spark, monkeypatch):
    warehouse = Warehouse.scratch(spark)
    original_append = Warehouse.append
    loaded_tables = []

    def append_and_record(self, table, rows):
        original_append(self, table, rows)
        loaded_tables.append(table)

    create_star_tables(warehouse)
    monkeypatch.setattr(Warehouse, "append", append_and_record)
    load_csv(warehouse, {table: [] for table in reversed(STAR_TABLES)})
    assert loaded_tables[-1] == FACT and set(loaded_tables) == {LOAD_LOG, *STAR_TABLES}


def test_reload_creates_missing_table_and_replaces_duplicated_rows(spark, tmp_path):
    files = write_files(
        tmp_path, {"dim_seller.csv": "header\ns1,1,town,AA\n,2,town,\n"}
    )
    warehouse = Warehouse.scratch(spark)
    assert_rows(
        reload_table(warehouse, "dim_seller", files, ["seller_id"]), [(0, 0, 2, 1)]
    )
    load_csv(warehouse, {"dim_seller": files})
    assert_rows(
        reload_table(warehouse, "dim_seller", files, ["seller_id"]), [(4, 0, 2, 1)]
    )


def test_rows_exceeding_string_limit_are_rejected_and_logged(spark, tmp_path):
    rows = [("abc", 1), ("\N{GRINNING FACE}" * 3, 1), (None, 2), ("abc ", 2)]
    create_df(spark, "name string, amount int", rows).write.partitionBy(
        "amount"
    ).parquet(str(tmp_path / "things"))
    warehouse = Warehouse.scratch(spark)
    warehouse.declare(
        "things",
        struct_of(name=TEXT, amount=INT),
        TableLayout(string_limits={"name": 3}),
    )
    assert load_parquet(warehouse, {"things": str(tmp_path / "things")}) == {
        "things": LoadResult(1, aborted=False)
    }
    assert_rows(warehouse.read("things"), rows[:3])
    (log_entry,) = warehouse.read(LOAD_LOG).collect()
    assert (log_entry.reason, log_entry.column_name) == ("too_long", "name")
    assert json.loads(log_entry.line_text) == {"name": "abc ", "amount": 2}


def test_load_parquet_raises_on_missing_column(spark, tmp_path):
    create_df(spark, "name string", [["a"]]).write.parquet(str(tmp_path / "things"))
    warehouse = Warehouse.scratch(spark)
    warehouse.declare("things", SCHEMA)
    with pytest.raises(ValueError, match="amount"):
        load_parquet(warehouse, {"things": str(tmp_path / "things")})


def test_invalid_source_directory_leaves_warehouse_unchanged(spark, tmp_path):
    warehouse = Warehouse.scratch(spark)
    warehouse.declare(FACT, SCHEMA)
    with pytest.raises(AnalysisException):
        load_star_from_parquet(warehouse, str(tmp_path))
    assert warehouse.schema(FACT) == SCHEMA


def test_replace_warehouse_overwrites_location_with_or_without_catalog_entry(
    spark, tmp_path
):
    write_files(tmp_path / "stage", {"dim_seller.csv": "header\ns1,1,town,AA\n"})
    existing_db = unique_name("db")
    new_db = unique_name("db")
    Warehouse.create(spark, existing_db, str(tmp_path / "db")).declare(
        "unrelated", SCHEMA
    )
    for database in (existing_db, new_db):
        replace_warehouse(
            spark, str(tmp_path / "stage"), database, str(tmp_path / "db")
        )
        assert_rows(
            Warehouse(spark, database).read("dim_seller"), [("s1", "1", "town", "AA")]
        )
    assert not Warehouse(spark, existing_db).has("unrelated")


def test_loads_do_not_overwrite_source_files(spark, tmp_path):
    (staged_file,) = write_files(tmp_path, {"dim_seller/part-0.csv": "header\n"})
    warehouse = Warehouse.create(spark, unique_name("db"), str(tmp_path))
    for load in (load_star_from_csv, load_star_from_parquet):
        with pytest.raises(ValueError, match="own source"):
            load(warehouse, str(tmp_path))
    with pytest.raises(ValueError, match="own source"):
        replace_warehouse(spark, str(tmp_path), warehouse.database)
    assert storage.exists(spark, staged_file)


def test_repaired_rows_are_appended_exactly_once_after_crash_and_subsequent_load(
    spark, tmp_path, monkeypatch
):
    lines = ['a,,,"\N{EURO SIGN}1,200,300.5",,,, 6.00 '] * 2 + [
        'b,,,"12,50",,,,',
        "c,,,$5,,,,6.5",
        "short",
    ]
    files = write_files(tmp_path, {"dim_product.csv": "\n".join(["header", *lines])})
    warehouse = Warehouse.scratch(spark)
    load_star_from_csv(warehouse, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(storage, "move", lambda *_: 1 / 0)
        repair_rejects(warehouse)
    load_csv(warehouse, {"dim_product": files})
    for _ in range(2):
        repairs_df = repair_rejects(warehouse)
    products_df = warehouse.read("dim_product").select(
        "product_id", "product_weight_g", "product_photos_qty"
    )
    assert_rows(products_df, [("a", 1200300.5, 6)] * 4)
    assert_rows(
        repairs_df.select("line_text", "new_value"),
        list(zip(lines, [1200300.5] * 2 + [None] * 3)) * 2,
    )
