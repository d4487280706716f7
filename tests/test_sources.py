"""Files and catalog tables. The hostile texts and damaged files are made up for the tests."""

import csv
import gzip
from datetime import datetime
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import xxhash64

from starmart.analytics.sales import customer_activity
from starmart.runtime import unique_name
from starmart.schemas import TEXT, struct_of, text_struct
from starmart.session import temporary_settings
from starmart.sources import storage
from starmart.sources.catalog import Clustering, TableLayout, Warehouse
from starmart.sources.csv_files import (
    group_files_by_header,
    read_csv,
    read_csv_by_header,
    write_csv,
)
from starmart.sources.headers import read_first_lines
from starmart.sources.parquet import monthly_table, read_months
from starmart.sources.stage import (
    NUMBERED_CSV,
    group_files_by_table,
    list_stage,
    unpack_lines,
)
from tests.odd_rows import EDGE_CASE_TEXTS
from tests.support import (
    assert_rows,
    list_data_files,
    create_df,
    initial_plan,
    write_files,
)

MONTHLY_SCHEMA = "name string, year int, month int"


@pytest.fixture
def months(spark, tmp_path):
    return monthly_table(spark, str(tmp_path / "odd [name] *"), struct_of(name=TEXT))


@pytest.mark.parametrize("partitions", [1, 8])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, partitions):
    special_texts = ["".join(chars) for chars in product('a,"\\\n\r #\0', repeat=3)]
    rows = [
        (text, text)
        for text in [
            *EDGE_CASE_TEXTS,
            *special_texts,
            "\N{ZERO WIDTH NO-BREAK SPACE}",
            'long "\n' * 20_000,
        ]
    ]
    assert write_csv(
        create_df(spark, "a string, b string", rows).repartition(partitions),
        str(tmp_path),
    ) == len(rows)
    assert_rows(
        read_csv(spark, str(tmp_path)), [(a or None, b or None) for a, b in rows]
    )


def test_write_csv_produces_standard_csv(spark, tmp_path):
    rows = [
        (6, 0.1 + 0.2, datetime(2023, 3, 12, 2, 30, 0, 1), ' a"b'),
        (None, None, None, None),
    ]
    write_csv(
        create_df(spark, "n int, x double, at timestamp_ntz, s string", rows),
        str(tmp_path),
        single_file=True,
    )
    (file,) = list_data_files(tmp_path)
    header, *records = csv.reader(file.read_text().splitlines())
    assert header == ["n", "x", "at", "s"]
    assert sorted(records) == [
        ["", "", "", ""],
        ["6", "0.30000000000000004", "2023-03-12 02:30:00.000001", ' a"b'],
    ]


def test_read_csv_fails_on_header_mismatch(spark, tmp_path):
    write_files(tmp_path, {"1.csv": "a,b\n1,2\n", "2.csv": "b,a\n3,4\n"})
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="header does not conform"
    ):
        read_csv(spark, str(tmp_path)).collect()


def test_read_csv_by_header_handles_schema_drift(spark, tmp_path):
    files = {
        "1.csv": 'a,b\n1,"x\ny"\n',
        "2 [old].csv": '"b",extra,a\r\n3,9,4\r\n',
        "sub/3.csv": "\na\n5\n",
        "4.csv": "b\n",
    }
    write_files(tmp_path, files)
    expected = [("1", "x\ny", None), ("4", "3", None), ("5", None, None)]
    assert_rows(read_csv_by_header(spark, str(tmp_path), ["a", "b", "c"]), expected)


def test_overwrite_drops_old_partitions_even_in_dynamic_mode(spark, months):
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        months.overwrite(create_df(spark, MONTHLY_SCHEMA, [("old", 1999, 1)]))
        assert (
            months.overwrite(create_df(spark, MONTHLY_SCHEMA, [("new", 2023, 7)] * 20))
            == 20
        )
    assert [file.parent.parts[-2:] for file in list_data_files(months.path)] == [
        ("year=2023", "month=7")
    ]


def test_read_months_prunes_partitions_outside_range(spark, months):
    rows = [
        ("a", 2023, 10),
        ("b", 2023, 11),
        ("c", 2024, 2),
        ("d", 2024, 3),
        ("e", 2023, 1),
    ]
    months.overwrite(create_df(spark, MONTHLY_SCHEMA, rows))
    for file in list_data_files(months.path):
        if file.parent.name not in ("month=11", "month=2"):
            file.write_text("not Parquet")
    assert_rows(read_months(months, (2023, 11), (2024, 2)), rows[1:3])


def test_unpack_lines_orders_by_line_number(spark, tmp_path):
    lines = [
        ("a 1%.csv", 10, "last"),
        ("a 1%.csv", 2, ""),
        ("a 1%.csv", 1, "f\N{GRINNING FACE}"),
        ("b=c.txt", 1, "x"),
    ]
    unpack_lines(
        create_df(spark, "file_name string, line_no bigint, line_text string", lines),
        str(tmp_path),
    )
    contents = {
        file.name: file.read_text() for file in list_data_files(tmp_path, "[!.]*")
    }
    assert contents == {"a 1%.csv": "f\N{GRINNING FACE}\n\nlast\n", "b=c.txt": "x\n"}


def test_staged_files_are_matched_by_full_name(spark, tmp_path):
    names = [
        "dim_date.csv",
        "dim_date/part-0.csv",
        "dim_date_1.csv",
        "dim_date_1.csv.bak",
        "old_dim_date_2.csv",
    ]
    write_files(tmp_path, dict.fromkeys(names, "header\n"))

    def get_matched_names(**options):
        return [
            storage.base_name(path)
            for path in group_files_by_table(spark, str(tmp_path), **options)[
                "dim_date"
            ]
        ]

    assert get_matched_names() == ["dim_date.csv", "part-0.csv", "dim_date_1.csv"]
    assert get_matched_names(pattern=NUMBERED_CSV) == ["dim_date_1.csv"]


def test_declare_keeps_rows_and_recreate_drops_them(spark):
    warehouse = Warehouse.scratch(spark)
    schema = text_struct("a", "b")
    warehouse.recreate("pairs", schema, TableLayout(string_limits={"b": 5}))
    warehouse.append("pairs", create_df(spark, "b string, a string", [("2", "1")]))
    warehouse.declare("pairs", schema)
    assert_rows(warehouse.read("pairs"), [("1", "2")])
    assert warehouse.string_limits("pairs") == {"b": 5}
    warehouse.recreate("pairs", schema)
    assert warehouse.read("pairs").count() == 0


def test_sql_resolves_tables_in_current_database(spark):
    warehouse = Warehouse.scratch(spark.newSession())
    warehouse.declare("pairs", text_struct("a", "b"))
    warehouse.use()
    assert warehouse.spark.sql("SELECT * FROM pairs").columns == ["a", "b"]


def test_bucketed_scan_avoids_shuffle_but_is_skipped_for_skewed_customer_activity(
    spark, tmp_path
):
    warehouse = Warehouse.create(
        spark, unique_name("db"), str(tmp_path / "odd name 100%")
    )
    column_exprs = [
        "greatest(id - 19998, 0) AS customer_id",
        "id div 2 AS order_id",
        "0.5D AS total_value",
    ]
    sales_df = spark.range(20_000).selectExpr(
        *column_exprs, "2023 AS year", "int(id % 2 + 1) AS month"
    )
    warehouse.declare(
        "sales",
        sales_df.schema,
        TableLayout(clustering=Clustering("customer_id", ("month",), buckets=4)),
    )
    warehouse.append("sales", sales_df)
    assert "Exchange" not in initial_plan(
        warehouse.read("sales").groupBy("customer_id").count()
    )
    activity_df = customer_activity(warehouse.read("sales"))
    assert "Bucketed: false" in initial_plan(activity_df)
    assert_rows(
        activity_df,
        [(0, 19_999, 10_000, 9999.5, 202301, 202302), (1, 1, 1, 0.5, 202302, 202302)],
    )


def test_clustered_table_writes_one_file_per_bucket(spark):
    warehouse = Warehouse.scratch(spark)
    events_df = spark.range(2000).withColumn("at", xxhash64("id"))
    warehouse.declare(
        "events",
        events_df.schema,
        TableLayout(clustering=Clustering("id", ("at",), buckets=4)),
    )
    warehouse.append("events", events_df)
    assert len(list_data_files(warehouse.folder("events"))) == 4


def test_list_stage_excludes_only_marker_files_and_reports_target_table(
    spark, tmp_path
):
    table_by_file = {
        "_notes.txt": None,
        ".keep": None,
        "dim_date/part-0.csv": "dim_date",
        "old/dim_date_1.csv": None,
    }
    markers = ["_SUCCESS", "dim_date/.part-0.csv.crc", "_temporary/0/part.csv"]
    write_files(tmp_path, dict.fromkeys([*table_by_file, *markers], "ab"))
    expected = [
        (storage.base_name(name), 2, table) for name, table in table_by_file.items()
    ]
    assert_rows(list_stage(spark, str(tmp_path)), expected)


def test_header_detection_does_not_read_entire_file(spark, tmp_path):
    lines = "".join(f"{i},{i**2}\n" for i in range(300_000))
    compressed = gzip.compress(f"\N{ZERO WIDTH NO-BREAK SPACE}a,b\r\n{lines}".encode())
    (tmp_path / "cut off.csv.gz").write_bytes(compressed[: len(compressed) // 2])
    assert list(group_files_by_header(spark, str(tmp_path))) == [("a", "b")]


def test_read_first_lines_uses_one_task_per_file_regardless_of_max_partition_bytes(
    spark, tmp_path
):
    files = {
        f"a b+%41 [{i}].csv": f"\n \nheader {i}\n" + "row\n" * 500 for i in range(20)
    }
    paths = write_files(tmp_path, files | {"empty.csv": ""})
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "first lines")
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 100}):
        first_lines = read_first_lines(spark, paths, skip_blank=True)
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "100"
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert first_lines == {
        storage.qualify_path(spark, paths[i]): f"header {i}" for i in range(20)
    }

    tracker = spark.sparkContext.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup("first lines")
    assert tracker.getStageInfo(min(tracker.getJobInfo(job_id).stageIds)).numTasks == 20
    assert set(read_first_lines(spark, paths).values()) == {""}
    assert read_first_lines(spark, paths[-1:]) == read_first_lines(spark, []) == {}
