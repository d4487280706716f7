"""Tests for the CLI subcommands, using a synthetic marketplace dataset with two orders."""

import shlex
import shutil
import subprocess
import sys
from pathlib import Path

import pytest

from starmart import cli
from starmart.plans.build import build_warehouse
from starmart.runtime import unique_name
from tests.small_extracts import extract_files
from tests.support import select, write_files


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("built")
    write_files(base_dir / "raw", extract_files())
    build_warehouse(spark, str(base_dir / "raw"), str(base_dir / "star"))
    return base_dir


@pytest.fixture
def run(spark, built, tmp_path, capsys):
    """Run a CLI command in the shared Spark session, check its exit code and return stdout with spaces removed."""
    placeholders = {
        "raw": built / "raw",
        "star": built / "star",
        "tmp": tmp_path,
        "db": unique_name("db"),
    }

    def run_command(command, status=0):
        args = cli.build_parser().parse_args(
            [token.format(**placeholders) for token in shlex.split(command)]
        )
        assert (args.run(spark, args) or 0) == status
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_module_entry_point(built, tmp_path):
    command = [
        sys.executable,
        "-m",
        "starmart",
        "build",
        built / "raw",
        tmp_path,
        "--table",
        "dim_seller",
    ]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr
    assert "|dim_seller|1" in result.stdout


def test_export_load_and_check(run):
    assert "|fact_orders|exported|3|20|" in run("export {star} {tmp}/stage")
    assert "|fact_orders|" in run("list-stage {tmp}/stage")
    assert "|dim_customer|1|loaded|2|0|" in run(
        "load-csv {tmp}/stage --database {db} --on-error abort"
    )
    assert "|joined|dim_customer|3|" in run(
        "check --database {db} --expect fact_orders=3 --same-as {star}"
    )
    assert "|fact_orders|4|3|-1|false|" in run(
        "check --star {star} --expect fact_orders=4", status=1
    )


def test_aborted_load_exits_nonzero_and_rejects_can_be_repaired(run, tmp_path):
    write_files(tmp_path / "stage", {"dim_product.csv": "header\np1,,,$5,,,,\n"})
    assert "|dim_product|1|aborted|0|" in run(
        "load-csv {tmp}/stage --database {db} --on-error abort", status=1
    )
    assert "|dim_product|1|loaded|0|1|" in run(
        "load-csv {tmp}/stage --database {db} --replace-database"
    )
    assert "|true|5.0|" in run("repair --database {db}")


def test_release_compact_and_expire(run):
    assert "|1|fact_orders|3|0|true|true|" in run("release {raw} {tmp}/published")
    assert "|2023|2|40.0|23.0|73.91|" in run(
        "report monthly_growth --published {tmp}/published"
    )
    assert "|1|1|" in run("compact {tmp}/published/delivery_1")
    assert "|archive|fact_orders|2|1|23.0|" in run(
        "expire {tmp}/published/delivery_1 {tmp}/archive 2023-02-01"
    )


def test_end_to_end_run_and_refresh(run, empty_dir):
    assert "|AA|1|1|23.0|11.5|5.0|" in run(
        "run {raw} {tmp}/star {tmp}/stage --database {db} --location {tmp}/db"
    )
    assert "year=" not in run("refresh {raw} {tmp}/star " + empty_dir)


def test_parquet_load_reports_and_sql(run, spark, tmp_path):
    assert "|fact_orders|3|0|" in run("load-parquet {star} --database {db}")
    assert "|2023|2|40.0|23.0|73.91|" in run("report monthly_growth --database {db}")
    assert "|monthly_growth|2|63.0|" in run("publish {tmp}/reports --star {star}")
    run(
        "sql 'SELECT * FROM fact_orders JOIN dim_date USING (date_id, year, month)' --star {star} --output {tmp}/rows"
    )
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 3


def test_raw_extract_commands(run, spark, tmp_path):
    assert "|raw_order_items|6|price|string|" in run("discover {raw} --database {db}")
    assert "|raw_order_items|bad_price|1|" in run(
        "audit {raw} {tmp}/lost --single-line raw_order_items"
    )
    run("watch-orders {raw}/raw_orders {tmp}/orders --progress {tmp}/progress")
    assert spark.read.parquet(str(tmp_path / "orders")).count() == 2


def test_single_table_load_commands(run, spark, tmp_path):
    write_files(
        tmp_path / "stage", {f"dim_seller_{i}.csv": f"ID\ns{i}\n" for i in (1, 2)}
    )
    source_args = "{tmp}/stage dim_seller --by-header --rename ID=seller_id"
    assert "|0|0|2|2|0|0|0|" in run("reload " + source_args + " --database {db}")
    assert "dim_seller_2" not in run(
        "load-new " + source_args + " --database {db}_new --max-files 1"
    )
    assert "|dim_seller_2.csv|2|1|0|" in run(
        "load-new " + source_args + " --database {db}_new"
    )
    run(
        "watch-stage "
        + source_args
        + " --database {db}_live --location {tmp}/live --progress {tmp}/progress"
    )
    assert spark.read.parquet(str(tmp_path / "live" / "dim_seller")).count() == 2


def test_named_query(run, odd_dir):
    assert "|delivered|" in run("query status_distribution " + odd_dir)


def test_malformed_option_reports_expected_format(capsys):
    with pytest.raises(SystemExit):
        cli.main(["build", "in", "out", "--file", "raw_orders"])
    assert "NAME=VALUE" in capsys.readouterr().err
