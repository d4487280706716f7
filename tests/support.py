"""Shared test helpers for sample data, DuckDB queries, row comparison and plan inspection."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.runtime import create_summary_df
from starmart.schemas import SOURCE_SCHEMAS
from starmart.session import create_session
from starmart.sql_definitions import add_dependency_ctes

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def start_session(work_dir: Path) -> SparkSession:
    """Start a local session that stores its files in ``work_dir`` and retries failed tasks once to mimic a cluster.

    The session time zone observes daylight saving time, which must never affect results.
    """
    spark = create_session(
        "starmart tests",
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.codegen.cache.maxEntries": "5000",
            # Small test jobs finish too quickly to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
            "spark.checkpoint.dir": str(work_dir / "shared"),
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    return create_summary_df(spark, rows, schema)


def table(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with ``schema`` from dicts. Missing columns default to null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_files(directory: Path, files: Mapping[str, str]) -> list[str]:
    """Write text files exactly as given, and return their paths."""
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return [str(directory / name) for name in files]


def list_data_files(directory: Path | str, pattern: str = "part-*") -> set[Path]:
    """Recursively list the data files in a local directory."""
    return set(Path(str(directory).removeprefix("file:")).rglob(pattern))


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def write_sources(data_dir: Path, **tables: list[dict]) -> str:
    """Write source tables as Parquet and return the directory. Omitted columns are null; omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SOURCE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.pop(name, []), to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the source tables in ``data_dir`` and return its schema and rows."""
    with duckdb.connect(
        config={"memory_limit": "6GB", "max_temp_directory_size": "0GB"}
    ) as connection:
        for name in SOURCE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(query)
        return list(zip(result.columns, map(str, result.types))), result.fetchall()


def select(data_dir: str, query: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may reference the library's SQL definitions by name."""
    return run_sql(data_dir, add_dependency_ctes(query))[1]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def assert_rows(
    actual: DataFrame | list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that the rows match, including duplicate counts. Doubles are compared with a rounding tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame, data_dir: str, query: str, ordered: bool = False
) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    expected_schema, expected_rows = run_sql(data_dir, query)
    actual_schema = [(name, _DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes]
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_rows(df, expected_rows, ordered)


def initial_plan(df: DataFrame) -> str:
    """Return the physical plan without executing the query."""
    return df._jdf.queryExecution().executedPlan().toString()


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df._jdf.queryExecution().toRdd().count()
    return initial_plan(df).split("== Initial Plan ==")[0]


def collect_plan_metrics(df: DataFrame, metric: str) -> list[int]:
    """Execute ``df`` and collect a metric, such as ``shuffleBytesWritten``, from each plan node that reports it."""
    executed_plan(df)
    nodes = [df._jdf.queryExecution().executedPlan()]
    values = []
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes += [
                node.children().apply(index) for index in range(node.children().size())
            ]
            if node.metrics().contains(metric):
                values.append(node.metrics().apply(metric).value())
    return values


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return found == wanted


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value:.8g}" if isinstance(value, float) else repr(value) for value in row
    ]
