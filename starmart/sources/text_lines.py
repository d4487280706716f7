"""Read text files as lines with source file metadata. Large files are split across tasks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
    when,
)

from starmart.operators.joins import skew_join
from starmart.operators.selection import union_all
from starmart.runtime import materialize
from starmart.sources import storage
from starmart.sources.headers import read_first_lines

ORIGIN_COLUMNS = ("file_uri", "file_name", "opening_order")


@dataclass(frozen=True)
class TextFile:
    """A file's path, its first line, and whether that line ends in CRLF."""

    path: str
    first_line: str
    is_crlf: bool


def source_file_name() -> Column:
    """Return a column with the URL-decoded source file name of each row in a file scan."""
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))


def inspect_files(
    spark: SparkSession, paths: Sequence[str], line_sep: str = "\n"
) -> list[TextFile]:
    """Read only the first line of each file and detect whether it ends in CRLF."""
    first_lines = read_first_lines(spark, paths, line_sep)
    path_line_pairs = (
        (path, first_lines.get(storage.qualify_path(spark, path), "")) for path in paths
    )
    return [
        TextFile(path, line.removesuffix("\r"), line.endswith("\r"))
        for path, line in path_line_pairs
    ]


def read_lines(
    spark: SparkSession, files: Sequence[TextFile], line_sep: str = "\n"
) -> DataFrame:
    """Read every line of ``files`` into ``line_text``, without its line ending, along with :data:`ORIGIN_COLUMNS`.

    ``opening_order`` increases monotonically within a file's first split and is null in its other splits.
    """

    def scan_files(is_crlf: bool) -> DataFrame:
        paths = [
            storage.escape_glob(file.path) for file in files if file.is_crlf == is_crlf
        ]
        line = col("value")
        if is_crlf:
            line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
                line
            )
        return spark.read.text(paths, lineSep=line_sep).select(
            col("_metadata.file_path").alias("file_uri"),
            source_file_name().alias("file_name"),
            (col("_metadata.file_block_start") == 0).alias("in_first_split"),
            line.alias("line_text"),
        )

    lines_df = union_all(map(scan_files, {file.is_crlf for file in files} or {False}))
    line_order = when(col("in_first_split"), monotonically_increasing_id())
    return lines_df.withColumn("opening_order", line_order).drop("in_first_split")


def store_without_first_lines(lines_df: DataFrame) -> DataFrame:
    """Materialize rows derived from lines and return all but each file's first row, without shuffling the lines.

    Materializing keeps ``opening_order`` stable, since its values depend on how the scan was split.
    """
    materialized_df = materialize(lines_df)
    first_lines_df = materialized_df.groupBy("file_uri").agg(
        F.min("opening_order").alias("opening_order")
    )
    # Materialize the keys too so Spark knows their size and broadcasts them, unless there are millions of files.
    first_line_keys_df = materialize(first_lines_df.drop("file_uri"))
    return skew_join(
        materialized_df, first_line_keys_df, "opening_order", "left_anti"
    ).drop("file_uri", "opening_order")
