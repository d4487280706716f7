"""Utilities for the stage, the folder of CSV files to be loaded into warehouse tables."""

import re
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from starmart.runtime import run_concurrently, create_scratch_folder, create_summary_df
from starmart.schemas import STAR_TABLES
from starmart.sources import storage
from starmart.sources.csv_files import EXPORT_MARKER

# Patterns for file paths relative to the stage; ``{table}`` is a placeholder for the table name. The first also
# matches part files in a folder named after the table, as written by an export.
ANY_CSV = r"{table}.*\.csv"
NUMBERED_CSV = r"{table}_[0-9]+\.csv"
ANY_CSV_OR_GZIP = ANY_CSV + r"(?:\.gz)?"

# Metadata written alongside the data: markers of completed or running jobs, and checksums.
_METADATA_PATH_PATTERN = re.compile(
    rf"(?s){EXPORT_MARKER}|_SUCCESS|_temporary|_spark_metadata|\.spark-staging-.*|\..*\.crc"
)


def list_stage(spark: SparkSession, stage: str) -> DataFrame:
    """List every staged file with its size and target table, if any. File contents are not read."""

    def walk(*folders: storage.ListingEntry) -> Iterator[tuple]:
        for entry in storage.entries(
            spark, storage.join(stage, *(folder.name for folder in folders))
        ):
            if _METADATA_PATH_PATTERN.fullmatch(entry.name):
                continue
            if entry.is_folder:
                yield from walk(*folders, entry)
            else:
                yield entry.name, entry.size, _target_table(*folders, entry)

    return create_summary_df(
        spark, walk(), "file_name string, size_bytes bigint, table_name string"
    )


def group_files_by_table(
    spark: SparkSession,
    stage: str,
    tables: Iterable[str] = STAR_TABLES,
    pattern: str = ANY_CSV,
) -> dict[str, list[str]]:
    """Map each table to the sorted paths of the files whose stage-relative path fully matches ``pattern``."""
    root = storage.qualify_path(spark, stage)
    paths = storage.list_files(spark, root)
    root_depth = len(_split_path(root))
    relative_paths = ["/".join(_split_path(path)[root_depth:]) for path in paths]
    regex_by_table = {table: _compile_table_pattern(pattern, table) for table in tables}
    return {
        table: [
            path
            for path, relative_path in zip(paths, relative_paths)
            if regex.fullmatch(relative_path)
        ]
        for table, regex in regex_by_table.items()
    }


def unpack_lines(lines_df: DataFrame, stage: str) -> None:
    """Write an archive of ``(file_name, line_no, line_text)`` rows back to files in ``stage``.

    Executors write the files in parallel. Each file has a single writer, which streams its lines from a sort that
    can spill to disk. The finished files are then moved into the stage with a rename.
    """
    spark = lines_df.sparkSession
    parts_dir = storage.join(create_scratch_folder(spark, "unpack"), "parts")
    sorted_df = lines_df.repartition("file_name").sortWithinPartitions(
        "file_name", "line_no"
    )
    writer = (
        sorted_df.select("file_name", "line_text")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("file_name")
    )
    writer.text(parts_dir, compression="none", lineSep="\n")

    def move_to_stage(part_path: str) -> None:
        name = unquote(_split_path(part_path)[-2].removeprefix("file_name="))
        if "/" in name:
            raise ValueError(f"a staged file name cannot hold a folder: {name!r}")
        storage.move(spark, part_path, storage.join(stage, name))

    storage.make_folder(spark, stage)
    run_concurrently(spark, move_to_stage, storage.list_files(spark, parts_dir))


def _compile_table_pattern(pattern: str, table: str) -> re.Pattern:
    return re.compile(pattern.replace("{table}", re.escape(table)), re.DOTALL)


def _target_table(*path_entries: storage.ListingEntry) -> str | None:
    if any(entry.is_hidden for entry in path_entries):
        return None
    path = "/".join(entry.name for entry in path_entries)
    return next(
        (
            table
            for table in STAR_TABLES
            if _compile_table_pattern(ANY_CSV, table).fullmatch(path)
        ),
        None,
    )


def _split_path(path: str) -> list[str]:
    return [segment for segment in path.split("/") if segment]
