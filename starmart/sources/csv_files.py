"""Read and write CSV with headers in the extract and export dialect: UTF-8, commas, quotes escaped by doubling."""

import csv
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starmart.functions import quoted
from starmart.operators.selection import union_all
from starmart.runtime import write_and_count
from starmart.schemas import text_struct
from starmart.sources import storage
from starmart.sources.headers import read_first_lines

# Without an explicit charToEscapeQuoteEscaping, the reader uses NUL and drops that character from quoted fields.
DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
}

# Fail the read on a header mismatch instead of loading values into the wrong columns.
READ_OPTIONS = {**DIALECT, "multiLine": "true", "enforceSchema": "false"}

_WRITE_OPTIONS = {
    **DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Marker file telling the loader that files in the same folder may contain line breaks in quoted fields.
EXPORT_MARKER = "_MULTILINE"

# Matches a standalone source file: source name, optional part number, and extension.
_CSV_FILE_PATTERN = re.compile(r"(.+?)(?:_[0-9]+)?\.csv", re.DOTALL)

# Maps each header to the paths of the files that use it.
FilesByHeader = dict[tuple[str, ...], list[str]]


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files that share a header. Without a ``schema``, columns are named from the header and read as strings.

    Empty fields are null. Multiline files are not splittable, so large extracts should be delivered as many files,
    or read with ``multiline=False`` if no field contains a line break.
    """
    paths = [paths] if isinstance(paths, str) else paths
    reader = spark.read.options(**READ_OPTIONS)
    return reader.csv(
        [storage.escape_glob(path) for path in paths],
        schema=schema,
        multiLine=multiline,
    )


def find_sources(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Map each source directly under ``root`` to its paths: a folder ``name``, or ``name.csv`` and ``name_2.csv``."""
    sources: dict[str, list[str]] = {}
    for entry in storage.entries(spark, root):
        match = _CSV_FILE_PATTERN.fullmatch(entry.name)
        if not entry.is_hidden and (entry.is_folder or match):
            sources.setdefault(entry.name if entry.is_folder else match[1], []).append(
                storage.join(root, entry.name)
            )
    return sources


def group_files_by_header(
    spark: SparkSession, paths: str | Sequence[str]
) -> FilesByHeader:
    """Group the files at or under ``paths`` by header. Only headers are read, and blank files are skipped."""
    files_by_header: FilesByHeader = {}
    for file, header in read_first_lines(
        spark, [paths] if isinstance(paths, str) else paths, skip_blank=True
    ).items():
        files_by_header.setdefault(_parse_header(header), []).append(file)
    return files_by_header


def get_read_options(header: Sequence[str]) -> dict[str, str]:
    """Return the reader options for ``header``. Spark can only validate headers without placeholder column names."""
    has_placeholder = any(name == f"_c{index}" for index, name in enumerate(header))
    return READ_OPTIONS | {"enforceSchema": str(has_placeholder).lower()}


def read_layouts(
    spark: SparkSession,
    files_by_header: FilesByHeader,
    columns: Sequence[str],
    multiline: bool = True,
) -> DataFrame:
    """Read ``columns`` as strings, using one scan per distinct header. Missing columns are null."""
    dfs = [
        spark.range(0)
        .select(*(lit(None).cast("string").alias(name) for name in columns))
        .limit(0)
    ]
    for header, files in files_by_header.items():
        if not (present_columns := [name for name in columns if name in header]):
            raise ValueError(f"{files[0]} has none of the columns {list(columns)}")
        reader = spark.read.options(**get_read_options(header)).schema(
            text_struct(*header)
        )
        df = reader.csv(
            [storage.escape_glob(file) for file in files], multiLine=multiline
        )
        dfs.append(df.select(*map(quoted, present_columns)))
    return union_all(dfs)


def read_csv_by_header(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str],
    multiline: bool = True,
) -> DataFrame:
    """Read ``columns`` as strings from files with differing headers, resolving columns by name in each file."""
    return read_layouts(spark, group_files_by_header(spark, paths), columns, multiline)


def filter_exported_files(spark: SparkSession, paths: Sequence[str]) -> set[str]:
    """Return the ``paths`` whose parent folder contains the :data:`EXPORT_MARKER`."""
    folders = {path.rpartition("/")[0] for path in paths}
    export_folders = {
        folder
        for folder in folders
        if storage.exists(spark, storage.join(folder, EXPORT_MARKER))
    }
    return {path for path in paths if path.rpartition("/")[0] in export_folders}


def write_csv(
    df: DataFrame, path: str, single_file: bool = False, gzip: bool = False
) -> int:
    """Overwrite the folder ``path`` with CSV files that include a header, and return the number of rows written.

    Nulls are written as empty fields, strings untrimmed, integers without a decimal point and timestamps with
    microseconds. ``single_file`` writes all rows in one task, so use it only for tables small enough to upload by hand.
    ``gzip`` produces ``.csv.gz`` files. These are not splittable, but neither is multiline CSV.
    """
    output_df = df.repartition(1) if single_file else df
    options = _WRITE_OPTIONS | (_GZIP_OPTIONS if gzip else {})
    return write_and_count(
        output_df,
        lambda counted_df: counted_df.write.mode("overwrite")
        .options(**options)
        .csv(path),
    )


def _parse_header(header: str) -> tuple[str, ...]:
    """Parse a header line into column names, replacing empty or duplicate names with ``_c<index>``."""
    names: list[str] = []
    for index, name in enumerate(next(csv.reader([header]))):
        names.append(
            name if name and name.lower() not in map(str.lower, names) else f"_c{index}"
        )
    return tuple(names)
