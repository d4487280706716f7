"""Crawl a folder of CSV sources, infer their schemas and register them in a catalog database."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_and, col, when

from starmart.functions import quoted
from starmart.functions.parsing import parse_as, parse_number, parse_timestamp
from starmart.runtime import run_concurrently, create_summary_df
from starmart.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, struct_of, text_struct
from starmart.sources import storage
from starmart.sources.catalog import Warehouse
from starmart.sources.csv_files import (
    FilesByHeader,
    group_files_by_header,
    find_sources,
    get_read_options,
    read_layouts,
)

# Candidate types, from narrowest to widest. Each maps to one bit in a value's bitmask of compatible types.
_SPARK_TYPES = {
    "bigint": LONG,
    "double": DOUBLE,
    "timestamp": TIMESTAMP,
    "string": TEXT,
}
_BIGINT, _DOUBLE, _TIMESTAMP, _STRING = _BITS = (1, 2, 4, 8)


def discover_sources(warehouse: Warehouse, raw_root: str) -> DataFrame:
    """Register each source in ``raw_root`` (a folder or standalone files) by name. No file is copied or modified.

    A source's columns are the union of its headers. Each column gets the narrowest of bigint, double, timestamp and
    string that fits *all* its values, without sampling. Zip prefixes may be inferred as bigint, which is why the
    build reads its input as text. The files of each layout are registered as a text table ``<name>_text_<n>``, and
    ``<name>`` is a view that casts each column to its inferred type. Sources without a header are skipped.

    Returns ``(table_name, position, column_name, data_type)``.
    """
    spark = warehouse.spark
    sources = find_sources(spark, raw_root)

    def crawl_source(source: str) -> list[tuple]:
        table_name = re.sub(r"\W", "_", source, flags=re.ASCII)
        layouts = group_files_by_header(spark, sources[source])
        if not layouts:
            return []
        columns = list(dict.fromkeys(name for header in layouts for name in header))
        types = _infer_column_types(read_layouts(spark, layouts, columns))
        text_tables = _register_text_tables(
            warehouse, table_name, sources[source], layouts
        )
        warehouse.define_view(
            table_name,
            text_tables,
            struct_of(**{name: _SPARK_TYPES[dtype] for name, dtype in types.items()}),
        )
        return [
            (table_name, position, *column)
            for position, column in enumerate(types.items(), start=1)
        ]

    summary_rows = (
        row
        for source_rows in run_concurrently(spark, crawl_source, sources)
        for row in source_rows
    )
    return create_summary_df(
        spark,
        summary_rows,
        "table_name string, position int, column_name string, data_type string",
    )


def _register_text_tables(
    warehouse: Warehouse, table_name: str, paths: list[str], layouts: FilesByHeader
) -> list[str]:
    """Register a source's files as text tables and return the table names.

    A single path with a single layout is registered directly, so files added later are included. Otherwise, each
    folder and layout gets a table restricted to its current files.
    """
    if len(paths) == len(layouts) == 1:
        table_specs = [(paths[0], *layouts, {"recursiveFileLookup": "true"})]
    else:
        file_groups: dict[tuple, list[str]] = {}
        for header, files in layouts.items():
            for file in files:
                folder, _, name = file.rpartition("/")
                file_groups.setdefault((folder, header), []).append(
                    storage.escape_glob(name).replace(",", "\\,")
                )
        table_specs = [
            (*group_key, {"pathGlobFilter": f"{{{','.join(files)}}}"})
            for group_key, files in file_groups.items()
        ]
    text_tables = [
        f"{table_name}_text_{index}" for index in range(1, len(table_specs) + 1)
    ]
    for text_table, (path, header, options) in zip(text_tables, table_specs):
        warehouse.register_csv(
            text_table, path, text_struct(*header), get_read_options(header) | options
        )
    return text_tables


def _infer_column_types(df: DataFrame) -> dict[str, str]:
    type_masks = df.agg(
        *(bit_and(_compatible_type_mask(col(quoted(name)))) for name in df.columns)
    ).first()
    return {
        name: next(
            dtype for dtype, bit in zip(_SPARK_TYPES, _BITS) if bit & (mask or _STRING)
        )
        for name, mask in zip(df.columns, type_masks)
    }


def _compatible_type_mask(value: Column) -> Column:
    return (
        when(value.isNull(), None)
        .when(parse_as(value, "bigint").isNotNull(), _BIGINT | _DOUBLE | _STRING)
        .when(parse_number(value).isNotNull(), _DOUBLE | _STRING)
        .when(parse_timestamp(value).isNotNull(), _TIMESTAMP | _STRING)
        .otherwise(_STRING)
    )
