"""Validate the records of staged CSV files against a table's schema before writing to the table.

The files are parsed once. The validation results are materialized in the shared directory and reused for the
table append, the load log and the counts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    lit,
    ltrim,
    size,
    struct,
    to_csv,
    transform,
    when,
)
from pyspark.sql.types import StructType

from starmart.functions.csv_fields import NULL_TOKENS, null_if_token, split_fields
from starmart.functions.parsing import parse_as
from starmart.loading.append import (
    BAD_HEADER,
    BAD_VALUE,
    MALFORMED,
    REJECT_SCHEMA,
    ValidationResult,
)
from starmart.operators.joins import skew_join
from starmart.operators.selection import union_all
from starmart.runtime import HIGH_COMPRESSION_CODEC, materialize, create_summary_df
from starmart.schemas import TEXT, text_struct
from starmart.sources import storage
from starmart.sources.csv_files import DIALECT, filter_exported_files
from starmart.sources.text_lines import (
    ORIGIN_COLUMNS,
    inspect_files,
    read_lines,
    source_file_name,
    store_without_first_lines,
)

_BLANK = "blank"


@dataclass(frozen=True)
class FileFormat:
    """CSV format options for staged files. The first line is always the header, and blank lines are skipped.

    If the header has a carriage return before ``line_end``, the whole file is read with Windows line endings.

    By default, fields map to columns by position and the header is ignored. With ``by_header`` they map by name,
    after ``renames`` is applied to the header, and columns missing from the header are null. If the header is
    malformed or has an unknown or duplicate name, the whole file is rejected, with one rejected row for the header.

    With ``multiline``, quoted fields may contain line breaks. These files are read by Spark's CSV parser, one task
    per file, and stray quotes are treated as text rather than rejected. Positional loads always read this
    library's own exports in multiline mode.
    """

    null_tokens: tuple[str, ...] = NULL_TOKENS
    line_end: str = "\n"
    multiline: bool = False
    by_header: bool = False
    renames: Mapping[str, str] | None = None

    def __post_init__(self) -> None:
        if self.by_header and self.multiline:
            raise ValueError("loading by header needs files with one record per line")
        if self.renames and not self.by_header:
            raise ValueError("renames apply only when loading by header")


LINE_FORMAT = FileFormat()
HEADER_FORMAT = FileFormat(by_header=True)
EXPORT_FORMAT = FileFormat(multiline=True)


def validate_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    file_format: FileFormat = LINE_FORMAT,
) -> ValidationResult:
    """Split CSV records into typed rows that match ``schema`` and rejected rows with a reason."""
    if file_format.multiline:
        return _validate_multiline_files(spark, paths, schema, file_format)
    exported_paths = (
        set() if file_format.by_header else filter_exported_files(spark, paths)
    )
    single_line_paths = [path for path in paths if path not in exported_paths]
    results = (
        [_validate_multiline_files(spark, sorted(exported_paths), schema, file_format)]
        if exported_paths
        else []
    )
    if single_line_paths or not results:
        results.append(
            _validate_single_line_files(spark, single_line_paths, schema, file_format)
        )
    return ValidationResult(
        union_all(result.accepted for result in results),
        union_all(result.rejected for result in results),
    )


def _validate_single_line_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    file_format: FileFormat,
) -> ValidationResult:
    files = inspect_files(spark, paths, file_format.line_end)
    records = read_lines(spark, files, file_format.line_end).withColumn(
        "fields", split_fields("line_text")
    )
    if file_format.by_header:
        header_rows = (
            (
                storage.to_uri(spark, file.path),
                storage.base_name(file.path),
                file.first_line,
            )
            for file in files
        )
        raw_headers = create_summary_df(
            spark, header_rows, "file_uri string, file_name string, line_text string"
        )
        headers = _validate_headers(
            raw_headers, schema.names, file_format.renames or {}
        )
        column_mappings = headers.where(col("reason").isNull()).select(
            "file_uri", "width", "places"
        )
        records = skew_join(records, column_mappings, "file_uri")
        field_count, positions = col("width"), [
            col("places")[index] for index in range(len(schema))
        ]
        rejected_files = [headers.where(col("reason").isNotNull())]
    else:
        field_count, positions, rejected_files = len(schema), range(len(schema)), []
    raw_values = [
        null_if_token(get("fields", position), file_format.null_tokens)
        for position in positions
    ]
    flags = {
        "well_formed": size("fields").eqNullSafe(field_count),
        "is_blank": ltrim("line_text") == "",
    }
    validated_df = _validate_records(
        records.withColumns(flags), schema, raw_values, col("line_text"), ORIGIN_COLUMNS
    )
    return _split_accepted_rejected(
        store_without_first_lines(validated_df), *rejected_files
    )


def _validate_multiline_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    file_format: FileFormat,
) -> ValidationResult:
    fields = [f"field_{index}" for index in range(len(schema))]
    records = spark.read.options(**DIALECT).csv(
        [storage.escape_glob(path) for path in paths],
        schema=text_struct(*fields, "unparsed"),
        multiLine=True,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="unparsed",
    )
    flagged_df = records.withColumns(
        {
            "file_name": source_file_name(),
            "well_formed": col("unparsed").isNull(),
            "is_blank": ltrim("unparsed" if len(fields) > 1 else fields[0]) == "",
        }
    )
    raw_values = [null_if_token(col(name), file_format.null_tokens) for name in fields]
    line_text = coalesce(
        "unparsed", to_csv(struct(*fields), {"escape": DIALECT["escape"]})
    )
    return _split_accepted_rejected(
        materialize(
            _validate_records(flagged_df, schema, raw_values, line_text, ["file_name"]),
            HIGH_COMPRESSION_CODEC,
        )
    )


def _validate_headers(
    headers: DataFrame, columns: Sequence[str], renames: Mapping[str, str]
) -> DataFrame:
    """Return each file's field count (``width``), column positions (``places``, -1 if absent) and any reject reason."""

    def apply_renames(name: Column) -> Column:
        return coalesce(
            *(
                when(name == old_name, new_name)
                for old_name, new_name in renames.items()
            ),
            name,
        )

    def is_unknown_or_duplicate(name: Column, index: Column) -> Column:
        return ~name.isin(*columns) | (array_position("names", name) <= index)

    first_invalid_name = get(F.filter("names", is_unknown_or_duplicate), 0)
    return headers.withColumn(
        "names", transform(split_fields("line_text"), apply_renames)
    ).select(
        "file_uri",
        "file_name",
        "line_text",
        when(col("names").isNull() | first_invalid_name.isNotNull(), BAD_HEADER).alias(
            "reason"
        ),
        first_invalid_name.alias("column_name"),
        size("names").alias("width"),
        transform(
            lit(list(columns)),
            lambda name: array_position("names", name).cast("int") - 1,
        ).alias("places"),
    )


def _validate_records(
    records: DataFrame,
    schema: StructType,
    raw_values: Sequence[Column],
    line_text: Column,
    carried: Sequence[str],
) -> DataFrame:
    """Parse ``raw_values`` to the schema's types and tag invalid records with a reason and the first invalid column.

    ``records`` must have the boolean columns ``well_formed`` and ``is_blank``.
    """
    record = struct(
        *(
            parse_as(raw, field.dataType).alias(field.name)
            for raw, field in zip(raw_values, schema)
        )
    )
    has_value = {
        field.name: raw.isNotNull()
        for raw, field in zip(raw_values, schema)
        if field.dataType != TEXT
    }
    parsed_df = records.withColumns(
        {
            "record": record,
            "given": array(*has_value.values()),
            "well_formed": _without_whole_stage_codegen(col("well_formed")),
        }
    )

    parse_failures = [
        when(col("given")[index] & col("record")[name].isNull(), name)
        for index, name in enumerate(has_value)
    ]
    column_name = when(
        col("well_formed"), coalesce(*parse_failures, lit(None).cast(TEXT))
    )
    reason = (
        when(col("is_blank"), _BLANK)
        .when(~col("well_formed"), MALFORMED)
        .when(col("column_name").isNotNull(), BAD_VALUE)
    )
    rejected_text = when(col("reason").isNotNull(), line_text).alias("line_text")
    validated_df = parsed_df.withColumn("column_name", column_name).withColumn(
        "reason", reason
    )
    return validated_df.select(
        *carried, "reason", "column_name", rejected_text, "record"
    )


def _without_whole_stage_codegen(value: Column) -> Column:
    """Wrap ``value`` in a no-op that excludes the enclosing projection from whole-stage code generation.

    Whole-stage codegen would parse all columns of a wide table in one method that is too large to JIT-compile, so
    the JVM would interpret it. Regular expression codegen splits the work into short methods.
    """
    return transform(array(value), lambda x: x)[0]


def _split_accepted_rejected(
    validated_df: DataFrame, *rejected_files: DataFrame
) -> ValidationResult:
    rejects = [validated_df.where(col("reason") != _BLANK), *rejected_files]
    return ValidationResult(
        accepted=validated_df.where(col("reason").isNull()).select(
            "file_name", "record.*"
        ),
        rejected=union_all(df.select(*REJECT_SCHEMA.names) for df in rejects),
    )
