"""Strict parsing of a CSV line into fields.

A field either contains no double quotes or is fully enclosed in them, with embedded quotes doubled. Spark's CSV reader
silently repairs malformed quoting, which is unsuitable for a load that must account for every rejected line.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from starmart.functions import ColumnLike, as_column

# Field values that the warehouse's file format reads as null.
NULL_TOKENS = ("NULL", "null", "")

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_SIMPLE_FIELD_PATTERN = r'"[^",]*+"|[^",]*+'


def split_fields(line: ColumnLike) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed.

    Most lines can simply be split on commas, which is several times cheaper than matching each field with a regex.
    """
    line = as_column(line)
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return (
        when(~line.contains('"'), split(line, ","))
        .when(
            _all_fields_match(line, _SIMPLE_FIELD_PATTERN),
            split(replace(line, lit('"')), ","),
        )
        .when(_all_fields_match(line, _FIELD_PATTERN), transform(raw_fields, _unquote))
    )


def null_if_token(field: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace the field with null if it exactly matches one of ``null_tokens``."""
    return when(~field.isin(*null_tokens), field)


def _all_fields_match(line: Column, field: str) -> Column:
    return line.rlike(rf"\A(?:{field})(?:,(?:{field}))*+\z")


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
