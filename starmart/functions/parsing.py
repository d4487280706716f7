"""Parse strings into typed values. Invalid input returns null and never fails a job.

Spark's casts are too permissive (``NaN``, ``1d``, ``2024``, time zone suffixes), so input is also checked with a regex.
Leading and trailing ASCII whitespace is ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, when
from pyspark.sql.types import DataType

from starmart.functions import ColumnLike, as_column

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r"(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)?"
)

_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _NUMBER_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp_ntz": _TIMESTAMP_PATTERN,
}


def parse_as(text: ColumnLike, data_type: DataType | str) -> Column:
    """Strictly parse text as ``data_type``. Integers must have no fractional part: ``6.0`` returns null."""
    text = as_column(text)
    type_name = data_type if isinstance(data_type, str) else data_type.simpleString()
    if type_name == "string":
        return text
    if type_name not in _PATTERNS_BY_TYPE:
        raise TypeError(f"text cannot be read as {type_name}")
    value = text.try_cast(type_name)
    is_valid = text.rlike(_anchor_pattern(_PATTERNS_BY_TYPE[type_name]))
    if type_name == "double":
        is_valid &= F.abs(value) < float("inf")
    return when(is_valid, value)


def parse_number(text: ColumnLike) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent as a double."""
    return parse_as(text, "double")


def parse_timestamp(text: ColumnLike) -> Column:
    """Parse a valid ``yyyy-MM-dd``, with optional ``HH:mm:ss[.ffffff]`` after a space or ``T``, as ``timestamp_ntz``."""
    return parse_as(text, "timestamp_ntz")


def parse_count(text: ColumnLike) -> Column:
    """Parse a 32-bit integer, truncating any fractional part: ``2.7`` returns 2."""
    integer_part = regexp_extract(
        text, _anchor_pattern(rf"({_INTEGER_PATTERN})(?:\.[0-9]*+)?"), 1
    )
    return integer_part.try_cast("int")


def _anchor_pattern(pattern: str) -> str:
    return rf"\A\s*+{pattern}\s*+\z"
