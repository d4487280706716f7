"""Column expressions that use only built-in Spark functions and are independent of ANSI mode and session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Return a Column for a column name or expression."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a header or user-supplied name as an identifier, so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"
