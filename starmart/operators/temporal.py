"""Temporal operators: SCD Type 2 version histories and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64

from starmart.operators.ordered import (
    NextValue,
    OrderedGroups,
    PreviousValue,
    RunningSum,
)
from starmart.operators.selection import union_all


def build_version_history(
    snapshots: DataFrame, key: str, valid_from_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history from snapshots that are unique by ``key`` and ``valid_from_col``.

    A null ``valid_from_col`` means an unbounded start. A snapshot whose ``tracked_cols`` match the previous one does
    not create a new version. Adds ``version``, ``valid_from``, ``valid_to`` (exclusive) and ``is_current``.
    """
    tracked_values = struct(*tracked_cols)
    versions = (
        OrderedGroups.of(snapshots, [key], [valid_from_col])
        .with_columns(_before=PreviousValue(tracked_values))
        .where(~tracked_values.eqNullSafe(col("_before")))
        .with_columns(
            version=RunningSum(lit(1)), valid_to=NextValue(col(valid_from_col))
        )
    )
    return versions.rows.select(
        key,
        *tracked_cols,
        col("version").cast("int"),
        col(valid_from_col).alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_time_col: str,
    valid_from_col: str,
) -> DataFrame:
    """Join each event to its key's latest version whose ``valid_from_col`` is null or at or before the event time.

    Unmatched events are dropped. Events and versions are unioned into one timeline per key instead of being joined
    pairwise, so the cost per key is the sum of their row counts rather than the product.
    """
    attributes = [
        name for name in versions.columns if name not in (key, valid_from_col)
    ]
    changes = versions.select(
        key,
        col(valid_from_col).alias(event_time_col),
        struct(*attributes).alias("_version"),
    )
    # Versions have a null salt (_spread) and nulls sort first, so a change applies to events with the same timestamp.
    salted_events = events.dropna(subset=[key, event_time_col]).withColumn(
        "_spread", xxhash64(*events.columns)
    )
    timeline = OrderedGroups.of(
        union_all([salted_events, changes]), [key], [event_time_col, "_spread"]
    )
    matched = timeline.with_columns(_valid=PreviousValue(col("_version"))).rows
    return matched.where(col("_version").isNull() & col("_valid").isNotNull()).select(
        *events.columns, "_valid.*"
    )
