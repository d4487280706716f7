"""Skew-tolerant window functions: running totals and previous/next values within groups of any size.

A Spark window processes each group in one task, or the whole table if it has no partition keys. This module instead
range-partitions the rows into evenly sized *slices*, splitting large groups across tasks. Windows run within each
slice, and a split group's results are combined using one summary row per slice::

    sales = OrderedGroups.of(df, keys=["seller_id"], order_by=["sold_at", "order_id"])
    sales.with_columns(running_revenue=RunningSum(F.col("revenue"))).rows
"""

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starmart.operators.joins import skew_join
from starmart.runtime import materialize

_SLICE = "_slice"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class WindowMeasure(ABC):
    """A window function over ``value`` that can be computed slice by slice."""

    def __init__(self, value: Column):
        self.value = value

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the partial aggregate for one slice, whose rows are ordered by ``sort_key``."""

    @abstractmethod
    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Return the value carried into a slice, computed from its group's summaries over ``slice_window``."""

    @abstractmethod
    def finish(self, carry_in: Column, row_window: WindowSpec) -> Column:
        """Return the final value over one slice's ``row_window``. ``carry_in`` is null if the group was not split."""


class RunningSum(WindowMeasure):
    """The cumulative sum of a non-null value within the group, including the current row."""

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(slice_window.rowsBetween(*_PRECEDING_FRAME))

    def finish(self, carry_in: Column, row_window: WindowSpec) -> Column:
        return coalesce(carry_in, lit(0)) + F.sum(self.value).over(
            row_window.rowsBetween(*_CUMULATIVE_FRAME)
        )


class GroupSum(WindowMeasure):
    """The sum of a non-null value over the whole group."""

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(slice_window.rowsBetween(*_UNBOUNDED_FRAME))

    def finish(self, carry_in: Column, row_window: WindowSpec) -> Column:
        return coalesce(
            carry_in, F.sum(self.value).over(row_window.rowsBetween(*_UNBOUNDED_FRAME))
        )


class PreviousValue(WindowMeasure):
    """The last non-null value among the group's preceding rows."""

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), sort_key))

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return last(summary, ignorenulls=True).over(
            slice_window.rowsBetween(*_PRECEDING_FRAME)
        )

    def finish(self, carry_in: Column, row_window: WindowSpec) -> Column:
        return coalesce(
            last(self.value, ignorenulls=True).over(
                row_window.rowsBetween(*_PRECEDING_FRAME)
            ),
            carry_in,
        )


class NextValue(WindowMeasure):
    """The value from the group's next row, or null for the last row."""

    def summary(self, sort_key: Column) -> Column:
        return min_by(self.value, sort_key)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return lead(summary).over(slice_window)

    def finish(self, carry_in: Column, row_window: WindowSpec) -> Column:
        has_next = lead(lit(True)).over(row_window)
        return when(has_next, lead(self.value).over(row_window)).otherwise(carry_in)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by ``order_by``, ascending with nulls first. Grouping is null-safe."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order_by: tuple[str, ...]
    cut_groups: tuple[int, ...]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition ``df`` into slices. Ties stay in one slice, so ``order_by`` should be unique per group.

        Range bounds are resampled on every execution, so the slices are materialized before use. A split group lies
        on the boundary of several slices, so hashing each slice's first and last group key finds all split groups.
        """
        sliced = materialize(
            df.repartitionByRange(*keys, *order_by).withColumn(
                _SLICE, spark_partition_id()
            )
        )
        group_key = _group(keys)
        boundary_hashes = (
            sliced.groupBy(_SLICE)
            .agg(xxhash64(F.min(group_key)), xxhash64(F.max(group_key)))
            .drop(_SLICE)
        )
        slices_per_group = Counter(
            group_hash for row in boundary_hashes.collect() for group_hash in set(row)
        )
        split_group_hashes = tuple(
            group_hash
            for group_hash, num_slices in slices_per_group.items()
            if num_slices > 1
        )
        return cls(sliced, tuple(keys), tuple(order_by), split_group_hashes)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all added columns and without the internal slice ID."""
        return self.sliced.drop(_SLICE)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows by ``condition``. Subsequent measures use only the matching rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(self, **measures: WindowMeasure) -> "OrderedGroups":
        """Add one new column per measure."""
        if self.cut_groups:
            # Safe to broadcast: only a slice's first and last group can be split, giving at most two rows per slice.
            carry_df = broadcast(self._carries(measures))
            df = skew_join(
                self.sliced, carry_df, [*self.keys, _SLICE], "left", null_safe=True
            )
        else:
            df = self.sliced.withColumns(dict.fromkeys(measures, lit(None)))
        row_window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order_by)
        results = {
            name: measure.finish(col(name), row_window)
            for name, measure in measures.items()
        }
        return replace(self, sliced=df.withColumns(results))

    def _carries(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        sort_key = struct(*self.order_by)
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        return (
            self.sliced.where(xxhash64(_group(self.keys)).isin(*self.cut_groups))
            .groupBy(*self.keys, _SLICE)
            .agg(
                *(
                    measure.summary(sort_key).alias(name)
                    for name, measure in measures.items()
                )
            )
            .withColumns(
                {
                    name: measure.carry(col(name), slice_window)
                    for name, measure in measures.items()
                }
            )
        )


def _group(keys: Sequence[str]) -> Column:
    return struct(*keys) if keys else lit(0)
