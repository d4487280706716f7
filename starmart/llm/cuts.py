"""Range partitioning on any orderable key, using exact weighted quantiles as boundaries and binary search for lookup."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    least,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, LongType, StructType

from starmart.operators.ordered import GroupSum, OrderedGroups, RunningSum


@dataclass(frozen=True)
class Cuts:
    """Range partition lower bounds. ``starts`` holds one JSON object ``{key, part}`` per used partition, in key order."""

    starts: tuple[str, ...]
    key_type: DataType

    @classmethod
    def at(cls, lower_bounds: Sequence[int]) -> "Cuts":
        """Create partitions from ascending integer lower bounds."""
        return cls(
            tuple(
                json.dumps({"key": key, "part": part})
                for part, key in enumerate(lower_bounds)
            ),
            LongType(),
        )

    @classmethod
    def even(cls, weighted_df: DataFrame, num_parts: int) -> "Cuts":
        """Split ``(key, weight)`` rows into ``num_parts`` ranges of equal weight, collecting only one row per range.

        Each row is assigned by the midpoint of its cumulative weight interval, so no range deviates from the target
        weight by more than the largest row weight.
        """
        weight = col("weight")
        cumulative = OrderedGroups.of(weighted_df, [], ["key"]).with_columns(
            upto=RunningSum(weight), total=GroupSum(weight)
        )
        doubled_midpoint = (2 * col("upto") - weight).cast("decimal(20,0)")
        part = call_function(
            "div", doubled_midpoint * num_parts, greatest(2 * col("total"), lit(1))
        )
        bounds_df = cumulative.rows.groupBy(
            least(part, lit(num_parts - 1)).alias("part")
        ).agg(F.min("key").alias("key"))
        bound_rows = bounds_df.select("part", to_json(struct("key", "part"))).collect()
        return cls(
            tuple(bound for _, bound in sorted(bound_rows)),
            weighted_df.schema["key"].dataType,
        )

    def part(self, key: Column) -> Column:
        """Return the id of the last partition whose lower bound is at most ``key``, or 0 if there is none."""
        bound_schema = StructType().add("key", self.key_type).add("part", "integer")
        bounds = from_json(lit(f"[{','.join(self.starts)}]"), ArrayType(bound_schema))
        steps = lit([1 << bit for bit in range(len(self.starts).bit_length(), -1, -1)])

        def advance(offset: Column, step: Column) -> Column:
            return when(
                get(bounds, offset + step - 1)["key"] <= key, offset + step
            ).otherwise(offset)

        return coalesce(
            get(bounds, aggregate(steps, lit(0), advance) - 1)["part"], lit(0)
        )
