"""Arithmetic on monetary amounts stored as doubles, with results that are independent of row order.

Amounts are summed as *ticks*, ten-thousandths of the currency unit. An amount with up to four decimal places is an
integer number of ticks, and integer-valued doubles sum exactly up to about 900 billion currency units. Summing whole
blocks of ticks separately from the remainders raises that limit a millionfold. Larger or more precise amounts fall
back to ordinary floating-point addition; unlike a cast to decimal, this never truncates or overflows a fixed precision.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, nanvl, rint, try_divide, when

from starmart.functions import ColumnLike, as_column

TICKS_PER_UNIT = 10_000.0

# Deviations from a whole tick below this tolerance are treated as floating-point representation error.
_TICK_TOLERANCE = 1e-4
_GUARD_DIGITS = 10
_TICKS_PER_BLOCK = float(1 << 20)


def to_ticks(amount: ColumnLike) -> Column:
    """Convert an amount to ticks, removing floating-point representation error."""
    ticks = as_column(amount) * TICKS_PER_UNIT
    rounded = rint(ticks)
    return when(F.abs(ticks - rounded) < _TICK_TOLERANCE, rounded).otherwise(ticks)


def from_ticks(ticks: ColumnLike) -> Column:
    """Convert ticks to currency units."""
    return as_column(ticks) / TICKS_PER_UNIT


def tick_sum(ticks: ColumnLike) -> Column:
    """Sum a group's non-null ticks, rounding only once. Return null if there are none."""
    ticks = as_column(ticks)
    block_ticks = rint(ticks / _TICKS_PER_BLOCK) * _TICKS_PER_BLOCK
    return F.sum(block_ticks) + F.sum(nanvl(ticks - block_ticks, lit(0.0)))


def money_sum(amount: ColumnLike) -> Column:
    """Sum a group's non-null amounts. Return null if there are none."""
    return from_ticks(tick_sum(to_ticks(amount)))


def money_total(amount: ColumnLike) -> Column:
    """Sum a group's non-null amounts. Return 0 if there are none."""
    return coalesce(money_sum(amount), lit(0.0))


def money_mean(amount: ColumnLike) -> Column:
    """Average a group's non-null amounts. Return null if there are none."""
    return try_divide(money_sum(amount), count(amount))


def round_for_comparison(amount: ColumnLike) -> Column:
    """Round an amount to four decimal places, the precision used for ranking and comparison."""
    return F.round(amount, 4)


def round_half_away(value: ColumnLike, scale: int) -> Column:
    """Round half away from zero, allowing for floating-point error: 2.4999999999999996 is treated as 2.5."""
    return F.round(F.round(value, _GUARD_DIGITS), scale)


def bucket_amount(
    amount: ColumnLike, thresholds: Sequence[tuple[str, float]], default: str
) -> Column:
    """Return the label of the highest threshold the amount exceeds, or ``default`` if it exceeds none or is null."""
    amount = round_for_comparison(amount)
    label = lit(default)
    for name, threshold in sorted(thresholds, key=lambda tier: tier[1]):
        label = when(amount > threshold, name).otherwise(label)
    return label
