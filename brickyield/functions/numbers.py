"""Column expressions for capping, binning and exact monetary arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    least,
    lit,
    rint,
    try_divide,
    try_multiply,
    when,
    zeroifnull,
)

from brickyield.settings import DAYS_PER_WEEK, Caps

# Integer cents, with enough headroom below Spark's 38-digit limit to sum them without overflow.
CENTS_TYPE = "decimal(28,0)"


def get_active_caps(caps: Caps) -> dict[str, float]:
    """Return the enabled caps. A cap of -1 or less is disabled."""
    return {name: limit for name, limit in caps.items() if limit > -1}


def cap_column(name: str, caps: Caps) -> Column:
    """Clip a column to its cap, if it has one. Nulls are replaced with the cap."""
    limit = get_active_caps(caps).get(name)
    return col(name) if limit is None else least(name, lit(limit))


def fixed_width_bin(value: Column | str, width: Column | int) -> Column:
    """Truncate a value toward zero to a multiple of ``width``.

    Bin 0 is therefore twice as wide as the others. Results are clamped to the 64-bit range.
    """
    width = lit(width)
    binned = try_multiply(try_divide(value, width).try_cast("long"), width)
    return coalesce(binned, floor(value))


def week_bin(days: Column | str) -> Column:
    """Bin days since purchase by week, returning the first day of the week."""
    return fixed_width_bin(days, DAYS_PER_WEEK)


def cents(price: Column | str) -> Column:
    """Round a price to integer cents, clamped to the 64-bit range."""
    return floor(rint(try_multiply(price, lit(100.0))))


def cents_overflow(price: Column) -> Column:
    """Return the part of a price lost to clamping in ``cents``, or 0 if there is no overflow."""
    return when(F.abs(price) >= 2.0**63 / 100, price - cents(price) / 100).otherwise(
        0.0
    )


def sum_cents(amount_cents: Column) -> Column:
    """Sum integer cents exactly, using decimals to avoid overflow."""
    return F.sum(amount_cents.cast(CENTS_TYPE))


def budget_to_cents(budget: Column | Decimal | float) -> Column:
    """Convert a budget to integer cents. Unlike a price, it may exceed 64 bits."""
    return (lit(budget).try_cast("decimal(28,2)") * 100).cast(CENTS_TYPE)


def relative_change(after: Column, before: Column) -> Column:
    """Return the change as a fraction of ``before``, or null if ``before`` is zero."""
    return try_divide(after - before, before)


def split_for_exact_sum(value: Column) -> tuple[Column, Column]:
    """Split a value into an exact decimal and a double remainder, which is almost always 0.

    A row can be subtracted from sums of these parts without losing precision. A plain
    floating-point sum dominated by that row would suffer catastrophic cancellation.
    """
    exact = coalesce(value.try_cast("decimal(27,12)"), lit(0))
    return exact, zeroifnull(value - exact.cast("double"))


def exact_mean(value: Column) -> Column:
    """Compute a mean that is independent of row order, so equal means compare equal."""
    exact, remainder = (
        avg(when(value.isNotNull(), part)) for part in split_for_exact_sum(value)
    )
    return exact.cast("double") + remainder
