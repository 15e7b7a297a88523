"""Numeric conventions: money is summed as decimals; ratios and statistics are doubles.

These helpers keep floating-point error from affecting rounding ties, threshold comparisons
and zero-divisor checks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatwise.functions.columns import as_column

MONEY = "decimal(24,2)"
WEIGHTED_MONEY = "decimal(30,6)"

# Relative tolerance for treating two computed doubles as equal.
EPSILON = 1e-13


def money_sum(value: Column | str, where: Column | None = None) -> Column:
    """Sum an amount, optionally filtered by ``where``; return 0 if there is nothing to sum."""
    amount = as_column(value) if where is None else F.when(where, as_column(value))
    return F.zeroifnull(F.sum(amount)).cast(MONEY)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding; return null if the divisor is zero or either operand is null."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def snap_to_zero(value: Column, tolerance: float = EPSILON) -> Column:
    """Replace a value within ``tolerance`` of zero with 0, so that dividing by it gives null."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def relative_change(new: Column | str, old: Column | str) -> Column:
    """Return ``new / old - 1``."""
    return snap_to_zero(safe_divide(new, old) - 1)


def is_at_least(value: Column, threshold: Column) -> Column:
    """Check ``value >= threshold``, allowing for floating-point error."""
    return value >= threshold - F.abs(threshold) * EPSILON


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_half_up(value: Column | str, places: int) -> Column:
    """Round a double, with ties away from zero.

    The value is first shifted away from zero by a few ULPs, so that an exact tie such as
    1.005, which a double stores as 1.00499999..., still rounds up.
    """
    value = as_column(value).cast("double")
    scale = 10.0**places
    adjusted = value * (scale * (1 + 2e-15)) + F.signum(value) * 1e-10
    # Adding zero normalises -0.0 to 0.0.
    return F.rint(adjusted) / scale + 0.0


def to_percent(fraction: Column | str) -> Column:
    """Convert a fraction to a percentage with one decimal place."""
    return round_half_up(as_column(fraction) * 100, 1)


def round_to_whole_units(amount: Column | str) -> Column:
    """Round a decimal amount to whole currency units, with ties away from zero."""
    return F.round(amount, 0).cast("bigint")


def divide_half_up(numerator: Column, denominator: Column) -> Column:
    """Divide non-negative integers or decimals exactly, rounding half up to an integer."""
    divisor = F.nullif(denominator * 2, F.lit(0))
    return F.call_function("div", numerator * 2 + denominator, divisor)
