"""Exact decimal sums and ratios. With doubles, 23/160 would round to 14.37% instead of 14.38%."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of amounts with two decimal places, or null if there are no rows."""
    return F.sum(amount).cast(MONEY_TYPE)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, places: int = 2
) -> Column:
    """Divide and round once, half away from zero. Return null if the denominator is 0.

    Operands must be integers or decimals of scale 2, and `places` at most 2. Spark rounds a
    high-precision decimal quotient to six places, so double rounding can be off by a cent. To avoid
    that, subtract the remainder first, making the quotient exact at `places + 1` decimal places.
    """
    if not 0 <= places <= 2:
        raise ValueError(f"places must be 0, 1 or 2, not {places}")
    dividend = _to_column(numerator).cast("decimal(34,2)")
    divisor = _to_column(denominator).cast("decimal(32,2)")
    remainder = F.try_mod(dividend, divisor * Decimal(1).scaleb(-places - 1))
    return F.round(F.try_divide(dividend - remainder, divisor), places).cast(MONEY_TYPE)


def rounded_percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, rounded to two decimal places."""
    return rounded_ratio(_to_column(part) * 100, total)


def rounded_mean(value: Column | str, places: int = 2) -> Column:
    """Aggregate the non-null values to their exact mean, rounded once."""
    return rounded_ratio(F.sum(value), F.count(value), places)


def fraction(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )
