"""Ratios and means that are rounded half up exactly once.

Spark rounds a decimal division to the result scale before ``round`` is applied, so 29471 / 100.09
yields 294.45 instead of 294.44. It also averages integers as doubles. These expressions use integer
division, which is exact and far cheaper per row than high-precision decimals. Operands are SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _unscaled_to_decimal(unscaled: str, precision: int, scale: int) -> str:
    """Build SQL that converts an unscaled integer to a decimal, or to null on overflow."""
    return f"try_cast(({unscaled}) * {10**-scale:.{scale}f}BD AS decimal({precision},{scale}))"


def positive_ratio(
    numerator: str, denominator: str, scale: int, precision: int = 10
) -> Column:
    """``top / bottom`` for whole numbers below 10^14; null unless both are above zero and the result fits."""
    numerator = f"bigint({numerator})"
    denominator = f"bigint({denominator})"
    unscaled = f"({numerator} * {2 * 10**scale} div {denominator} + 1) div 2"
    return F.expr(
        f"IF({numerator} > 0 AND {denominator} > 0, {_unscaled_to_decimal(unscaled, precision, scale)}, NULL)"
    )


def mean_from_sum(total: str, count: str, precision: int = 12) -> Column:
    """Compute the mean to two decimal places from a sum and count. Return null on a zero count or overflow."""
    doubled_unscaled = f"cast({total} AS decimal(30,2)) * 200 div ({count})"
    unscaled = f"({doubled_unscaled} + IF({total} < 0, -1, 1)) div 2"
    return F.expr(
        f"IF({count} > 0, {_unscaled_to_decimal(unscaled, precision, 2)}, NULL)"
    )


def exact_mean(value: str, precision: int = 12) -> Column:
    """Return an aggregate expression for the mean of non-null values, rounded to two decimal places."""
    return mean_from_sum(f"sum({value})", f"count({value})", precision)
