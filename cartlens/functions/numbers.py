"""Numeric helpers, including exact comparisons of count ratios.

Support, confidence and lift are integer ratios that often tie with a threshold or with each
other. Comparing them as doubles would make the result depend on floating-point rounding.
"""

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Counts are assumed to be below ten trillion.
COUNT_DIGITS = 13

_DECIMAL_DIGITS = 38
_LONG_DIGITS = 18


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite. Null input returns null."""
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregations skip them."""
    return F.when(is_finite(value), value)


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-margin))


def to_wide_decimal(count: Column) -> Column:
    """Cast a count to a decimal wide enough to multiply counts without overflow."""
    return count.cast(f"decimal({_DECIMAL_DIGITS},0)")


def min_count_for_share(share: float, total: int) -> int:
    """Return the ceiling of ``share * total`` using exact arithmetic."""
    return math.ceil(Fraction(str(share)) * total)


def _cross_multiplied_diff(
    numerator: Column, denominator: Column, threshold: float
) -> Column:
    fraction = Fraction(str(threshold))
    return (
        to_wide_decimal(numerator) * fraction.denominator
        - to_wide_decimal(denominator) * fraction.numerator
    )


def ratio_at_least(numerator: Column, denominator: Column, threshold: float) -> Column:
    """Check ``numerator / denominator >= threshold``, treating the threshold as an exact decimal."""
    return _cross_multiplied_diff(numerator, denominator, threshold) >= 0


def ratio_above(numerator: Column, denominator: Column, threshold: float) -> Column:
    """Check ``numerator / denominator > threshold``, treating the threshold as an exact decimal."""
    return _cross_multiplied_diff(numerator, denominator, threshold) > 0


def ratio_sort_key(
    numerator: Column, denominator: Column, digits: int = COUNT_DIGITS
) -> Column:
    """Build an exact sort key for a ratio in [0, 1].

    Two distinct ratios whose denominators have at most ``digits`` digits differ within the first
    ``2 * digits`` decimal places. The key stores those places, computed by long division.
    """
    digits_per_group = min(_LONG_DIGITS, _DECIMAL_DIGITS - digits)
    divisor = to_wide_decimal(denominator)
    remainder = to_wide_decimal(numerator)
    digit_groups = []
    for _ in range(math.ceil(2 * digits / digits_per_group)):
        dividend = remainder * 10**digits_per_group
        digit_groups.append(F.call_function("div", dividend, divisor))
        remainder = dividend % divisor
    return F.array(*digit_groups)
