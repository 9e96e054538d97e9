"""Numeric parsing and exact rounding of ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept 'NaN', 'Infinity', '5d' and hexadecimal floats.
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def finite_decimal(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, ignoring surrounding spaces. Return null if it is invalid."""
    trimmed = F.trim(text)
    number = F.when(trimmed.rlike(_DECIMAL), trimmed.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def parse_money(text: Column) -> Column:
    """Parse an amount such as ``$1,250.50``. Return null for invalid values such as ``n/a`` or ``25%``."""
    return finite_decimal(F.replace(F.replace(text, F.lit("$")), F.lit(",")))


def nan_as_null(number: Column) -> Column:
    """Convert NaN to null."""
    return F.when(~F.isnan(number), number)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def divide_round_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide non-negative integers, rounding half to even without floating-point error."""
    quotient = integer_divide(dividend, divisor)
    excess = 2 * (dividend % divisor) - divisor
    return quotient + ((excess > 0) | ((excess == 0) & (quotient % 2 == 1))).cast(
        "long"
    )


def thousandths(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as an integer number of thousandths, rounded half to even."""
    return divide_round_half_even(numerator * 1000, denominator)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, rounded half to even to one decimal place: 1/16 gives 6.2."""
    return thousandths(numerator, denominator) / 10
