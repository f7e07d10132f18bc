"""Exact arithmetic for metrics published with a fixed number of decimal places.

Floating-point sums depend on row order, so a rounded mean could change by a cent between runs and reorder
a ranking. These functions interpret a double by its decimal string representation.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT_DECIMAL_TYPE = "decimal(34,18)"


def to_exact_decimal(value: Column) -> Column:
    """Cast a double to the decimal given by its string representation, with a scale of 18."""
    return value.cast(_EXACT_DECIMAL_TYPE)


def round_decimal(value: Column, scale: int) -> Column:
    """Cast to a decimal with ``scale`` places, rounding half away from zero: the double 1.005 becomes 1.01."""
    return value.cast(f"decimal(18,{scale})")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers or decimals exactly, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_ratio(dividend: Column, divisor: Column, scale: int) -> Column:
    """Return the exact quotient, rounded once (half away from zero), or null if the divisor is 0."""
    scale_factor = Decimal(10 ** (scale + 1))
    return round_decimal(
        integer_divide(dividend * scale_factor, F.nullifzero(divisor))
        * (1 / scale_factor),
        scale,
    )


def exact_sum(column: str) -> Column:
    """Sum a double column as exact decimals with a scale of 18, independent of row order.

    High-precision decimal sums are four times slower than integer sums, so the total uses three integer accumulators:
    hundredths and two further groups of eight digits. Only values with more than two places are cast to decimal.
    """
    hundredths = f"bigint(rint(`{column}` * 100))"
    remainder = f"(`{column}`::{_EXACT_DECIMAL_TYPE} - ({hundredths} * 0.01)::{_EXACT_DECIMAL_TYPE})::decimal(18,18)"
    scaled_remainder = (
        f"if({hundredths} / 100 != `{column}`, bigint({remainder} * 1e18BD), 0)"
    )
    partial_sums = (
        f"sum({hundredths}) * 1e-2BD",
        f"sum({scaled_remainder} div 100000000) * 1e-10BD",
        f"sum({scaled_remainder} % 100000000)::decimal(19,0) * 1e-18BD",
    )
    return to_exact_decimal(
        F.expr(" + ".join(f"({term})::{_EXACT_DECIMAL_TYPE}" for term in partial_sums))
    )


def exact_mean(column: str, scale: int) -> Column:
    """Average the non-null values of a double column as exact decimals, rounded once (half away from zero)."""
    return rounded_ratio(exact_sum(column), F.count(column), scale)


def percent_of(count: Column, total: Column, scale: int = 4) -> Column:
    """Return an integer count as a rounded percentage of ``total``, or null if ``total`` is 0 or null."""
    return rounded_ratio(count * Decimal(100), to_exact_decimal(total), scale)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``. Null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def cents_to_dollars(cents: Column, precision: int = 16) -> Column:
    """Convert integer cents to an exact decimal dollar amount."""
    return (cents * Decimal("0.01")).cast(f"decimal({precision},2)")
