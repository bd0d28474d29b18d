"""Numeric expressions that represent missing values as null, never NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide, returning null for 0/0 and infinity with the numerator's sign for any other x/0."""
    signed_infinity = F.when(
        (denominator == 0) & (numerator != 0), numerator * math.inf
    )
    return F.coalesce(F.try_divide(numerator, denominator), signed_infinity)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(count_col: str, total_col: str) -> Column:
    """Return a count as a percentage of the total, or null if the total is 0."""
    return F.try_divide(100 * F.col(count_col), total_col)


def is_infinite(value: Column | str) -> Column:
    """Check whether a value is positive or negative infinity."""
    return F.abs(value) == math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def parse_decimal(text: Column, dtype: DecimalType) -> Column:
    """Parse a decimal string with an optional exponent, returning null if invalid or out of range.

    Ties round away from zero. The magnitude is checked as a double first, which avoids expensive
    casts of extreme exponents and ensures tiny values become 0 regardless of notation.
    """
    magnitude = F.abs(F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double")))
    underflows = magnitude < 10.0 ** -(dtype.scale + 1)
    may_fit = magnitude <= 10.0 ** (dtype.precision - dtype.scale)
    return F.when(underflows, F.lit(0).cast(dtype)).when(may_fit, text.try_cast(dtype))
